"""Fleet health: one line per server grading waits, backups, disk space, job failures and blocking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import GRADE_ACTION, GRADE_OK, GRADE_WATCH, grade_of, severity, worst_grade

PARTS = ("wait_grade", "backup_grade", "disk_grade", "job_grade", "blocking_grade")


def fleet_health(servers: DataFrame, wait_grades: DataFrame, freshness: DataFrame, low_space: DataFrame,
                 job_failures: DataFrame, head_blockers: DataFrame) -> DataFrame:
    """Per server: the worst wait grade of its hours; ACTION for any stale backup, low-space volume or job
    failure; the worst head blocker status; and the worst of the five. Missing parts are OK."""
    waits = wait_grades.groupBy("server").agg(grade_of(F.max(severity("overall"))).alias("wait_grade"))
    stale = F.col("full_stale") | F.col("diff_stale") | F.col("log_stale")
    backups = freshness.groupBy("server").agg(
        F.when(F.bool_or(stale), F.lit(GRADE_ACTION)).otherwise(F.lit(GRADE_OK)).alias("backup_grade")
    )
    disks = low_space.select("server").distinct().withColumn("disk_grade", F.lit(GRADE_ACTION))
    jobs = job_failures.select("server").distinct().withColumn("job_grade", F.lit(GRADE_ACTION))
    blocking_sev = F.when(F.col("status") == "ACTION REQUIRED", 2).when(F.col("status") == GRADE_WATCH, 1).otherwise(0)
    blocking = head_blockers.groupBy("server").agg(grade_of(F.max(blocking_sev)).alias("blocking_grade"))
    out = servers.select("server")
    for part in (waits, backups, disks, jobs, blocking):
        out = out.join(part, "server", "left")
    out = out.select("server", *[F.coalesce(F.col(p), F.lit(GRADE_OK)).alias(p) for p in PARTS])
    return out.withColumn("overall", worst_grade(*PARTS))
