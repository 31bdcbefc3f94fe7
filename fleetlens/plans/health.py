"""Fleet health job: per-server grades for waits, backups, disk space, job failures and blocking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.health import fleet_health
from fleetlens.plans import DEFAULT_AS_OF, backups, capacity, jobs, queries, waits
from fleetlens.sources.tables import read_table


def fleet_health_grades(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One line per server grading waits, backups, disk space, job failures and blocking, with the worst of
    them."""
    return fleet_health(
        read_table(spark, base_dir, "servers"),
        waits.wait_grades(spark, base_dir, as_of),
        backups.backup_freshness(spark, base_dir, as_of),
        capacity.disk_space_alert(spark, base_dir, as_of),
        jobs.job_failure_summary(spark, base_dir, as_of),
        queries.head_blocker_status(spark, base_dir, as_of),
    )


# The five parts composed from their own reference queries.
FLEET_HEALTH_GRADES_SQL = (
    "WITH "
    + ", ".join(
        [
            "wg AS (SELECT * FROM (" + waits.WAIT_GRADES_SQL + "))",
            "bf AS (SELECT * FROM (" + backups.BACKUP_FRESHNESS_SQL + "))",
            "da AS (SELECT * FROM (" + capacity.DISK_SPACE_ALERT_SQL + "))",
            "jf AS (SELECT * FROM (" + jobs.JOB_FAILURE_SUMMARY_SQL + "))",
            "hb AS (SELECT * FROM (" + queries.HEAD_BLOCKER_STATUS_SQL + "))",
        ]
    )
    + """,
parts AS (
    SELECT s.server,
        coalesce((SELECT CASE max(CASE overall WHEN 'ACTION' THEN 2 WHEN 'WATCH' THEN 1 ELSE 0 END)
                  WHEN 2 THEN 'ACTION' WHEN 1 THEN 'WATCH' ELSE 'OK' END FROM wg WHERE wg.server = s.server), 'OK') AS wait_grade,
        CASE WHEN EXISTS (SELECT 1 FROM bf WHERE bf.server = s.server AND (full_stale OR diff_stale OR log_stale))
             THEN 'ACTION' ELSE 'OK' END AS backup_grade,
        CASE WHEN EXISTS (SELECT 1 FROM da WHERE da.server = s.server) THEN 'ACTION' ELSE 'OK' END AS disk_grade,
        CASE WHEN EXISTS (SELECT 1 FROM jf WHERE jf.server = s.server) THEN 'ACTION' ELSE 'OK' END AS job_grade,
        coalesce((SELECT CASE max(CASE status WHEN 'ACTION REQUIRED' THEN 2 WHEN 'WATCH' THEN 1 ELSE 0 END)
                  WHEN 2 THEN 'ACTION' WHEN 1 THEN 'WATCH' ELSE 'OK' END FROM hb WHERE hb.server = s.server), 'OK') AS blocking_grade
    FROM servers s
)
SELECT *, CASE WHEN 'ACTION' IN (wait_grade, backup_grade, disk_grade, job_grade, blocking_grade) THEN 'ACTION'
               WHEN 'WATCH' IN (wait_grade, backup_grade, disk_grade, job_grade, blocking_grade) THEN 'WATCH'
               ELSE 'OK' END AS overall
FROM parts
"""
)
