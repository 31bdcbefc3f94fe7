"""Agent job jobs: outcome archive rows, failure summary, step log, blackout check, maintenance coverage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.columns import as_timestamp
from fleetlens.operators import jobs as J
from fleetlens.plans import DEFAULT_AS_OF
from fleetlens.sources.sinks import append_new
from fleetlens.sources.tables import read_table

BLACKOUT_AS_OF = "2026-12-31 05:45:00"


def job_outcome_archive(spark: SparkSession, base_dir: str, names=None) -> DataFrame:
    """The latest decoded outcome of every job, the rows a run appends to the job run archive."""
    return J.latest_outcomes(read_table(spark, base_dir, "job_history"), read_table(spark, base_dir, "agent_jobs"), names)


def append_job_outcomes(spark: SparkSession, base_dir: str, archive_path: str, names=None) -> None:
    """Append each job's latest outcome to the job run archive; runs already archived are skipped."""
    append_new(job_outcome_archive(spark, base_dir, names), archive_path, ["server", "job_id", "instance_id"])


def job_failure_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recent step failures per server and job name, with first and last failure, last failed step, owner,
    category and enabled state."""
    return J.job_failure_summary(read_table(spark, base_dir, "job_history"), read_table(spark, base_dir, "agent_jobs"), as_of)


def job_step_log(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, lookback=timedelta(hours=1)) -> DataFrame:
    """Job step runs of the last hour with job and step names, message and status, newest first (the job
    digest's rows)."""
    log = J.job_step_log(read_table(spark, base_dir, "job_history"), read_table(spark, base_dir, "agent_jobs"),
                         as_of, lookback)
    return log.orderBy(log.run_at.desc(), log.instance_id.desc())


def job_step_digest(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, lookback=timedelta(hours=1)) -> DataFrame:
    """The last hour's job step runs as one JSON document per server."""
    steps = J.job_step_log(read_table(spark, base_dir, "job_history"), read_table(spark, base_dir, "agent_jobs"),
                           as_of, lookback)
    return J.step_digest(steps, read_table(spark, base_dir, "servers"))


def blackout_window_check(spark: SparkSession, base_dir: str, as_of=BLACKOUT_AS_OF,
                          job_name: str = J.ARCHIVE_JOB_NAME) -> DataFrame:
    """Running archival jobs to stop when the moment falls inside the daily blackout window."""
    return J.blackout_violations(read_table(spark, base_dir, "job_history"), read_table(spark, base_dir, "agent_jobs"),
                                 as_of, job_name)


def maintenance_coverage(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per server, whether index maintenance and statistics updates ran in the last 24 hours, with first start
    and last end."""
    commands = read_table(spark, base_dir, "command_log", since=as_timestamp(as_of) - timedelta(hours=24), until=as_of)
    return J.maintenance_coverage(commands, read_table(spark, base_dir, "servers"), as_of)


_RUN_AT = """timezone('UTC', try_strptime(CAST(run_date AS VARCHAR), '%Y%m%d')
        + to_seconds((run_time // 10000) * 3600 + ((run_time // 100) % 100) * 60 + run_time % 100))"""

# Latest outcome per job, ranked by packed date, time and instance id.
JOB_OUTCOME_ARCHIVE_SQL = """
WITH o AS (
    SELECT *, row_number() OVER (PARTITION BY server, job_id ORDER BY run_date DESC, run_time DESC, instance_id DESC) AS rn
    FROM job_history WHERE step_id = 0
)
SELECT o.server, o.job_id, j.name AS job_name,
    CASE run_status WHEN 0 THEN 'Failed' WHEN 1 THEN 'Succeeded' WHEN 2 THEN 'Retry' WHEN 3 THEN 'Canceled'
        WHEN 4 THEN 'In Progress' END AS run_status,
    """ + _RUN_AT + """ AS run_at,
    run_duration,
    CAST((run_duration // 10000) * 3600 + ((run_duration // 100) % 100) * 60 + run_duration % 100 AS BIGINT) AS duration_s,
    instance_id
FROM o JOIN agent_jobs j ON j.server = o.server AND j.job_id = o.job_id
WHERE rn = 1
"""

# Step failures of the last 24 hours per live job name.
JOB_FAILURE_SUMMARY_SQL = """
WITH f AS (
    SELECT h.*, """ + _RUN_AT + """ AS run_at, j.name, j.owner, j.category, j.is_enabled
    FROM job_history h JOIN agent_jobs j ON j.server = h.server AND j.job_id = h.job_id
    WHERE h.step_id > 0 AND h.run_status = 0 AND NOT j.is_deleted
), r AS (
    SELECT * FROM f WHERE run_at BETWEEN TIMESTAMPTZ '2026-12-30 00:00:00+00' AND TIMESTAMPTZ '2026-12-31 00:00:00+00'
)
SELECT server, max(rtrim(name)) AS job_name, count(*) AS failures, min(run_at) AS first_failure_at,
    max(run_at) AS last_failure_at, arg_max_null(step_name, (run_at, instance_id)) AS last_failed_step,
    max(owner) AS owner, max(category) AS category,
    CASE WHEN bool_or(is_enabled) THEN 'Enabled' ELSE 'Disabled' END AS job_status
FROM r GROUP BY server, lower(rtrim(name))
"""

# Step runs of the last hour with their job names.
JOB_STEP_LOG_SQL = """
WITH s AS (
    SELECT h.*, """ + _RUN_AT + """ AS run_at, j.name AS job_name
    FROM job_history h JOIN agent_jobs j ON j.server = h.server AND j.job_id = h.job_id
    WHERE h.step_id > 0
)
SELECT instance_id, server, job_name, step_id, step_name, run_at,
    CASE run_status WHEN 0 THEN 'FAILED' WHEN 1 THEN 'SUCCEEDED' WHEN 2 THEN 'RETRY' WHEN 3 THEN 'CANCELLED'
        WHEN 4 THEN 'IN PROGRESS' END AS status,
    message
FROM s WHERE run_at BETWEEN TIMESTAMPTZ '2026-12-30 23:00:00+00' AND TIMESTAMPTZ '2026-12-31 00:00:00+00'
"""

# Running archival jobs at 05:45, inside the 05:30-06:00 window.
BLACKOUT_WINDOW_CHECK_SQL = """
WITH r AS (
    SELECT h.server, h.job_id, j.name AS job_name, """ + _RUN_AT + """ AS run_at
    FROM job_history h JOIN agent_jobs j ON j.server = h.server AND j.job_id = h.job_id
    WHERE h.step_id = 0 AND h.run_status = 4 AND NOT j.is_deleted
      AND lower(rtrim(j.name)) = 'archive - move old rows'
)
SELECT server, job_id, job_name, min(run_at) AS started_at, 'STOP' AS action
FROM r WHERE run_at <= TIMESTAMPTZ '2026-12-31 05:45:00+00'
GROUP BY ALL
"""

# Two rows per server whether or not maintenance ran.
MAINTENANCE_COVERAGE_SQL = """
WITH items AS (SELECT unnest(['ALTER_INDEX', 'UPDATE_STATISTICS']) AS item),
runs AS (
    SELECT server, command_type AS item, min(started_at) AS first_run_at, max(ended_at) AS last_end_at
    FROM command_log
    WHERE started_at BETWEEN TIMESTAMPTZ '2026-12-30 00:00:00+00' AND TIMESTAMPTZ '2026-12-31 00:00:00+00'
    GROUP BY ALL
)
SELECT s.server, i.item, CASE WHEN r.first_run_at IS NOT NULL THEN 'DONE' ELSE 'NOT DONE' END AS status,
    r.first_run_at, r.last_end_at
FROM servers s CROSS JOIN items i LEFT JOIN runs r ON r.server = s.server AND r.item = i.item
"""
