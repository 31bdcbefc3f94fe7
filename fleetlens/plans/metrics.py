"""Metric jobs: page-life collection, CPU and page-life summaries, service uptime, availability."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_timestamp
from fleetlens.operators import metrics as M
from fleetlens.plans import DEFAULT_AS_OF
from fleetlens.sources.sinks import append_by_day
from fleetlens.sources.tables import read_table


def page_life_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """Instance-wide page life expectancy per server and capture, ready to append to the page-life history."""
    return M.page_life_samples(read_table(spark, base_dir, "perf_counters"))


def append_page_life_history(spark: SparkSession, base_dir: str, history_path: str) -> None:
    """Append page-life samples to a history partitioned by day of ``logged_at``; samples already there are
    skipped."""
    append_by_day(page_life_collection(spark, base_dir), history_path, ["server", "logged_at"], "logged_at")


def _day_before(as_of):
    return as_timestamp(as_of) - timedelta(hours=24)


def cpu_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per server: minimum, maximum and integer average of total CPU over the last 24 hours, and how often the
    maximum was hit."""
    cpu = M.cpu_samples(read_table(spark, base_dir, "perf_counters", since=_day_before(as_of), until=as_of))
    return M.cpu_summary(cpu, read_table(spark, base_dir, "servers"), as_of)


def ple_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, floor: int = 300) -> DataFrame:
    """Per server: minimum, maximum and integer average page life expectancy over the last 24 hours, and
    samples below the floor."""
    ple = M.page_life_samples(read_table(spark, base_dir, "perf_counters", since=_day_before(as_of), until=as_of))
    return M.ple_summary(ple, read_table(spark, base_dir, "servers"), as_of, floor=floor)


def service_uptime(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Status, start time and uptime in day boundaries of each server's engine and agent, flagging services not
    running."""
    return M.service_uptime(read_table(spark, base_dir, "servers"), as_of)


def probe_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reachability probe log lines."""
    return read_table(spark, base_dir, "log_lines").where(F.col("source") == "probe")


def availability_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every probe of every server graded from the probe log; repeated lines do not change a probe."""
    return M.probe_status(probe_lines(spark, base_dir))


def server_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every outage in the probe log, with its start, recovery and number of failed probes."""
    return M.outages(availability_check(spark, base_dir))


# Page-life samples: trimmed, case-insensitive names, one row per server and capture.
PAGE_LIFE_COLLECTION_SQL = """
SELECT server, captured_at AS logged_at, 'Page life expectancy' AS counter_name, max(value) AS ple
FROM perf_counters
WHERE lower(trim(substr(object_name, strpos(object_name, ':') + 1))) = 'buffer manager'
  AND lower(trim(counter_name)) = 'page life expectancy'
  AND trim(instance_name) = ''
GROUP BY server, captured_at
"""

# CPU totals per capture and their 24-hour summary per server.
CPU_SUMMARY_SQL = """
WITH cap AS (
    SELECT server, captured_at,
        max(value) FILTER (WHERE lower(trim(counter_name)) = 'sql process utilization') AS e,
        max(value) FILTER (WHERE lower(trim(counter_name)) = 'other process utilization') AS o
    FROM perf_counters
    WHERE lower(trim(substr(object_name, strpos(object_name, ':') + 1))) = 'scheduler monitor'
    GROUP BY server, captured_at
), s AS (
    SELECT server, e + o AS total FROM cap
    WHERE e IS NOT NULL AND o IS NOT NULL
      AND captured_at BETWEEN TIMESTAMPTZ '2026-12-30 00:00:00+00' AND TIMESTAMPTZ '2026-12-31 00:00:00+00'
), agg AS (
    SELECT server, max(total) AS max_cpu, min(total) AS min_cpu, sum(total) // count(*) AS avg_cpu
    FROM s GROUP BY server
)
SELECT v.server, CAST(a.max_cpu AS BIGINT) AS max_cpu, CAST(a.min_cpu AS BIGINT) AS min_cpu,
    CAST(a.avg_cpu AS BIGINT) AS avg_cpu,
    CAST((SELECT count(*) FROM s WHERE s.server = v.server AND s.total = a.max_cpu) AS BIGINT) AS peak_count
FROM servers v LEFT JOIN agg a ON a.server = v.server
"""

# Page-life summary of the 24 hours before the report moment.
PLE_SUMMARY_SQL = (
    "WITH p AS (" + PAGE_LIFE_COLLECTION_SQL + """), r AS (
    SELECT * FROM p
    WHERE logged_at BETWEEN TIMESTAMPTZ '2026-12-30 00:00:00+00' AND TIMESTAMPTZ '2026-12-31 00:00:00+00'
)
SELECT v.server, CAST(min(r.ple) AS BIGINT) AS min_ple, CAST(max(r.ple) AS BIGINT) AS max_ple,
    CAST(sum(r.ple) // count(r.ple) AS BIGINT) AS avg_ple,
    CAST(count(*) FILTER (WHERE r.ple < 300) AS BIGINT) AS below_floor
FROM servers v LEFT JOIN r ON r.server = v.server
GROUP BY v.server
"""
)

# Engine and agent rows with calendar-day boundaries up to the report moment.
SERVICE_UPTIME_SQL = """
WITH s AS (
    SELECT server, 'engine' AS service, engine_status AS status, engine_started_at AS started_at FROM servers
    UNION ALL
    SELECT server, 'agent', agent_status, agent_started_at FROM servers
)
SELECT server, service, status, started_at,
    CAST(date_diff('day', CAST(timezone('UTC', started_at) AS DATE), DATE '2026-12-31') AS INTEGER) AS uptime_days,
    (status IS NULL OR status <> 'Running') AS flagged
FROM s
"""

# Probe grades from the probe log.
AVAILABILITY_CHECK_SQL = """
WITH l AS (
    SELECT server,
        timezone('UTC', try_strptime(substr(text, 1, 19), '%Y-%m-%d %H:%M:%S')) AS probed_at,
        lower(text) AS t
    FROM log_lines
    WHERE source = 'probe' AND regexp_matches(text, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), p AS (
    SELECT server, probed_at,
        bool_or(contains(t, 'status: server down')) AS down,
        bool_or(contains(t, 'port 1433 status: false')) AS closed,
        bool_or(contains(t, 'port 1433 status: true')) AS open
    FROM l WHERE probed_at IS NOT NULL
    GROUP BY server, probed_at
), g AS (
    SELECT server, probed_at, NOT down AS ping_ok,
        CASE WHEN down THEN NULL WHEN closed THEN false WHEN open THEN true END AS port_ok
    FROM p
)
SELECT *, CASE WHEN NOT ping_ok THEN 'SERVER DOWN' WHEN port_ok = false THEN 'SQL SERVER DOWN' ELSE 'UP' END AS status,
    NOT (ping_ok AND coalesce(port_ok, true)) AS alert
FROM g
"""

# Failing probes numbered by the good probes before them.
SERVER_OUTAGES_SQL = (
    "WITH probes AS (" + AVAILABILITY_CHECK_SQL + """), n AS (
    SELECT *, count(*) FILTER (WHERE NOT alert) OVER (PARTITION BY server ORDER BY probed_at) AS good FROM probes
)
SELECT server, min(probed_at) AS started_at, max(probed_at) AS last_failed_at,
    (SELECT min(p.probed_at) FROM probes p WHERE p.server = n.server AND p.probed_at > max(n.probed_at)) AS recovered_at,
    count(*) AS failed_probes,
    CASE WHEN bool_or(status = 'SERVER DOWN') THEN 'SERVER DOWN' ELSE 'SQL SERVER DOWN' END AS kind
FROM n WHERE alert GROUP BY server, good
"""
)
