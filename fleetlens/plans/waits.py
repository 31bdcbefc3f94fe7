"""Wait jobs: interval deltas, the 99.9% wait collection, hourly profiles, grades and fleet pressure."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_timestamp, ts_lit
from fleetlens.operators import waits as W
from fleetlens.plans import DEFAULT_AS_OF
from fleetlens.sources.sinks import append_by_day
from fleetlens.sources.tables import read_table


def wait_counter_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interval counter values of every wait capture."""
    return W.wait_counter_deltas(read_table(spark, base_dir, "wait_stats"))


def windowed_deltas(spark: SparkSession, base_dir: str, since, until=None) -> DataFrame:
    """Interval values of the captures in ``[since, until]``.

    Each series' previous capture normally lies within a day before ``since``, so seeds come from that day
    only (one day of partitions on the day layout); series still without a seed look further back, limited
    to those series, so the answer is exact without aggregating the whole history.
    """
    start = as_timestamp(since)
    window = W.series_rows(read_table(spark, base_dir, "wait_stats", since=start, until=until))
    near = W.series_rows(read_table(spark, base_dir, "wait_stats", since=start - timedelta(days=1), until=start))
    seeds = W.last_captures(near.where(F.col("captured_at") < ts_lit(start)))
    unseeded = window.select("server", "wait_type").distinct().join(seeds, ["server", "wait_type"], "left_anti")
    if not unseeded.isEmpty():
        older = W.series_rows(read_table(spark, base_dir, "wait_stats", until=start - timedelta(days=1)))
        older = older.where(F.col("captured_at") < ts_lit(start - timedelta(days=1)))
        seeds = seeds.unionByName(W.last_captures(older.join(unseeded, ["server", "wait_type"], "left_semi")))
    return W.deltas_from(window, seeds)


def wait_stat_collection(spark: SparkSession, base_dir: str, ignore=W.IDLE_WAIT_TYPES, cutoff: float = 99.9,
                         since=None, until=None) -> DataFrame:
    """The kept waits of every capture (those in ``[since, until]`` when given)."""
    if since is None:
        deltas = W.wait_counter_deltas(read_table(spark, base_dir, "wait_stats", until=until))
    else:
        deltas = windowed_deltas(spark, base_dir, since, until)
    return W.top_waits(deltas, ignore=ignore, cutoff=cutoff)


def append_wait_history(spark: SparkSession, base_dir: str, history_path: str, since=None) -> None:
    """Append the kept waits to a wait history partitioned by capture day; captures already there are skipped."""
    rows = wait_stat_collection(spark, base_dir, since=since)
    append_by_day(rows, history_path, ["server", "captured_at", "wait_type"], "captured_at", "capture_day")


def hourly_wait_profile(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                        lookback: timedelta | None = timedelta(hours=24)) -> DataFrame:
    """Hourly wait-class shares of the lookback before ``as_of``; only that window's captures are ranked."""
    since = None if lookback is None else as_timestamp(as_of) - lookback
    history = wait_stat_collection(spark, base_dir, since=since, until=as_of)
    return W.hourly_wait_profile(history, as_of=as_of, lookback=lookback)


def wait_grades(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                lookback: timedelta | None = timedelta(hours=24)) -> DataFrame:
    """ACTION / WATCH / OK per wait class and overall, for every server-hour of the profile."""
    return W.grade_waits(hourly_wait_profile(spark, base_dir, as_of=as_of, lookback=lookback))


def fleet_wait_pressure(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                        lookback: timedelta | None = timedelta(hours=24)) -> DataFrame:
    """Which servers had hours of wait pressure: graded hours by overall grade over the lookback of the
    grades (``lookback=None`` widens it to every hour up to ``as_of``)."""
    return W.wait_pressure(wait_grades(spark, base_dir, as_of=as_of, lookback=lookback))


def fleet_wait_pressure_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which servers had hours of wait pressure over everything that was recorded, with no time limit."""
    profile = W.hourly_wait_profile(wait_stat_collection(spark, base_dir))
    return W.wait_pressure(W.grade_waits(profile))


_IDLE_SQL_LIST = ", ".join(f"'{t}'" for t in W.IDLE_WAIT_TYPES)

# Interval deltas: distinct captures, previous capture per series by a lag window.
WAIT_COUNTER_DELTAS_SQL = """
WITH src AS (
    SELECT DISTINCT server, captured_at, rtrim(wait_type) AS wait_type, wait_ms, signal_ms, task_count
    FROM wait_stats
), prev AS (
    SELECT *,
        lag(wait_ms) OVER w AS p_wait, lag(signal_ms) OVER w AS p_signal, lag(task_count) OVER w AS p_tasks,
        lag(captured_at) OVER w AS p_at
    FROM src
    WINDOW w AS (PARTITION BY server, wait_type ORDER BY captured_at)
), flagged AS (
    SELECT *, (p_at IS NULL OR wait_ms < p_wait OR signal_ms < p_signal OR task_count < p_tasks) AS restarted
    FROM prev
)
SELECT server, captured_at, wait_type,
    CASE WHEN restarted THEN wait_ms ELSE wait_ms - p_wait END AS wait_ms,
    CASE WHEN restarted THEN signal_ms ELSE signal_ms - p_signal END AS signal_ms,
    CASE WHEN restarted THEN task_count ELSE task_count - p_tasks END AS task_count,
    restarted
FROM flagged
"""

# The kept waits, in the collector's shape: a self-join sums the rows ranked before each row.
WAIT_STAT_COLLECTION_SQL = (
    "WITH deltas AS (" + WAIT_COUNTER_DELTAS_SQL + """),
kept AS (
    SELECT * FROM deltas WHERE task_count <> 0 AND wait_type NOT IN (""" + _IDLE_SQL_LIST + """)
), ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY server, captured_at ORDER BY wait_ms DESC, wait_type) AS rn,
        sum(wait_ms) OVER (PARTITION BY server, captured_at) AS total
    FROM kept
), running AS (
    SELECT w1.server, w1.captured_at, w1.wait_type, w1.wait_ms, w1.signal_ms, w1.task_count, w1.total,
        coalesce(sum(w2.wait_ms), 0) AS before_ms
    FROM ranked w1 LEFT JOIN ranked w2
        ON w2.server = w1.server AND w2.captured_at = w1.captured_at AND w2.rn < w1.rn
    GROUP BY ALL
)
SELECT server, captured_at, wait_type,
    CAST(CAST((CAST(wait_ms AS HUGEINT) * 200 + 1000) // 2000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(16,2)) AS wait_s,
    CAST(CAST((CAST(signal_ms AS HUGEINT) * 200 + 1000) // 2000 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(16,2)) AS signal_s,
    task_count AS wait_count,
    CAST(CAST((CAST(wait_ms AS HUGEINT) * 20000 + total) // (2 * total) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2)) AS pct,
    CAST(CAST((CAST(wait_ms AS HUGEINT) * 20000 + 1000 * task_count) // (2000 * task_count) AS DECIMAL(38,0))
        * 0.0001 AS DECIMAL(16,4)) AS avg_wait_s
FROM running
WHERE total > 0 AND CAST(before_ms AS HUGEINT) * 1000 < CAST(total AS HUGEINT) * 999
"""
)


def _profile_sql(where: str) -> str:
    return (
        "WITH coll AS (" + WAIT_STAT_COLLECTION_SQL + """)
SELECT server,
    timezone('UTC', date_trunc('hour', timezone('UTC', captured_at))) AS hour,
    CAST(coalesce(sum(pct) FILTER (WHERE wait_type = 'SOS_SCHEDULER_YIELD'), 0) AS DECIMAL(10,2)) AS cpu,
    CAST(coalesce(sum(pct) FILTER (WHERE wait_type LIKE 'PAGEIOLATCH%'), 0) AS DECIMAL(10,2)) AS data_io,
    CAST(coalesce(sum(pct) FILTER (WHERE wait_type = 'WRITELOG'), 0) AS DECIMAL(10,2)) AS log_io,
    CAST(coalesce(sum(pct) FILTER (WHERE wait_type = 'RESOURCE_SEMAPHORE'), 0) AS DECIMAL(10,2)) AS memory,
    CAST(coalesce(sum(pct) FILTER (WHERE wait_type LIKE 'LCK\\_%' ESCAPE '\\'), 0) AS DECIMAL(10,2)) AS lock,
    CAST(coalesce(sum(pct) FILTER (WHERE wait_type = 'ASYNC_NETWORK_IO'), 0) AS DECIMAL(10,2)) AS network
FROM coll
WHERE """ + where + """
GROUP BY ALL
"""
    )


# Hourly profile of the 24 hours before the report moment.
HOURLY_WAIT_PROFILE_SQL = _profile_sql(
    "captured_at BETWEEN TIMESTAMPTZ '2026-12-30 00:00:00+00' AND TIMESTAMPTZ '2026-12-31 00:00:00+00'")


def _grades_sql(profile_sql: str) -> str:
    return (
        "WITH prof AS (" + profile_sql + """), g AS (
    SELECT server, hour,
        CASE WHEN cpu > 40 THEN 'ACTION' WHEN cpu BETWEEN 20 AND 40 THEN 'WATCH' ELSE 'OK' END AS cpu_grade,
        CASE WHEN data_io > 40 THEN 'ACTION' WHEN data_io BETWEEN 25 AND 40 THEN 'WATCH' ELSE 'OK' END AS data_io_grade,
        CASE WHEN log_io >= 20 THEN 'ACTION' ELSE 'OK' END AS log_io_grade,
        CASE WHEN memory > 0 THEN 'WATCH' ELSE 'OK' END AS memory_grade,
        CASE WHEN lock >= 10 THEN 'ACTION' ELSE 'OK' END AS lock_grade,
        CASE WHEN network > 15 THEN 'ACTION' WHEN network BETWEEN 5 AND 15 THEN 'WATCH' ELSE 'OK' END AS network_grade
    FROM prof
)
SELECT *,
    CASE WHEN 'ACTION' IN (cpu_grade, data_io_grade, log_io_grade, memory_grade, lock_grade, network_grade) THEN 'ACTION'
         WHEN 'WATCH' IN (cpu_grade, data_io_grade, log_io_grade, memory_grade, lock_grade, network_grade) THEN 'WATCH'
         ELSE 'OK' END AS overall
FROM g
"""
    )


# Grades of the 24-hour profile.
WAIT_GRADES_SQL = _grades_sql(HOURLY_WAIT_PROFILE_SQL)


def _pressure_sql(grades_sql: str) -> str:
    return (
        "WITH gr AS (" + grades_sql + """)
SELECT server,
    count(*) FILTER (WHERE overall = 'ACTION') AS action_hours,
    count(*) FILTER (WHERE overall = 'WATCH') AS watch_hours,
    count(*) FILTER (WHERE overall = 'OK') AS ok_hours,
    max(hour) FILTER (WHERE overall = 'ACTION') AS worst_hour
FROM gr
GROUP BY server
"""
    )


# Graded hours per server over the 24 hours of the grades.
FLEET_WAIT_PRESSURE_SQL = _pressure_sql(WAIT_GRADES_SQL)

# The same over every recorded hour.
FLEET_WAIT_PRESSURE_MONTH_SQL = _pressure_sql(_grades_sql(_profile_sql("true")))
