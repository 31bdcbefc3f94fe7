"""Query monitor jobs: long-query histogram, head blocker grades and duration quantiles."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from fleetlens.functions.columns import as_timestamp
from fleetlens.operators import queries as Q
from fleetlens.plans import DEFAULT_AS_OF
from fleetlens.sources.tables import read_table


def _recent_log(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    return read_table(spark, base_dir, "query_log", since=as_timestamp(as_of) - timedelta(hours=24), until=as_of)


def long_query_histogram(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per server, distinct long queries of the last 24 hours by duration bucket (under 5, 5-10, 10-25, over 25
    minutes)."""
    return Q.long_query_histogram(_recent_log(spark, base_dir, as_of), read_table(spark, base_dir, "servers"), as_of)


def head_blocker_status(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recent head blocker sessions graded by blocking time and blocked queries, after dropping maintenance
    activity."""
    return Q.head_blocker_status(_recent_log(spark, base_dir, as_of), as_of)


def approx_query_duration_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per server, the exact count and approximate median, 95th and 99th percentile of long-query durations."""
    return Q.duration_quantiles(read_table(spark, base_dir, "query_log"), accuracy)


_SECS = """CASE WHEN regexp_matches(duration, '^[0-9]{1,15}:[0-5][0-9]:[0-5][0-9]$')
    THEN CAST(split_part(duration, ':', 1) AS BIGINT) * 3600 + CAST(split_part(duration, ':', 2) AS BIGINT) * 60
         + CAST(split_part(duration, ':', 3) AS BIGINT) END"""

# First recent sighting per query, then bucket counts per server.
LONG_QUERY_HISTOGRAM_SQL = """
WITH q AS (
    SELECT *, """ + _SECS + """ AS secs FROM query_log
    WHERE kind = 'long_query'
      AND logged_at BETWEEN TIMESTAMPTZ '2026-12-30 00:00:00+00' AND TIMESTAMPTZ '2026-12-31 00:00:00+00'
), f AS (
    SELECT * FROM q
    QUALIFY row_number() OVER (PARTITION BY server, database_name, sql_text ORDER BY logged_at, secs NULLS LAST) = 1
)
SELECT s.server,
    count(*) FILTER (WHERE secs < 300) AS under_5_min,
    count(*) FILTER (WHERE secs >= 300 AND secs < 600) AS from_5_to_10_min,
    count(*) FILTER (WHERE secs >= 600 AND secs < 1500) AS from_10_to_25_min,
    count(*) FILTER (WHERE secs >= 1500) AS over_25_min,
    count(f.server) AS total
FROM servers s LEFT JOIN f ON f.server = s.server
GROUP BY s.server
"""

# Latest non-maintenance row per head blocker session, graded.
HEAD_BLOCKER_STATUS_SQL = """
WITH h AS (
    SELECT * FROM query_log
    WHERE kind = 'head_blocker' AND sql_text IS NOT NULL
      AND logged_at BETWEEN TIMESTAMPTZ '2026-12-30 00:00:00+00' AND TIMESTAMPTZ '2026-12-31 00:00:00+00'
      AND sql_text NOT ILIKE '%ALTER INDEX%' AND sql_text NOT ILIKE '%CREATE%INDEX%' AND sql_text NOT ILIKE '%DBCC%'
      AND sql_text NOT ILIKE '%BACKUP%' AND sql_text NOT ILIKE '%CHECKDB%' AND sql_text NOT ILIKE '%UPDATE STATISTICS%'
      AND sql_text NOT ILIKE '%sp_updatestats%' AND sql_text NOT ILIKE '%IndexOptimize%' AND sql_text NOT ILIKE '%Maintenance%'
    QUALIFY row_number() OVER (PARTITION BY server, session_id ORDER BY logged_at DESC, blocked_count DESC NULLS LAST) = 1
), m AS (
    SELECT *, (""" + _SECS + """) // 60 AS duration_min FROM h
)
SELECT server, session_id, substr(sql_text, 1, 500) AS sql_text, blocked_count, duration,
    CAST(duration_min AS BIGINT) AS duration_min, logged_at,
    CASE WHEN duration_min >= 10 OR blocked_count >= 5 THEN 'ACTION REQUIRED'
         WHEN duration_min BETWEEN 5 AND 9 OR blocked_count BETWEEN 2 AND 4 THEN 'WATCH'
         ELSE 'OK' END AS status
FROM m
"""
