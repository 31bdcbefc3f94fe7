"""Long-running queries and head blockers logged by a monitor: duration histograms, head blocker grades
and approximate duration quantiles.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_timestamp, idiv, parse_hms, ts_lit

# Maintenance and system activity left out of head blocker grading (LIKE patterns, case ignored).
MAINTENANCE_PATTERNS: tuple[str, ...] = (
    "%ALTER INDEX%",
    "%CREATE%INDEX%",
    "%DBCC%",
    "%BACKUP%",
    "%CHECKDB%",
    "%UPDATE STATISTICS%",
    "%sp_updatestats%",
    "%IndexOptimize%",
    "%Maintenance%",
)

ACTION_REQUIRED, WATCH, OK = "ACTION REQUIRED", "WATCH", "OK"


def _recent(log: DataFrame, as_of, lookback: timedelta) -> DataFrame:
    end = as_timestamp(as_of)
    return log.where((F.col("logged_at") >= ts_lit(end - lookback)) & (F.col("logged_at") <= ts_lit(end)))


def long_query_histogram(log: DataFrame, servers: DataFrame, as_of, lookback: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per server, distinct recent long queries by duration bucket: under 5, 5-10, 10-25 and over 25 minutes.

    A query is (database, text), NULLs grouping together; only its first recent sighting counts (ties: the
    shorter duration, unparsed last). A duration that does not parse counts only in the total.
    """
    q = _recent(log.where(F.col("kind") == "long_query"), as_of, lookback).withColumn("secs", parse_hms("duration"))
    first = q.groupBy("server", "database_name", "sql_text").agg(
        F.min_by("secs", F.struct("logged_at", F.col("secs").isNull(), "secs")).alias("secs")
    )
    s = F.col("secs")
    per_server = first.groupBy("server").agg(
        F.count_if(s < 300).alias("under_5_min"),
        F.count_if((s >= 300) & (s < 600)).alias("from_5_to_10_min"),
        F.count_if((s >= 600) & (s < 1500)).alias("from_10_to_25_min"),
        F.count_if(s >= 1500).alias("over_25_min"),
        F.count(F.lit(1)).alias("total"),
    )
    counts = ("under_5_min", "from_5_to_10_min", "from_10_to_25_min", "over_25_min", "total")
    return servers.select("server").join(per_server, "server", "left").select(
        "server", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )


def head_blocker_status(log: DataFrame, as_of, lookback: timedelta = timedelta(hours=24),
                        exclude=MAINTENANCE_PATTERNS) -> DataFrame:
    """Grade each recent head blocker session by blocking time and the number of queries it held up.

    Maintenance activity (and rows without text) is dropped first, then the latest row per session is
    kept (ties: more blocked queries). ACTION REQUIRED from 10 minutes or 5 blocked; WATCH from 5 minutes
    or 2 blocked; else OK.
    """
    h = _recent(log.where(F.col("kind") == "head_blocker"), as_of, lookback).where(F.col("sql_text").isNotNull())
    for pattern in exclude:
        h = h.where(~F.col("sql_text").ilike(pattern))
    latest = h.groupBy("server", "session_id").agg(
        F.max_by(F.struct("sql_text", "blocked_count", "duration", "logged_at"), F.struct("logged_at", "blocked_count"))
        .alias("l")
    ).select("server", "session_id", "l.*")
    minutes = idiv(parse_hms("duration"), 60)
    bc = F.col("blocked_count")
    status = (
        F.when((minutes >= 10) | (bc >= 5), F.lit(ACTION_REQUIRED))
        .when(minutes.between(5, 9) | bc.between(2, 4), F.lit(WATCH))
        .otherwise(F.lit(OK))
    )
    return latest.select(
        "server",
        "session_id",
        F.substr(F.col("sql_text"), F.lit(1), F.lit(500)).alias("sql_text"),
        "blocked_count",
        "duration",
        minutes.cast("long").alias("duration_min"),
        "logged_at",
        status.alias("status"),
    )


def duration_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per server over the whole log: the exact number of parsed long-query durations and approximate
    50th, 95th and 99th percentiles (rank error at most ``1 / accuracy`` of the count)."""
    q = log.where(F.col("kind") == "long_query").dropDuplicates().withColumn("secs", parse_hms("duration"))
    q = q.where(F.col("secs").isNotNull())
    p = F.percentile_approx("secs", [0.5, 0.95, 0.99], accuracy)
    out = q.groupBy("server").agg(F.count(F.lit(1)).alias("n"), p.alias("p"))
    return out.select(
        "server",
        F.col("n").cast("long").alias("n"),
        F.col("p")[0].cast("long").alias("p50_s"),
        F.col("p")[1].cast("long").alias("p95_s"),
        F.col("p")[2].cast("long").alias("p99_s"),
    )
