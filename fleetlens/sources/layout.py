"""Storage layout for fleet scale: telemetry tables partitioned by UTC day, rows clustered by server and
time within each file.

Day partitions let a job that looks at the last hours read only those days' folders; clustering by
server and time gives Parquet row groups tight min/max ranges for both. A hot day (or a server holding
a large share of it) is spread over ``writers_per_day`` files by a hash salt, so no single task writes a
whole day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import ts_lit

DAY = "day"

# The time column that decides each table's day partition.
TIME_COLUMNS: dict[str, str] = {
    "wait_stats": "captured_at",
    "perf_counters": "captured_at",
    "db_files": "captured_at",
    "size_history": "captured_at",
    "backups": "finished_at",
    "log_lines": "logged_at",
    "session_snapshots": "captured_at",
    "query_log": "logged_at",
    "command_log": "started_at",
}


def only_days(df: DataFrame, needed: DataFrame, column: str = DAY) -> DataFrame:
    """``df`` without the day partitions that ``needed`` doesn't name in ``column``; a table without them stays as it is.

    The days are fetched first (at most one row per calendar day), so that the scan lists and reads no others."""
    if DAY not in df.columns:
        return df
    return df.where(F.col(DAY).isin([r[0] for r in needed.select(column).distinct().collect()]))


def newest_days(df: DataFrame, ts_col: str, as_of=None) -> DataFrame:
    """Per server, the latest day partition with rows at or before ``as_of``. Of all days but that of ``as_of`` itself, only
    the server names are read."""
    if as_of is None:
        found = df.select("server", DAY)
    else:
        last = F.to_date(ts_lit(as_of))
        found = df.where(F.col(DAY) < last).select("server", DAY).unionByName(
            df.where((F.col(DAY) == last) & (F.col(ts_col) <= ts_lit(as_of))).select("server", DAY))
    return found.groupBy("server").agg(F.max(DAY).alias(DAY))


def write_by_day(df: DataFrame, path: str, ts_col: str, writers_per_day: int = 8) -> None:
    """Write ``df`` to a new dataset at ``path`` partitioned by the UTC day of ``ts_col``."""
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(writers_per_day))
    (
        df.withColumn(DAY, F.to_date(ts_col))
        .repartition(DAY, salt)
        .sortWithinPartitions("server", ts_col)
        .write.mode("errorifexists")
        .partitionBy(DAY)
        .parquet(path)
    )
