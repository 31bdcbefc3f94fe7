"""Sinks for the jobs' outputs: idempotent appends to partitioned histories, versioned replacement of
status tables, and copy-on-write rewrites. No sink deletes a folder it was given: replacing a table adds a
new version next to the old ones, and rewriting a history writes a new dataset.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import path_exists


def append_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None,
               merge_schema: bool = False) -> None:
    """Append the rows of ``df`` whose ``keys`` are not yet in the dataset at ``path``.

    A rerun over rows already written appends nothing. When the dataset is partitioned and the partition
    columns are among the keys, the anti-join only reads the partitions the new rows fall into.
    """
    spark = df.sparkSession
    new = df.dropDuplicates(keys)
    if path_exists(spark, path):
        reader = spark.read.option("mergeSchema", "true") if merge_schema else spark.read
        present = reader.parquet(path).select(*keys)
        same = [new[k].eqNullSafe(present[k]) for k in keys]  # a NULL key is a key like any other
        new = new.join(present, same, "left_anti")
    writer = new.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_by_day(df: DataFrame, path: str, keys: list[str], ts_col: str, day_col: str = "day",
                  extra_partitions: list[str] | None = None) -> None:
    """:func:`append_new` into a dataset partitioned by the UTC day of ``ts_col``."""
    dated = df.withColumn(day_col, F.to_date(ts_col))
    append_new(dated, path, [day_col, *keys], [*(extra_partitions or []), day_col])


def write_version(df: DataFrame, path: str, version: str | None = None) -> str:
    """Write ``df`` as a new version ``version=<id>`` of the table at ``path`` (older versions stay)."""
    version = version or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    (
        df.withColumn("version", F.lit(version))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(path)
    )
    return version


def current_version(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest version of a versioned table."""
    table = spark.read.parquet(path)
    newest = table.agg(F.max("version").alias("version"))
    return table.join(newest, "version", "left_semi").drop("version")


def refresh_status_table(df: DataFrame, path: str, key: str = "server", ts: str = "captured_at",
                         version: str | None = None) -> str:
    """Replace a status table with each key's newest capture only, as a new version."""
    newest = df.groupBy(key).agg(F.max(ts).alias(ts))
    return write_version(df.join(newest, [key, ts], "left_semi"), path, version)


def rewrite(df: DataFrame, out_path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a new dataset (for example a history without its expired rows)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(out_path)


def latest_rows(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the one with the highest ``order_col``."""
    w = Window.partitionBy(*keys).orderBy(F.desc(order_col))
    return df.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")
