"""Exactly-once stores for ``foreachBatch`` sinks, and a runner for streams over telemetry tables.

A micro-batch writes its rows into partitions ``epoch=<batch id>`` with dynamic partition overwrite,
so a batch that is replayed after a restart rewrites the same partitions instead of adding rows twice.
Stores with days have the day first, so that a reader lists the days it needs and not every batch.
Groups (a capture, a window, an hour) can be rewritten by later batches; each rewrite carries one marker
row per group, and readers take every group's rows from its latest epoch, so a group whose rows vanish
on recomputation vanishes too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import path_exists

MARKER = "_group_marker"


def write_epoch(df: DataFrame, path: str, epoch: int, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the rows of batch ``epoch``; writing the same epoch again replaces them."""
    (
        df.withColumn("epoch", F.lit(int(epoch)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "epoch")
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The store at ``path`` (every epoch), or None before the first batch that wrote a row."""
    if not path_exists(spark, f"{path}/*=*"):
        return None
    return spark.read.parquet(path)


def upsert_groups(rows: DataFrame, groups: DataFrame, path: str, epoch: int, group_keys: tuple[str, ...],
                  partition_by: tuple[str, ...] = ()) -> None:
    """Replace the listed groups with ``rows`` as of batch ``epoch`` (one marker row per group).

    ``partition_by`` columns must be functions of the group keys (for example the day of a capture), so
    every version of a group lands in the same partition and readers can prune by it.
    """
    markers = groups.select(*group_keys).distinct()
    for c, dtype in rows.dtypes:
        if c not in group_keys:
            markers = markers.withColumn(c, F.lit(None).cast(dtype))
    payload = rows.withColumn(MARKER, F.lit(False)).unionByName(markers.withColumn(MARKER, F.lit(True)))
    write_epoch(payload, path, epoch, partition_by)


def current_rows(store: DataFrame, group_keys: tuple[str, ...]) -> DataFrame:
    """The rows of each group's latest epoch, without marker rows."""
    latest = F.max("epoch").over(Window.partitionBy(*group_keys))
    return store.withColumn("_latest", latest).where(
        (F.col("epoch") == F.col("_latest")) & ~F.col(MARKER)
    ).drop("_latest", MARKER, "epoch")


def advance_newest(spark: SparkSession, path: str, epoch: int, batch_newest):
    """Record the newest event time seen by batch ``epoch``; return (newest before this batch, newest now).

    The progress store holds one row per batch, so this never rescans the data; a replayed batch rewrites
    its own row.
    """
    if batch_newest is not None:
        row = spark.range(1).select(F.lit(batch_newest).cast("timestamp").alias("newest"))
        write_epoch(row, path, epoch)
    store = read_store(spark, path)
    if store is None:
        return None, None
    got = store.agg(
        F.max(F.when(F.col("epoch") < epoch, F.col("newest"))).alias("before"), F.max("newest").alias("now")
    ).first()
    return got["before"], got["now"]


def run_until_done(stream: DataFrame, checkpoint: str, batch_fn: Callable[[DataFrame, int], None] | None = None,
                   sink_path: str | None = None, partition_by: tuple[str, ...] = (), trigger_once: bool = True,
                   query_name: str | None = None) -> None:
    """Run a stream over everything available now, then stop: into ``batch_fn`` via ``foreachBatch``, or
    into a Parquet file sink at ``sink_path``. Progress is kept in ``checkpoint``, so running again
    continues where the last run stopped."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format("parquet").option("path", sink_path).outputMode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start() if trigger_once else writer.start()
    query.awaitTermination()
