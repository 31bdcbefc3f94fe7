"""Archiving many history tables in one run, with an append-only ledger that decides what has moved.

A sweep copies the rows of each table that are due into that table's archive, as partitions named by day and run, and
then adds one ledger row for the table. That row is the only thing that makes the move happen: readers of the archive see
the runs in the ledger, and readers of the live table (:func:`live_rows`) no longer see what the ledger says has moved. A
sweep that stops anywhere therefore neither loses nor repeats a row, and goes on with the first table without a row.

Nothing that stays is written again, and no folder is deleted: the days that :func:`archived_days` lists can be dropped
by whoever owns the storage. Rows that arrive for a day that was archived already are moved by the next sweep.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_timestamp, ts_lit
from fleetlens.operators.reports import cell, escape_html
from fleetlens.operators.retention import archive_cutoff
from fleetlens.session import path_exists, shared_dir
from fleetlens.sources.layout import DAY

LEDGER = ("run_id string, source_table string, time_column string, cutoff timestamp, moved_rows bigint, kept_rows bigint, "
          "oldest_moved_at timestamp, newest_moved_at timestamp, archive string, filter string, finished_at timestamp")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished table and run of the retention folder ``root``."""
    path = f"{root}/ledger"
    return spark.read.schema(LEDGER).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LEDGER)


def archive_path(root: str, table: str) -> str:
    return f"{root}/archive/{table}"


def read_archive(source: DataFrame, root: str, table: str) -> DataFrame:
    """The archived rows of a table with the columns of ``source``, their ``day`` and their ``run_id``; runs that are not in
    the ledger don't count."""
    spark, path = source.sparkSession, archive_path(root, table)
    columns = [f for f in source.schema.fields if f.name != DAY]
    schema = type(source.schema)(columns).add(DAY, "date").add("run_id", "string")
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    finished = read_ledger(spark, root).where(F.col("source_table") == table).select("run_id")
    return spark.read.schema(schema).parquet(path).join(finished, "run_id", "left_semi").select(*schema.names)


def last_cutoff(spark: SparkSession, root: str, table: str) -> datetime | None:
    """Where the live rows of a table start: the latest cutoff of its runs, in UTC."""
    micros = read_ledger(spark, root).where(F.col("source_table") == table).agg(F.unix_micros(F.max("cutoff"))).first()[0]
    return None if micros is None else datetime.fromtimestamp(micros // 1_000_000, timezone.utc)


def _since(source: DataFrame, ts_col: str, cutoff: datetime) -> Column:
    """Rows at or after a midnight, and those without a time; whole days are left out where the table is stored by day."""
    stays = (F.col(ts_col) >= ts_lit(cutoff)) | F.col(ts_col).isNull()
    return stays & ((F.col(DAY) >= F.lit(cutoff.date())) | F.col(DAY).isNull()) if DAY in source.columns else stays


def _before(source: DataFrame, ts_col: str, cutoff: datetime) -> Column:
    old = F.col(ts_col) < ts_lit(cutoff)
    return old & (F.col(DAY) < F.lit(cutoff.date())) if DAY in source.columns else old


def live_rows(source: DataFrame, ts_col: str, root: str, table: str) -> DataFrame:
    """The table without the rows that its runs have moved."""
    cutoff = last_cutoff(source.sparkSession, root, table)
    return source if cutoff is None else source.where(_since(source, ts_col, cutoff))


def _compared_days(source: DataFrame, ts_col: str, root: str, table: str, cutoff: datetime) -> DataFrame:
    """Per day before ``cutoff`` that the source still holds, its rows there (``n``) and in the archive (``archived``)."""
    here = source.where(_before(source, ts_col, cutoff)).groupBy(F.to_date(ts_col).alias(DAY)).agg(F.count("*").alias("n"))
    there = read_archive(source, root, table).groupBy(DAY).agg(F.count("*").alias("archived"))
    return here.join(there, DAY, "left").fillna(0, ["archived"])


def archived_days(source: DataFrame, ts_col: str, root: str, table: str) -> DataFrame:
    """The days whose rows are all in the archive, with their number: the live table no longer needs them."""
    cutoff = last_cutoff(source.sparkSession, root, table)
    if cutoff is None:
        return source.sparkSession.createDataFrame([], f"{DAY} date, n bigint")
    return _compared_days(source, ts_col, root, table, cutoff).where("n = archived").select(DAY, "n")


def _late_rows(source: DataFrame, ts_col: str, root: str, table: str, cutoff: datetime) -> DataFrame:
    """Rows of archived days that the archive lacks. Days with equal counts on both sides are not compared."""
    days = _compared_days(source, ts_col, root, table, cutoff).where("n <> archived").select(DAY)
    dated = source.drop(DAY).withColumn(DAY, F.to_date(ts_col)) if DAY in source.columns else source.withColumn(
        DAY, F.to_date(ts_col))
    archive = read_archive(source, root, table).select(*dated.columns)
    shared_dir(source.sparkSession)
    return dated.where(F.col(ts_col) < ts_lit(cutoff)).join(days, DAY, "left_semi").select(*dated.columns).exceptAll(
        archive.join(days, DAY, "left_semi").select(*dated.columns)).checkpoint()


def sweep_table(source: DataFrame, table: str, ts_col: str, root: str, run_id: str, as_of, months: int = 3,
                filter_text: str | None = None, finished_at=None) -> None:
    """Archives the rows of ``source`` older than ``months`` calendar months at ``as_of``, unless the run already did."""
    spark = source.sparkSession
    if not read_ledger(spark, root).where((F.col("run_id") == run_id) & (F.col("source_table") == table)).isEmpty():
        return
    cutoff, before = archive_cutoff(as_of, months), last_cutoff(spark, root, table)
    live = source if before is None else source.where(_since(source, ts_col, before))
    moved = live.where(_before(live, ts_col, cutoff)).drop(DAY).withColumn(DAY, F.to_date(ts_col))
    late_rows = 0
    if before is not None:
        late = _late_rows(source, ts_col, root, table, before)
        late_rows, moved = late.count(), moved.unionByName(late)
    # Overwrites only what this run wrote before it stopped.
    moved.withColumn("run_id", F.lit(run_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        DAY, "run_id").parquet(archive_path(root, table))
    schema = moved.withColumn("run_id", F.lit(run_id)).schema
    ts = F.col(ts_col)
    stored = spark.read.schema(schema).parquet(archive_path(root, table)).where(F.col("run_id") == run_id).agg(
        F.count("*").alias("n"), F.min(ts).alias("oldest"), F.max(ts).alias("newest"))
    old = F.coalesce(ts < ts_lit(cutoff), F.lit(False))
    due, kept = live.agg(F.count_if(old), F.count_if(~old)).first()
    if (found := stored.first().n) != due + late_rows:
        raise RuntimeError(f"the archive has {found} rows of {table} from run {run_id} instead of {due + late_rows}")
    _record(stored.select(
        F.lit(run_id).alias("run_id"), F.lit(table).alias("source_table"), F.lit(ts_col).alias("time_column"),
        ts_lit(cutoff).alias("cutoff"), F.col("n").alias("moved_rows"), F.lit(kept).cast("long").alias("kept_rows"),
        F.col("oldest").alias("oldest_moved_at"), F.col("newest").alias("newest_moved_at"),
        F.lit(archive_path(root, table)).alias("archive"), F.lit(filter_text).cast("string").alias("filter"),
        ts_lit(as_timestamp(finished_at or datetime.now(timezone.utc))).alias("finished_at")), root)


def _record(row: DataFrame, root: str) -> None:
    row.coalesce(1).write.mode("append").parquet(f"{root}/ledger")


def ledger_runs(ledger: DataFrame) -> DataFrame:
    """The ledger in the columns that run summaries take."""
    return ledger.select("run_id", F.col("source_table").alias("source"), F.col("archive").alias("destination"), "filter",
                         F.col("moved_rows").alias("rows"), F.col("finished_at").alias("last_updated"))


def summary_document(summary: DataFrame, title: str = "Archived rows") -> DataFrame:
    """A run summary as one HTML document, or no row if no run moved any."""
    columns = {"run_no": "No.", "source": "Table", "destination": "Archive", "filter": "Filter", "rows": "Rows",
               "last_updated": "Finished"}
    line = F.concat(F.lit("<tr>"), *[cell(c) for c in columns], F.lit("</tr>"))
    lines = F.transform(F.sort_array(F.collect_list(F.struct("run_no", line.alias("html")))), lambda r: r["html"])
    head = "".join(f"<th>{name}</th>" for name in columns.values())
    return summary.agg(F.count("*").alias("n"), F.array_join(lines, "").alias("body")).where("n > 0").select(F.concat(
        F.lit('<html><head><meta charset="utf-8"></head><body><h2>'), escape_html(F.lit(title)),
        F.lit(f"</h2><table><tr>{head}</tr>"), "body", F.lit("</table></body></html>")).alias("document"))
