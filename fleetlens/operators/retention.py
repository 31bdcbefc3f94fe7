"""Retention: moving rows older than a number of calendar months to an archive with an audit trail,
expiring snapshot history, summarising archive runs, and finding the date and time columns of a catalog
that can drive an archive.

Writes never delete or overwrite a path they were given: an archival run stages its moved rows and the
surviving live rows under its own run folder, checks the counts, records a manifest, and publishes the
moved rows into the archive as partitions named by day and run id. Publishing again writes the same
partitions with the same rows, so a run that stopped half way resumes without moving any row twice.
The surviving rows are the new live version, for the caller to switch to.
"""

from __future__ import annotations

import calendar
import json
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from fleetlens.functions.columns import as_timestamp, ts_lit
from fleetlens.session import path_exists

ARCHIVED = "Successfully - Archived"
NOTHING_ARCHIVED = "No Records Found or Already Archived"
NO_FILTER = "No Filter"

# Spark type names that can serve as an archival timestamp.
TEMPORAL_TYPES = ("date", "timestamp", "timestamp_ntz")


def months_before(day: date, months: int) -> date:
    """``day`` minus calendar months, clamped to the last day of the target month (May 31 -> Feb 29)."""
    index = day.year * 12 + (day.month - 1) - months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return date(year, month + 1, min(day.day, last))


def archive_cutoff(as_of, months: int = 3) -> datetime:
    """Midnight UTC of the date of ``as_of`` minus ``months`` calendar months."""
    d = months_before(as_timestamp(as_of).date(), months)
    return datetime.combine(d, time(0, 0), tzinfo=timezone.utc)


def split_for_archive(source: DataFrame, ts_col: str, as_of, months: int = 3) -> tuple[DataFrame, DataFrame]:
    """Rows strictly older than the cutoff (moved) and all others, including NULL times (kept)."""
    cutoff = ts_lit(archive_cutoff(as_of, months))
    moved = source.where(F.col(ts_col) < cutoff)
    kept = source.where(~(F.col(ts_col) < cutoff) | F.col(ts_col).isNull())
    return moved, kept


def archive_audit(moved: DataFrame, ts_col: str, run_id: str) -> DataFrame:
    """A row per UTC day of the moved rows with its count, or one zero row when nothing moved."""
    per_day = moved.groupBy(F.to_date(ts_col).alias("day")).agg(F.count(F.lit(1)).alias("moved_rows"))
    per_day = per_day.select(
        F.lit(run_id).alias("run_id"), "day", "moved_rows", F.lit(ARCHIVED).alias("comment")
    )
    # A global aggregate always yields one row; it becomes the zero row only when no day was moved.
    zero = per_day.agg(F.count(F.lit(1)).alias("_days")).where(F.col("_days") == 0).select(
        F.lit(run_id).alias("run_id"),
        F.lit(None).cast("date").alias("day"),
        F.lit(0).cast("long").alias("moved_rows"),
        F.lit(NOTHING_ARCHIVED).alias("comment"),
    )
    return per_day.unionByName(zero)


def archive_run_row(audit: DataFrame, source: str, destination: str, filter_text: str | None, finished_at) -> DataFrame:
    """The run row of an archival run: source, destination, filter, total rows and time."""
    return audit.groupBy("run_id").agg(F.sum("moved_rows").cast("long").alias("rows")).select(
        "run_id",
        F.lit(source).alias("source"),
        F.lit(destination).alias("destination"),
        F.lit(filter_text).cast("string").alias("filter"),
        "rows",
        ts_lit(finished_at).alias("last_updated"),
    )


def archive_run_summary(runs: DataFrame, day) -> DataFrame:
    """Runs last updated on ``day`` that moved rows, newest first and numbered; a NULL filter reads
    'No Filter'."""
    d = F.lit(str(day)).cast("date")
    r = runs.where((F.to_date("last_updated") == d) & (F.col("rows") > 0))
    newest_first = Window.partitionBy(F.to_date("last_updated")).orderBy(F.desc("last_updated"), F.desc("run_id"), "source")
    return r.select(
        F.row_number().over(newest_first).alias("run_no"),
        "run_id",
        "source",
        "destination",
        F.coalesce(F.col("filter"), F.lit(NO_FILTER)).alias("filter"),
        "rows",
        "last_updated",
    )


def expire_history(history: DataFrame, as_of, days: int = 3, server: str | None = None) -> DataFrame:
    """History without the chosen server's (or every server's) rows from before midnight of ``as_of``
    minus ``days``."""
    cutoff = datetime.combine(as_timestamp(as_of).date() - timedelta(days=days), time(0, 0), tzinfo=timezone.utc)
    old = F.col("captured_at") < ts_lit(cutoff)
    if server is not None:
        old = old & (F.col("server") == server)
    return history.where(~F.coalesce(old, F.lit(False)))


def catalog_of(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """A catalog of tables and columns (1-based position and Spark type name) from DataFrame schemas."""
    rows = [
        (name, i + 1, field.name, field.dataType.simpleString())
        for name, df in tables.items()
        for i, field in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "table_name string, column_id int, column_name string, type_name string")


def temporal_columns(catalog: DataFrame, rollup: bool = False, types=TEMPORAL_TYPES) -> DataFrame:
    """Date and time columns of a catalog in column order, or one ``name (type), ...`` list per table."""
    t = catalog.where(F.col("type_name").isin(list(types)))
    if not rollup:
        return t
    entry = F.concat(F.col("column_name"), F.lit(" ("), F.col("type_name"), F.lit(")"))
    return t.groupBy("table_name").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("column_id", entry.alias("e")))), lambda x: x["e"]), ", "
        ).alias("columns")
    )


@dataclass
class ArchiveResult:
    run_id: str
    moved_rows: int
    kept_rows: int
    live_path: str
    archive_path: str
    audit_path: str
    run_path: str


def _read_manifest(spark: SparkSession, path: str) -> dict:
    if not path_exists(spark, path):
        return {}
    row = spark.read.text(path).collect()
    return json.loads("".join(r.value for r in row)) if row else {}


def _write_manifest(spark: SparkSession, path: str, manifest: dict) -> None:
    spark.createDataFrame([(json.dumps(manifest),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def archive_rows(spark: SparkSession, source: DataFrame, ts_col: str, as_of, run_id: str, run_root: str,
                 archive_path: str, months: int = 3, source_name: str = "source",
                 filter_text: str | None = None) -> ArchiveResult:
    """Move rows older than ``months`` calendar months from ``source`` to the archive at ``archive_path``.

    Steps, each recorded in ``{run_root}/{run_id}/_manifest``:

    1. stage: moved rows to ``moved/`` (partitioned by ``day``) and surviving rows to ``live/``; the staged
       counts must add up to the source count;
    2. publish: the moved rows are written into the archive as partitions ``day=.../run_id=...`` with
       dynamic partition overwrite, so a repeated publish rewrites the same partitions; the archive count
       for the run must equal the staged count;
    3. audit: the per-day audit rows and the run row are written under the run folder.

    A rerun with the same ``run_id`` continues after the last completed step.
    """
    base = f"{run_root.rstrip('/')}/{run_id}"
    manifest_path = f"{base}/_manifest"
    manifest = _read_manifest(spark, manifest_path)
    moved_path, live_path = f"{base}/moved", f"{base}/live"
    audit_path, run_path = f"{base}/audit", f"{base}/run"
    moved_schema = StructType(source.schema.fields + [StructField("day", DateType())])
    if manifest.get("step") is None:
        moved, kept = split_for_archive(source, ts_col, as_of, months)
        moved.withColumn("day", F.to_date(ts_col)).write.mode("overwrite").partitionBy("day").parquet(moved_path)
        kept.write.mode("overwrite").parquet(live_path)
        n_moved = spark.read.schema(moved_schema).parquet(moved_path).count()
        n_kept = spark.read.schema(source.schema).parquet(live_path).count()
        n_source = source.count()
        if n_moved + n_kept != n_source:
            raise RuntimeError(f"staged {n_moved} + {n_kept} rows, source has {n_source}")
        manifest = {"step": "staged", "moved": n_moved, "kept": n_kept, "cutoff": archive_cutoff(as_of, months).isoformat()}
        _write_manifest(spark, manifest_path, manifest)
    if manifest["step"] == "staged":
        staged = spark.read.schema(moved_schema).parquet(moved_path).withColumn("run_id", F.lit(run_id))
        published = 0
        if manifest["moved"] > 0:
            (
                staged.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("day", "run_id")
                .parquet(archive_path)
            )
            published = spark.read.parquet(archive_path).where(F.col("run_id") == run_id).count()
        if published != manifest["moved"]:
            raise RuntimeError(f"archive holds {published} rows of run {run_id}, staged {manifest['moved']}")
        manifest = {**manifest, "step": "published"}
        _write_manifest(spark, manifest_path, manifest)
    if manifest["step"] == "published":
        staged = spark.read.schema(moved_schema).parquet(moved_path)
        audit = archive_audit(staged, ts_col, run_id)
        audit.write.mode("overwrite").parquet(audit_path)
        archive_run_row(spark.read.parquet(audit_path), source_name, archive_path, filter_text,
                        datetime.now(timezone.utc)).write.mode("overwrite").parquet(run_path)
        manifest = {**manifest, "step": "done"}
        _write_manifest(spark, manifest_path, manifest)
    return ArchiveResult(run_id, manifest["moved"], manifest["kept"], live_path, archive_path, audit_path, run_path)
