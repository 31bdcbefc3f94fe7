"""Retention jobs: rows due for archival, their audit, run summaries, snapshot expiry and temporal columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import retention as R
from fleetlens.operators import sweeps as S
from fleetlens.session import run_dir
from fleetlens.sources.layout import TIME_COLUMNS
from fleetlens.sources.sinks import rewrite
from fleetlens.sources.tables import TELEMETRY_TABLES, read_table

ARCHIVE_AS_OF = "2027-03-15 00:00:00"
DEFAULT_RUN_ID = "archive-log-lines-2027-03-15"
EXPIRY_AS_OF = "2026-12-31 00:00:00"


def row_archival(spark: SparkSession, base_dir: str, as_of=ARCHIVE_AS_OF, months: int = 3) -> DataFrame:
    """The log lines an archival run at ``as_of`` moves: every row older than ``months`` calendar months."""
    moved, _ = R.split_for_archive(read_table(spark, base_dir, "log_lines"), "logged_at", as_of, months)
    return moved


def archive_audit(spark: SparkSession, base_dir: str, as_of=ARCHIVE_AS_OF, months: int = 3,
                  run_id: str = DEFAULT_RUN_ID) -> DataFrame:
    """Audit rows of the log line archival run: moved rows per day, or one zero row when nothing moved."""
    return R.archive_audit(row_archival(spark, base_dir, as_of, months), "logged_at", run_id)


def retention_sweep(spark: SparkSession, base_dir: str, as_of=ARCHIVE_AS_OF, months: int = 3, run_id: str | None = None,
                    root: str | None = None) -> DataFrame:
    """Archive the old rows of every history table in one run; one row per table says what moved and what stayed.

    ``root`` holds the archives and the ledger of runs (default: a new folder); a run that stopped goes on when it is
    started again with the same ``run_id`` (default: named after ``as_of``)."""
    root = root or run_dir(spark, "retention")
    run_id = run_id or f"sweep-{str(as_of)[:10]}"
    for table, ts_col in TIME_COLUMNS.items():
        S.sweep_table(read_table(spark, base_dir, table), table, ts_col, root, run_id, as_of, months, finished_at=as_of)
    return S.read_ledger(spark, root).where(F.col("run_id") == run_id).select(
        "source_table", "time_column", "cutoff", "moved_rows", "kept_rows", "oldest_moved_at", "newest_moved_at")


def live_table(spark: SparkSession, base_dir: str, table: str, root: str) -> DataFrame:
    """A history table without the rows that the sweeps recorded in ``root`` have moved."""
    return S.live_rows(read_table(spark, base_dir, table), TIME_COLUMNS[table], root, table)


def archive_run_summary(spark: SparkSession, base_dir: str, as_of=ARCHIVE_AS_OF, root: str | None = None) -> DataFrame:
    """The archival runs of the day of ``as_of`` that moved rows, newest first, from the ledger in ``root``. Without a
    ledger, the tables of ``base_dir`` are swept into a new one first."""
    if root is None:
        root = run_dir(spark, "retention")
        retention_sweep(spark, base_dir, as_of, root=root)
    return R.archive_run_summary(S.ledger_runs(S.read_ledger(spark, root)), str(as_of)[:10])


def archive_run_document(spark: SparkSession, base_dir: str, as_of=ARCHIVE_AS_OF, root: str | None = None) -> DataFrame:
    """The summary of the day's archival runs as one HTML document; no row when no run moved any."""
    return S.summary_document(archive_run_summary(spark, base_dir, as_of, root))


def expire_snapshot_history(spark: SparkSession, base_dir: str, as_of=EXPIRY_AS_OF, days: int = 3,
                            server: str | None = None) -> DataFrame:
    """The snapshot history rows kept after expiring rows older than the retention period."""
    kept = R.expire_history(read_table(spark, base_dir, "session_snapshots"), as_of, days, server)
    return kept.select("row_id", "server", "captured_at")


def rewrite_snapshot_history(spark: SparkSession, history: DataFrame, out_path: str, as_of=EXPIRY_AS_OF,
                             days: int = 3, server: str | None = None) -> None:
    """Write the snapshot history without its expired rows as a new day-partitioned dataset."""
    kept = R.expire_history(history, as_of, days, server)
    rewrite(kept.withColumn("day", F.to_date("captured_at")), out_path, ["day"])


def temporal_columns(spark: SparkSession, base_dir: str, rollup: bool = False) -> DataFrame:
    """The date and time columns of the telemetry tables, the candidates for an archival timestamp."""
    tables = {name: spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet") for name in TELEMETRY_TABLES}
    return R.temporal_columns(R.catalog_of(spark, tables), rollup=rollup)


# Rows older than 2026-12-15 00:00, three calendar months before the run day.
ROW_ARCHIVAL_SQL = """
SELECT entry_id, server, source, logged_at, process_info, text FROM log_lines
WHERE logged_at < TIMESTAMPTZ '2026-12-15 00:00:00+00'
"""

# Moved rows per day.
ARCHIVE_AUDIT_SQL = """
WITH m AS (SELECT * FROM log_lines WHERE logged_at < TIMESTAMPTZ '2026-12-15 00:00:00+00'),
d AS (
    SELECT 'archive-log-lines-2027-03-15' AS run_id, CAST(timezone('UTC', logged_at) AS DATE) AS day,
        count(*) AS moved_rows, 'Successfully - Archived' AS comment
    FROM m GROUP BY ALL
)
SELECT * FROM d
UNION ALL
SELECT 'archive-log-lines-2027-03-15', NULL, 0, 'No Records Found or Already Archived' WHERE NOT EXISTS (SELECT 1 FROM d)
"""

# Kept snapshot rows: every server's rows from 2026-12-28 on.
EXPIRE_SNAPSHOT_HISTORY_SQL = """
SELECT row_id, server, captured_at FROM session_snapshots
WHERE captured_at >= TIMESTAMPTZ '2026-12-28 00:00:00+00'
"""

# What a sweep at 2027-03-15 moves from and leaves in every history table.
RETENTION_SWEEP_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS source_table, '{ts}' AS time_column, TIMESTAMPTZ '2026-12-15 00:00:00+00' AS cutoff,
    count(*) FILTER (WHERE {ts} < TIMESTAMPTZ '2026-12-15 00:00:00+00') AS moved_rows,
    count(*) FILTER (WHERE {ts} IS NULL OR {ts} >= TIMESTAMPTZ '2026-12-15 00:00:00+00') AS kept_rows,
    min({ts}) FILTER (WHERE {ts} < TIMESTAMPTZ '2026-12-15 00:00:00+00') AS oldest_moved_at,
    max({ts}) FILTER (WHERE {ts} < TIMESTAMPTZ '2026-12-15 00:00:00+00') AS newest_moved_at
FROM {table}""" for table, ts in TIME_COLUMNS.items())
