"""Log jobs: recent error lines, JSON error digests, message summaries, OS events and ingest validation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_timestamp
from fleetlens.operators import logs as L
from fleetlens.plans import DEFAULT_AS_OF
from fleetlens.sources.sinks import append_by_day, append_new
from fleetlens.sources.tables import read_table


def lines_of(spark: SparkSession, base_dir: str, source: str, since=None, until=None) -> DataFrame:
    """Collector lines of one source, each entry id once (repeats are copies), optionally logged within
    ``[since, until]``."""
    lines = read_table(spark, base_dir, "log_lines", since=since, until=until)
    return lines.where(F.col("source") == source).dropDuplicates(["entry_id"])


def recent_error_lines(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, lookback=timedelta(hours=1)) -> DataFrame:
    """Every error log line of the last hour, exactly as stored."""
    return L.recent_errors(_errors(spark, base_dir, as_of, lookback), as_of, lookback)


def _errors(spark: SparkSession, base_dir: str, as_of, lookback) -> DataFrame:
    return lines_of(spark, base_dir, "errorlog", since=as_timestamp(as_of) - lookback, until=as_of)


def error_log_digest(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, lookback=timedelta(hours=1)) -> DataFrame:
    """One JSON document per server of the last hour's error log lines, or a fixed sentence when there are
    none."""
    lines = L.recent_errors(_errors(spark, base_dir, as_of, lookback), as_of, lookback)
    return L.json_digest(lines, read_table(spark, base_dir, "servers"))


def error_message_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Occurrences, first and last time of each error log message of the last 24 hours, most frequent first."""
    out = L.error_summary(_errors(spark, base_dir, as_of, timedelta(hours=24)), as_of)
    return out.orderBy(F.desc("occurrences"), "server", "message")


def sql_os_events(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, lookback=timedelta(hours=1)) -> DataFrame:
    """SQL-related operating-system events of the last hour, parsed from CSV event lines."""
    return L.os_events(lines_of(spark, base_dir, "eventlog"), as_of, lookback)


def log_line_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined collector lines with their reason (the accepted lines go to the clean table)."""
    lines = read_table(spark, base_dir, "log_lines").dropDuplicates(["entry_id"])
    _, quarantined = L.split_validated(lines)
    return quarantined.select("entry_id", "server", "source", "reason")


def write_validated_lines(spark: SparkSession, base_dir: str, clean_path: str, quarantine_path: str) -> None:
    """Write accepted lines, each entry id once, to a clean table partitioned by source and day, and
    quarantined lines with their reason to a quarantine table."""
    lines = read_table(spark, base_dir, "log_lines").dropDuplicates(["entry_id"])
    accepted, quarantined = L.split_validated(lines)
    append_by_day(accepted, clean_path, ["entry_id"], "logged_at", extra_partitions=["source"])
    append_new(quarantined, quarantine_path, ["entry_id"])


# Error log lines of the last hour.
RECENT_ERROR_LINES_SQL = """
SELECT DISTINCT entry_id, server, logged_at, process_info, text FROM log_lines
WHERE source = 'errorlog' AND logged_at BETWEEN TIMESTAMPTZ '2026-12-30 23:00:00+00' AND TIMESTAMPTZ '2026-12-31 00:00:00+00'
"""

# Messages of the last 24 hours with counts.
ERROR_MESSAGE_SUMMARY_SQL = """
WITH l AS (
    SELECT DISTINCT entry_id, server, logged_at, text FROM log_lines
    WHERE source = 'errorlog' AND logged_at BETWEEN TIMESTAMPTZ '2026-12-30 00:00:00+00' AND TIMESTAMPTZ '2026-12-31 00:00:00+00'
)
SELECT server, text AS message, count(*) AS occurrences, min(logged_at) AS first_at, max(logged_at) AS last_at
FROM l GROUP BY ALL
"""
