"""Declared schemas of the telemetry tables, as collectors deliver them.

Every table carries ``server``; every group, window and join of the operators includes it. Timestamps are
UTC instants (``timestamp``). Reading with a declared schema keeps jobs stable when a file adds columns
and lets streaming sources start without inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.functions.columns import ts_lit
from fleetlens.session import pin_utc
from fleetlens.sources.layout import DAY, TIME_COLUMNS

SCHEMA_DDL: dict[str, str] = {
    "servers": (
        "server string, environment string, version string, edition string, service_pack string, "
        "engine_status string, engine_started_at timestamp, agent_status string, agent_started_at timestamp"
    ),
    "wait_stats": (
        "server string, captured_at timestamp, wait_type string, wait_ms bigint, signal_ms bigint, "
        "task_count bigint, ingested_at timestamp"
    ),
    "perf_counters": (
        "server string, captured_at timestamp, object_name string, counter_name string, instance_name string, "
        "value bigint, ingested_at timestamp"
    ),
    "db_files": (
        "server string, captured_at timestamp, database_id int, database_name string, database_state string, "
        "file_id int, logical_name string, type int, physical_path string, mount_point string, size_pages bigint, "
        "used_pages bigint, growth int, is_percent_growth boolean, max_pages bigint, volume_total_bytes bigint, "
        "volume_available_bytes bigint"
    ),
    "size_history": (
        "server string, captured_at timestamp, database_name string, schema_name string, table_name string, "
        "row_count bigint, size_mb decimal(38,2)"
    ),
    "backups": (
        "backup_id bigint, server string, database_name string, backup_type string, started_at timestamp, "
        "finished_at timestamp, backup_bytes bigint, compressed_bytes bigint, media_set_id int, "
        "is_copy_only boolean, device_path string"
    ),
    "agent_jobs": (
        "job_id string, server string, name string, owner string, category string, is_enabled boolean, "
        "is_deleted boolean, created_at timestamp"
    ),
    "job_history": (
        "instance_id bigint, server string, job_id string, step_id int, step_name string, run_status int, "
        "run_date int, run_time int, run_duration int, message string"
    ),
    "log_lines": (
        "entry_id bigint, server string, source string, logged_at timestamp, process_info string, text string"
    ),
    "session_snapshots": (
        "row_id bigint, captured_at timestamp, server string, session_id int, request_id int, status string, "
        "login_name string, host_name string, program_name string, login_time timestamp, "
        "last_request_start timestamp, database_id int, database_name string, command string, "
        "blocking_session_id int, wait_type string, wait_ms bigint, wait_resource string, last_wait_type string, "
        "open_tran int, isolation_level smallint, cpu_ms bigint, logical_reads bigint, reads bigint, "
        "writes bigint, start_time timestamp, elapsed_ms bigint, percent_complete double, remaining_ms bigint, "
        "sql_handle string, stmt_start int, stmt_end int, sql_text string, query_plan string, "
        "requested_kb bigint, granted_kb bigint, used_kb bigint, ideal_kb bigint, tempdb_user_alloc bigint, "
        "tempdb_user_dealloc bigint, tempdb_internal_alloc bigint, tempdb_internal_dealloc bigint, "
        "task_waits array<struct<wait_type: string, wait_ms: bigint>>"
    ),
    "query_log": (
        "logged_at timestamp, server string, kind string, session_id int, database_name string, "
        "sql_text string, duration string, blocked_count int"
    ),
    "command_log": (
        "id bigint, server string, database_name string, schema_name string, object_name string, "
        "index_name string, command_type string, command string, started_at timestamp, ended_at timestamp, "
        "error_number int"
    ),
}

TELEMETRY_TABLES: tuple[str, ...] = tuple(SCHEMA_DDL)

# Exports about copies of databases on other servers; ``export`` says which columns a row fills.
SCHEMA_DDL |= {
    "databases": (
        "server string, export string, database_id bigint, database_name string, read_committed_snapshot boolean, "
        "replica_id bigint, mirroring_id bigint, role string, state string, partner_name string, "
        "partner_instance string, safety_level string"
    ),
    "availability_groups": (
        "server string, export string, captured_at timestamp, group_id bigint, group_name string, "
        "primary_replica string, replica_id bigint, replica_server string, availability_mode string, "
        "failover_mode string, secondary_connections string, group_database_id bigint, database_name string, "
        "is_primary boolean, synchronization_state string, synchronization_health string, suspend_reason string, "
        "log_send_queue_kb bigint, log_send_rate bigint, redo_queue_kb bigint, redo_rate bigint, secondary_lag_s bigint"
    ),
    "log_shipping": (
        "server string, export string, primary_database string, backup_directory string, backup_share string, "
        "last_backup_file string, last_backup_at timestamp, backup_compression boolean, secondary_id bigint, "
        "secondary_database string, primary_server string, last_copied_file string, last_copied_at timestamp, "
        "last_restored_file string, last_restored_at timestamp, last_restored_latency bigint"
    ),
}


def schema_of(name: str) -> StructType:
    """The declared schema of a table (needs an active session to parse)."""
    return StructType.fromDDL(SCHEMA_DDL[name])


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, since=None, until=None) -> DataFrame:
    """Read one telemetry table of ``base_dir`` with its declared schema.

    ``since`` and ``until`` bound the table's time column (inclusive). The filter reaches the Parquet scan;
    when the table is stored by day (see :mod:`fleetlens.sources.layout`) only the days in range are read.
    """
    pin_utc(spark)
    df = spark.read.schema(SCHEMA_DDL[name]).parquet(table_path(base_dir, name))
    if since is None and until is None:
        return df
    ts = F.col(TIME_COLUMNS[name])
    if since is not None:
        df = df.where(ts >= ts_lit(since))
    if until is not None:
        df = df.where(ts <= ts_lit(until))
    if DAY in df.columns:
        if since is not None:
            df = df.where(F.col(DAY) >= F.to_date(ts_lit(since)))
        if until is not None:
            df = df.where(F.col(DAY) <= F.to_date(ts_lit(until)))
    return df


def stream_table(spark: SparkSession, base_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read one telemetry table as a stream of arriving files: everything named ``name*.parquet`` under ``base_dir``,
    be it a file or a folder of part files."""
    pin_utc(spark)
    reader = spark.readStream.schema(SCHEMA_DDL[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")
