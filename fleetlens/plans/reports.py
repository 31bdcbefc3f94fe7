"""Report jobs: the daily health document, the size trend document and the hourly log digests, one per
server. Delivering them (mail, chat) is left to the caller."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_timestamp, ts_lit
from fleetlens.operators import jobs as J
from fleetlens.operators import logs as L
from fleetlens.operators import waits as W
from fleetlens.operators.reports import Section, html_reports, pivot_slots
from fleetlens.plans import DEFAULT_AS_OF, backups, capacity, jobs, logs, metrics, queries, size_trends, waits
from fleetlens.sources.tables import read_table


#: A database file is nearly full above this share of its size.
FULL_FILE_PCT = 80


def _newest_volumes(spark: SparkSession, base_dir: str, as_of) -> DataFrame:
    """The last known usage of every volume that the disk collector reported up to ``as_of``."""
    usage = capacity.volume_usage(spark, base_dir).where(F.col("logged_at") <= ts_lit(as_of))
    newest = usage.groupBy("server", "name").agg(F.max(F.struct(
        "logged_at", "entry_id", "total_gb", "used_gb", "free_gb", "used_pct", "full")).alias("v"))
    return newest.select("server", "name", "v.*")


def daily_health_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Services, CPU, memory, volumes, files, backups, jobs, waits, blocking, long queries and maintenance,
    computed and graded for the day before ``as_of`` and rendered as one HTML document per server."""
    servers = read_table(spark, base_dir, "servers")
    sections = [
        Section("Services", metrics.service_uptime(spark, base_dir, as_of),
                ["service", "status", "started_at", "uptime_days", "flagged"], ["service"],
                alarms={"status": F.col("flagged")}),
        Section("CPU (last 24 hours)", metrics.cpu_summary(spark, base_dir, as_of),
                ["min_cpu", "max_cpu", "avg_cpu", "peak_count"]),
        Section("Page life expectancy (last 24 hours)", metrics.ple_summary(spark, base_dir, as_of),
                ["min_ple", "max_ple", "avg_ple", "below_floor"]),
        Section("Low disk space", capacity.disk_space_alert(spark, base_dir, as_of),
                ["mount_point", "total_gb", "used_gb", "free_gb", "free_pct"], ["mount_point"], "No volume is low on space."),
        Section("Volumes", _newest_volumes(spark, base_dir, as_of), ["name", "total_gb", "used_gb", "free_gb", "used_pct"],
                ["name"], alarms={"used_pct": F.col("full")}),
        Section("Database files", capacity.database_file_usage(spark, base_dir, as_of),
                ["database_name", "logical_name", "kind", "mount_point", "size_gb", "free_gb", "used_pct", "autogrow",
                 "growth_text", "max_size"], ["database_name", "file_id"], alarms={"used_pct": F.col("used_pct") > FULL_FILE_PCT}),
        Section("Backups", backups.backup_freshness(spark, base_dir, as_of),
                ["database_name", "full_at", "diff_at", "log_at", "full_stale", "diff_stale", "log_stale"], ["database_name"],
                alarms={f"{kind}_at": F.col(f"{kind}_stale") for kind in ("full", "diff", "log")}),
        Section("Job failures (last 24 hours)", jobs.job_failure_summary(spark, base_dir, as_of),
                ["job_name", "failures", "first_failure_at", "last_failure_at", "last_failed_step", "job_status"],
                ["last_failure_at", "job_name"], "No job failed."),
        Section("Wait profile (last 24 hours)",
                W.with_overall_grade(waits.hourly_wait_profile(spark, base_dir, as_of)),
                ["hour", "cpu", "data_io", "log_io", "memory", "lock", "network", "overall"], ["hour"], graded=["overall"]),
        Section("Head blockers", queries.head_blocker_status(spark, base_dir, as_of),
                ["session_id", "sql_text", "blocked_count", "duration", "logged_at", "status"], ["logged_at", "session_id"],
                "No blocking.", graded=["status"]),
        Section("Long running queries", queries.long_query_histogram(spark, base_dir, as_of),
                ["under_5_min", "from_5_to_10_min", "from_10_to_25_min", "over_25_min", "total"]),
        Section("Maintenance", jobs.maintenance_coverage(spark, base_dir, as_of),
                ["item", "status", "first_run_at", "last_end_at"], ["item"], graded=["status"]),
    ]
    return html_reports(sections, servers, "Daily health report")


def size_trend_report(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Report dates, the top databases, the top tables and the full table inventory with a size per
    report date (oldest first), as one HTML document per server."""
    servers = read_table(spark, base_dir, "servers")
    dates = size_trends.size_report_dates(spark, base_dir, as_of).withColumn(
        "report_date", F.date_format("report_date", "dd-MM-yyyy"))
    dbs = pivot_slots(size_trends.database_size_trend(spark, base_dir, as_of), ["database_name"])
    tables = pivot_slots(size_trends.table_size_trend(spark, base_dir, as_of), ["database_name", "schema_name", "table_name"])
    inventory = size_trends.table_size_inventory(spark, base_dir, as_of)
    inv = pivot_slots(inventory, ["database_name", "schema_name", "table_name"]).join(
        inventory.select("server", "database_name", "schema_name", "table_name", "row_count").distinct(),
        ["server", "database_name", "schema_name", "table_name"])
    slots = [f"slot_{s}" for s in range(5, 0, -1)]
    sections = [
        Section("Report dates", dates, ["slot", "report_date"], ["slot"]),
        Section("Top 10 databases (by latest size)", dbs, ["database_name", *slots], ["rank"]),
        Section("Top 10 tables (by latest size)", tables, ["database_name", "schema_name", "table_name", *slots], ["rank"]),
        Section("All tables", inv, ["database_name", "schema_name", "table_name", "row_count", *slots], ["rank"]),
    ]
    return html_reports(sections, servers, "Database size trend")


def hourly_log_digest(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, lookback=timedelta(hours=1)) -> DataFrame:
    """Per server, the three digests of the hour before ``as_of``: error log lines as rooted XML, SQL-related
    operating-system events and job step runs as text, each with a fallback sentence when empty."""
    servers = read_table(spark, base_dir, "servers")
    errors = L.recent_errors(logs.lines_of(spark, base_dir, "errorlog"), as_of, lookback)
    error_xml = L.xml_digest(errors, servers).withColumnRenamed("digest", "error_log_xml")
    events = L.os_events(logs.lines_of(spark, base_dir, "eventlog"), as_of, lookback)
    event_text = L.text_digest(
        events, servers, F.concat_ws(" | ", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss"), "provider", "message"),
        [F.col("event_time"), F.col("entry_id")], "No SQL related events found in last hour.",
    ).withColumnRenamed("digest", "os_events_text")
    steps = J.job_step_log(read_table(spark, base_dir, "job_history"), read_table(spark, base_dir, "agent_jobs"), as_of, lookback)
    step_text = L.text_digest(
        steps, servers,
        F.concat_ws(" | ", F.date_format("run_at", "yyyy-MM-dd HH:mm:ss"), "job_name",
                    F.coalesce(F.col("step_name"), F.lit("")), F.coalesce(F.col("status"), F.lit("")), "message"),
        [-F.unix_micros("run_at"), -F.col("instance_id")],
        "No job steps ran in last hour.",
    ).withColumnRenamed("digest", "job_steps_text")
    hour = as_timestamp(as_of)
    return error_xml.join(event_text, "server").join(step_text, "server").withColumn(
        "digest_hour", F.lit(hour.strftime("%Y-%m-%d %H:%M:%S")))
