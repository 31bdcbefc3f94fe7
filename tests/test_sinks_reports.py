"""Write steps of the jobs and the rendered documents."""

import tempfile
from datetime import timedelta

from pyspark.sql import functions as F

from fleetlens.operators.reports import Section, html_reports
from fleetlens.plans import jobs, logs, metrics, reports, retention, sessions, waits
from fleetlens.sources.sinks import current_version
from tests.helpers import make


def test_wait_history_rerun_appends_nothing(spark, sf001):
    path = tempfile.mkdtemp(prefix="wait-history-") + "/h"
    waits.append_wait_history(spark, sf001, path)
    first = spark.read.parquet(path).count()
    waits.append_wait_history(spark, sf001, path)
    assert spark.read.parquet(path).count() == first == waits.wait_stat_collection(spark, sf001).count()
    assert "capture_day" in spark.read.parquet(path).columns


def test_page_life_and_job_archive_append_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="hist-")
    for _ in range(2):
        metrics.append_page_life_history(spark, sf001, f"{root}/ple")
        jobs.append_job_outcomes(spark, sf001, f"{root}/jobs")
    assert spark.read.parquet(f"{root}/ple").count() == metrics.page_life_collection(spark, sf001).count()
    assert spark.read.parquet(f"{root}/jobs").count() == jobs.job_outcome_archive(spark, sf001).count()


def test_validated_lines_split_whole_input(spark, sf001):
    root = tempfile.mkdtemp(prefix="lines-")
    logs.write_validated_lines(spark, sf001, f"{root}/clean", f"{root}/quarantine")
    clean = spark.read.parquet(f"{root}/clean")
    quarantine = spark.read.parquet(f"{root}/quarantine")
    distinct = spark.read.parquet(f"{sf001}/log_lines.parquet").select("entry_id").distinct().count()
    assert clean.count() + quarantine.count() == distinct
    assert clean.select("entry_id").distinct().count() == clean.count()
    assert set(r.reason for r in quarantine.select("reason").distinct().collect()) <= {
        "no time", "bad volume line", "bad event line", "bad probe line", "unknown source"}
    assert {"source", "day"} <= set(clean.columns)


def test_expired_history_rewrite(spark, sf001):
    out = tempfile.mkdtemp(prefix="expire-") + "/kept"
    history = spark.read.parquet(f"{sf001}/session_snapshots.parquet")
    retention.rewrite_snapshot_history(spark, history, out)
    assert spark.read.parquet(out).count() == retention.expire_snapshot_history(spark, sf001).count()


def test_session_history_widens_schema(spark, sf001):
    path = tempfile.mkdtemp(prefix="session-history-")
    view = sessions.session_history_logging(spark, sf001)
    narrow = view.drop("parameters", "top_waits")
    sessions.log_session_history(spark, narrow, path, captured_at="2026-12-30 00:00:00")
    sessions.log_session_history(spark, view, path, as_of="2026-12-31 00:00:00", keep_days=3)
    rows = spark.read.option("mergeSchema", "true").parquet(f"{path}/rows")
    assert "parameters" in rows.columns
    assert rows.where(F.col("check_date") == F.lit("2026-12-30 00:00:00").cast("timestamp")).where(
        F.col("parameters").isNotNull()).count() == 0
    kept = current_version(spark, f"{path}/expired")
    assert kept.where(F.col("check_date") < F.lit("2026-12-28 00:00:00").cast("timestamp")).count() == 0


def test_html_report_escapes_and_marks_empty_sections(spark):
    servers = make(spark, "servers", [{"server": "a", "version": "16.0"}, {"server": "b"}])
    rows = spark.createDataFrame([("a", "<x & y>", "ACTION"), ("a", "z", "OK")], "server string, note string, grade string")
    docs = {r.server: r.document for r in html_reports([Section("Notes", rows, ["note", "grade"], ["note"], graded=["grade"])],
                                                       servers).collect()}
    assert "&lt;x &amp; y&gt;" in docs["a"] and "background:#f8d7da" in docs["a"] and 'class="even"' in docs["a"]
    assert "No rows to report." in docs["b"] and "16.0" in docs["a"]


def test_daily_reports_one_document_per_server(spark, sf001):
    n = spark.read.parquet(f"{sf001}/servers.parquet").count()
    health = reports.daily_health_report(spark, sf001).collect()
    assert len(health) == n and all("<h3>Maintenance</h3>" in r.document for r in health)
    trend = reports.size_trend_report(spark, sf001).collect()
    assert len(trend) == n and all("<h3>All tables</h3>" in r.document for r in trend)
    digest = reports.hourly_log_digest(spark, sf001, lookback=timedelta(days=31)).collect()
    assert len(digest) == n and any(r.error_log_xml.startswith("<ErrorLogs>") for r in digest)
