"""Laws of the jobs: archive splits partition the input and resume safely, streams equal batch after any
number of micro-batches and restarts, approximate answers stay within their stated error."""

import glob
import math
import shutil
import tempfile
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import retention as R
from fleetlens.plans import metrics, queries, sessions, waits
from fleetlens.sources.tables import read_table
from fleetlens.streaming import jobs as S
from tests.oracle import duck, rows_of_spark


def _bag(df, cols=None):
    return Counter(rows_of_spark(df, cols))


def test_archive_moves_once_and_resumes(spark, sf001):
    work = tempfile.mkdtemp(prefix="archive-test-")
    lines = read_table(spark, sf001, "log_lines")
    res = R.archive_rows(spark, lines, "logged_at", "2027-03-15", "run1", f"{work}/runs", f"{work}/archive",
                         source_name="log_lines")
    moved = spark.read.parquet(f"{work}/archive").where(F.col("run_id") == "run1").drop("day", "run_id")
    live = spark.read.parquet(res.live_path)
    assert _bag(moved.unionByName(live), lines.columns) == _bag(lines)
    assert res.moved_rows == spark.read.parquet(res.audit_path).agg(F.sum("moved_rows")).first()[0]
    again = R.archive_rows(spark, lines, "logged_at", "2027-03-15", "run1", f"{work}/runs", f"{work}/archive")
    assert again.moved_rows == res.moved_rows
    assert spark.read.parquet(f"{work}/archive").count() == res.moved_rows
    second = R.archive_rows(spark, live, "logged_at", "2027-03-15", "run2", f"{work}/runs", f"{work}/archive")
    assert second.moved_rows == 0
    assert spark.read.parquet(second.audit_path).first().comment == R.NOTHING_ARCHIVED


def test_archive_resumes_after_staging(spark, sf001):
    work = tempfile.mkdtemp(prefix="archive-resume-")
    lines = read_table(spark, sf001, "log_lines")
    moved, kept = R.split_for_archive(lines, "logged_at", "2027-03-15")
    base = f"{work}/runs/r"
    moved.withColumn("day", F.to_date("logged_at")).write.partitionBy("day").parquet(f"{base}/moved")
    kept.write.parquet(f"{base}/live")
    R._write_manifest(spark, f"{base}/_manifest", {"step": "staged", "moved": moved.count(), "kept": kept.count()})
    res = R.archive_rows(spark, lines, "logged_at", "2027-03-15", "r", f"{work}/runs", f"{work}/archive")
    assert spark.read.parquet(f"{work}/archive").count() == res.moved_rows == moved.count()


def _split_table(base_dir: str, name: str, parts: int) -> str:
    """Copy a table into ``parts`` files in stored order, for a stream to read in several micro-batches."""
    out = tempfile.mkdtemp(prefix=f"stream-{name}-")
    table = pq.read_table(f"{base_dir}/{name}.parquet")
    step = math.ceil(table.num_rows / parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{out}/{name}-{i:03d}.parquet")
    return out


def test_stream_wait_collection_restarts_to_batch_answer(spark, sf001):
    src = _split_table(sf001, "wait_stats", 4)
    root = tempfile.mkdtemp(prefix="stream-waits-")
    folders = S.StreamFolders(root)
    partial = (
        S.stream_table(spark, src, "wait_stats", 1)
        .writeStream.option("checkpointLocation", folders.checkpoint)
        .foreachBatch(S._wait_collection_batch(spark, folders, waits.W.IDLE_WAIT_TYPES, 99.9))
        .trigger(processingTime="0 seconds")
        .start()
    )
    deadline = time.time() + 120
    while (partial.lastProgress or {}).get("batchId", -1) < 1 and time.time() < deadline:
        time.sleep(0.2)
    partial.stop()
    out = S.stream_wait_collection(spark, src, root, files_per_trigger=1)
    assert _bag(out) == _bag(waits.wait_stat_collection(spark, sf001))


def test_stream_counter_samples_equal_batch(spark, sf001):
    src = _split_table(sf001, "perf_counters", 3)
    out = S.stream_counter_samples(spark, src, tempfile.mkdtemp(prefix="stream-ple-"), files_per_trigger=1)
    assert _bag(out) == _bag(metrics.page_life_collection(spark, sf001), out.columns)


def test_stream_metric_windows_match_brute_force(spark, sf001):
    out = S.stream_metric_summary(spark, _split_table(sf001, "perf_counters", 2),
                                  tempfile.mkdtemp(prefix="stream-metrics-"), files_per_trigger=1)
    cpu = metrics.M.cpu_samples(read_table(spark, sf001, "perf_counters")).toPandas()
    ple = metrics.M.page_life_samples(read_table(spark, sf001, "perf_counters")).toPandas()
    got = {(r.server, r.window_start): r for r in out.collect()}
    checked = 0
    for key in list(got)[:: max(1, len(got) // 40)]:
        server, start = key
        import pandas as pd

        s = pd.Timestamp(start, tz="UTC")
        e = s + pd.Timedelta(hours=24)
        c = cpu[(cpu.server == server) & (cpu.captured_at.dt.tz_localize("UTC") >= s) & (cpu.captured_at.dt.tz_localize("UTC") < e)]
        p = ple[(ple.server == server) & (ple.logged_at.dt.tz_localize("UTC") >= s) & (ple.logged_at.dt.tz_localize("UTC") < e)]
        r = got[key]
        assert r.max_cpu == (int(c.total_cpu.max()) if len(c) else None)
        assert r.avg_cpu == (int(c.total_cpu.sum()) // len(c) if len(c) else None)
        assert r.below_floor == int((p.ple < 300).sum())
        checked += 1
    assert checked > 10


def test_approx_distinct_statements_within_five_percent(spark, sf001):
    got = {(r.server, r.day): r.statements for r in sessions.approx_distinct_statements(spark, sf001).collect()}
    exact = duck(sf001).sql("""SELECT server, CAST(timezone('UTC', captured_at) AS DATE) AS day, count(DISTINCT sql_text)
                               FROM session_snapshots WHERE sql_text IS NOT NULL GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for server, day, n in exact:
        assert abs(got[(server, day)] - n) <= max(1, 0.05 * n)


def test_duration_quantiles_within_rank_error(spark, sf001):
    got = {r.server: r for r in queries.approx_query_duration_quantiles(spark, sf001).collect()}
    rows = duck(sf001).sql(queries.LONG_QUERY_HISTOGRAM_SQL.split("), f AS")[0].replace("WITH q AS (", "")
                           .replace("AND logged_at BETWEEN TIMESTAMPTZ '2026-12-30 00:00:00+00' AND TIMESTAMPTZ '2026-12-31 00:00:00+00'", "")
                           .replace("SELECT *,", "SELECT DISTINCT *,")).fetchall()
    per = {}
    for r in rows:
        if r[-1] is not None:
            per.setdefault(r[1], []).append(r[-1])
    for server, ds in per.items():
        ds.sort()
        n = len(ds)
        assert got[server].n == n
        for q, v in ((0.5, got[server].p50_s), (0.95, got[server].p95_s), (0.99, got[server].p99_s)):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            assert v in ds[max(0, target - 1 - slack): target + slack]


@pytest.mark.parametrize("job", [waits.hourly_wait_profile, sessions.blocking_pairs, queries.long_query_histogram])
def test_plans_have_no_cartesian_product_or_python(spark, sf001, job):
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_filter_reaches_the_scan(spark, sf001):
    plan = queries.head_blocker_status(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "logged_at" in plan.split("PushedFilters")[1][:400]
