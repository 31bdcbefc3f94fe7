"""Streams stopped after their first micro-batch and started again with the same folders end with the
batch answer: no row lost, none repeated."""

import math
import os
import shutil
import tempfile
import time
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetlens.operators.jobs import job_step_log
from fleetlens.operators import metrics as M
from fleetlens.plans import metrics, waits
from fleetlens.sources.tables import read_table, stream_table
from fleetlens.streaming import jobs as S
from fleetlens.streaming.store import read_store
from tests.helpers import make, ts
from tests.oracle import rows_of_spark


def _split(base_dir: str, names, parts: int) -> str:
    out = tempfile.mkdtemp(prefix="restart-src-")
    for name in names:
        table = pq.read_table(f"{base_dir}/{name}.parquet")
        step = math.ceil(table.num_rows / parts)
        for i in range(parts):
            pq.write_table(table.slice(i * step, step), f"{out}/{name}-{i:03d}.parquet")
    return out


def _run_one_batch(stream, checkpoint, sink=None, batch_fn=None, partition_by=()):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds")
    if batch_fn is not None:
        writer = writer.foreachBatch(batch_fn)
    else:
        writer = writer.format("parquet").option("path", sink).partitionBy(*partition_by)
    query = writer.start()
    deadline = time.time() + 120
    while (query.lastProgress or {}).get("batchId", -1) < 0 and time.time() < deadline:
        time.sleep(0.2)
    query.stop()


def test_counter_samples_restart_without_duplicates(spark, sf001):
    src = _split(sf001, ["perf_counters"], 3)
    root = tempfile.mkdtemp(prefix="restart-ple-")
    folders = S.StreamFolders(root)
    picked = stream_table(spark, src, "perf_counters", 1).where(
        (F.lower(M.after_first_colon("object_name")) == "buffer manager")
        & (M.norm("counter_name") == "page life expectancy") & (F.trim("instance_name") == ""))
    first = picked.withWatermark("captured_at", "259200 seconds").dropDuplicatesWithinWatermark(["server", "captured_at"]).select(
        "server", F.col("captured_at").alias("logged_at"), F.lit(M.PLE_COUNTER).alias("counter_name"),
        F.col("value").alias("ple"), F.to_date("captured_at").alias("day"))
    _run_one_batch(first, folders.checkpoint, sink=folders.out, partition_by=("day",))
    out = S.stream_counter_samples(spark, src, root, files_per_trigger=1)
    got = Counter(rows_of_spark(out))
    assert max(got.values()) == 1
    assert got == Counter(rows_of_spark(metrics.page_life_collection(spark, sf001), out.columns))


def test_wait_profile_restart_emits_each_hour_once(spark, sf001):
    src = _split(sf001, ["wait_stats"], 3)
    root = tempfile.mkdtemp(prefix="restart-profile-")
    folders = S.StreamFolders(root)
    collect = S._wait_collection_batch(spark, folders, waits.W.IDLE_WAIT_TYPES, 99.9)
    _run_one_batch(stream_table(spark, src, "wait_stats", 1), folders.checkpoint, batch_fn=collect)
    out = S.stream_wait_profile(spark, src, root, files_per_trigger=1)
    expected = waits.W.with_overall_grade(waits.hourly_wait_profile(spark, sf001, lookback=None))
    got = Counter(rows_of_spark(out, expected.columns))
    assert max(got.values()) == 1 and got == Counter(rows_of_spark(expected))


def test_late_capture_changes_itself_and_the_next_one(spark):
    # Made-up counters of two wait types; the capture of 10:00 arrives last.
    root, src = tempfile.mkdtemp(prefix="late-"), tempfile.mkdtemp(prefix="late-src-")
    row = lambda server, hour, kind, ms: {"server": server, "captured_at": ts(f"2026-12-01 {hour:02d}:00:00"), "wait_type": kind,
                                          "wait_ms": ms, "signal_ms": 0, "task_count": ms}
    capture = lambda server, hour: [row(server, hour, "LCK_M_S", 10 * hour * hour), row(server, hour, "WRITELOG", 1000 * hour)]
    on_time = [r for s in "ab" for h in (8, 9, 11, 12, 13) for r in capture(s, h)]
    for name, rows in (("0", on_time), ("1", capture("a", 10) + capture("b", 14))):
        pq.write_table(make(spark, "wait_stats", rows).toArrow(), f"{src}/wait_stats-{name}.parquet")
        out = S.stream_wait_collection(spark, src, root)
    expected = waits.W.top_waits(waits.W.wait_counter_deltas(make(spark, "wait_stats", on_time + capture("a", 10) + capture("b", 14))))
    assert Counter(rows_of_spark(out, expected.columns)) == Counter(rows_of_spark(expected))
    again = read_store(spark, S.StreamFolders(root).out).where("epoch = 1").select("server", "captured_at").distinct().collect()
    assert {(r.server, r.captured_at.hour) for r in again} == {("a", 10), ("a", 11), ("b", 14)}


def test_log_digests_one_batch_equals_many(spark, sf001):
    servers, jobs = read_table(spark, sf001, "servers"), read_table(spark, sf001, "agent_jobs")
    one = S.stream_log_digests(spark, sf001, tempfile.mkdtemp(prefix="digests-one-"), servers, jobs)
    many = S.stream_log_digests(spark, _split(sf001, ["log_lines", "job_history"], 4), tempfile.mkdtemp(prefix="digests-many-"),
                                servers, jobs, files_per_trigger=1)
    cols = ["server", "hour", "error_log_xml", "os_events_text", "job_steps_text"]
    rows = rows_of_spark(one, cols)
    assert Counter(rows) == Counter(rows_of_spark(many, cols))
    # Every job step is in the digest of its hour, also where the log has no line.
    steps = job_step_log(read_table(spark, sf001, "job_history"), jobs, "9999-12-31 00:00:00", timedelta(days=3650000))
    steps = steps.join(servers.select("server"), "server", "left_semi")
    at = one.select(F.concat_ws("|", "server", F.date_format("hour", "yyyy-MM-dd HH")).alias("k"), "job_steps_text")
    text = {r.k: r.job_steps_text for r in at.collect()}
    for r in steps.select("server", "job_name", F.date_format("run_at", "yyyy-MM-dd HH:mm:ss").alias("t")).collect():
        assert f"{r.t} | {r.job_name} | " in text[f"{r.server}|{r.t[:13]}"]


def test_closed_hours_stay_when_input_follows_a_complete_run(spark, sf001):
    source, part = _split(sf001, ["wait_stats"], 3), tempfile.mkdtemp(prefix="grows-")
    files = sorted(os.listdir(source))
    root, cols = tempfile.mkdtemp(prefix="grows-out-"), None
    for f in files:
        shutil.copy(f"{source}/{f}", f"{part}/{f}")
        written = S.StreamFolders(root).emitted
        before = Counter(rows_of_spark(spark.read.parquet(written).drop("epoch"), cols)) if cols else Counter()
        out = S.stream_wait_profile(spark, part, root, files_per_trigger=1)
        cols = out.columns
        assert not before - Counter(rows_of_spark(spark.read.parquet(written), cols))
    expected = waits.W.with_overall_grade(waits.hourly_wait_profile(spark, sf001, lookback=None))
    assert Counter(rows_of_spark(out, expected.columns)) == Counter(rows_of_spark(expected))


def test_hours_close_when_lines_and_job_runs_have_passed_them(spark):
    # Made-up rows: the log is five days ahead of the job runs, one of which has no valid date.
    root, src = tempfile.mkdtemp(prefix="lagging-"), tempfile.mkdtemp(prefix="lagging-src-")
    line = lambda i, at: {"entry_id": i, "server": "a", "source": "errorlog", "logged_at": ts(at), "process_info": "Backup", "text": "x"}
    run = lambda i, day, hour: {"instance_id": i, "server": "a", "job_id": "j", "step_id": 1, "step_name": "s", "run_status": 1,
                                "run_date": day, "run_time": hour * 10000, "run_duration": 0, "message": "m"}
    servers, jobs = make(spark, "servers", [{"server": "a"}]), make(spark, "agent_jobs", [{"server": "a", "job_id": "j", "name": "n"}])

    def arrive(name, table, rows):
        pq.write_table(make(spark, table, rows).toArrow(), f"{src}/{table}-{name}.parquet")
        return {r.hour.isoformat()[5:13]: r.job_steps_text for r in S.stream_log_digests(spark, src, root, servers, jobs).collect()}

    def written():
        store = read_store(spark, S.StreamFolders(root).emitted)
        return set() if store is None else {r.hour.isoformat()[5:13] for r in store.select("hour").collect()}

    pq.write_table(make(spark, "job_history", [run(1, 20261201, 8), run(2, 0, 9)]).toArrow(), f"{src}/job_history-0.parquet")
    first = arrive("0", "log_lines", [line(1, "2026-12-01 08:10:00"), line(2, "2026-12-06 10:00:00")])
    assert set(first) == {"12-01T08", "12-06T10"} and written() == set()
    pq.write_table(make(spark, "job_history", [run(3, 20261201, 12), run(4, 20261205, 7)]).toArrow(), f"{src}/job_history-1.parquet")
    second = arrive("1", "log_lines", [line(3, "2026-12-06 11:00:00")])
    assert written() == {"12-01T08", "12-01T12"} and " | n | s | " in second["12-01T12"]
    assert set(second) == {"12-01T08", "12-01T12", "12-05T07", "12-06T10", "12-06T11"}


def _counters(spark, n: int):
    return make(spark, "perf_counters", [
        {"server": server, "captured_at": ts(f"2024-03-01T{hour:02d}:00:00"), "object_name": "SQLServer:Buffer Manager",
         "counter_name": "Page life expectancy", "instance_name": "", "value": 200 + hour}
        for server in ("s1", "s2") for hour in range(n)])


def test_counter_samples_of_a_table_in_part_files(spark):
    src = tempfile.mkdtemp(prefix="parts-ple-")
    _counters(spark, 6).repartition(4).write.parquet(f"{src}/perf_counters.parquet")
    out = S.stream_counter_samples(spark, src, tempfile.mkdtemp(prefix="parts-ple-run-"))
    assert Counter((r.server, r.ple) for r in out.collect()) == Counter((s, 200 + h) for s in ("s1", "s2") for h in range(6))


def test_counter_samples_of_an_empty_table(spark):
    src = tempfile.mkdtemp(prefix="empty-ple-")
    _counters(spark, 0).write.parquet(f"{src}/perf_counters.parquet")
    out = S.stream_counter_samples(spark, src, tempfile.mkdtemp(prefix="empty-ple-run-"))
    assert out.columns == ["server", "logged_at", "counter_name", "ple"] and out.count() == 0
    nothing = S.stream_counter_samples(spark, tempfile.mkdtemp(), tempfile.mkdtemp(prefix="no-ple-run-"))
    assert nothing.count() == 0


def test_metric_windows_of_part_files_and_of_an_empty_table(spark):
    src, empty = tempfile.mkdtemp(prefix="parts-windows-"), tempfile.mkdtemp(prefix="empty-windows-")
    _counters(spark, 6).repartition(4).write.parquet(f"{src}/perf_counters.parquet")
    _counters(spark, 0).write.parquet(f"{empty}/perf_counters.parquet")
    out = S.stream_metric_summary(spark, src, tempfile.mkdtemp(prefix="parts-windows-run-"))
    whole = out.where(F.col("window_start") == F.lit("2024-03-01 00:00:00").cast("timestamp")).collect()
    assert sorted((r.server, r.min_ple, r.max_ple, r.avg_ple, r.below_floor, r.min_cpu) for r in whole) == [
        ("s1", 200, 205, 202, 6, None), ("s2", 200, 205, 202, 6, None)]
    assert out.count() == 2 * 29
    none = S.stream_metric_summary(spark, empty, tempfile.mkdtemp(prefix="empty-windows-run-"))
    assert none.dtypes == out.dtypes and none.count() == 0
