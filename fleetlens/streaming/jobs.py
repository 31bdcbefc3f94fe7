"""Streaming jobs over arriving telemetry: wait collection with late-capture correction, closed-hour wait
profiles, the page-life sampler, trailing 24-hour metric windows, low-space and reachability alerts, and
hourly log digests.

Every job reads its table as a stream with the declared schema, keeps its progress in a checkpoint, and
writes through an exactly-once sink (see :mod:`fleetlens.streaming.store`). Stopping and starting a job
with the same folders continues without losing or repeating rows. The batch operators do the work on each
micro-batch, so streaming and batch answers agree.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from math import gcd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import idiv
from fleetlens.operators import capacity as C
from fleetlens.operators import jobs as J
from fleetlens.operators import logs as L
from fleetlens.operators import metrics as M
from fleetlens.operators import waits as W
from fleetlens.sources.tables import stream_table
from fleetlens.streaming.store import (
    advance_newest, current_rows, read_store, run_until_done, upsert_groups, write_epoch,
)

CAPTURE = ("server", "captured_at")
#: Later than every batch of a stream.
LAST_EPOCH = 1 << 40


@dataclass
class StreamFolders:
    """Folders of one streaming job: its checkpoint, raw row store and output store."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def out(self) -> str:
        return f"{self.root}/out"

    @property
    def emitted(self) -> str:
        return f"{self.root}/emitted"

    @property
    def progress(self) -> str:
        return f"{self.root}/progress"


# ---------------------------------------------------------------- wait collection


def _wait_collection_batch(spark: SparkSession, folders: StreamFolders, ignore, cutoff):
    """Micro-batch step: store the raw rows by capture day, then compute the captures that the batch changes: its own,
    and the next one of every series with a late row. All others keep what was written for them.

    The previous capture of each series normally lies within a day of that point, so seeds are read from
    that day's partitions only; series still without a seed (new series, long gaps) are looked up in the
    older partitions, restricted to those series, so the answer stays exact.
    """

    def process(batch: DataFrame, epoch: int) -> None:
        rows = batch.select("server", "captured_at", "wait_type", "wait_ms", "signal_ms", "task_count")
        first = rows.agg(F.min("captured_at").alias("m")).first()
        if first is None or first["m"] is None:
            return
        start = first["m"]
        write_epoch(rows.withColumn("capture_day", F.to_date("captured_at")), folders.raw, epoch, ("capture_day",))
        everything = read_store(spark, folders.raw)
        stored = everything.drop("epoch")
        touched = rows.select("server").distinct()
        day = F.to_date(F.lit(start))
        recent = W.series_rows(stored.where(F.col("capture_day") >= day).join(touched, "server", "left_semi"))
        current = recent.where(F.col("captured_at") >= F.lit(start))
        near = W.series_rows(
            stored.where((F.col("capture_day") >= F.date_sub(day, 1)) & (F.col("capture_day") <= day))
            .join(touched, "server", "left_semi")
        ).where(F.col("captured_at") < F.lit(start))
        seeds = W.last_captures(near)
        series = current.select("server", "wait_type").distinct()
        unseeded = series.join(seeds.select("server", "wait_type"), ["server", "wait_type"], "left_anti")
        if not unseeded.isEmpty():
            older = W.series_rows(stored.where(F.col("capture_day") < F.date_sub(day, 1))).join(
                unseeded, ["server", "wait_type"], "left_semi")
            seeds = seeds.unionByName(W.last_captures(older))
        deltas, changed = W.deltas_from(current, seeds, "previous_at"), current.select(*CAPTURE)
        earlier = everything.where((F.col("epoch") < epoch) & (F.col("capture_day") >= day) & (F.col("captured_at") >= F.lit(start)))
        if not earlier.isEmpty():  # some rows are late: the stored captures after them need not all change
            arrived = W.series_rows(rows).select("server", "wait_type", "captured_at").distinct()
            following = deltas.join(arrived.withColumnRenamed("captured_at", "previous_at"),
                                    ["server", "wait_type", "previous_at"], "left_semi")
            changed = arrived.select(*CAPTURE).unionByName(following.select(*CAPTURE)).distinct()
            deltas = deltas.join(changed, list(CAPTURE), "left_semi")
        kept = W.top_waits(deltas.drop("previous_at"), ignore=ignore, cutoff=cutoff)
        day = F.to_date("captured_at").alias("capture_day")
        upsert_groups(kept.select("*", day), changed.select("*", day), folders.out, epoch, CAPTURE, ("capture_day",))

    return process


def wait_history(spark: SparkSession, folders: StreamFolders, since=None) -> DataFrame:
    """The current wait history written by :func:`stream_wait_collection` (captures from ``since`` on;
    only those capture days are read)."""
    store = read_store(spark, folders.out)
    if store is None:
        return spark.createDataFrame([], "server string, captured_at timestamp, wait_type string, wait_s decimal(16,2), "
                                         "signal_s decimal(16,2), wait_count bigint, pct decimal(5,2), avg_wait_s decimal(16,4)")
    if since is not None:
        store = store.where((F.col("capture_day") >= F.to_date(F.lit(since))) & (F.col("captured_at") >= F.lit(since)))
    return current_rows(store, CAPTURE).drop("capture_day")


def stream_wait_collection(spark: SparkSession, source_dir: str, root: str, files_per_trigger: int | None = None,
                           delay: timedelta = timedelta(hours=72), ignore=W.IDLE_WAIT_TYPES, cutoff: float = 99.9) -> DataFrame:
    """Continuously turn arriving cumulative captures into kept interval waits.

    Each micro-batch stores its raw rows, then writes the captures it brings and those that follow a late one in any of
    its series, so a late capture corrects itself and its successor, and nothing else is written again.
    Rows older than ``delay`` behind the newest capture are treated as on time as well: the watermark only
    bounds how long copies are remembered.
    """
    folders = StreamFolders(root)
    stream = stream_table(spark, source_dir, "wait_stats", files_per_trigger).withWatermark(
        "captured_at", f"{int(delay.total_seconds())} seconds"
    )
    run_until_done(stream, folders.checkpoint, _wait_collection_batch(spark, folders, ignore, cutoff))
    return wait_history(spark, folders)


# ---------------------------------------------------------------- closed-hour wait profiles


def _closing(hour: F.Column, watermark, previous) -> F.Column:
    """Hours that close between the previous watermark and this one: their end is in (previous, watermark].
    The intervals of successive batches are disjoint, so every hour is emitted exactly once."""
    end = hour + F.expr("INTERVAL 1 HOUR")
    cond = F.lit(True)
    if watermark is not None:
        cond = cond & (end <= F.lit(watermark))
    if previous is not None:
        cond = cond & (end > F.lit(previous))
    return cond


def _profile_of_hours(spark: SparkSession, folders: StreamFolders, watermark, previous) -> DataFrame:
    """The profile of every hour that closed since the previous watermark (all later hours when ``watermark``
    is None). Such an hour starts after ``previous - 1 hour``, so only captures from there on are read."""
    since = None if previous is None else previous - timedelta(hours=1)
    profile = W.hourly_wait_profile(wait_history(spark, folders, since), as_of=None)
    return W.with_overall_grade(profile.where(_closing(F.col("hour"), watermark, previous)))


def stream_wait_profile(spark: SparkSession, source_dir: str, root: str, files_per_trigger: int | None = None,
                        delay: timedelta = timedelta(hours=72)) -> DataFrame:
    """Each server's hourly wait profile and overall grade. An hour is written once, when the newest capture is
    ``delay`` past its end, and is final from then on. Hours still open are computed from the stored captures when
    the result is read; they are never written, so input that arrives after a restart still counts.
    Each batch reads the history only from the previous watermark's hour on."""
    folders = StreamFolders(root)
    collect = _wait_collection_batch(spark, folders, W.IDLE_WAIT_TYPES, 99.9)

    def process(batch: DataFrame, epoch: int) -> None:
        collect(batch, epoch)
        before, newest = advance_newest(spark, folders.progress, epoch, batch.agg(F.max("captured_at")).first()[0])
        if newest is not None:
            closed = _profile_of_hours(spark, folders, newest - delay, None if before is None else before - delay)
            write_epoch(closed, folders.emitted, epoch)

    stream = stream_table(spark, source_dir, "wait_stats", files_per_trigger)
    run_until_done(stream, folders.checkpoint, process)
    last, _ = advance_newest(spark, folders.progress, LAST_EPOCH, None)
    still_open = _profile_of_hours(spark, folders, None, None if last is None else last - delay)
    done = read_store(spark, folders.emitted)
    return still_open if done is None else done.drop("epoch").unionByName(still_open)


# ---------------------------------------------------------------- page-life sampler


def stream_counter_samples(spark: SparkSession, source_dir: str, root: str, files_per_trigger: int | None = None,
                           delay: timedelta = timedelta(hours=72)) -> DataFrame:
    """Sample the page life expectancy counter from arriving rows into a day-partitioned history, each
    (server, capture) once even when rows arrive twice or late (copies are remembered for ``delay``)."""
    folders = StreamFolders(root)
    counters = stream_table(spark, source_dir, "perf_counters", files_per_trigger)
    picked = counters.where(M.is_counter("Buffer Manager", M.PLE_COUNTER))
    samples = (
        picked.withWatermark("captured_at", f"{int(delay.total_seconds())} seconds")
        .dropDuplicatesWithinWatermark(["server", "captured_at"])
        .select(
            "server",
            F.col("captured_at").alias("logged_at"),
            F.lit(M.PLE_COUNTER).alias("counter_name"),
            F.col("value").alias("ple"),
            F.to_date("captured_at").alias("day"),
        )
    )
    run_until_done(samples, folders.checkpoint, sink_path=folders.out, partition_by=("day",))
    return spark.read.schema("server string, logged_at timestamp, counter_name string, ple bigint").parquet(folders.out).drop("day")


# ---------------------------------------------------------------- trailing metric windows


def _window_summary(samples_cpu: DataFrame, samples_ple: DataFrame, span: timedelta, slide: timedelta, floor: int) -> DataFrame:
    """The windows of the samples. Each sample is summed up once, in the longest stretch that windows share as a whole, and
    the windows are put together from these stretches."""
    lengths = [int(x.total_seconds()) for x in (span, slide)]
    window, step, shared = (f"{n} seconds" for n in (*lengths, gcd(*lengths)))
    cpu = samples_cpu.select("server", F.col("captured_at").alias("at"), F.col("total_cpu").alias("cpu"),
                             F.lit(None).cast("long").alias("ple"))
    ple = samples_ple.select("server", F.col("logged_at").alias("at"), F.lit(None).cast("long").alias("cpu"), "ple")
    parts = cpu.unionByName(ple).groupBy("server", F.window("at", shared).alias("part")).agg(
        *[f(kind).alias(f"{name}_{kind}") for kind in ("cpu", "ple")
          for name, f in (("min", F.min), ("max", F.max), ("sum", F.sum), ("n", F.count))],
        F.count_if(F.col("ple") < floor).alias("below_floor"))
    windows = parts.withColumn("w", F.window(F.col("part.start"), window, step))
    return windows.groupBy("server", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")).agg(
        *[c for kind in ("cpu", "ple") for c in (
            F.min(f"min_{kind}").alias(f"min_{kind}"), F.max(f"max_{kind}").alias(f"max_{kind}"),
            F.when(F.sum(f"n_{kind}") > 0, idiv(F.sum(f"sum_{kind}"), F.sum(f"n_{kind}"))).alias(f"avg_{kind}"))],
        F.sum("below_floor").alias("below_floor"))


def stream_metric_summary(spark: SparkSession, source_dir: str, root: str, files_per_trigger: int | None = None,
                          slide: timedelta = timedelta(hours=1), delay: timedelta = timedelta(hours=72),
                          floor: int = 300) -> DataFrame:
    """CPU and page-life summaries per server over trailing 24-hour windows sliding every ``slide``.

    Each micro-batch stores the counter rows it brings (by capture day) and recomputes every window that
    could contain one of them (start within 24 hours before its captures) from the stored rows of its
    servers, reading only the days those windows cover.
    """
    folders = StreamFolders(root)
    span = timedelta(hours=24)

    def process(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            bounds = batch.agg(F.min("captured_at").alias("lo"), F.max("captured_at").alias("hi")).first()
            if bounds is None or bounds["lo"] is None:
                return
            write_epoch(batch.withColumn("capture_day", F.to_date("captured_at")), folders.raw, epoch, ("capture_day",))
            lo, hi = bounds["lo"] - span, bounds["hi"] + span
            raw = read_store(spark, folders.raw).where(
                (F.col("capture_day") >= F.to_date(F.lit(lo))) & (F.col("capture_day") <= F.to_date(F.lit(hi)))
            ).drop("epoch", "capture_day").join(batch.select("server").distinct(), "server", "left_semi")
            nearby = raw.where((F.col("captured_at") > F.lit(lo)) & (F.col("captured_at") < F.lit(hi)))
            summary = _window_summary(M.cpu_samples(nearby), M.page_life_samples(nearby), span, slide, floor)
            summary = summary.where((F.col("window_end") > F.lit(bounds["lo"])) & (F.col("window_start") <= F.lit(bounds["hi"])))
            upsert_groups(summary, summary.select("server", "window_start"), folders.out, epoch, ("server", "window_start"))
        finally:
            batch.unpersist()

    run_until_done(stream_table(spark, source_dir, "perf_counters", files_per_trigger), folders.checkpoint, process)
    longs = ("min_cpu", "max_cpu", "avg_cpu", "min_ple", "max_ple", "avg_ple", "below_floor")
    store = read_store(spark, folders.out)
    if store is None:
        return spark.createDataFrame([], "server string, window_start timestamp, window_end timestamp, " + ", ".join(
            f"{c} bigint" for c in longs))
    out = current_rows(store, ("server", "window_start"))
    return out.select("server", "window_start", "window_end", *[F.col(c).cast("long").alias(c) for c in longs])


# ---------------------------------------------------------------- alerts


def _days_of(batch: DataFrame, day_col: str) -> list:
    """The distinct days a micro-batch touches: a handful, bounded by the batch's time span, collected so
    that reading the day-partitioned store prunes to them statically."""
    return [r[0] for r in batch.select(day_col).where(F.col(day_col).isNotNull()).distinct().collect()]


ALERT_SCHEMA = "server string, alert_at timestamp, kind string, subject string, free_pct decimal(5,2)"


def stream_alerts(spark: SparkSession, source_dir: str, root: str, files_per_trigger: int | None = None,
                  free_below: float = 10) -> DataFrame:
    """An alert row for every low-space volume capture and every failing probe, as they arrive; repeats at
    different times all stay. Each micro-batch re-evaluates the captures and probes it touched, reading
    only the stored days of those captures and probes (a probe's lines share its probe time)."""
    vol_folders, probe_folders = StreamFolders(f"{root}/volumes"), StreamFolders(f"{root}/probes")

    def volumes(batch: DataFrame, epoch: int) -> None:
        dated = batch.withColumn("capture_day", F.to_date("captured_at"))
        write_epoch(dated, vol_folders.raw, epoch, ("capture_day",))
        days = _days_of(dated, "capture_day")
        raw = read_store(spark, vol_folders.raw).where(F.col("capture_day").isin(days)).drop("epoch", "capture_day")
        raw = raw.join(batch.select(*CAPTURE).distinct(), list(CAPTURE), "left_semi")
        low = C.low_space_volumes(C.volume_space(raw), free_below).select(
            "server", F.col("captured_at").alias("alert_at"), F.lit("LOW SPACE").alias("kind"),
            F.col("mount_point").alias("subject"), "free_pct",
        )
        groups = batch.select("server", F.col("captured_at").alias("alert_at"))
        upsert_groups(low, groups, vol_folders.out, epoch, ("server", "alert_at"))

    def probes(batch: DataFrame, epoch: int) -> None:
        probe_day = F.to_date(F.try_to_timestamp(F.substring("text", 1, 19), F.lit("yyyy-MM-dd HH:mm:ss")))
        dated = batch.withColumn("probe_day", probe_day)
        write_epoch(dated, probe_folders.raw, epoch, ("probe_day",))
        days = _days_of(dated, "probe_day")
        stored = read_store(spark, probe_folders.raw).where(F.col("probe_day").isin(days)).drop("epoch", "probe_day")
        graded = M.probe_status(stored)
        touched = M.probe_status(batch).select("server", "probed_at").distinct()
        graded = graded.join(touched, ["server", "probed_at"], "left_semi")
        alerts = graded.where(F.col("alert")).select(
            "server", F.col("probed_at").alias("alert_at"), F.col("status").alias("kind"),
            F.lit(None).cast("string").alias("subject"), F.lit(None).cast("decimal(5,2)").alias("free_pct"),
        )
        upsert_groups(alerts, touched.withColumnRenamed("probed_at", "alert_at"), probe_folders.out, epoch, ("server", "alert_at"))

    run_until_done(stream_table(spark, source_dir, "db_files", files_per_trigger), vol_folders.checkpoint, volumes)
    probe_stream = stream_table(spark, source_dir, "log_lines", files_per_trigger).where(F.col("source") == "probe")
    run_until_done(probe_stream, probe_folders.checkpoint, probes)
    parts = [current_rows(s, ("server", "alert_at")) for s in
             (read_store(spark, vol_folders.out), read_store(spark, probe_folders.out)) if s is not None]
    out = spark.createDataFrame([], ALERT_SCHEMA)
    for p in parts:
        out = out.unionByName(p.select(*[c.split(" ")[0] for c in ALERT_SCHEMA.split(", ")]))
    return out


# ---------------------------------------------------------------- hourly log digests


def stream_log_digests(spark: SparkSession, source_dir: str, root: str, servers: DataFrame,
                       jobs: DataFrame | None = None, files_per_trigger: int | None = None,
                       delay: timedelta = timedelta(hours=72)) -> DataFrame:
    """Per server and hour: the error log lines as an XML digest, the SQL-related OS events and, when the job
    definitions ``jobs`` are given, the job steps of the arriving ``job_history`` rows as text digests.

    An hour has a row when it has a line, an event or a step. It is written once, when the newest log line and, with
    ``jobs``, the newest job run are both ``delay`` past its end (72 hours by default, above the lateness of the
    collectors): the input that lags behind decides. Hours still open are
    computed from the stored rows when the result is read. Each batch reads only the days that can hold rows of
    the hours it closes, and the few lines without a collection time."""
    folders, job_folders = StreamFolders(root), StreamFolders(f"{root}/job_history")
    server_names, closed = servers.select("server"), f"{root}/closed"

    def digests(watermark, previous) -> DataFrame | None:
        since = None if previous is None else previous - timedelta(hours=1)

        def recent(path: str, day: str) -> DataFrame | None:
            rows = read_store(spark, path)
            if rows is not None and since is not None:
                rows = rows.where(F.col(day).isNull() | (F.col(day) >= F.to_date(F.lit(since))))
            return None if rows is None else rows.drop("epoch", day)

        def closing(rows: DataFrame, ts: str) -> DataFrame:
            rows = rows.withColumn("hour", F.date_trunc("hour", ts)).where(_closing(F.col("hour"), watermark, previous))
            return rows.join(server_names, "server", "left_semi").withColumn(
                "of", F.col("server")).withColumn("server", F.concat_ws("|", "server", F.date_format("hour", "yyyy-MM-dd HH:mm")))

        lines = recent(folders.raw, "log_day")
        if lines is None:
            return None
        lines = lines.dropDuplicates(["entry_id"])
        errors = closing(lines.where((F.col("source") == "errorlog") & F.col("logged_at").isNotNull()), "logged_at")
        events = L.parse_event_lines(lines.where(F.col("source") == "eventlog"))
        events = closing(events.where(
            F.col("fields_ok") & F.col("event_time").isNotNull() & F.col("provider").ilike("%SQL%")), "event_time")
        found = [errors, events]
        history = recent(job_folders.raw, "run_day") if jobs is not None else None
        if history is not None:
            steps = J.job_step_log(history, jobs, "9999-12-31 00:00:00", timedelta(days=3650000))
            steps = closing(steps, "run_at")
            found.append(steps)
        hours = found[0].select("server", "of", "hour")
        for rows in found[1:]:
            hours = hours.unionByName(rows.select("server", "of", "hour"))
        hours = hours.distinct()
        out = hours.join(L.xml_digest(errors, hours).withColumnRenamed("digest", "error_log_xml"), "server").join(
            L.text_digest(
                events, hours, F.concat_ws(" | ", F.date_format("event_time", "yyyy-MM-dd HH:mm:ss"), "provider", "message"),
                [F.col("event_time"), F.col("entry_id")], "No SQL events in this hour.",
            ).withColumnRenamed("digest", "os_events_text"), "server")
        if history is not None:
            out = out.join(L.text_digest(
                steps, hours,
                F.concat_ws(" | ", F.date_format("run_at", "yyyy-MM-dd HH:mm:ss"), "job_name",
                            F.coalesce(F.col("step_name"), F.lit("")), F.coalesce(F.col("status"), F.lit("")), "message"),
                [-F.unix_micros("run_at"), -F.col("instance_id")], "No job steps ran in this hour.",
            ).withColumnRenamed("digest", "job_steps_text"), "server")
        return out.drop("server").withColumnRenamed("of", "server")

    def store_runs(batch: DataFrame, epoch: int) -> None:
        # A run of any length starts on its date; packed times may reach into the next day. An invalid date is NULL.
        runs = J.with_run_at(batch)
        write_epoch(runs.withColumn("run_day", F.to_date("run_at")).drop("run_at"), job_folders.raw, epoch, ("run_day",))
        advance_newest(spark, job_folders.progress, epoch, runs.agg(F.max("run_at")).first()[0])

    def process(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.withColumn("log_day", F.to_date("logged_at")), folders.raw, epoch, ("log_day",))
        _, newest = advance_newest(spark, folders.progress, epoch, batch.agg(F.max("logged_at")).first()[0])
        if jobs is not None:
            _, newest_run = advance_newest(spark, job_folders.progress, LAST_EPOCH, None)
            newest = None if newest is None or newest_run is None else min(newest, newest_run)
        # What both inputs have passed is recorded per batch, so that the hours of successive batches are disjoint.
        before, reached = advance_newest(spark, closed, epoch, newest)
        if newest is not None:
            write_epoch(digests(reached - delay, None if before is None else before - delay), folders.emitted, epoch)

    if jobs is not None:
        run_until_done(stream_table(spark, source_dir, "job_history", files_per_trigger), job_folders.checkpoint, store_runs)
    run_until_done(stream_table(spark, source_dir, "log_lines", files_per_trigger), folders.checkpoint, process)
    last, _ = advance_newest(spark, closed, LAST_EPOCH, None)
    still_open, done = digests(None, None if last is None else last - delay), read_store(spark, folders.emitted)
    if still_open is None:
        return spark.createDataFrame([], "server string, hour timestamp, error_log_xml string, os_events_text string")
    return still_open if done is None else done.drop("epoch").unionByName(still_open, allowMissingColumns=True)
