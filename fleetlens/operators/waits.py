"""Wait statistics: interval deltas of cumulative counters, the waits that make up 99.9% of wait time,
hourly wait-class profiles, their grades, and a fleet roll-up of wait pressure.

Shuffle plan. Deltas need each (server, wait type) series in capture order. The series is cut into
capture days: one exchange hashed on (server, wait type, day), seeded per day by the previous day's last
capture from a small per-series-day aggregate, so no task holds more than one day of one series even on
the busiest server. Ranking within a capture needs a second exchange hashed on (server, captured_at);
captures are small groups. A time-bounded run first collapses every series' rows before the window to its
last capture with a partial aggregate, so only the window's rows and one seed row per series are shuffled.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    GRADE_ACTION,
    GRADE_OK,
    GRADE_WATCH,
    as_timestamp,
    round_ratio,
    ts_lit,
    worst_grade,
)

# Idle wait types dropped before ranking: the 61 types of the collector's default exclusion list.
IDLE_WAIT_TYPES: tuple[str, ...] = (
    "BROKER_EVENTHANDLER", "BROKER_RECEIVE_WAITFOR",
    "BROKER_TASK_STOP", "BROKER_TO_FLUSH",
    "BROKER_TRANSMITTER", "CHECKPOINT_QUEUE",
    "CHKPT", "CLR_AUTO_EVENT",
    "CLR_MANUAL_EVENT", "CLR_SEMAPHORE",
    "DBMIRROR_DBM_EVENT", "DBMIRROR_EVENTS_QUEUE",
    "DBMIRROR_WORKER_QUEUE", "DBMIRRORING_CMD",
    "DIRTY_PAGE_POLL", "DISPATCHER_QUEUE_SEMAPHORE",
    "EXECSYNC", "FSAGENT",
    "FT_IFTS_SCHEDULER_IDLE_WAIT", "FT_IFTSHC_MUTEX",
    "HADR_CLUSAPI_CALL", "HADR_FILESTREAM_IOMGR_IOCOMPLETION",
    "HADR_LOGCAPTURE_WAIT", "HADR_NOTIFICATION_DEQUEUE",
    "HADR_TIMER_TASK", "HADR_WORK_QUEUE",
    "KSOURCE_WAKEUP", "LAZYWRITER_SLEEP",
    "LOGMGR_QUEUE", "ONDEMAND_TASK_QUEUE",
    "PWAIT_ALL_COMPONENTS_INITIALIZED",
    "QDS_PERSIST_TASK_MAIN_LOOP_SLEEP",
    "QDS_CLEANUP_STALE_QUERIES_TASK_MAIN_LOOP_SLEEP",
    "REQUEST_FOR_DEADLOCK_SEARCH", "RESOURCE_QUEUE",
    "SERVER_IDLE_CHECK", "SLEEP_BPOOL_FLUSH",
    "SLEEP_DBSTARTUP", "SLEEP_DCOMSTARTUP",
    "SLEEP_MASTERDBREADY", "SLEEP_MASTERMDREADY",
    "SLEEP_MASTERUPGRADED", "SLEEP_MSDBSTARTUP",
    "SLEEP_SYSTEMTASK", "SLEEP_TASK",
    "SLEEP_TEMPDBSTARTUP", "SNI_HTTP_ACCEPT",
    "SP_SERVER_DIAGNOSTICS_SLEEP", "SQLTRACE_BUFFER_FLUSH",
    "SQLTRACE_INCREMENTAL_FLUSH_SLEEP",
    "SQLTRACE_WAIT_ENTRIES", "WAIT_FOR_RESULTS",
    "WAITFOR", "WAITFOR_TASKSHUTDOWN",
    "WAIT_XTP_HOST_WAIT", "WAIT_XTP_OFFLINE_CKPT_NEW_LOG",
    "WAIT_XTP_CKPT_CLOSE", "XE_DISPATCHER_JOIN",
    "XE_DISPATCHER_WAIT", "XE_TIMER_EVENT",
    "QDS_SHUTDOWN_QUEUE",
)

# Wait classes of the hourly profile: exact type names, or prefixes ending in '%'.
WAIT_CLASSES: dict[str, str] = {
    "cpu": "SOS_SCHEDULER_YIELD",
    "data_io": "PAGEIOLATCH%",
    "log_io": "WRITELOG",
    "memory": "RESOURCE_SEMAPHORE",
    "lock": "LCK_%",
    "network": "ASYNC_NETWORK_IO",
}

COUNTERS = ("wait_ms", "signal_ms", "task_count")

COLLECTION_COLUMNS = ("server", "captured_at", "wait_type", "wait_s", "signal_s", "wait_count", "pct", "avg_wait_s")


def series_rows(waits: DataFrame) -> DataFrame:
    """Counter rows keyed by server and wait type, trailing blanks removed from the type."""
    return waits.select("server", "captured_at", F.rtrim("wait_type").alias("wait_type"), *COUNTERS)


def last_captures_by(rows: DataFrame, keys) -> DataFrame:
    """The last capture per ``keys`` among ``rows``: one partial hash aggregate (one ``max_by`` per primitive
    counter keeps the buffer fixed-width; copies of a capture are identical, so ties cannot mix captures)."""
    return rows.groupBy(*keys).agg(
        F.max("captured_at").alias("captured_at"), *[F.max_by(c, "captured_at").alias(c) for c in COUNTERS]
    )


def last_captures(rows: DataFrame) -> DataFrame:
    """Each series' last capture among ``rows``."""
    return last_captures_by(rows, ("server", "wait_type"))


def deltas_from(rows: DataFrame, seeds: DataFrame | None = None, previous_at: str | None = None) -> DataFrame:
    """Interval values of ``rows``; ``seeds`` (earlier last captures) only provide the first previous values.
    ``previous_at`` names a column for the time of the capture that an interval begins with.

    Each series is processed in chunks of one capture day, so no window partition holds more than a day
    of one series however long the history or busy the server. A chunk's first previous values come from
    the last capture of the series' preceding chunk, found in a small per-series-day aggregate (one row per
    series and day) with a ``lag`` over it; the first chunk takes them from ``seeds``.
    """
    series_key = ("server", "wait_type")
    r = rows.withColumn("_chunk", F.to_date("captured_at"))
    last = last_captures_by(r, (*series_key, "_chunk"))
    before = F.lag(F.struct("captured_at", *COUNTERS)).over(Window.partitionBy(*series_key).orderBy("_chunk"))
    chunk_seeds = last.select(*series_key, "_chunk", before.alias("_p")).where(F.col("_p").isNotNull()).select(
        *series_key, "_chunk", "_p.*")
    parts = [r.withColumn("_seed", F.lit(False)), chunk_seeds.withColumn("_seed", F.lit(True))]
    if seeds is not None:
        first_chunk = last.groupBy(*series_key).agg(F.min("_chunk").alias("_chunk"))
        first_seeds = seeds.select(*series_key, "captured_at", *COUNTERS).join(first_chunk, list(series_key))
        parts.append(first_seeds.withColumn("_seed", F.lit(True)))
    w = parts[0]
    for part in parts[1:]:
        w = w.unionByName(part)
    series = Window.partitionBy(*series_key, "_chunk").orderBy("captured_at")
    w = w.withColumn("_prev", F.lag(F.struct("captured_at", *COUNTERS)).over(series))
    restarted = reduce(
        lambda a, b: a | b, [F.col(c) < F.col(f"_prev.{c}") for c in COUNTERS], F.col("_prev").isNull()
    )
    out = w.where(
        ~F.col("_seed")
        & (F.col("_prev").isNull() | (F.col("_prev.captured_at") != F.col("captured_at")))
    ).withColumn("restarted", restarted)
    return out.select(
        "server",
        "captured_at",
        "wait_type",
        *[
            F.when(F.col("restarted"), F.col(c)).otherwise(F.col(c) - F.col(f"_prev.{c}")).alias(c)
            for c in COUNTERS
        ],
        "restarted",
        *([] if previous_at is None else [F.col("_prev.captured_at").alias(previous_at)]),
    )


def wait_counter_deltas(waits: DataFrame, since=None) -> DataFrame:
    """Interval values of cumulative wait counters, per server, wait type and capture.

    ``wait_type`` loses trailing blanks. Copies of a capture count once. A capture's interval is its
    counters minus the previous capture's (by ``captured_at``); a first capture, or one where any counter
    dropped (the instance restarted), counts as itself and is marked ``restarted``.

    With ``since``, only captures at or after it are returned; each series' earlier rows are first reduced
    to their last capture, which seeds the first delta, so only the window's rows are shuffled.
    """
    rows = series_rows(waits)
    if since is None:
        return deltas_from(rows)
    start = ts_lit(since)
    seeds = last_captures(rows.where(F.col("captured_at") < start))
    return deltas_from(rows.where(F.col("captured_at") >= start), seeds)


def top_waits(deltas: DataFrame, ignore=IDLE_WAIT_TYPES, cutoff: float = 99.9) -> DataFrame:
    """Per capture, the non-idle wait types that make up ``cutoff`` percent of interval wait time.

    Rows are ranked by wait time (ties by type); a row stays while the share of the rows before it is
    under the cutoff, so the row that crosses it stays too. Shares, seconds and averages are rounded half
    away from zero, computed exactly from the integer counters.
    """
    tenths = int(round(cutoff * 10))
    kept = deltas.where((F.col("task_count") != 0) & ~F.col("wait_type").isin(list(ignore)))
    capture = Window.partitionBy("server", "captured_at").orderBy(F.desc("wait_ms"), F.asc("wait_type"))
    before = F.coalesce(F.sum("wait_ms").over(capture.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    total = F.sum("wait_ms").over(capture.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    ranked = kept.withColumn("_before", before).withColumn("_total", total)
    ranked = ranked.where(
        (F.col("_total") > 0) & (F.col("_before") * 1000 < F.col("_total") * F.lit(tenths))
    )
    return ranked.select(
        "server",
        "captured_at",
        "wait_type",
        round_ratio("wait_ms", 1000, 2, 16).alias("wait_s"),
        round_ratio("signal_ms", 1000, 2, 16).alias("signal_s"),
        F.col("task_count").alias("wait_count"),
        round_ratio(F.col("wait_ms") * 100, F.col("_total"), 2, 5).alias("pct"),
        round_ratio("wait_ms", F.col("task_count") * 1000, 4, 16).alias("avg_wait_s"),
    )


def _in_class(wait_type: Column, rule: str) -> Column:
    if rule.endswith("%"):
        return wait_type.startswith(rule[:-1])
    return wait_type == rule


def hourly_wait_profile(history: DataFrame, as_of=None, lookback: timedelta | None = timedelta(hours=24)) -> DataFrame:
    """Per server and UTC clock hour, the summed wait shares of six wait classes.

    Several captures in an hour add up, so a class can pass 100. A class without rows is 0.00. With
    ``as_of``, only captures in ``[as_of - lookback, as_of]`` count (all up to ``as_of`` if lookback is None).
    """
    h = history
    if as_of is not None:
        h = h.where(F.col("captured_at") <= ts_lit(as_of))
        if lookback is not None:
            h = h.where(F.col("captured_at") >= ts_lit(as_timestamp(as_of) - lookback))
    h = h.withColumn("hour", F.date_trunc("hour", "captured_at"))
    sums = [
        F.coalesce(F.sum(F.when(_in_class(F.col("wait_type"), rule), F.col("pct"))), F.lit(0))
        .cast("decimal(10,2)")
        .alias(name)
        for name, rule in WAIT_CLASSES.items()
    ]
    return h.groupBy("server", "hour").agg(*sums)


def _band(action: Column | None, watch: Column | None) -> Column:
    """ACTION when ``action`` holds, else WATCH when ``watch`` holds, else OK (NULL tests are false)."""
    expr = F.when(action, F.lit(GRADE_ACTION)) if action is not None else None
    if watch is not None:
        expr = F.when(watch, F.lit(GRADE_WATCH)) if expr is None else expr.when(watch, F.lit(GRADE_WATCH))
    return expr.otherwise(F.lit(GRADE_OK))


def _class_grades() -> dict[str, Column]:
    c = F.col
    return {
        "cpu_grade": _band(c("cpu") > 40, c("cpu").between(20, 40)),
        "data_io_grade": _band(c("data_io") > 40, c("data_io").between(25, 40)),
        "log_io_grade": _band(c("log_io") >= 20, None),
        "memory_grade": _band(None, c("memory") > 0),
        "lock_grade": _band(c("lock") >= 10, None),
        "network_grade": _band(c("network") > 15, c("network").between(5, 15)),
    }


def grade_waits(profile: DataFrame) -> DataFrame:
    """Grade each server-hour's wait classes as ACTION, WATCH or OK, and the worst of them overall.

    Thresholds (ranges inclusive): cpu ACTION > 40, WATCH 20-40; data IO ACTION > 40, WATCH 25-40;
    log IO ACTION >= 20; memory WATCH > 0; lock ACTION >= 10; network ACTION > 15, WATCH 5-15.
    """
    grades = _class_grades()
    graded = profile.select("server", "hour", *[e.alias(n) for n, e in grades.items()])
    return graded.withColumn("overall", worst_grade(*grades))


def with_overall_grade(profile: DataFrame) -> DataFrame:
    """The profile with each row's overall grade (the worst of its six class grades) added in one pass."""
    return profile.withColumn("overall", worst_grade(*_class_grades().values()))


def wait_pressure(grades: DataFrame) -> DataFrame:
    """Per server, the number of graded hours by overall grade and the latest hour that needs action."""
    o = F.col("overall")
    return grades.groupBy("server").agg(
        F.count_if(o == GRADE_ACTION).alias("action_hours"),
        F.count_if(o == GRADE_WATCH).alias("watch_hours"),
        F.count_if(o == GRADE_OK).alias("ok_hours"),
        F.max(F.when(o == GRADE_ACTION, F.col("hour"))).alias("worst_hour"),
    )
