"""Agent jobs: the latest outcome of every job, recent step failures per job, the step log, jobs running
inside a blackout window, and maintenance coverage.

Packed ``run_date`` integers are also used as a plain range predicate before decoding, so the Parquet
scan skips row groups outside the window; the decoded time then applies the exact bounds.
"""

from __future__ import annotations

from datetime import time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    as_timestamp,
    match_name,
    name_key,
    packed_datetime,
    packed_seconds,
    ts_lit,
)

# Outcome labels of job runs by status code.
RUN_STATUS = {0: "Failed", 1: "Succeeded", 2: "Retry", 3: "Canceled", 4: "In Progress"}
# Step status labels of the hourly job digest.
STEP_STATUS = {0: "FAILED", 1: "SUCCEEDED", 2: "RETRY", 3: "CANCELLED", 4: "IN PROGRESS"}

# The digest of a server without step runs.
NO_STEPS = "No SQL Agent job events in the last 1 hour."

# Maintenance kinds whose daily run is reported.
MAINTENANCE_ITEMS = ("ALTER_INDEX", "UPDATE_STATISTICS")

# The archival job and its daily blackout window.
ARCHIVE_JOB_NAME = "Archive - Move Old Rows"
BLACKOUT_WINDOW = (time(5, 30, 0), time(6, 0, 0))


def _label(c, labels: dict[int, str]) -> F.Column:
    expr = None
    for code, text in labels.items():
        expr = F.when(F.col(c) == code, F.lit(text)) if expr is None else expr.when(F.col(c) == code, F.lit(text))
    return expr


def with_run_at(history: DataFrame) -> DataFrame:
    return history.withColumn("run_at", packed_datetime("run_date", "run_time"))


def _packed_date(value) -> int:
    return value.year * 10000 + value.month * 100 + value.day


def recent_runs(history: DataFrame, as_of, lookback: timedelta) -> DataFrame:
    """History rows whose decoded start lies in ``[as_of - lookback, as_of]``.

    A packed time can add at most 99:99:99 to its date, so dates from five days before the window qualify
    for the coarse scan filter.
    """
    end = as_timestamp(as_of)
    start = end - lookback
    coarse = history.where(
        F.col("run_date").between(_packed_date(start - timedelta(days=5)), _packed_date(end))
    )
    runs = with_run_at(coarse)
    return runs.where((F.col("run_at") >= ts_lit(start)) & (F.col("run_at") <= ts_lit(end)))


def latest_outcomes(history: DataFrame, jobs: DataFrame, names=None) -> DataFrame:
    """The latest outcome row (step 0) of every known job (deleted ones included), decoded.

    Latest is by run date, then run time, then instance id. Job ids missing from ``jobs`` are dropped.
    """
    outcomes = history.where(F.col("step_id") == 0)
    order = F.struct("run_date", "run_time", "instance_id")
    latest = outcomes.groupBy("server", "job_id").agg(
        F.max_by(F.struct("instance_id", "run_status", "run_date", "run_time", "run_duration"), order).alias("l")
    )
    j = jobs.select("server", "job_id", F.col("name").alias("job_name"))
    if names:
        j = j.where(match_name("job_name", names))
    joined = latest.join(j, ["server", "job_id"])
    return joined.select(
        "server",
        "job_id",
        "job_name",
        _label("l.run_status", RUN_STATUS).alias("run_status"),
        packed_datetime("l.run_date", "l.run_time").alias("run_at"),
        F.col("l.run_duration").alias("run_duration"),
        packed_seconds("l.run_duration").alias("duration_s"),
        F.col("l.instance_id").alias("instance_id"),
    )


def job_failure_summary(history: DataFrame, jobs: DataFrame, as_of, lookback: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per server and job name (ignoring case and trailing blanks): recent step failures, first and last
    failure, the step of the latest failure, owner, category and whether any of the jobs is enabled.
    Deleted and unknown jobs are dropped.
    """
    fails = recent_runs(history.where((F.col("step_id") > 0) & (F.col("run_status") == 0)), as_of, lookback)
    live = jobs.where(~F.col("is_deleted")).select(
        "server", "job_id", "name", "owner", "category", "is_enabled"
    )
    joined = fails.join(live, ["server", "job_id"])
    grouped = joined.groupBy("server", name_key("name").alias("_name")).agg(
        F.max(F.rtrim("name")).alias("job_name"),
        F.count(F.lit(1)).alias("failures"),
        F.min("run_at").alias("first_failure_at"),
        F.max("run_at").alias("last_failure_at"),
        F.max_by("step_name", F.struct("run_at", "instance_id")).alias("last_failed_step"),
        F.max("owner").alias("owner"),
        F.max("category").alias("category"),
        F.bool_or("is_enabled").alias("_enabled"),
    )
    return grouped.select(
        "server",
        "job_name",
        "failures",
        "first_failure_at",
        "last_failure_at",
        "last_failed_step",
        "owner",
        "category",
        F.when(F.col("_enabled"), "Enabled").otherwise("Disabled").alias("job_status"),
    )


def job_step_log(history: DataFrame, jobs: DataFrame, as_of, lookback: timedelta = timedelta(hours=1)) -> DataFrame:
    """Recent step rows of known jobs with job name, step name, message and upper-case status."""
    steps = recent_runs(history.where(F.col("step_id") > 0), as_of, lookback)
    j = jobs.select("server", "job_id", F.col("name").alias("job_name"))
    return steps.join(j, ["server", "job_id"]).select(
        "instance_id",
        "server",
        "job_name",
        "step_id",
        "step_name",
        "run_at",
        _label("run_status", STEP_STATUS).alias("status"),
        "message",
    )


def step_digest(steps: DataFrame, servers: DataFrame) -> DataFrame:
    """One JSON document per server: ``{"AgentJobLogs": [...]}`` with the step runs, newest first, or a fixed
    sentence when the server has none. NULL values omit their key."""
    entry = F.struct(
        F.col("job_name").alias("JobName"), F.col("step_name").alias("StepName"),
        F.date_format("run_at", "yyyy-MM-dd'T'HH:mm:ss").alias("RunDateTime"), F.col("status").alias("RunStatus"),
        F.col("message").alias("Message"))
    per_server = steps.groupBy("server").agg(
        F.sort_array(F.collect_list(F.struct("run_at", "instance_id", entry.alias("entry"))), asc=False).alias("runs"))
    digests = per_server.select("server", F.to_json(F.struct(F.col("runs.entry").alias("AgentJobLogs"))).alias("digest"))
    return servers.select("server").join(digests, "server", "left").select(
        "server", F.coalesce("digest", F.lit(NO_STEPS)).alias("digest"))


def blackout_violations(history: DataFrame, jobs: DataFrame, as_of, job_name: str = ARCHIVE_JOB_NAME,
                        window: tuple[time, time] = BLACKOUT_WINDOW) -> DataFrame:
    """Running jobs of that name to stop when the time of day of ``as_of`` is inside the blackout window.

    A job runs when an outcome row says "in progress" (status 4) with a start at or before ``as_of``.
    """
    moment = as_timestamp(as_of)
    inside = window[0] <= moment.time().replace(tzinfo=None) <= window[1]
    running = with_run_at(history.where((F.col("step_id") == 0) & (F.col("run_status") == 4)))
    running = running.where(F.col("run_at") <= ts_lit(moment))
    named = jobs.where(~F.col("is_deleted") & match_name("name", [job_name])).select(
        "server", "job_id", F.col("name").alias("job_name")
    )
    out = running.join(named, ["server", "job_id"]).groupBy("server", "job_id", "job_name").agg(
        F.min("run_at").alias("started_at")
    )
    return out.where(F.lit(inside)).withColumn("action", F.lit("STOP"))


def maintenance_coverage(commands: DataFrame, servers: DataFrame, as_of, items=MAINTENANCE_ITEMS,
                         lookback: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per server and maintenance kind: DONE or NOT DONE in the lookback, first start and last end.

    Every server gets a row per kind, even without runs.
    """
    end = as_timestamp(as_of)
    runs = commands.where(
        F.col("command_type").isin(list(items))
        & (F.col("started_at") >= ts_lit(end - lookback))
        & (F.col("started_at") <= ts_lit(end))
    )
    per_item = runs.groupBy("server", F.col("command_type").alias("item")).agg(
        F.min("started_at").alias("first_run_at"), F.max("ended_at").alias("last_end_at")
    )
    grid = servers.select("server", F.explode(F.array(*[F.lit(i) for i in items])).alias("item"))
    joined = grid.join(per_item, ["server", "item"], "left")
    return joined.select(
        "server",
        "item",
        F.when(F.col("first_run_at").isNotNull(), "DONE").otherwise("NOT DONE").alias("status"),
        "first_run_at",
        "last_end_at",
    )
