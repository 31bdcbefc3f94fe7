"""Resource and availability metrics: page life expectancy and CPU samples and their daily summaries,
service uptime, and reachability grades from the probe log.

Summaries aggregate in two partial-aggregating steps (per server and value, then per server) instead of
windowing over a server's samples, so a busy server never lands whole in one window partition. Results
are left-joined from the ``servers`` dimension so that servers without samples keep a row; the join is
left to adaptive execution, since the dimension grows with the fleet.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import after_first_colon, as_timestamp, day_boundaries, idiv, norm, ts_lit

PLE_COUNTER = "Page life expectancy"


def is_counter(object_name: str, counter_name: str, instance_name: str = "") -> F.Column:
    """True for rows of the named counter: the object is compared after its instance prefix
    (``SQLServer:`` / ``MSSQL$NAME:``); all names are trimmed and compared ignoring case."""
    return (
        (F.lower(after_first_colon("object_name")) == object_name.lower())
        & (norm("counter_name") == counter_name.lower())
        & (F.lower(F.trim("instance_name")) == instance_name.lower())
    )


def sample_counter(counters: DataFrame, object_name: str, counter_name: str, instance_name: str = "",
                   label: str | None = None) -> DataFrame:
    """One named counter per server and capture, stamped with its capture time; repeated rows count once."""
    picked = counters.where(is_counter(object_name, counter_name, instance_name))
    return picked.groupBy("server", F.col("captured_at").alias("logged_at")).agg(
        F.lit(label or counter_name).alias("counter_name"), F.max("value").alias("value")
    )


def page_life_samples(counters: DataFrame) -> DataFrame:
    """The instance-wide page life expectancy counter (``Buffer Manager``, empty instance name), one row
    per server and capture; memory-node rows (``Buffer Node``) are not taken."""
    return sample_counter(counters, "Buffer Manager", PLE_COUNTER).withColumnRenamed("value", "ple")


def cpu_samples(counters: DataFrame) -> DataFrame:
    """Total CPU per server and capture: engine plus other-process utilisation of ``Scheduler Monitor``.

    A capture counts only when it has both counters; repeated rows count once.
    """
    c = norm("counter_name")
    sched = counters.where(F.lower(after_first_colon("object_name")) == "scheduler monitor")
    per_capture = sched.groupBy("server", "captured_at").agg(
        F.max(F.when(c == "sql process utilization", F.col("value"))).alias("engine_cpu"),
        F.max(F.when(c == "other process utilization", F.col("value"))).alias("other_cpu"),
    )
    return per_capture.where(F.col("engine_cpu").isNotNull() & F.col("other_cpu").isNotNull()).select(
        "server", "captured_at", (F.col("engine_cpu") + F.col("other_cpu")).alias("total_cpu")
    )


def _recent(df: DataFrame, ts: str, as_of, lookback: timedelta) -> DataFrame:
    end = as_timestamp(as_of)
    return df.where((F.col(ts) >= ts_lit(end - lookback)) & (F.col(ts) <= ts_lit(end)))


def cpu_summary(cpu: DataFrame, servers: DataFrame, as_of, lookback: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per server: min, max and integer average of recent total CPU, and how many samples hit the max."""
    recent = _recent(cpu, "captured_at", as_of, lookback)
    by_value = recent.groupBy("server", "total_cpu").agg(F.count(F.lit(1)).alias("n"))
    per_server = by_value.groupBy("server").agg(
        F.max("total_cpu").alias("max_cpu"),
        F.min("total_cpu").alias("min_cpu"),
        idiv(F.sum(F.col("total_cpu") * F.col("n")), F.sum("n")).alias("avg_cpu"),
        F.max_by("n", "total_cpu").alias("peak_count"),
    )
    return servers.select("server").join(per_server, "server", "left").select(
        "server",
        F.col("max_cpu").cast("long").alias("max_cpu"),
        F.col("min_cpu").cast("long").alias("min_cpu"),
        F.col("avg_cpu").cast("long").alias("avg_cpu"),
        F.coalesce(F.col("peak_count"), F.lit(0)).cast("long").alias("peak_count"),
    )


def ple_summary(ple: DataFrame, servers: DataFrame, as_of, floor: int = 300,
                lookback: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per server: min, max and integer average of recent page life expectancy, and samples under ``floor``."""
    recent = _recent(ple, "logged_at", as_of, lookback)
    per_server = recent.groupBy("server").agg(
        F.min("ple").alias("min_ple"),
        F.max("ple").alias("max_ple"),
        idiv(F.sum("ple"), F.count("ple")).alias("avg_ple"),
        F.count_if(F.col("ple") < floor).alias("below_floor"),
    )
    return servers.select("server").join(per_server, "server", "left").select(
        "server",
        F.col("min_ple").cast("long").alias("min_ple"),
        F.col("max_ple").cast("long").alias("max_ple"),
        F.col("avg_ple").cast("long").alias("avg_ple"),
        F.coalesce(F.col("below_floor"), F.lit(0)).cast("long").alias("below_floor"),
    )


def service_uptime(servers: DataFrame, as_of) -> DataFrame:
    """Engine and agent service of each server: status, start, uptime in day boundaries, flag if not running."""
    end = ts_lit(as_of)
    services = servers.select(
        "server",
        F.explode(
            F.array(
                F.struct(F.lit("engine").alias("service"), F.col("engine_status").alias("status"),
                         F.col("engine_started_at").alias("started_at")),
                F.struct(F.lit("agent").alias("service"), F.col("agent_status").alias("status"),
                         F.col("agent_started_at").alias("started_at")),
            )
        ).alias("s"),
    ).select("server", "s.*")
    return services.select(
        "server",
        "service",
        "status",
        "started_at",
        day_boundaries("started_at", end).cast("int").alias("uptime_days"),
        (F.col("status").isNull() | (F.col("status") != "Running")).alias("flagged"),
    )


def probe_status(lines: DataFrame) -> DataFrame:
    """Grade each reachability probe: ``SERVER DOWN`` when ping failed (the port is then ignored),
    ``SQL SERVER DOWN`` when the database port was closed, else ``UP``; every non-UP probe is an alert.

    A probe is a server and the time stamped at the start of its log lines (``yyyy-MM-dd HH:mm:ss - ``).
    """
    stamp = F.substring("text", 1, 19)
    parsed = lines.select(
        "server",
        F.when(
            F.col("text").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"),
            F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd HH:mm:ss")),
        ).alias("probed_at"),
        F.lower("text").alias("t"),
    ).where(F.col("probed_at").isNotNull())
    probes = parsed.groupBy("server", "probed_at").agg(
        F.bool_or(F.col("t").contains("status: server down")).alias("ping_down"),
        F.bool_or(F.col("t").contains("port 1433 status: false")).alias("port_closed"),
        F.bool_or(F.col("t").contains("port 1433 status: true")).alias("port_open"),
    )
    ping_ok = ~F.col("ping_down")
    port_ok = (
        F.when(~ping_ok, F.lit(None).cast("boolean"))
        .when(F.col("port_closed"), F.lit(False))
        .when(F.col("port_open"), F.lit(True))
    )
    status = F.when(~ping_ok, F.lit("SERVER DOWN")).when(port_ok == F.lit(False), F.lit("SQL SERVER DOWN")).otherwise(
        F.lit("UP")
    )
    return probes.select(
        "server", "probed_at", ping_ok.alias("ping_ok"), port_ok.alias("port_ok"), status.alias("status")
    ).withColumn("alert", F.col("status") != "UP")


def outages(probes: DataFrame) -> DataFrame:
    """Unbroken runs of failing probes per server: first and last failing probe, the next good one (NULL while
    the server is still down), how many failed and what was down.

    Runs are formed within each day first, so a server with very many probes is spread over its days; only the
    runs, not the probes, are then joined across days.
    """
    day = Window.partitionBy("server", "day").orderBy("probed_at")
    changed = lambda w: F.coalesce(F.col("alert") != F.lag("alert").over(w), F.lit(True)).cast("long")
    marked = probes.withColumn("day", F.to_date("probed_at")).withColumn("changed", changed(day))
    runs = marked.withColumn("run", F.sum("changed").over(day)).groupBy("server", "day", "run", "alert").agg(
        F.min("probed_at").alias("first"), F.max("probed_at").alias("last"), F.count(F.lit(1)).alias("n"),
        F.bool_or(F.col("status") == "SERVER DOWN").alias("server_down"))
    by_time = Window.partitionBy("server").orderBy("first")
    whole = runs.withColumn("changed", changed(by_time)).withColumn("run", F.sum("changed").over(by_time)).groupBy(
        "server", "run", "alert").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"),
        F.bool_or("server_down").alias("server_down"))
    return whole.withColumn("recovered_at", F.lead("first").over(by_time)).where("alert").select(
        "server",
        F.col("first").alias("started_at"),
        F.col("last").alias("last_failed_at"),
        "recovered_at",
        F.col("n").alias("failed_probes"),
        F.when(F.col("server_down"), F.lit("SERVER DOWN")).otherwise(F.lit("SQL SERVER DOWN")).alias("kind"),
    )
