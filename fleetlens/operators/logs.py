"""Logs: recent error log lines, per-message summaries, operating-system events parsed from CSV lines,
ingest validation with a quarantine, and per-server digests as JSON, XML or text.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_timestamp, ts_lit
from fleetlens.operators.capacity import VOLUME_LINE

NO_ERRORS = "No errors found in last hour."

# Sentinel for an absent CSV field, so that a present but empty field stays an empty string.
_MISSING = "\u0000"
EVENT_CSV_SCHEMA = "event_time_text string, provider string, message string"
EVENT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
PROBE_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def within(df: DataFrame, ts: str, as_of, lookback: timedelta) -> DataFrame:
    end = as_timestamp(as_of)
    return df.where((F.col(ts) >= ts_lit(end - lookback)) & (F.col(ts) <= ts_lit(end)))


def recent_errors(error_log: DataFrame, as_of, lookback: timedelta = timedelta(hours=1)) -> DataFrame:
    """Every error log line of the lookback, exactly as stored; no severity filter."""
    lines = error_log.where(F.col("logged_at").isNotNull())
    return within(lines, "logged_at", as_of, lookback).select("entry_id", "server", "logged_at", "process_info", "text")


def error_summary(error_log: DataFrame, as_of, lookback: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per server and message text (exact): occurrences, first and last time."""
    recent = within(error_log, "logged_at", as_of, lookback)
    return recent.groupBy("server", F.col("text").alias("message")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Split CSV event lines (optionally quoted fields, doubled quotes inside) into time, provider and
    message; ``event_time`` is NULL when the time does not parse; ``fields_ok`` is false with under three
    fields."""
    rec = F.from_csv(
        F.col("text"), EVENT_CSV_SCHEMA, {"quote": '"', "escape": '"', "nullValue": _MISSING, "mode": "PERMISSIVE"}
    )
    parsed = lines.withColumn("_r", rec)
    # Commas outside quotes part the fields; the parser itself does not tell an empty field from a missing one.
    complete = F.regexp_count(F.regexp_replace("text", '"[^"]*"', ""), F.lit(",")) >= 2
    field = lambda name: F.when(complete, F.coalesce(F.col(f"_r.{name}"), F.lit(""))).otherwise(F.col(f"_r.{name}"))
    return parsed.select(
        "*",
        F.try_to_timestamp(F.col("_r.event_time_text"), F.lit(EVENT_TIME_FORMAT)).alias("event_time"),
        field("provider").alias("provider"),
        field("message").alias("message"),
        F.coalesce(complete, F.lit(False)).alias("fields_ok"),
    ).drop("_r")


def os_events(event_lines: DataFrame, as_of, lookback: timedelta = timedelta(hours=1), provider_like: str = "%SQL%") -> DataFrame:
    """Recent operating-system events whose provider mentions SQL (case ignored)."""
    p = parse_event_lines(event_lines).where(F.col("fields_ok") & F.col("event_time").isNotNull())
    p = within(p, "event_time", as_of, lookback).where(F.col("provider").ilike(provider_like))
    return p.select("entry_id", "server", "event_time", "provider", "message")


def split_validated(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted lines and quarantined lines (with their reason) of de-duplicated collector lines."""
    src = F.col("source")
    text_kept = lines.withColumn("_text", F.col("text"))
    checked = parse_event_lines(text_kept.withColumn("text", F.when(src == "eventlog", F.col("_text"))))
    event_ok = F.coalesce(F.col("fields_ok") & F.col("event_time").isNotNull(), F.lit(False))
    raw = F.col("_text")
    probe_ok = F.coalesce(
        raw.rlike(PROBE_TIME) & F.try_to_timestamp(F.substring(raw, 1, 19), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull(),
        F.lit(False),
    )
    volume_ok = F.coalesce(
        raw.rlike(VOLUME_LINE)
        & F.trim(F.regexp_extract(raw, VOLUME_LINE, 2)).try_cast("decimal(28,8)").isNotNull()
        & F.trim(F.regexp_extract(raw, VOLUME_LINE, 3)).try_cast("decimal(28,8)").isNotNull(),
        F.lit(False),
    )
    reason = (
        F.when(src == "errorlog", F.when(F.col("logged_at").isNull(), F.lit("no time")))
        .when(src == "volumes", F.when(~volume_ok, F.lit("bad volume line")))
        .when(src == "eventlog", F.when(~event_ok, F.lit("bad event line")))
        .when(src == "probe", F.when(~probe_ok, F.lit("bad probe line")))
        .otherwise(F.lit("unknown source"))
    )
    out = checked.withColumn("reason", reason).withColumn("text", F.col("_text"))
    out = out.select(*lines.columns, "reason")
    accepted = out.where(F.col("reason").isNull()).drop("reason")
    quarantined = out.where(F.col("reason").isNotNull())
    return accepted, quarantined


def json_digest(lines: DataFrame, servers: DataFrame) -> DataFrame:
    """One JSON document per server: ``{"ErrorLogs": [{"LogDate", "ProcessInfo", "Text"}, ...]}`` ordered by
    time then entry id, or a fixed sentence when the server has no lines. NULL values omit their key."""
    entries = lines.select(
        "server",
        F.struct(
            F.col("logged_at").alias("_t"),
            F.col("entry_id").alias("_id"),
            F.date_format("logged_at", "yyyy-MM-dd HH:mm:ss").alias("LogDate"),
            F.col("process_info").alias("ProcessInfo"),
            F.col("text").alias("Text"),
        ).alias("e"),
    )
    per_server = entries.groupBy("server").agg(F.sort_array(F.collect_list("e")).alias("es"))
    doc = F.to_json(
        F.struct(F.transform("es", lambda e: F.struct(e["LogDate"], e["ProcessInfo"], e["Text"])).alias("ErrorLogs"))
    )
    digests = per_server.select("server", doc.alias("digest"))
    return servers.select("server").join(digests, "server", "left").select(
        "server", F.coalesce(F.col("digest"), F.lit(NO_ERRORS)).alias("digest")
    )


def xml_digest(lines: DataFrame, servers: DataFrame, root: str = "ErrorLogs", row: str = "ErrorLog",
               empty: str = NO_ERRORS) -> DataFrame:
    """One rooted XML document per server, rows in time order, with escaped text; a fixed sentence when
    the server has no lines."""

    def esc(c: Column) -> Column:
        c = F.replace(c, F.lit("&"), F.lit("&amp;"))
        c = F.replace(c, F.lit("<"), F.lit("&lt;"))
        return F.replace(c, F.lit(">"), F.lit("&gt;"))

    def element(name: str, c: Column) -> Column:
        return F.when(c.isNotNull(), F.concat(F.lit(f"<{name}>"), esc(c), F.lit(f"</{name}>"))).otherwise(F.lit(""))

    entries = lines.select(
        "server",
        F.struct(
            F.col("logged_at").alias("_t"),
            F.col("entry_id").alias("_id"),
            F.concat(
                F.lit(f"<{row}>"),
                element("LogDate", F.date_format("logged_at", "yyyy-MM-dd HH:mm:ss")),
                element("ProcessInfo", F.col("process_info")),
                element("Text", F.col("text")),
                F.lit(f"</{row}>"),
            ).alias("x"),
        ).alias("e"),
    )
    per_server = entries.groupBy("server").agg(F.sort_array(F.collect_list("e")).alias("es"))
    doc = F.concat(F.lit(f"<{root}>"), F.array_join(F.transform("es", lambda e: e["x"]), ""), F.lit(f"</{root}>"))
    digests = per_server.select("server", doc.alias("digest"))
    return servers.select("server").join(digests, "server", "left").select(
        "server", F.coalesce(F.col("digest"), F.lit(empty)).alias("digest")
    )


def text_digest(rows: DataFrame, servers: DataFrame, line: Column, order: list[Column], empty: str) -> DataFrame:
    """One plain-text digest per server: ``line`` per row in ``order``, newline-separated, else ``empty``."""
    entries = rows.select("server", F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], line.alias("x")).alias("e"))
    per_server = entries.groupBy("server").agg(F.sort_array(F.collect_list("e")).alias("es"))
    digests = per_server.select("server", F.array_join(F.transform("es", lambda e: e["x"]), "\n").alias("digest"))
    return servers.select("server").join(digests, "server", "left").select(
        "server", F.coalesce(F.col("digest"), F.lit(empty)).alias("digest")
    )
