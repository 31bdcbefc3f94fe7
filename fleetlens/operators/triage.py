"""The captured sessions worth a look, in full detail.

A read-intent secondary serves copies of databases for reading only, and its requests are left out. A server's part in its
availability groups changes at every failover, so each session capture is joined to the latest group capture at or before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators import sessions as S

DETAILS = (
    "row_id", "server", "captured_at", "session_id", "status", "login_name", "host_name", "program_name", "database_name",
    "elapsed_ms", "statement", "parameters", "blocked_by", "wait_info", "wait_resource", "open_tran", "isolation", "cpu_ms",
    "logical_reads", "reads", "writes", "tempdb_mb", "requested_kb", "grant_state",
)


def as_of_join(moments: DataFrame, states: DataFrame, by: list[str], at: str, state: str) -> DataFrame:
    """The distinct ``by`` and ``at`` of ``moments`` with the ``state`` that ``states`` has for the same ``by`` at the latest
    ``at`` at or before it; NULL if there is none. ``states`` has one row per ``by`` and ``at``, and no NULL state."""
    asked = moments.select(*by, at).distinct().withColumn(state, F.lit(None)).withColumn("_asked", F.lit(True))
    known = states.select(*by, at, state, F.lit(False).alias("_asked"))
    before = Window.partitionBy(*by).orderBy(at, "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return known.unionByName(asked).withColumn(state, F.last(state, ignorenulls=True).over(before)).where("_asked").drop("_asked")


def read_intent_databases(databases: DataFrame, groups: DataFrame) -> DataFrame:
    """Server and id of the databases that a server's own replica offers for read-intent connections only."""
    own = groups.where((F.col("export") == "replica") & (F.col("replica_server") == F.col("server"))
                       & (F.col("secondary_connections") == "READ_ONLY")).select("server", "replica_id").distinct()
    return databases.where("replica_id IS NOT NULL").join(own, ["server", "replica_id"], "left_semi").select(
        "server", "database_id").distinct()


def requests_in_read_intent_secondaries(requests: DataFrame, databases: DataFrame, groups: DataFrame) -> DataFrame:
    """Row ids of the ``requests`` whose server was no group's primary when they were captured, in such databases."""
    there = requests.select("row_id", *S.CAPTURE, F.col("database_id").cast("long").alias("database_id")).join(
        read_intent_databases(databases, groups), ["server", "database_id"], "left_semi")
    primary = groups.where("export = 'group' AND captured_at IS NOT NULL").groupBy(*S.CAPTURE).agg(
        F.coalesce(F.bool_or(F.col("primary_replica") == F.col("server")), F.lit(False)).alias("is_primary"))
    parts = as_of_join(there, primary, ["server"], "captured_at", "is_primary")
    return there.join(parts.where("is_primary IS NULL OR NOT is_primary"), list(S.CAPTURE), "left_semi").select("row_id")


def triage(snapshots: DataFrame, jobs: DataFrame, databases: DataFrame, groups: DataFrame, **minimums) -> DataFrame:
    """Sessions that meet one of the ``minimums`` of :func:`fleetlens.operators.sessions.filter_sessions`, come from a host,
    and run a request or block another session, with what they run, wait for and use.

    The joins that choose the rows only see ids and times. Texts and plans are read for the chosen rows alone."""
    heavy = S.passing(snapshots, **minimums).where("host_name IS NOT NULL")
    requests, idle = heavy.where("request_id IS NOT NULL"), heavy.where("request_id IS NULL")
    blockers = snapshots.where(S.is_blocked()).select(*S.CAPTURE, F.col("blocking_session_id").alias("session_id"))
    chosen = requests.join(requests_in_read_intent_secondaries(requests, databases, groups), "row_id", "left_anti").unionByName(
        idle.join(blockers, [*S.CAPTURE, "session_id"], "left_semi").select(*requests.columns))
    named = S.with_job_names(chosen, jobs)
    has_request, blocker = F.col("request_id").isNotNull(), F.col("blocking_session_id")
    computed = {
        "statement": F.when(F.col("sql_text").isNotNull() & F.col("stmt_start").isNotNull(), S.statement_slice()),
        "parameters": S.plan_parameter_list(),
        "blocked_by": F.nullif(blocker, F.lit(0)),
        "wait_info": S.wait_info(),
        "isolation": S.isolation_label(F.col("isolation_level")),
        "tempdb_mb": F.when(has_request, S.tempdb_mb()),
        "grant_state": F.when(F.col("requested_kb").isNotNull(), S.grant_state()),
    }
    return named.select(*[computed[c].alias(c) if c in computed else c for c in DETAILS])
