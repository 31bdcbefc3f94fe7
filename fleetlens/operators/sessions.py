"""Session activity: blocking edges and chains, running statements, current and top waits, tempdb use,
transaction state, memory grants, job attribution, plan parameters, minimum filters and the last
observation of each statement in the snapshot history.

Every key includes (server, captured_at), so one job handles any number of snapshots and every shuffle is
spread over captures. Per-row work is built from higher-order array functions and string built-ins.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import idiv, round_ratio, statement_slice
from fleetlens.session import shared_dir

CAPTURE = ("server", "captured_at")

# Rows repeated with a new row id are copies; a session appears once per capture.
SESSION_KEY = ("server", "captured_at", "session_id")

# Isolation level labels by level code.
ISOLATION_LEVELS = {
    0: "Unspecified",
    1: "Read Uncommitted",
    2: "Read Committed",
    3: "Repeatable Read",
    4: "Serializable",
    5: "Snapshot",
}
UNKNOWN_ISOLATION = "WHAT HAVE YOU DONE?"
SNAPSHOT_READ_COMMITTED = "Read Committed Snapshot Isolation"


def distinct_sessions(snapshots: DataFrame) -> DataFrame:
    """One row per session and capture (repeats with a new row id collapse to the lowest row id)."""
    w = Window.partitionBy(*SESSION_KEY).orderBy("row_id")
    return snapshots.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1).drop("_n")


def is_blocked() -> Column:
    b = F.col("blocking_session_id")
    return (b > 0) & (b != F.col("session_id"))


def blocking_pairs(sessions: DataFrame) -> DataFrame:
    """One-hop blocking edges: the blocker's database, last batch, open transactions and handle with the
    waiter's wait, CPU and IO. Blockers absent from the capture give no edge.
    """
    waiters = sessions.where(is_blocked()).select(
        *CAPTURE,
        F.col("blocking_session_id").alias("blocker_session_id"),
        F.col("session_id").alias("waiter_session_id"),
        F.col("wait_type").alias("waiter_wait_type"),
        F.col("wait_ms").alias("waiter_wait_ms"),
        F.col("cpu_ms").alias("waiter_cpu_ms"),
        (F.col("reads") + F.col("writes")).alias("waiter_io"),
    )
    blockers = sessions.select(
        *CAPTURE,
        F.col("session_id").alias("blocker_session_id"),
        F.col("database_name").alias("blocker_database"),
        F.col("last_request_start").alias("blocker_last_batch"),
        F.col("open_tran").alias("blocker_open_tran"),
        F.col("sql_handle").alias("blocker_sql_handle"),
    )
    return waiters.join(blockers, [*CAPTURE, "blocker_session_id"]).select(
        *CAPTURE,
        "blocker_session_id",
        "waiter_session_id",
        "blocker_database",
        "blocker_last_batch",
        "blocker_open_tran",
        "blocker_sql_handle",
        "waiter_wait_type",
        "waiter_wait_ms",
        "waiter_cpu_ms",
        "waiter_io",
    )


def blocking_chain_roots(sessions: DataFrame) -> DataFrame:
    """For every blocked session, the head of its blocking chain, the depth, and whether the chain ends at
    a session that is not blocked (HEAD), loops back (CYCLE) or leaves the capture (ABSENT).

    The walk runs as rounds of equi-joins: every unfinished walker joins the session it points at, keyed by
    (server, captured_at, session_id), and either finishes or steps on. Only unfinished walkers are
    shuffled again, so a round costs what is still blocked, and the number of rounds is the longest
    chain. Each round is checkpointed to the shared checkpoint folder, which cuts the lineage and tells
    whether another round is needed.
    """
    spark = sessions.sparkSession
    shared_dir(spark)
    blocked = F.coalesce(is_blocked(), F.lit(False))
    nodes = sessions.select(
        *CAPTURE,
        F.col("session_id").alias("nxt"),
        F.col("blocking_session_id").alias("nb"),
        blocked.alias("nblocked"),
    )
    active = sessions.where(blocked).select(
        *CAPTURE,
        F.col("session_id").alias("start"),
        F.col("blocking_session_id").alias("nxt"),
        F.lit(1).alias("depth"),
        F.array(F.col("session_id")).alias("visited"),
    )
    status = (
        F.when(F.col("nblocked").isNull(), F.lit("ABSENT"))
        .when(F.array_contains("visited", F.col("nxt")), F.lit("CYCLE"))
        .when(~F.col("nblocked"), F.lit("HEAD"))
    )
    finished = []
    while True:
        step = active.join(nodes, [*CAPTURE, "nxt"], "left").withColumn("status", status).checkpoint()
        finished.append(
            step.where(F.col("status").isNotNull()).select(
                *CAPTURE,
                F.col("start").cast("int").alias("session_id"),
                F.when(F.col("status") != "CYCLE", F.col("nxt")).cast("int").alias("head_session_id"),
                F.col("depth").cast("int").alias("depth"),
                "status",
            )
        )
        pending = step.where(F.col("status").isNull())
        if pending.isEmpty():
            break
        active = pending.select(
            *CAPTURE,
            "start",
            F.col("nb").alias("nxt"),
            (F.col("depth") + 1).alias("depth"),
            F.array_append("visited", F.col("nxt")).alias("visited"),
        )
    out = finished[0]
    for part in finished[1:]:
        out = out.unionByName(part)
    return out


def blocking_tree_impact(chains: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per capture and head blocker: sessions whose chain ends there, the deepest chain and their total wait."""
    waits = sessions.select(*CAPTURE, "session_id", F.coalesce(F.col("wait_ms"), F.lit(0)).alias("wait_ms"))
    ended = chains.where(F.col("status").isin("HEAD", "ABSENT")).join(waits, [*CAPTURE, "session_id"], "left")
    return ended.groupBy(*CAPTURE, "head_session_id").agg(
        F.bool_or(F.col("status") == "HEAD").alias("head_present"),
        F.count(F.lit(1)).alias("blocked_sessions"),
        F.max("depth").cast("int").alias("max_depth"),
        F.sum(F.coalesce(F.col("wait_ms"), F.lit(0))).cast("long").alias("total_wait_ms"),
    ).select(*CAPTURE, "head_session_id", "head_present", "blocked_sessions", "max_depth", "total_wait_ms")


def resolve_blockers(sessions: DataFrame, pairs: DataFrame) -> DataFrame:
    """One blocking session id per captured session, reconciling the request's own blocker with one
    one-hop edge that touches the session at either end.

    The edge is the session's own wait edge if there is one, else the edge where it blocks the lowest
    waiter. With a non-zero request blocker: that blocker when there is no edge or the session is the
    edge's blocker, else the edge's blocker. With blocker 0: the edge's blocker when the session is its
    waiter. Otherwise NULL.
    """
    as_waiter = pairs.select(
        *CAPTURE, F.col("waiter_session_id").alias("session_id"), "blocker_session_id", "waiter_session_id",
        F.lit(0).alias("_pref"),
    )
    as_blocker = pairs.select(
        *CAPTURE, F.col("blocker_session_id").alias("session_id"), "blocker_session_id", "waiter_session_id",
        F.lit(1).alias("_pref"),
    )
    touching = as_waiter.unionByName(as_blocker)
    pick = Window.partitionBy(*CAPTURE, "session_id").orderBy("_pref", "waiter_session_id")
    edge = touching.withColumn("_n", F.row_number().over(pick)).where(F.col("_n") == 1).select(
        *CAPTURE, "session_id",
        F.col("blocker_session_id").alias("_edge_blocker"),
        F.col("waiter_session_id").alias("_edge_waiter"),
    )
    s = sessions.join(edge, [*CAPTURE, "session_id"], "left")
    own = F.col("blocking_session_id")
    resolved = (
        F.when((own != 0) & (F.col("_edge_blocker").isNull() | (F.col("_edge_blocker") == F.col("session_id"))), own)
        .when(own != 0, F.col("_edge_blocker"))
        .when((own == 0) & (F.col("_edge_waiter") == F.col("session_id")), F.col("_edge_blocker"))
    )
    return s.select("row_id", *CAPTURE, "session_id", resolved.cast("int").alias("blocking_session_id"))


def active_statements(snapshots: DataFrame) -> DataFrame:
    """The running statement of each captured request, cut by UTF-16 byte offsets."""
    s = snapshots.where(F.col("sql_text").isNotNull() & F.col("stmt_start").isNotNull())
    return s.select("row_id", *CAPTURE, "session_id", statement_slice().alias("statement"))


def _wait_groups(waits: Column) -> Column:
    """Per wait type of a task wait list: struct(neg_sum, wait_type, max_ms, sum_ms), ordered by summed
    time descending, then type ascending."""
    types = F.array_distinct(F.transform(waits, lambda w: w["wait_type"]))

    def group(t):
        same = F.filter(waits, lambda w: (w["wait_type"] == t) | (w["wait_type"].isNull() & t.isNull()))
        total = F.aggregate(same, F.lit(0).cast("long"), lambda acc, w: acc + F.coalesce(w["wait_ms"], F.lit(0)))
        peak = F.array_max(F.transform(same, lambda w: w["wait_ms"]))
        return F.struct((-total).alias("neg_sum"), t.alias("wait_type"), peak.alias("max_ms"), total.alias("sum_ms"))

    return F.sort_array(F.transform(types, group))


def wait_info() -> Column:
    """``TYPE (max ms) `` entries of the task waits ordered by summed time, else the trimmed last wait type
    and wait time; NULL for sleeping sessions."""
    groups = _wait_groups(F.col("task_waits"))
    listed = F.array_join(
        F.transform(
            groups, lambda g: F.concat(g["wait_type"], F.lit(" ("), g["max_ms"].cast("string"), F.lit(" ms) "))
        ),
        "",
    )
    fallback = F.concat(F.trim("last_wait_type"), F.lit(" ("), F.col("wait_ms").cast("string"), F.lit(")"))
    return (
        F.when(F.col("status") == "sleeping", F.lit(None).cast("string"))
        .when(F.size(F.coalesce(F.col("task_waits"), F.array())) > 0, listed)
        .otherwise(fallback)
    )


def current_waits(snapshots: DataFrame) -> DataFrame:
    """Per captured session, its current waits summarised by :func:`wait_info`."""
    return snapshots.select("row_id", *CAPTURE, "session_id", wait_info().alias("wait_info"))


def top_waits(k: int = 5, above_ms: int = 5) -> Column:
    """The top ``k`` task wait types by summed time above ``above_ms``, as ``type (max ms)`` joined by
    commas; NULL when no type qualifies."""
    groups = F.filter(_wait_groups(F.col("task_waits")), lambda g: g["sum_ms"] > above_ms)
    text = F.array_join(
        F.transform(F.slice(groups, 1, k),
                    lambda g: F.concat(g["wait_type"], F.lit(" ("), g["max_ms"].cast("string"), F.lit(" ms)"))),
        ", ",
    )
    return F.when(F.size(groups) > 0, text)


def top_session_waits(snapshots: DataFrame, k: int = 5, above_ms: int = 5) -> DataFrame:
    """Per captured session with a qualifying wait type, :func:`top_waits`."""
    out = snapshots.select("row_id", *CAPTURE, "session_id", top_waits(k, above_ms).alias("top_waits"))
    return out.where(F.col("top_waits").isNotNull())


def tempdb_mb() -> Column:
    net = (F.col("tempdb_user_alloc") - F.col("tempdb_user_dealloc")) + (
        F.col("tempdb_internal_alloc") - F.col("tempdb_internal_dealloc")
    )
    return round_ratio(net * 8, 1024, 2, 38)


def tempdb_allocations(snapshots: DataFrame) -> DataFrame:
    """Per captured request, net tempdb allocation in MB from user and internal object pages."""
    s = snapshots.where(F.col("request_id").isNotNull())
    return s.select("row_id", *CAPTURE, "session_id", tempdb_mb().alias("tempdb_mb"))


def isolation_label(level: Column, snapshot_reads: Column | None = None) -> Column:
    expr = None
    for code, label in ISOLATION_LEVELS.items():
        text = F.lit(label)
        if code == 2 and snapshot_reads is not None:
            text = F.when(snapshot_reads, F.lit(SNAPSHOT_READ_COMMITTED)).otherwise(text)
        expr = F.when(level == code, text) if expr is None else expr.when(level == code, text)
    return expr.otherwise(F.lit(UNKNOWN_ISOLATION))


def transaction_state(snapshots: DataFrame, databases: DataFrame | None = None) -> DataFrame:
    """Per captured session, open transactions and the isolation level as a label. With a ``databases``
    table carrying ``snapshot_reads`` per database, level 2 reads as read-committed snapshot where on.
    """
    s = snapshots
    flag = None
    if databases is not None:
        s = s.join(databases.select("server", "database_name", "snapshot_reads"), ["server", "database_name"], "left")
        flag = F.coalesce(F.col("snapshot_reads"), F.lit(False))
    return s.select(
        "row_id", *CAPTURE, "session_id", "open_tran", isolation_label(F.col("isolation_level"), flag).alias("isolation")
    )


def grant_state() -> Column:
    """Whether a memory grant request was met in full."""
    return (
        F.when(F.col("granted_kb").isNull(), F.lit("N/A"))
        .when(F.col("granted_kb") < F.col("requested_kb"), F.lit("Query Granted Less Than Query Requested"))
        .otherwise(F.lit("Memory Request Granted"))
    )


def memory_grants(snapshots: DataFrame) -> DataFrame:
    """Per request with a memory grant request: requested, granted, used and ideal memory and whether the
    grant was made in full."""
    s = snapshots.where(F.col("requested_kb").isNotNull())
    return s.select(
        "row_id", *CAPTURE, "session_id", "requested_kb", "granted_kb", "used_kb", "ideal_kb",
        grant_state().alias("grant_state")
    )


def job_id_storage_hex(job_id: Column) -> Column:
    """A GUID's 16 bytes in storage order as hex: the first group's 4 bytes and the next two groups' 2 bytes
    each reversed, the last two groups as written."""
    g = F.upper(F.regexp_replace(job_id, "[{}-]", ""))

    def part(start: int, length: int) -> Column:
        return F.substr(g, F.lit(start), F.lit(length))

    return F.concat(
        part(7, 2), part(5, 2), part(3, 2), part(1, 2),
        part(11, 2), part(9, 2),
        part(15, 2), part(13, 2),
        part(17, 16),
    )


def with_job_names(snapshots: DataFrame, jobs: DataFrame) -> DataFrame:
    """The rows with the quoted job name in place of the hex job id in agent job-step program names."""
    j = jobs.select("server", job_id_storage_hex(F.col("job_id")).alias("_hex"), F.col("name").alias("_job_name"))
    s = snapshots.withColumn("_hex", F.upper(F.substr(F.col("program_name"), F.lit(32), F.lit(32))))
    # Only agent programs carry an id. The others would all meet under one key.
    agent = F.coalesce(F.col("_hex").rlike("^[0-9A-F]{32}$"), F.lit(False))
    joined = s.where(agent).join(j, ["server", "_hex"], "left").unionByName(
        s.where(~agent).withColumn("_job_name", F.lit(None).cast("string")))
    renamed = F.overlay(
        F.col("program_name"), F.concat(F.lit('"'), F.col("_job_name"), F.lit('"')), F.lit(30), F.lit(34)
    )
    name = F.when(F.col("_job_name").isNotNull(), renamed).otherwise(F.col("program_name"))
    return joined.withColumn("program_name", name).select(*snapshots.columns)


def attribute_to_jobs(snapshots: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per captured session, its program name as :func:`with_job_names` gives it."""
    return with_job_names(snapshots.select("row_id", *CAPTURE, "session_id", "program_name"), jobs)


_COLUMN_REFERENCE = (
    "array<struct<_Column:string,_ParameterDataType:string,_ParameterCompiledValue:string,"
    "_ParameterRuntimeValue:string>>"
)
PLAN_SCHEMA = (
    "BatchSequence struct<Batch: array<struct<Statements: array<struct<StmtSimple: array<struct<"
    f"QueryPlan: array<struct<ParameterList: array<struct<ColumnReference: {_COLUMN_REFERENCE}>>>>>>>>>>>"
)


def plan_parameter_list(live: bool = False) -> Column:
    """The distinct ``name {type}: compiled`` parameters of ``query_plan`` (plus ``(Actual: runtime)`` for
    live plans), sorted and comma-separated; NULL without parameters. Namespaces are ignored."""
    plan = F.from_xml(F.col("query_plan"), PLAN_SCHEMA, {"ignoreNamespace": "true", "mode": "PERMISSIVE"})

    def flat(arr, field):
        return F.flatten(F.transform(F.coalesce(arr, F.array()), lambda x: F.coalesce(x[field], F.array())))

    refs = flat(flat(flat(flat(flat(plan["BatchSequence"]["Batch"], "Statements"), "StmtSimple"), "QueryPlan"),
                     "ParameterList"), "ColumnReference")

    def complete(r):
        ok = r["_Column"].isNotNull() & r["_ParameterDataType"].isNotNull() & r["_ParameterCompiledValue"].isNotNull()
        return ok & r["_ParameterRuntimeValue"].isNotNull() if live else ok

    def entry(r):
        text = F.concat(r["_Column"], F.lit(" {"), r["_ParameterDataType"], F.lit("}: "), r["_ParameterCompiledValue"])
        if live:
            text = F.concat(text, F.lit(" (Actual: "), r["_ParameterRuntimeValue"], F.lit(")"))
        return text

    entries = F.array_sort(F.array_distinct(F.transform(F.filter(refs, complete), entry)))
    return F.when(F.col("query_plan").isNotNull() & (F.size(entries) > 0), F.array_join(entries, ", "))


def plan_parameters(snapshots: DataFrame, live: bool = False) -> DataFrame:
    """Per captured plan, :func:`plan_parameter_list`."""
    s = snapshots.where(F.col("query_plan").isNotNull())
    return s.select("row_id", *CAPTURE, "session_id", plan_parameter_list(live).alias("parameters"))


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def filter_sessions(snapshots: DataFrame, read_only_dbs: DataFrame | None = None, **minimums) -> DataFrame:
    """Ids and elapsed time of the sessions that are :func:`passing` the minimums. Sessions in ``read_only_dbs`` (server,
    database_name: databases whose local replica is a read-intent secondary) are left out first.
    """
    if read_only_dbs is not None:
        snapshots = snapshots.join(read_only_dbs.select("server", "database_name"), ["server", "database_name"], "left_anti")
    return passing(snapshots, **minimums).select("row_id", *CAPTURE, "session_id", "elapsed_ms")


def passing(snapshots: DataFrame, elapsed_s=None, cpu_s=None, logical_reads=None, reads=None, writes=None,
            tempdb_mb_min=None, requested_kb=None, blocking_s=None) -> DataFrame:
    """Captured sessions meeting any set minimum (``>=``, NULL counts as 0). The blocking minimum passes every
    row of a capture whose blocked rows wait at least ``blocking_s`` whole seconds in total. With no
    minimum set, every row passes.
    """
    z = _zero
    tests = []
    if elapsed_s is not None:
        tests.append(idiv(z(F.col("elapsed_ms")), 1000) >= elapsed_s)
    if cpu_s is not None:
        tests.append(idiv(z(F.col("cpu_ms")), 1000) >= cpu_s)
    if logical_reads is not None:
        tests.append(z(F.col("logical_reads")) >= logical_reads)
    if reads is not None:
        tests.append(z(F.col("reads")) >= reads)
    if writes is not None:
        tests.append(z(F.col("writes")) >= writes)
    if tempdb_mb_min is not None:
        tests.append(z(tempdb_mb()) >= tempdb_mb_min)
    if requested_kb is not None:
        tests.append(z(F.col("requested_kb")) >= requested_kb)
    s = snapshots
    if blocking_s is not None:
        blocked_s = F.when(F.col("blocking_session_id") > 0, idiv(z(F.col("wait_ms")), 1000)).otherwise(0)
        s = s.withColumn("_capture_blocked_s", F.sum(blocked_s).over(Window.partitionBy(*CAPTURE)))
        tests.append(F.col("_capture_blocked_s") >= blocking_s)
    passed = s
    if tests:
        cond = tests[0]
        for t in tests[1:]:
            cond = cond | t
        passed = s.where(cond)
    return passed.drop("_capture_blocked_s")


def final_observations(history: DataFrame) -> DataFrame:
    """The last observation (highest row id) of each running statement, keyed by server, session, database,
    last request start, start time and handle (NULL keys group together), with a 1000-character snippet
    and page counters in MB."""
    key = ("server", "session_id", "database_name", "last_request_start", "start_time", "sql_handle")
    last = history.groupBy(*key).agg(
        F.max_by(F.struct("row_id", "captured_at", "sql_text", "logical_reads", "reads", "writes"), "row_id").alias("l")
    )
    return last.select(
        F.col("l.row_id").alias("row_id"),
        "server",
        "session_id",
        "database_name",
        F.col("l.captured_at").alias("captured_at"),
        "start_time",
        F.substr(F.col("l.sql_text"), F.lit(1), F.lit(1000)).alias("text_snippet"),
        round_ratio(F.col("l.logical_reads") * 8, 1024, 2).alias("logical_reads_mb"),
        round_ratio(F.col("l.reads") * 8, 1024, 2).alias("reads_mb"),
        round_ratio(F.col("l.writes") * 8, 1024, 2).alias("writes_mb"),
    )


def statement_pattern(statement: Column) -> Column:
    """The statement without what differs between runs: text and number literals become ``?``, each run of
    white space one blank, and ASCII letters lower case."""
    s = F.regexp_replace(statement, r"'(?:[^']++|'')*+(?:'|\z)", "?")
    s = F.regexp_replace(s, r"(?<![A-Za-z0-9_@#$])[0-9]+", "?")
    s = F.btrim(F.regexp_replace(s, r"[ \t\r\n]+", " "), F.lit(" ;"))
    return F.translate(s, ascii_uppercase, ascii_lowercase)


def statement_load(history: DataFrame) -> DataFrame:
    """Runs, servers, time, CPU, reads and writes of each statement pattern over the fleet. A run counts once,
    by its last observation."""
    last = final_observations(history).select("row_id")
    runs = history.where(F.col("sql_text").isNotNull() & F.col("stmt_start").isNotNull()).select(
        "row_id", "server", "elapsed_ms", "cpu_ms", "logical_reads", "writes",
        statement_pattern(statement_slice()).alias("pattern"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return runs.join(last, "row_id", "left_semi").groupBy("pattern").agg(
        F.count(F.lit(1)).alias("runs"), F.count_distinct("server").alias("servers"), total("elapsed_ms"),
        F.coalesce(F.max("elapsed_ms"), F.lit(0)).alias("max_elapsed_ms"), total("cpu_ms"), total("logical_reads"),
        total("writes"))


# Program name of the snapshot collector's own session, left out of the view.
COLLECTOR_PROGRAM = "DBA Session Collector"


def elapsed_text(as_of: Column) -> Column:
    """``dd:hh:mm:ss:mmm`` of the request's elapsed time, else of the time since the last request started;
    NULL when the session never ran a request (year 1900)."""

    def fmt(total_ms: Column) -> Column:
        secs = idiv(F.abs(total_ms), 1000)
        days = F.when(secs < 10 * 86400, F.lpad(idiv(secs, 86400).cast("string"), 2, "0")).otherwise(
            idiv(secs, 86400).cast("string"))
        rest = secs % 86400

        def two(c):
            return F.lpad(c.cast("string"), 2, "0")

        text = F.concat_ws(":", days, two(idiv(rest, 3600)), two(idiv(rest, 60) % 60), two(rest % 60),
                           F.lpad((F.abs(total_ms) % 1000).cast("string"), 3, "0"))
        return F.when(total_ms.isNotNull(), text)

    since_start = (F.unix_seconds(as_of) - F.unix_seconds(F.col("last_request_start"))) * 1000
    return F.when(F.year("last_request_start") == 1900, F.lit(None).cast("string")).otherwise(
        F.coalesce(fmt(F.col("elapsed_ms")), fmt(since_start))
    )


def session_view(snapshots: DataFrame, jobs: DataFrame, sleeping: int = 0, live_plans: bool = False,
                 collector_program: str = COLLECTOR_PROGRAM) -> DataFrame:
    """The full per-session snapshot: elapsed time, reconciled blocker, database, running statement,
    current and top waits, tempdb use, transaction state, memory grant, plan parameters and job names.

    ``sleeping`` 0 keeps sessions with a running request or an edge to a blocker, 1 also those with open transactions, anything else all.
    The collector's own session and sessions without a host are left out. Waits, top waits and plan
    parameters are expressions over the same rows; only the blocker reconciliation, the edge's database
    and the job names need joins.
    """
    sessions = distinct_sessions(snapshots)
    pairs = blocking_pairs(sessions)
    blockers = resolve_blockers(sessions, pairs).select("row_id", F.col("blocking_session_id").alias("resolved_blocker"))
    edge_db = pairs.select(*CAPTURE, F.col("waiter_session_id").alias("session_id"), "blocker_database").dropDuplicates(
        [*CAPTURE, "session_id"])
    programs = attribute_to_jobs(sessions, jobs).select("row_id", F.col("program_name").alias("job_program"))
    s = (
        sessions.join(blockers, "row_id", "left")
        .join(edge_db, [*CAPTURE, "session_id"], "left")
        .join(programs, "row_id", "left")
    )
    # A session without a request is in no database but the one that its blocker's edge names.
    database = F.coalesce(F.when(F.col("request_id").isNotNull(), F.col("database_name")), F.col("blocker_database"))
    s = s.where(F.col("host_name").isNotNull() & (F.coalesce(F.col("program_name"), F.lit("")) != collector_program))
    if sleeping == 0:
        s = s.where(database.isNotNull())
    elif sleeping == 1:
        s = s.where(database.isNotNull() | (F.coalesce(F.col("open_tran"), F.lit(0)) >= 1))
    grant = F.when(F.col("requested_kb").isNotNull(), grant_state())
    return s.select(
        "row_id",
        *CAPTURE,
        elapsed_text(F.col("captured_at")).alias("elapsed_time"),
        "session_id",
        F.col("resolved_blocker").alias("blocking_session_id"),
        F.coalesce(database, F.lit("N/A")).alias("database_name"),
        F.when(F.col("sql_text").isNotNull(), statement_slice()).alias("query_text"),
        wait_info().alias("wait_info"),
        top_waits().alias("top_waits"),
        "status",
        "open_tran",
        isolation_label(F.col("isolation_level")).alias("isolation"),
        F.coalesce(F.col("job_program"), F.col("program_name")).alias("program_name"),
        "login_name",
        "host_name",
        "command",
        "cpu_ms",
        "logical_reads",
        "reads",
        "writes",
        tempdb_mb().alias("tempdb_mb"),
        "requested_kb",
        "granted_kb",
        "used_kb",
        grant.alias("grant_state"),
        plan_parameter_list(live_plans).alias("parameters"),
    )
