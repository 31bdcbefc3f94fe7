"""Session snapshot jobs: blocking edges, chains and trees, statements, waits, tempdb, transactions,
memory grants, job attribution, plan parameters, minimum filters, final observations, distinct batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_timestamp, ts_lit
from fleetlens.operators import sessions as S
from fleetlens.operators.triage import triage
from fleetlens.sources.sinks import append_by_day, write_version
from fleetlens.sources.tables import read_table


def _snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "session_snapshots")


def blocking_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-hop blocking edges of every capture with the blocker's context and the waiter's wait, CPU and IO."""
    return S.blocking_pairs(S.distinct_sessions(_snapshots(spark, base_dir)))


def blocking_chain_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every blocked session, the head of its blocking chain, the depth, and whether the chain ends, loops
    or leaves the capture."""
    return S.blocking_chain_roots(S.distinct_sessions(_snapshots(spark, base_dir)))


def blocking_tree_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per capture and head blocker: sessions blocked directly or through chains, the deepest chain and their
    total wait."""
    sessions = S.distinct_sessions(_snapshots(spark, base_dir))
    return S.blocking_tree_impact(S.blocking_chain_roots(sessions), sessions)


def resolve_blockers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One reconciled blocking session id per captured session."""
    sessions = S.distinct_sessions(_snapshots(spark, base_dir))
    return S.resolve_blockers(sessions, S.blocking_pairs(sessions))


def active_statement_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The running statement of each captured request, cut from its batch by UTF-16 offsets."""
    return S.active_statements(_snapshots(spark, base_dir))


def session_current_waits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each captured session's current waits as 'TYPE (max ms)' entries, or its last wait."""
    return S.current_waits(_snapshots(spark, base_dir))


def top_session_waits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each captured session's top five wait types above 5 ms with their maximum."""
    return S.top_session_waits(_snapshots(spark, base_dir))


def tempdb_allocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net tempdb allocation in MB of each captured request."""
    return S.tempdb_allocations(_snapshots(spark, base_dir))


def transaction_isolation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open transactions and the isolation level label of each captured session."""
    return S.transaction_state(_snapshots(spark, base_dir))


def memory_grant_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requested, granted, used and ideal memory of each request with a grant request, and whether it was
    granted in full."""
    return S.memory_grants(_snapshots(spark, base_dir))


def job_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Program names of agent job-step sessions with the job's name in place of its hex id."""
    return S.attribute_to_jobs(_snapshots(spark, base_dir), read_table(spark, base_dir, "agent_jobs"))


def plan_parameters(spark: SparkSession, base_dir: str, live: bool = False) -> DataFrame:
    """The distinct compiled (and for live plans, runtime) parameters of each captured plan."""
    return S.plan_parameters(_snapshots(spark, base_dir), live=live)


def filtered_sessions(spark: SparkSession, base_dir: str, elapsed_s=60, logical_reads=1_000_000,
                      sort: str = "elapsed_ms", descending: bool = True, **minimums) -> DataFrame:
    """Captured sessions meeting any set minimum, ordered by ``sort`` (elapsed time, longest first, by
    default)."""
    out = S.filter_sessions(_snapshots(spark, base_dir), elapsed_s=elapsed_s, logical_reads=logical_reads, **minimums)
    if sort != "elapsed_ms":
        keyed = _snapshots(spark, base_dir).select("row_id", F.col(sort).alias("_sort"))
        out = out.join(keyed, "row_id")
        key = F.col("_sort")
    else:
        key = F.col("elapsed_ms")
    ordered = out.orderBy(key.desc_nulls_last() if descending else key.asc_nulls_last(), "row_id")
    return ordered.drop("_sort") if sort != "elapsed_ms" else ordered


def session_triage(spark: SparkSession, base_dir: str, elapsed_s=60, logical_reads=1_000_000, sort: str = "elapsed_ms",
                   descending: bool = True, **minimums) -> DataFrame:
    """The sessions worth a look in every capture: what runs, who blocks it, what it waits for and what it uses. Requests in
    read-intent secondaries are left out."""
    tables = (read_table(spark, base_dir, t) for t in ("agent_jobs", "databases", "availability_groups"))
    found = triage(_snapshots(spark, base_dir), *tables, elapsed_s=elapsed_s, logical_reads=logical_reads, **minimums)
    key = F.col(sort)
    return found.orderBy(key.desc_nulls_last() if descending else key.asc_nulls_last(), "row_id")


def snapshot_final_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last observation of each running statement in the snapshot history, with counters in MB."""
    return S.final_observations(_snapshots(spark, base_dir))


def statement_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each statement costs the fleet, with runs that differ only in literals, case or spacing together."""
    return S.statement_load(_snapshots(spark, base_dir)).orderBy(F.desc("elapsed_ms"), "pattern")


def approx_distinct_statements(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct batch texts per server and UTC day (HyperLogLog++, ``rsd`` relative error)."""
    s = _snapshots(spark, base_dir).where(F.col("sql_text").isNotNull())
    return s.groupBy("server", F.to_date("captured_at").alias("day")).agg(
        F.approx_count_distinct("sql_text", rsd).alias("statements")
    )


def session_snapshot_view(spark: SparkSession, base_dir: str, sleeping: int = 0) -> DataFrame:
    """The full formatted per-session snapshot of every capture."""
    return S.session_view(_snapshots(spark, base_dir), read_table(spark, base_dir, "agent_jobs"), sleeping=sleeping)


def session_history_logging(spark: SparkSession, base_dir: str) -> DataFrame:
    """The snapshot rows a logging run appends: the full view stamped with each capture time."""
    view = S.session_view(_snapshots(spark, base_dir), read_table(spark, base_dir, "agent_jobs"), sleeping=2)
    return view.withColumn("check_date", F.col("captured_at"))


def log_session_history(spark: SparkSession, snapshot: DataFrame, history_path: str, captured_at=None,
                        as_of=None, keep_days: int = 3, server: str | None = None) -> None:
    """Append a snapshot to the history under an overridable capture time, then write the expired-free
    history as a new version.

    Columns added to the snapshot later are new nullable columns: older rows read them as NULL
    (schemas are merged on read). Expiry keeps ``keep_days`` days before ``as_of`` for one server or all.
    """
    stamped = snapshot if captured_at is None else snapshot.withColumn("check_date", ts_lit(captured_at))
    append_by_day(stamped, f"{history_path}/rows", ["server", "row_id", "check_date"], "check_date")
    if as_of is not None:
        # Every expiry is recorded, so rows that an earlier one removed for another server stay away.
        new = spark.createDataFrame([(server, as_timestamp(as_of).isoformat(), keep_days)], "server string, as_of string, keep_days int")
        new.coalesce(1).write.mode("append").parquet(f"{history_path}/expiries")
        history = spark.read.option("mergeSchema", "true").parquet(f"{history_path}/rows")
        cutoff = F.max(F.date_sub(F.to_date(F.to_timestamp("as_of")), F.col("keep_days")).cast("timestamp"))
        past = spark.read.parquet(f"{history_path}/expiries").groupBy("server").agg(cutoff.alias("_cutoff"))
        everywhere = past.where("server is null").select(F.col("_cutoff").alias("_all")).agg(F.max("_all").alias("_all"))
        kept = history.join(past.where("server is not null"), "server", "left").join(F.broadcast(everywhere))
        old = F.coalesce(F.col("check_date") < F.greatest("_cutoff", "_all"), F.lit(False))
        write_version(kept.where(~old).select(*history.columns), f"{history_path}/expired")


_DISTINCT = """
d AS (
    SELECT * FROM session_snapshots
    QUALIFY row_number() OVER (PARTITION BY server, captured_at, session_id ORDER BY row_id) = 1
)"""

# One-hop edges from a self-join of each capture's distinct sessions.
BLOCKING_PAIRS_SQL = "WITH" + _DISTINCT + """
SELECT w.server, w.captured_at, b.session_id AS blocker_session_id, w.session_id AS waiter_session_id,
    b.database_name AS blocker_database, b.last_request_start AS blocker_last_batch, b.open_tran AS blocker_open_tran,
    b.sql_handle AS blocker_sql_handle, w.wait_type AS waiter_wait_type, w.wait_ms AS waiter_wait_ms,
    w.cpu_ms AS waiter_cpu_ms, w.reads + w.writes AS waiter_io
FROM d w JOIN d b ON b.server = w.server AND b.captured_at = w.captured_at AND b.session_id = w.blocking_session_id
WHERE w.blocking_session_id > 0 AND w.blocking_session_id <> w.session_id
"""

# Chain walk with a recursive CTE that carries the visited path.
BLOCKING_CHAIN_ROOTS_SQL = "WITH RECURSIVE" + _DISTINCT + """,
s AS (
    SELECT server, captured_at, session_id, blocking_session_id AS b,
        coalesce(blocking_session_id > 0 AND blocking_session_id <> session_id, false) AS blocked
    FROM d
), walk AS (
    SELECT server, captured_at, session_id AS start, session_id AS cur, [session_id] AS visited, 0 AS depth,
        CAST(NULL AS VARCHAR) AS status, CAST(NULL AS INTEGER) AS head
    FROM s WHERE blocked
    UNION ALL
    SELECT w.server, w.captured_at, w.start, c.b AS cur, list_append(w.visited, c.b), w.depth + 1,
        CASE WHEN n.session_id IS NULL THEN 'ABSENT' WHEN list_contains(w.visited, c.b) THEN 'CYCLE'
             WHEN NOT n.blocked THEN 'HEAD' END,
        CASE WHEN n.session_id IS NULL THEN c.b WHEN list_contains(w.visited, c.b) THEN NULL
             WHEN NOT n.blocked THEN c.b END
    FROM walk w
    JOIN s c ON c.server = w.server AND c.captured_at = w.captured_at AND c.session_id = w.cur
    LEFT JOIN s n ON n.server = w.server AND n.captured_at = w.captured_at AND n.session_id = c.b
    WHERE w.status IS NULL
)
SELECT server, captured_at, start AS session_id, head AS head_session_id, CAST(depth AS INTEGER) AS depth, status
FROM walk WHERE status IS NOT NULL
"""

# Head blockers with the sessions whose chains end at them.
BLOCKING_TREE_IMPACT_SQL = (
    "WITH roots AS (" + BLOCKING_CHAIN_ROOTS_SQL.replace("WITH RECURSIVE", "WITH RECURSIVE", 1) + "), " + _DISTINCT + """
SELECT r.server, r.captured_at, r.head_session_id, bool_or(r.status = 'HEAD') AS head_present,
    count(*) AS blocked_sessions, CAST(max(r.depth) AS INTEGER) AS max_depth,
    CAST(sum(coalesce(d.wait_ms, 0)) AS BIGINT) AS total_wait_ms
FROM roots r LEFT JOIN d ON d.server = r.server AND d.captured_at = r.captured_at AND d.session_id = r.session_id
WHERE r.status IN ('HEAD', 'ABSENT')
GROUP BY ALL
"""
)

# Net tempdb pages of each request in MB, rounded half away from zero.
TEMPDB_ALLOCATIONS_SQL = """
WITH n AS (
    SELECT row_id, server, captured_at, session_id,
        CAST((tempdb_user_alloc - tempdb_user_dealloc) + (tempdb_internal_alloc - tempdb_internal_dealloc) AS HUGEINT) * 8 * 100 AS v
    FROM session_snapshots WHERE request_id IS NOT NULL
)
SELECT row_id, server, captured_at, session_id,
    CAST(CAST(sign(v) * ((abs(v) * 2 + 1024) // 2048) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS tempdb_mb
FROM n
"""

# Isolation level labels.
TRANSACTION_ISOLATION_SQL = """
SELECT row_id, server, captured_at, session_id, open_tran,
    CASE isolation_level WHEN 0 THEN 'Unspecified' WHEN 1 THEN 'Read Uncommitted' WHEN 2 THEN 'Read Committed'
        WHEN 3 THEN 'Repeatable Read' WHEN 4 THEN 'Serializable' WHEN 5 THEN 'Snapshot'
        ELSE 'WHAT HAVE YOU DONE?' END AS isolation
FROM session_snapshots
"""

# Grant state of every request that asked for memory.
MEMORY_GRANT_STATUS_SQL = """
SELECT row_id, server, captured_at, session_id, requested_kb, granted_kb, used_kb, ideal_kb,
    CASE WHEN granted_kb IS NULL THEN 'N/A' WHEN granted_kb < requested_kb THEN 'Query Granted Less Than Query Requested'
         ELSE 'Memory Request Granted' END AS grant_state
FROM session_snapshots WHERE requested_kb IS NOT NULL
"""

# Program names with the job's storage-order hex id replaced by its quoted name.
JOB_SESSIONS_SQL = """
WITH j AS (
    SELECT server, name, upper(
        substr(g, 7, 2) || substr(g, 5, 2) || substr(g, 3, 2) || substr(g, 1, 2) || substr(g, 11, 2) || substr(g, 9, 2)
        || substr(g, 15, 2) || substr(g, 13, 2) || substr(g, 17, 16)) AS hex
    FROM (SELECT server, name, upper(replace(replace(replace(job_id, '-', ''), '{', ''), '}', '')) AS g FROM agent_jobs)
)
SELECT s.row_id, s.server, s.captured_at, s.session_id,
    CASE WHEN j.name IS NOT NULL
         THEN substr(s.program_name, 1, 29) || '"' || j.name || '"' || substr(s.program_name, 64)
         ELSE s.program_name END AS program_name
FROM session_snapshots s LEFT JOIN j ON j.server = s.server AND j.hex = upper(substr(s.program_name, 32, 32))
"""

# Default minimums: a minute elapsed or a million logical reads.
FILTERED_SESSIONS_SQL = """
SELECT row_id, server, captured_at, session_id, elapsed_ms
FROM session_snapshots
WHERE coalesce(elapsed_ms, 0) // 1000 >= 60 OR coalesce(logical_reads, 0) >= 1000000
"""

# Highest row id per statement key, NULL keys grouped together.
SNAPSHOT_FINAL_OBSERVATIONS_SQL = """
WITH l AS (
    SELECT * FROM session_snapshots
    QUALIFY row_number() OVER (PARTITION BY server, session_id, database_name, last_request_start, start_time, sql_handle
                               ORDER BY row_id DESC) = 1
)
SELECT row_id, server, session_id, database_name, captured_at, start_time, substr(sql_text, 1, 1000) AS text_snippet,
    CAST(CAST((CAST(logical_reads AS HUGEINT) * 800 * 2 + 1024) // 2048 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS logical_reads_mb,
    CAST(CAST((CAST(reads AS HUGEINT) * 800 * 2 + 1024) // 2048 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS reads_mb,
    CAST(CAST((CAST(writes AS HUGEINT) * 800 * 2 + 1024) // 2048 AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) AS writes_mb
FROM l
"""

# The rows that a triage keeps, with an as-of join to the group captures.
TRIAGED_SESSIONS_SQL = """
WITH heavy AS (
    SELECT * FROM session_snapshots
    WHERE (coalesce(elapsed_ms, 0) // 1000 >= 60 OR coalesce(logical_reads, 0) >= 1000000) AND host_name IS NOT NULL
), primaries AS (
    SELECT server, captured_at, coalesce(bool_or(primary_replica = server), false) AS is_primary
    FROM availability_groups WHERE export = 'group' GROUP BY ALL
), hidden AS (
    SELECT h.row_id FROM heavy h ASOF LEFT JOIN primaries p ON p.server = h.server AND p.captured_at <= h.captured_at
    WHERE h.request_id IS NOT NULL AND NOT coalesce(p.is_primary, false) AND EXISTS (
        SELECT 1 FROM databases d JOIN availability_groups r ON r.server = d.server AND r.replica_id = d.replica_id
        WHERE d.server = h.server AND d.database_id = h.database_id AND r.export = 'replica' AND r.replica_server = r.server
            AND r.secondary_connections = 'READ_ONLY')
)
SELECT row_id, server, captured_at, session_id, status, login_name, host_name, database_name, elapsed_ms,
    nullif(blocking_session_id, 0) AS blocked_by, wait_resource, open_tran, cpu_ms, logical_reads, reads, writes, requested_kb
FROM heavy h
WHERE row_id NOT IN (SELECT row_id FROM hidden) AND (request_id IS NOT NULL OR EXISTS (
    SELECT 1 FROM session_snapshots w WHERE w.server = h.server AND w.captured_at = h.captured_at
        AND w.blocking_session_id = h.session_id AND w.blocking_session_id > 0 AND w.session_id <> h.session_id))
"""
