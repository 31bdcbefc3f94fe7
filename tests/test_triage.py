"""Which sessions a triage shows, and the reconciled blockers, on hand-made captures and whole tables."""

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import sessions as S
from fleetlens.operators.triage import as_of_join, triage
from fleetlens.plans import sessions
from tests.helpers import make, ts
from tests.oracle import assert_same, duck

NOON = "2026-12-05 12:00:00"


def session(row_id, **columns):
    return {"row_id": row_id, "captured_at": ts(NOON), "server": "b", "session_id": 50 + row_id, "request_id": 0, "status": "running",
            "host_name": "h", "database_id": 7, "elapsed_ms": 90_000, "blocking_session_id": 0} | columns


def group(at, primary, server="b"):
    return {"server": server, "export": "group", "group_id": 1, "captured_at": ts(at), "primary_replica": primary}


def shown(spark, rows, groups, connections="READ_ONLY"):
    replica = {"server": "b", "export": "replica", "replica_id": 3, "replica_server": "b", "secondary_connections": connections}
    databases = [{"server": "b", "export": "catalog", "database_id": 7, "replica_id": 3}, {"server": "b", "export": "catalog", "database_id": 8}]
    found = triage(make(spark, "session_snapshots", rows), make(spark, "agent_jobs", []), make(spark, "databases", databases),
                   make(spark, "availability_groups", [replica, *groups]), elapsed_s=60)
    return {r.row_id for r in found.collect()}


def test_requests_in_read_intent_secondaries(spark):
    rows = [session(1), session(2, database_id=8), session(3, database_id=None), session(4, server="a"),
            session(5, captured_at=ts("2026-12-05 14:00:00")), session(6, captured_at=ts("2026-12-05 14:00:01"))]
    failover = [group("2026-12-05 11:00:00", "a"), group("2026-12-05 14:00:00", "b"), group("2026-12-05 11:30:00", "b", server="a")]
    assert shown(spark, rows, failover) == {2, 3, 4, 5, 6}
    assert shown(spark, rows, []) == {2, 3, 4}
    assert shown(spark, rows, [group("2026-12-05 12:00:00", None)]) == {2, 3, 4}
    assert shown(spark, rows, failover[:1], "ALL") == {1, 2, 3, 4, 5, 6}
    second_group = group("2026-12-05 11:00:00", "b") | {"group_id": 2}
    assert shown(spark, rows, [failover[0], second_group]) == {1, 2, 3, 4, 5, 6}


def test_idle_sessions_show_only_as_blockers(spark):
    idle = dict(request_id=None, status="sleeping", database_id=8)
    rows = [session(1, **idle), session(2, **idle), session(3, **idle, blocking_session_id=53), session(4, host_name=None),
            session(5, elapsed_ms=100, blocking_session_id=51), session(6, elapsed_ms=None),
            session(7, elapsed_ms=1, server="a", blocking_session_id=52)]
    assert shown(spark, rows, []) == {1}


def test_as_of_join_takes_the_latest_state(spark):
    moments = spark.createDataFrame([("a", 5), ("a", 5), ("a", 1), ("b", 9), ("c", 9)], "k string, t int")
    states = spark.createDataFrame([("a", 2, "x"), ("a", 5, "y"), ("a", 6, "z"), ("b", 3, "w"), ("b", 10, "v")], "k string, t int, s string")
    assert sorted(map(tuple, as_of_join(moments, states, ["k"], "t", "s").collect())) == [
        ("a", 1, None), ("a", 5, "y"), ("b", 9, "w"), ("c", 9, None)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_triage_of_all_sessions(spark, folder, request):
    base = request.getfixturevalue(folder)
    found = sessions.session_triage(spark, base)
    assert_same(found, base, sessions.TRIAGED_SESSIONS_SQL, [c[0] for c in duck(base).sql(sessions.TRIAGED_SESSIONS_SQL).description])
    rows = {r.row_id: r for r in found.collect()}
    parts = {"program_name": sessions.job_sessions, "statement": sessions.active_statement_text, "wait_info": sessions.session_current_waits,
             "parameters": sessions.plan_parameters, "tempdb_mb": sessions.tempdb_allocations, "isolation": sessions.transaction_isolation,
             "grant_state": sessions.memory_grant_status}
    for column, job in parts.items():
        whole = {r.row_id: r[column] for r in job(spark, base).select("row_id", column).collect()}
        assert all(r[column] == whole.get(i) for i, r in rows.items()), column


def test_resolved_blockers(spark):
    rows = [session(1, blocking_session_id=52), session(2), session(3, blocking_session_id=99), session(4, blocking_session_id=54),
            session(5, blocking_session_id=-2), session(6, server="a", session_id=51)]
    table = S.distinct_sessions(make(spark, "session_snapshots", rows))
    got = {r.row_id: r.blocking_session_id for r in S.resolve_blockers(table, S.blocking_pairs(table)).collect()}
    # The edge's blocker for its waiter, the request's own blocker without an edge, and nothing for the blocker itself.
    assert got == {1: 52, 2: None, 3: 99, 4: 54, 5: -2, 6: None}
