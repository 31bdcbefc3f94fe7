"""Replication operators and the managed backup task listing on hand-made catalog exports (made up for
the tests)."""
from fleetlens.operators import replication as REP
from tests.helpers import make, ts

T = ts("2026-12-30")


def test_only_secondary_replicas(spark):
    rows = lambda *r: make(spark, "availability_groups", [{"server": "s", "group_id": 1, **x} for x in r])
    groups = rows({"captured_at": T, "group_name": "AG1", "primary_replica": "node1"})
    replicas = rows({"replica_id": 1, "replica_server": "node1"}, {"replica_id": 2, "replica_server": "node2"})
    databases = rows({"group_database_id": 5, "database_name": "Sales"})
    state = {"captured_at": T, "replica_id": 2, "group_database_id": 5, "is_primary": False, "secondary_lag_s": 9}
    states = rows({**state, "replica_id": 1, "is_primary": True}, state, state, {**state, "replica_id": 3})
    got = REP.replica_status(groups, replicas, databases, states).collect()
    assert [(r.secondary_server, r.primary_server, r.secondary_lag_s) for r in got] == [("node2", "node1", 9)]


def test_log_shipping_health_labels(spark):
    names = ["a", "b", "c", "d", "gone"]
    rows = lambda of: make(spark, "log_shipping", [of(i, n) for i, n in enumerate(names)])
    latency = {"b": 61, "c": 60, "gone": 1}
    got = REP.log_shipping_health(
        rows(lambda i, n: {"server": "p", "primary_database": n}),
        rows(lambda i, n: {"server": "q", "secondary_id": i, "secondary_database": n}),
        rows(lambda i, n: {"server": "q", "secondary_id": i, "secondary_database": n, "primary_server": "p",
                           "last_restored_at": None if n == "a" else T, "last_restored_latency": latency.get(n)}),
        make(spark, "databases", [{"server": "p", "database_name": n} for n in names[:-1]])).collect()
    assert {r.primary_database: r.health_status for r in got} == {
        "a": REP.RESTORE_NOT_HAPPENING, "b": REP.RESTORE_LAGGING, "c": REP.HEALTHY, "d": REP.HEALTHY}


def test_mirroring_only_mirrored(spark):
    mirroring = make(spark, "databases", [{"server": "s", "database_id": 5, "mirroring_id": 1, "role": "PRINCIPAL"},
                                          {"server": "s", "database_id": 6}, {"server": "s", "database_id": 7, "mirroring_id": 2}])
    catalog = make(spark, "databases", [{"server": "s", "database_id": i, "database_name": n} for i, n in ((5, "Sales"), (6, "Other"))])
    assert [(r.database_name, r.role) for r in REP.mirroring_status(mirroring, catalog).collect()] == [("Sales", "PRINCIPAL")]
