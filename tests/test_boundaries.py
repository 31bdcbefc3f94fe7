"""Hand-made rows on both sides of each threshold, with NULLs, ties, repeats and empty inputs.

Every row here is made up for the tests, including the deliberately malformed lines, plans and durations.
"""

from decimal import Decimal

from pyspark.sql import functions as F

from fleetlens.functions.columns import parse_hms, size_label, statement_slice
from fleetlens.operators import jobs as J
from fleetlens.operators import metrics as M
from fleetlens.operators import queries as Q
from fleetlens.operators import retention as R
from fleetlens.operators import sessions as S
from fleetlens.operators import waits as W
from tests.helpers import make, ts

AS_OF = "2026-12-31 00:00:00"


def waits_rows(values, server="s1", at="2026-12-30 10:00:00"):
    return [
        {"server": server, "captured_at": ts(at), "wait_type": t, "wait_ms": v, "signal_ms": v // 10, "task_count": 1,
         "ingested_at": ts(at)}
        for t, v in values
    ]


def test_crossing_row_stays_and_exact_cut(spark):
    rows = waits_rows([("A", 9000), ("B", 990), ("C", 9), ("D", 1)])
    out = W.top_waits(W.wait_counter_deltas(make(spark, "wait_stats", rows))).orderBy("wait_type").collect()
    assert [r.wait_type for r in out] == ["A", "B"]
    assert out[0].pct == Decimal("90.00") and out[1].pct == Decimal("9.90")


def test_idle_types_zero_counts_padding_and_copies(spark):
    rows = waits_rows([("SLEEP_TASK", 5000), ("X   ", 100), ("Y", 50)])
    rows.append(dict(rows[1]))
    rows[2]["task_count"] = 0
    deltas = W.wait_counter_deltas(make(spark, "wait_stats", rows))
    assert deltas.count() == 3
    out = W.top_waits(deltas).collect()
    assert [(r.wait_type, r.pct, r.wait_count) for r in out] == [("X", Decimal("100.00"), 1)]


def test_restart_counts_as_itself(spark):
    rows = waits_rows([("A", 100)], at="2026-12-30 10:00:00") + waits_rows([("A", 250)], at="2026-12-30 11:00:00")
    rows += waits_rows([("A", 40)], at="2026-12-30 12:00:00")
    got = W.wait_counter_deltas(make(spark, "wait_stats", rows)).orderBy("captured_at").collect()
    assert [(r.wait_ms, r.restarted) for r in got] == [(100, True), (150, False), (40, True)]


def test_seeded_deltas_equal_full_history(spark):
    rows = []
    for h, v in enumerate([100, 300, 350, 20, 80]):
        rows += waits_rows([("A", v), ("B", 2 * v)], at=f"2026-12-30 {10 + h:02d}:00:00")
    w = make(spark, "wait_stats", rows)
    full = W.wait_counter_deltas(w).where(F.col("captured_at") >= ts("2026-12-30 12:00:00"))
    seeded = W.wait_counter_deltas(w, since="2026-12-30 12:00:00")
    assert sorted(full.collect()) == sorted(seeded.collect())


def test_wait_grade_boundaries(spark):
    rows = [("s", ts("2026-12-30 10:00:00"), Decimal(cpu), Decimal(0), Decimal(log), Decimal(mem), Decimal(0), Decimal(0))
            for cpu, log, mem in [("40", "0", "0"), ("40.01", "0", "0"), ("0", "20", "0"), ("0", "0", "0.01"), ("19.99", "0", "0")]]
    prof = spark.createDataFrame(rows, "server string, hour timestamp, cpu decimal(10,2), data_io decimal(10,2), "
                                       "log_io decimal(10,2), memory decimal(10,2), lock decimal(10,2), network decimal(10,2)")
    got = [r.overall for r in W.grade_waits(prof).collect()]
    assert got == ["WATCH", "ACTION", "ACTION", "WATCH", "OK"]


def counter(server, at, obj, name, value, inst=""):
    return {"server": server, "captured_at": ts(at), "object_name": obj, "counter_name": name, "instance_name": inst,
            "value": value, "ingested_at": ts(at)}


def test_cpu_summary_example_and_empty_server(spark):
    rows = []
    for i, total in enumerate([10, 91, 91, 11]):
        at = f"2026-12-30 0{i}:00:00"
        rows.append(counter("s1", at, "SQLServer:Scheduler Monitor", "SQL Process Utilization", total - 1))
        rows.append(counter("s1", at, "  MSSQL$X:Scheduler Monitor  ", " other process utilization ", 1))
    rows.append(counter("s1", "2026-12-30 05:00:00", "SQLServer:Scheduler Monitor", "SQL Process Utilization", 99))
    servers = make(spark, "servers", [{"server": "s1"}, {"server": "s2"}])
    got = {r.server: r for r in M.cpu_summary(M.cpu_samples(make(spark, "perf_counters", rows)), servers, AS_OF).collect()}
    assert (got["s1"].min_cpu, got["s1"].max_cpu, got["s1"].avg_cpu, got["s1"].peak_count) == (10, 91, 50, 2)
    assert (got["s2"].max_cpu, got["s2"].peak_count) == (None, 0)


def test_ple_floor_and_node_rows(spark):
    rows = [counter("s1", "2026-12-30 01:00:00", "SQLServer:Buffer Manager", "Page life expectancy", 299),
            counter("s1", "2026-12-30 02:00:00", "SQLServer:Buffer Manager", "Page life expectancy", 300),
            counter("s1", "2026-12-30 02:00:00", "SQLServer:Buffer Manager", "Page life expectancy", 300),
            counter("s1", "2026-12-30 03:00:00", "SQLServer:Buffer Node", "Page life expectancy", 1, "000")]
    ple = M.page_life_samples(make(spark, "perf_counters", rows))
    assert ple.count() == 2
    got = M.ple_summary(ple, make(spark, "servers", [{"server": "s1"}]), AS_OF).first()
    assert (got.below_floor, got.avg_ple) == (1, 299)


def test_size_labels(spark):
    df = spark.createDataFrame([(None,), (Decimal("1023.99"),), (Decimal("1024.00"),), (Decimal("1536.01"),)], "s decimal(38,2)")
    assert [r[0] for r in df.select(size_label("s")).collect()] == ["—", "1023.99 MB", "1.00 GB", "1.50 GB"]


def test_packed_job_times(spark):
    hist = make(spark, "job_history", [{"instance_id": 1, "server": "s", "job_id": "J", "step_id": 0, "run_status": 1,
                                        "run_date": 20240105, "run_time": 705, "run_duration": 130, "message": "m"},
                                       {"instance_id": 2, "server": "s", "job_id": "K", "step_id": 0, "run_status": 9,
                                        "run_date": 20240230, "run_time": 0, "run_duration": 250000, "message": "m"}])
    jobs = make(spark, "agent_jobs", [{"job_id": "J", "server": "s", "name": "j", "is_deleted": True},
                                      {"job_id": "K", "server": "s", "name": "k", "is_deleted": False}])
    got = {r.job_id: r for r in J.latest_outcomes(hist, jobs).collect()}
    assert got["J"].run_at.strftime("%Y-%m-%d %H:%M:%S") == "2024-01-05 00:07:05" and got["J"].duration_s == 90
    assert got["K"].run_at is None and got["K"].run_status is None and got["K"].duration_s == 25 * 3600


def test_maintenance_rows_without_runs(spark):
    servers = make(spark, "servers", [{"server": "a"}, {"server": "b"}])
    cmds = make(spark, "command_log", [{"id": 1, "server": "a", "command_type": "ALTER_INDEX", "command": "x",
                                        "database_name": "d", "started_at": ts("2026-12-30 05:00:00"), "ended_at": None}])
    got = sorted((r.server, r.item, r.status) for r in J.maintenance_coverage(cmds, servers, AS_OF).collect())
    assert got == [("a", "ALTER_INDEX", "DONE"), ("a", "UPDATE_STATISTICS", "NOT DONE"),
                   ("b", "ALTER_INDEX", "NOT DONE"), ("b", "UPDATE_STATISTICS", "NOT DONE")]


def test_long_query_first_sighting_and_durations(spark):
    log = make(spark, "query_log", [
        {"logged_at": ts("2026-12-30 01:00:00"), "server": "s", "kind": "long_query", "session_id": 1,
         "database_name": "d", "sql_text": "q", "duration": "00:04:59"},
        {"logged_at": ts("2026-12-30 02:00:00"), "server": "s", "kind": "long_query", "session_id": 1,
         "database_name": "d", "sql_text": "q", "duration": "00:30:00"},
        {"logged_at": ts("2026-12-30 02:00:00"), "server": "s", "kind": "long_query", "session_id": 2,
         "database_name": None, "sql_text": None, "duration": "1:61:00"},
        {"logged_at": ts("2026-12-30 03:00:00"), "server": "s", "kind": "long_query", "session_id": 3,
         "database_name": "d", "sql_text": "r", "duration": "100:00:00"},
    ])
    servers = make(spark, "servers", [{"server": "s"}, {"server": "t"}])
    got = {r.server: r for r in Q.long_query_histogram(log, servers, AS_OF).collect()}
    s = got["s"]
    assert (s.under_5_min, s.over_25_min, s.total) == (1, 1, 3)
    assert s.under_5_min + s.from_5_to_10_min + s.from_10_to_25_min + s.over_25_min + 1 == s.total
    assert got["t"].total == 0


def test_head_blocker_grades_and_maintenance(spark):
    def row(sid, dur, n, text="select 1", at="2026-12-30 01:00:00"):
        return {"logged_at": ts(at), "server": "s", "kind": "head_blocker", "session_id": sid, "sql_text": text,
                "duration": dur, "blocked_count": n}

    log = make(spark, "query_log", [row(1, "00:09:59", 1), row(2, "00:00:10", 5), row(3, "00:30:00", 9, "create\nunique INDEX x"),
                                    row(4, None, 1), row(5, "00:01:00", 1, None)])
    got = {r.session_id: r.status for r in Q.head_blocker_status(log, AS_OF).collect()}
    assert got == {1: "WATCH", 2: "ACTION REQUIRED", 4: "OK"}


def test_duration_parse(spark):
    df = spark.createDataFrame([("00:04:59",), ("25:00:00",), ("1:60:00",), ("ab",), (None,), ("123:05:07",)], "d string")
    assert [r[0] for r in df.select(parse_hms("d")).collect()] == [299, 90000, None, None, None, 123 * 3600 + 307]


def test_statement_slices_utf16(spark):
    df = spark.createDataFrame(
        [("abcdef", 2, 6), ("abcdef", 2, -1), ("abcdef", 2, None), ("a😀bc", 6, -1), ("a😀bc", 2, 4), ("abc", 4, 2), ("a😀b", 4, 6)],
        "sql_text string, stmt_start int, stmt_end int",
    )
    got = [r[0] for r in df.select(statement_slice()).collect()]
    assert got == ["bcd", "bcdef", "abcdef", "bc", "😀", "", "b"]


def snap(row_id, sid, blocker, at="2026-12-30 10:00:00", **kw):
    base = {"row_id": row_id, "captured_at": ts(at), "server": "s", "session_id": sid, "blocking_session_id": blocker,
            "status": "suspended", "cpu_ms": 1, "database_name": "d", "isolation_level": 2, "last_request_start": ts(at),
            "last_wait_type": "X", "logical_reads": 0, "login_name": "l", "login_time": ts(at), "open_tran": 0,
            "reads": 1, "writes": 2, "wait_ms": 10}
    base.update(kw)
    return base


def test_blocking_chains_heads_cycles_and_absent(spark):
    rows = [snap(1, 10, 0), snap(2, 11, 10), snap(3, 12, 11), snap(4, 20, 21), snap(5, 21, 20), snap(6, 30, 99),
            snap(7, 40, 40), snap(8, 41, -2), snap(9, 12, 11)]
    sessions = S.distinct_sessions(make(spark, "session_snapshots", rows))
    got = {r.session_id: (r.head_session_id, r.depth, r.status) for r in S.blocking_chain_roots(sessions).collect()}
    assert got == {11: (10, 1, "HEAD"), 12: (10, 2, "HEAD"), 20: (None, 2, "CYCLE"), 21: (None, 2, "CYCLE"),
                   30: (99, 1, "ABSENT")}
    impact = {r.head_session_id: (r.blocked_sessions, r.max_depth, r.head_present)
              for r in S.blocking_tree_impact(S.blocking_chain_roots(sessions), sessions).collect()}
    assert impact == {10: (2, 2, True), 99: (1, 1, False)}
    pairs = S.blocking_pairs(sessions).collect()
    assert sorted((p.blocker_session_id, p.waiter_session_id, p.waiter_io) for p in pairs) == [
        (10, 11, 3), (11, 12, 3), (20, 21, 3), (21, 20, 3)]


def test_waits_lists(spark):
    waits = [{"wait_type": "A", "wait_ms": 900}, {"wait_type": "B", "wait_ms": 6}, {"wait_type": "B", "wait_ms": 4},
             {"wait_type": "C", "wait_ms": 5}]
    rows = [snap(1, 60, 0, task_waits=waits), snap(2, 61, 0, status="sleeping", task_waits=waits),
            snap(3, 62, 0, task_waits=[], last_wait_type=" PAGEIOLATCH_SH ", wait_ms=7),
            snap(4, 63, 0, task_waits=None, wait_ms=None)]
    df = make(spark, "session_snapshots", rows)
    cur = {r.row_id: r.wait_info for r in S.current_waits(df).collect()}
    assert cur == {1: "A (900 ms) B (6 ms) C (5 ms) ", 2: None, 3: "PAGEIOLATCH_SH (7)", 4: None}
    top = {r.row_id: r.top_waits for r in S.top_session_waits(df).collect()}
    assert top == {1: "A (900 ms), B (6 ms)", 2: "A (900 ms), B (6 ms)"}


def test_job_attribution_storage_order(spark):
    job = "01234567-89AB-CDEF-0123-456789ABCDEF"
    hex_id = "67452301" + "AB89" + "EFCD" + "0123" + "456789ABCDEF"
    program = f"SQLAgent - TSQL JobStep (Job 0x{hex_id.lower()} : Step 1)"
    rows = [snap(1, 60, 0, program_name=program), snap(2, 61, 0, program_name="sqlcmd"), snap(3, 62, 0, program_name=None)]
    jobs = make(spark, "agent_jobs", [{"job_id": job, "server": "s", "name": "Nightly ", "is_deleted": False}])
    got = {r.row_id: r.program_name for r in S.attribute_to_jobs(make(spark, "session_snapshots", rows), jobs).collect()}
    assert got == {1: 'SQLAgent - TSQL JobStep (Job "Nightly " : Step 1)', 2: "sqlcmd", 3: None}


def test_plan_parameters_any_namespace(spark):
    plan = ('<p:ShowPlanXML xmlns:p="urn:x"><p:BatchSequence><p:Batch><p:Statements><p:StmtSimple><p:QueryPlan>'
            '<p:ParameterList><p:ColumnReference Column="@b" ParameterDataType="int" ParameterCompiledValue="(2)" '
            'ParameterRuntimeValue="(3)"/><p:ColumnReference Column="@a" ParameterDataType="int" ParameterCompiledValue="(1)"/>'
            '<p:ColumnReference Column="@a" ParameterDataType="int" ParameterCompiledValue="(1)"/>'
            '<p:ColumnReference Column="@c" ParameterDataType="int"/></p:ParameterList></p:QueryPlan></p:StmtSimple>'
            '</p:Statements></p:Batch></p:BatchSequence></p:ShowPlanXML>')
    df = make(spark, "session_snapshots", [snap(1, 60, 0, query_plan=plan), snap(2, 61, 0, query_plan="<ShowPlanXML/>")])
    got = {r.row_id: r.parameters for r in S.plan_parameters(df).collect()}
    assert got == {1: "@a {int}: (1), @b {int}: (2)", 2: None}
    live = {r.row_id: r.parameters for r in S.plan_parameters(df, live=True).collect()}
    assert live[1] == "@b {int}: (2) (Actual: (3))"


def test_filter_minimums_and_capture_blocking(spark):
    rows = [snap(1, 60, 0, elapsed_ms=60000), snap(2, 61, 0, elapsed_ms=59999), snap(3, 62, 60, wait_ms=2500),
            snap(4, 63, 60, wait_ms=1999, at="2026-12-30 11:00:00"), snap(5, 64, 0, elapsed_ms=None)]
    df = make(spark, "session_snapshots", rows)
    assert sorted(r.row_id for r in S.filter_sessions(df, elapsed_s=60).collect()) == [1]
    assert sorted(r.row_id for r in S.filter_sessions(df, blocking_s=2).collect()) == [1, 2, 3, 5]
    assert S.filter_sessions(df).count() == 5


def test_tempdb_negative_rounds_away_from_zero(spark):
    df = make(spark, "session_snapshots", [snap(1, 60, 0, request_id=1, tempdb_user_alloc=0, tempdb_user_dealloc=1,
                                                tempdb_internal_alloc=0, tempdb_internal_dealloc=0)])
    assert S.tempdb_allocations(df).first().tempdb_mb == Decimal("-0.01")


def test_archive_cutoff_clamps_month_end():
    assert R.archive_cutoff("2024-05-31 10:00:00").isoformat() == "2024-02-29T00:00:00+00:00"
    assert R.archive_cutoff("2027-03-15 00:00:00").isoformat() == "2026-12-15T00:00:00+00:00"


def test_archive_split_keeps_cutoff_and_null_rows(spark):
    lines = make(spark, "log_lines", [{"entry_id": 1, "server": "s", "source": "x", "text": "a", "logged_at": ts("2024-02-28 23:59:59")},
                                      {"entry_id": 2, "server": "s", "source": "x", "text": "b", "logged_at": ts("2024-02-29 00:00:00")},
                                      {"entry_id": 3, "server": "s", "source": "x", "text": "c", "logged_at": None},
                                      {"entry_id": 1, "server": "s", "source": "x", "text": "a", "logged_at": ts("2024-02-28 23:59:59")}])
    moved, kept = R.split_for_archive(lines, "logged_at", "2024-05-31 00:00:00")
    assert sorted(r.entry_id for r in moved.collect()) == [1, 1]
    assert sorted(r.entry_id for r in kept.collect()) == [2, 3]
    audit = R.archive_audit(moved, "logged_at", "r").collect()
    assert [(a.day.isoformat(), a.moved_rows) for a in audit] == [("2024-02-28", 2)]
    empty = R.archive_audit(moved.limit(0), "logged_at", "r").collect()
    assert [(a.day, a.moved_rows, a.comment) for a in empty] == [(None, 0, R.NOTHING_ARCHIVED)]


def test_blackout_window_edges(spark):
    hist = make(spark, "job_history", [{"instance_id": 1, "server": "s", "job_id": "J", "step_id": 0, "run_status": 4,
                                        "run_date": 20261231, "run_time": 50000, "run_duration": 0, "message": "m"}])
    jobs = make(spark, "agent_jobs", [{"job_id": "J", "server": "s", "name": "ARCHIVE - move old rows ", "is_deleted": False}])
    assert J.blackout_violations(hist, jobs, "2026-12-31 06:00:00").count() == 1
    assert J.blackout_violations(hist, jobs, "2026-12-31 06:00:01").count() == 0
    assert J.blackout_violations(hist, jobs, "2026-12-31 05:30:00").first().action == "STOP"


def test_service_uptime_day_boundaries(spark):
    servers = make(spark, "servers", [{"server": "s", "engine_status": "Running", "engine_started_at": ts("2026-12-30 23:59:00"),
                                       "agent_status": "running", "agent_started_at": None}])
    got = {r.service: r for r in M.service_uptime(servers, "2026-12-31 00:01:00").collect()}
    assert (got["engine"].uptime_days, got["engine"].flagged) == (1, False)
    assert (got["agent"].uptime_days, got["agent"].flagged) == (None, True)


def test_expire_history_one_server(spark):
    rows = [snap(1, 60, 0, at="2026-12-27 23:59:59"), snap(2, 61, 0, at="2026-12-28 00:00:00"),
            dict(snap(3, 62, 0, at="2026-12-01 00:00:00"), server="t")]
    kept = R.expire_history(make(spark, "session_snapshots", rows), AS_OF, 3, server="s")
    assert sorted(r.row_id for r in kept.collect()) == [2, 3]


def test_deltas_across_day_seams(spark):
    rows = waits_rows([("A", 100)], at="2026-12-29 23:59:00") + waits_rows([("A", 100)], at="2026-12-29 23:59:00")
    rows += waits_rows([("A", 160)], at="2026-12-30 00:01:00") + waits_rows([("A", 10)], at="2026-12-30 23:59:59")
    rows += waits_rows([("A", 30)], at="2027-01-04 00:00:00") + waits_rows([("A", 70)], at="2027-01-04 06:00:00")
    w = make(spark, "wait_stats", rows)
    got = [(r.wait_ms, r.restarted) for r in W.wait_counter_deltas(w).orderBy("captured_at").collect()]
    assert got == [(100, True), (60, False), (10, True), (20, False), (40, False)]
    seeded = [(r.wait_ms, r.restarted) for r in
              W.wait_counter_deltas(w, since="2026-12-30 12:00:00").orderBy("captured_at").collect()]
    assert seeded == [(10, True), (20, False), (40, False)]


def test_general_counter_sampler_and_read_only_exclusion(spark):
    rows = [counter("s1", "2026-12-30 01:00:00", "MSSQL$A:General Statistics ", "User Connections", 42),
            counter("s1", "2026-12-30 01:00:00", "MSSQL$A:General Statistics", "User Connections", 42)]
    got = M.sample_counter(make(spark, "perf_counters", rows), "general statistics", "user connections").collect()
    assert [(g.counter_name, g.value) for g in got] == [("user connections", 42)]
    snaps = make(spark, "session_snapshots", [snap(1, 60, 0, database_name="ro"), snap(2, 61, 0, database_name="rw")])
    ro = spark.createDataFrame([("s", "ro")], "server string, database_name string")
    assert [r.row_id for r in S.filter_sessions(snaps, read_only_dbs=ro).collect()] == [2]
