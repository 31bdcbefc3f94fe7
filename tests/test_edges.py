"""Values at the edges of what the jobs read: very large volumes, long durations, zones, empty fields, NULL keys."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from fleetlens.functions import columns as C
from fleetlens.operators import logs, sessions
from fleetlens.plans.sessions import log_session_history
from fleetlens.sources.sinks import append_by_day, current_version
from fleetlens.sources.tables import read_table


def test_ratios_of_very_large_volumes(spark):
    rows = [(10**15, 3 * 10**15), (-(10**18), 7 * 10**9), (5, 8), (2**62, 2**62), (None, 3)]
    df = spark.createDataFrame(rows, "n long, d long").select(C.round_ratio("n", "d", 4).alias("x"))
    assert [None if r.x is None else str(r.x) for r in df.collect()] == [
        "0.3333", "-142857142.8571", "0.6250", "1.0000", None]


def test_the_same_moment_in_other_zones(spark):
    same = ["2026-12-05 10:00:00", datetime(2026, 12, 5, 10), datetime(2026, 12, 5, 10, tzinfo=timezone.utc),
            datetime(2026, 12, 5, 15, 30, tzinfo=timezone(timedelta(hours=5, minutes=30))), "2026-12-05T05:00:00-05:00"]
    assert {C.as_timestamp(t).isoformat() for t in same} == {"2026-12-05T10:00:00+00:00"}
    got = spark.range(1).select(*[F.unix_seconds(C.ts_lit(t)).alias(f"t{i}") for i, t in enumerate(same)]).first()
    assert len(set(got)) == 1


def test_long_durations(spark):
    texts = ["00:00:05", "0000000000000000012:00:01", "123456789012345:00:00", "9" * 30 + ":00:00", "1:60:00", "", None]
    got = [r.s for r in spark.createDataFrame([(t,) for t in texts], "t string").select(C.parse_hms("t").alias("s")).collect()]
    assert got == [5, 43201, 123456789012345 * 3600, 10**15 * 3600, None, None, None]
    ms = (123 * 86400 + 3) * 1000 + 4
    row = spark.createDataFrame([(ms, datetime(2026, 1, 1))], "elapsed_ms long, last_request_start timestamp")
    assert row.select(sessions.elapsed_text(F.current_timestamp())).first()[0] == "123:00:00:03:004"


def test_empty_event_fields_are_fields(spark):
    # Made-up event lines.
    lines = ["12/05/2026 10:00:00 AM,MSSQL,", '"12/05/2026 10:00:00 AM","MSSQL","a, ""b"", c"', "12/05/2026 10:00:00 AM,MSSQL", None]
    rows = logs.parse_event_lines(spark.createDataFrame([(t,) for t in lines], "text string")).collect()
    assert [(r.fields_ok, r.message) for r in rows] == [(True, ""), (True, 'a, "b", c'), (False, None), (False, None)]


def test_a_rerun_appends_nothing_for_null_times(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (2, datetime(2026, 12, 5))], "entry_id long, logged_at timestamp")
    for _ in range(2):
        append_by_day(rows, str(tmp_path / "t"), ["entry_id"], "logged_at")
    assert spark.read.parquet(str(tmp_path / "t")).count() == 2


def test_expired_rows_of_each_server_stay_expired(spark, tmp_path):
    rows = spark.createDataFrame([(s, i, datetime(2026, 12, d)) for i, (s, d) in enumerate(
        (s, d) for s in "abc" for d in (1, 20))], "server string, row_id long, check_date timestamp")
    for server in ("a", "b"):
        log_session_history(spark, rows, str(tmp_path), as_of="2026-12-20 12:00:00", server=server)
    left = {(r.server, r.check_date.day) for r in current_version(spark, f"{tmp_path}/expired").collect()}
    assert left == {("a", 20), ("b", 20), ("c", 1), ("c", 20)}
    log_session_history(spark, rows, str(tmp_path), as_of="2026-12-20 12:00:00")
    assert current_version(spark, f"{tmp_path}/expired").count() == 3


def test_sleeping_modes_differ(spark, sf001):
    snapshots, jobs = read_table(spark, sf001, "session_snapshots"), read_table(spark, sf001, "agent_jobs")
    running, open_too, every = (
        {r.row_id for r in sessions.session_view(snapshots, jobs, sleeping=k).select("row_id").collect()} for k in (0, 1, 2))
    assert running < open_too < every
