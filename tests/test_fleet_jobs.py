"""Outages, job step digests, statement patterns and report colours on rows made up for the tests."""

import json
from datetime import timedelta

from pyspark.sql import functions as F

from fleetlens.operators import metrics as M
from fleetlens.operators import reports as R
from fleetlens.operators import sessions as S
from fleetlens.plans import jobs, sessions
from tests.helpers import make, ts


def test_outage_over_midnight_is_one(spark):
    start, states = ts("2026-12-30 23:50:00"), ["UP", "SQL SERVER DOWN", "SERVER DOWN", "SQL SERVER DOWN", "UP", "SQL SERVER DOWN"]
    probes = spark.createDataFrame([("s", start + timedelta(minutes=5 * i), x, x != "UP") for i, x in enumerate(states)],
                                   "server string, probed_at timestamp, status string, alert boolean")
    minutes = lambda t: t and (t - start.replace(tzinfo=None)).total_seconds() / 60
    got = [(minutes(r.started_at), minutes(r.last_failed_at), minutes(r.recovered_at), r.failed_probes, r.kind)
           for r in M.outages(probes).orderBy("started_at").collect()]
    assert got == [(5, 15, 20, 3, "SERVER DOWN"), (25, 25, None, 1, "SQL SERVER DOWN")]


def test_step_digests_hold_every_step_once(spark, sf001):
    month = timedelta(days=31)
    steps = jobs.job_step_log(spark, sf001, lookback=month).collect()
    digests = {r.server: r.digest for r in jobs.job_step_digest(spark, sf001, lookback=month).collect()}
    want = {s: [(r.job_name, r.status, r.message) for r in steps if r.server == s] for s in digests}
    got = {s: [(e["JobName"], e.get("RunStatus"), e["Message"]) for e in json.loads(d)["AgentJobLogs"]] if d[0] == "{" else []
           for s, d in digests.items()}
    assert got == want and any(want.values())


def test_statement_patterns(spark):
    cases = {
        "SELECT N'a''b', @p1 + 10;": "select n?, @p1 + ?",
        "  EXEC dbo.Load2\t\r\n 7, 'never closed": "exec dbo.load2 ?, ?",
        "select ''; ": "select ?",
        "SELECT 1+22,x3,#4,5e6 -- Ä": "select ?+?,x3,#4,?e6 -- Ä",
        "X '" + "it''s " * 50_000 + "' Y": "x ? y",
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    assert {r.s: r.p for r in df.select("s", S.statement_pattern(F.col("s")).alias("p")).collect()} == cases


def test_statement_load_counts_every_last_observation_once(spark, sf001):
    last = sessions.snapshot_final_observations(spark, sf001).select("row_id")
    n = sessions.active_statement_text(spark, sf001).join(last, "row_id").count()
    load = sessions.statement_load(spark, sf001).collect()
    assert sum(r.runs for r in load) == n and len({r.pattern for r in load}) == len(load)


def test_alarm_colours(spark):
    rows = spark.createDataFrame([("a", 95), ("a", 10)], "server string, pct int")
    section = R.Section("Volumes", rows, ["pct"], alarms={"pct": F.col("pct") > 90})
    text = R.html_reports([section], make(spark, "servers", [{"server": "a"}])).first().document
    assert f'background:{R.GRADE_COLOURS["ACTION"]}">95<' in text and f'background:{R.GRADE_COLOURS["OK"]}">10<' in text
