"""Sweeps over several runs: rows neither get lost nor repeated, whatever happens in between."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import sweeps as S
from fleetlens.plans import retention
from fleetlens.sources.layout import write_by_day
from fleetlens.sources.tables import read_table
from tests.helpers import make, ts
from tests.oracle import assert_same


def lines(spark, *rows):
    return make(spark, "log_lines", [{"entry_id": i, "server": "a", "source": "errorlog", "logged_at": t and ts(t), "text": "x"} for i, t in rows])


def contents(df):
    return Counter((r.entry_id, str(r.logged_at)) for r in df.collect())


def in_one_place(spark, source, root):
    """All rows, from the live table and the archive together."""
    return contents(S.live_rows(source, "logged_at", root, "log_lines")) + contents(S.read_archive(source, root, "log_lines"))


OLD = [(1, "2024-01-05 00:00:00"), (1, "2024-01-05 00:00:00"), (2, "2024-02-28 23:59:59"), (3, "2024-02-29 00:00:00"), (4, None),
       (5, "2024-04-02 10:00:00")]


def test_runs_follow_each_other(spark, tmp_path):
    root, source = str(tmp_path), lines(spark, *OLD)
    sweep = lambda rows, run, as_of: S.sweep_table(rows, "log_lines", "logged_at", root, run, as_of, finished_at="2024-09-01 00:00:00")
    sweep(source, "r1", "2024-05-31 00:00:00")
    sweep(source, "r2", "2024-05-31 12:00:00")
    assert contents(S.read_archive(source, root, "log_lines")) == contents(source.where("entry_id < 3"))
    assert {str(r.day): r.n for r in S.archived_days(source, "logged_at", root, "log_lines").collect()} == {
        "2024-01-05": 2, "2024-02-28": 1}
    # Two rows arrive for an archived day, and one for a day that no run has seen.
    source = lines(spark, *OLD, (6, "2024-01-05 08:00:00"), (1, "2024-01-05 00:00:00"), (7, "2023-12-24 18:00:00"))
    sweep(source, "r3", "2024-07-31 00:00:00")
    assert in_one_place(spark, source, root) == contents(source)
    # The owner of the storage has dropped the archived days; another row arrives for one of them.
    rest = lines(spark, (4, None), (5, "2024-04-02 10:00:00"), (8, "2024-01-05 09:00:00"))
    sweep(rest, "r4", "2024-08-31 00:00:00")
    assert in_one_place(spark, rest, root) == contents(source) + Counter({(8, "2024-01-05 09:00:00"): 1})
    moved = {r.run_id: (r.moved_rows, r.kept_rows) for r in S.read_ledger(spark, root).collect()}
    assert moved == {"r1": (3, 3), "r2": (0, 3), "r3": (5, 1), "r4": (1, 1)}


def test_stopped_run_goes_on(spark, tmp_path, monkeypatch):
    root, source = str(tmp_path), lines(spark, *OLD)
    args = (source, "log_lines", "logged_at", root, "r1", "2024-05-31 00:00:00")
    with monkeypatch.context() as m:
        m.setattr(S, "_record", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            S.sweep_table(*args)
    assert S.read_archive(source, root, "log_lines").count() == 0 and in_one_place(spark, source, root) == contents(source)
    for _ in range(2):
        S.sweep_table(*args)
        assert in_one_place(spark, source, root) == contents(source) and S.read_ledger(spark, root).count() == 1


def test_sweep_of_all_tables(spark, sf001, tmp_path):
    root = str(tmp_path)
    assert_same(retention.retention_sweep(spark, sf001, root=root), sf001, retention.RETENTION_SWEEP_SQL)
    again = retention.retention_sweep(spark, sf001, run_id="again", root=root)
    assert again.agg(F.sum("moved_rows")).first()[0] == 0
    summary = retention.archive_run_summary(spark, sf001, root=root).collect()
    moved = S.read_ledger(spark, root).where("moved_rows > 0").collect()
    assert [r.run_no for r in summary] == list(range(1, len(moved) + 1)) and len(moved) > 5
    assert {(r.source, r.rows, r.filter) for r in summary} == {(r.source_table, r.moved_rows, "No Filter") for r in moved}
    page = retention.archive_run_document(spark, sf001, root=root).collect()[0].document
    assert page.count("<tr>") == len(moved) + 1 and page.index(summary[0].destination) < page.index(summary[-1].destination)
    assert retention.archive_run_document(spark, sf001, "2027-03-16 00:00:00", root).count() == 0


def test_sweep_of_odd_rows(spark, odd):
    assert_same(retention.retention_sweep(spark, odd), odd, retention.RETENTION_SWEEP_SQL)


def test_live_table_reads_only_its_days(spark, sf001, tmp_path):
    days = f"{tmp_path}/days"
    write_by_day(read_table(spark, sf001, "log_lines"), f"{days}/log_lines.parquet", "logged_at")
    source = read_table(spark, days, "log_lines")
    S.sweep_table(source, "log_lines", "logged_at", str(tmp_path), "r", "2027-03-15 00:00:00")
    live = retention.live_table(spark, days, "log_lines", str(tmp_path))
    plan = live._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [((day" in plan
    assert live.count() + S.read_archive(source, str(tmp_path), "log_lines").count() == source.count()
