"""The day-partitioned layout gives the same answers as single files, and time windows prune days."""

import re
import tempfile
from decimal import Decimal

import pytest
from fleetlens.plans import  metrics, queries, size_trends, waits
from fleetlens.plans.layout import partition_tables_by_day
from fleetlens.sources.layout import write_by_day
from fleetlens.sources.tables import read_table
from tests.helpers import make, ts


@pytest.fixture(scope="module")
def by_day(spark, sf001):
    out = tempfile.mkdtemp(prefix="by-day-") + "/tables"
    partition_tables_by_day(spark, sf001, out, writers_per_day=3)
    return out


def test_recent_jobs_prune_day_partitions(spark, by_day):
    plan = metrics.cpu_summary(spark, by_day)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "perf_counters" in line]
    assert scans and all("PartitionFilters: [isnotnull(day" in line for line in scans)


def days_of(spark, job, column):
    """What a job returns, and the days to which its scans of ``column`` are limited."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    found = job()
    plan = found._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and column in line.split("ReadSchema")[1]]
    filters = [re.search(r"PartitionFilters: \[(.*?)\], PushedFilters", line)[1] for line in scans]
    return found, [{d[-2:] for d in re.findall(r"\d{4}-\d\d-\d\d", re.search(r"IN(?:SET)? \(?(.*)", f)[1])} for f in filters]


def test_size_trends_read_the_days_of_the_report(spark):
    days = {"a": range(1, 29), "b": [1, 2, 3, 20]}
    rows = [{"server": s, "captured_at": ts(f"2026-12-{d:02d} 11:00:00"), "database_name": "x", "size_mb": Decimal(d)} for s in days for d in days[s]]
    base = tempfile.mkdtemp(prefix="sizes-")
    write_by_day(make(spark, "size_history", rows), f"{base}/size_history.parquet", "captured_at")
    found, read = days_of(spark, lambda: size_trends.database_size_trend(spark, base), "size_mb")
    assert {(r.server, r.slot, int(r.size_mb)) for r in found.collect()} == {
        (s, i, d) for s in days for i, d in enumerate(sorted(days[s])[:-6:-1], 1)}
    assert read == [{"24", "25", "26", "27", "28", "01", "02", "03", "20"}]


def test_windowed_deltas_look_back_past_the_prior_day(spark):
    # Made-up captures: series A last seen three days before the window, series B new in the window.
    rows = [
        {"server": "s", "captured_at": ts(at), "wait_type": t, "wait_ms": v, "signal_ms": 0, "task_count": n,
         "ingested_at": ts(at)}
        for at, t, v, n in [("2026-12-27 10:00:00", "A", 100, 1), ("2026-12-30 10:00:00", "A", 130, 2),
                            ("2026-12-30 11:00:00", "B", 50, 1), ("2026-12-29 23:00:00", "C", 10, 1),
                            ("2026-12-30 09:00:00", "C", 25, 3)]
    ]
    base = tempfile.mkdtemp(prefix="windowed-")
    make(spark, "wait_stats", rows).write.parquet(f"{base}/wait_stats.parquet")
    got = {(r.wait_type, r.wait_ms, r.task_count, r.restarted)
           for r in waits.windowed_deltas(spark, base, "2026-12-30 00:00:00").collect()}
    assert got == {("A", 30, 1, False), ("B", 50, 1, True), ("C", 15, 2, False)}
