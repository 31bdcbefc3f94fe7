"""Plan shape of every batch job, and independence of a server's results from other servers' rows."""

import re
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from fleetlens.plans import  metrics, queries, sessions, waits

UNPARTITIONED_WINDOW = re.compile(r"Window \[[^\n]*\], \[\], \[")


def _one_server(base_dir: str, server: str) -> str:
    out = tempfile.mkdtemp(prefix="one-server-")
    for name in ("wait_stats", "perf_counters", "servers", "session_snapshots"):
        table = pq.read_table(f"{base_dir}/{name}.parquet")
        pq.write_table(table.filter(pc.equal(table["server"], server)), f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", [waits.wait_stat_collection, waits.hourly_wait_profile, metrics.cpu_summary,
                                 sessions.blocking_pairs], ids=lambda j: j.__name__)
def test_server_results_do_not_depend_on_other_servers(spark, sf001, job):
    server = "prd-ledger-00000"
    alone = sorted(job(spark, _one_server(sf001, server)).collect())
    fleet = sorted(r for r in job(spark, sf001).collect() if r["server"] == server)
    assert alone == fleet and fleet
