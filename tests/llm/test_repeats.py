"""Periodic runs against a search of all periods."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import periodic_runs
from tests.llm.rows import documents


def all_runs(words, min_words=24, min_periods=3):
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > i and end + q - i >= max(min_words, min_periods * q):
                found.setdefault((i, end + q - i), q)  # the smallest period comes first
            i = max(end, i + 1)
    return sorted((s, n, q) for (s, n), q in found.items())


def looping(rng, letters):
    """Made-up texts: random words with stretches that repeat, sometimes inside one another."""
    words = []
    for _ in range(rng.randint(0, 5)):
        part = [rng.choice(letters) for _ in range(rng.randint(1, 14))]
        if rng.random() < 0.3:
            part = part * rng.randint(2, 5) + [rng.choice(letters)]
        words += (part * rng.randint(1, 9))[:rng.randint(5, 120)]
    return words


def test_runs_equal_a_search_of_all_periods():
    rng = random.Random(5)
    for i in range(600):
        words = looping(rng, [b"a", b"b", b"c"][:1 + i % 3] + [b"%d" % k for k in range(i % 20)])
        for limits in ((24, 3), (2, 2), (9, 4)):
            assert periodic_runs.find_runs(words, *limits) == all_runs(words, *limits), words


def test_runs_of_rows(spark):
    loop = "and so it goes on "
    docs = documents(spark, [(80, "first " + loop * 9 + "the end " + "x " * 30, "en", "s", 1), (81, loop * 2, "en", "s", 1),
                             (82, "a b\x1cc\n" * 24, "en", "s", 1), (83, "tick tock " * 30_000, "en", "s", 1)])
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        words = (r.text or "").encode().split()
        if len(words) < 5000:
            assert [tuple(x) for x in r.runs] == all_runs(words)
        gone = {i for x in r.runs for i in range(x.start + x.period, x.start + x.length)}
        assert r.n_words == len(words)
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    by_id = {r.doc_id: r for r in got}
    assert by_id[80].collapsed == "first and so it goes on the end x" and by_id[82].collapsed == "a b\x1cc"
    assert [tuple(x) for x in by_id[83].runs] == [(0, 60_000, 2)]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs.collapse_runs(docs.withColumn("runs", F.lit(1)))


def test_report_of_runs(spark):
    loops = "a b " * 20 + "stop " + "c " * 30 + "stop " + "d " * 30  # 20 periods, then 30 twice
    rows = {r.doc_id: r for r in periodic_runs.run_report(documents(spark, [(80, loops, "en", "s", 1)])).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(rows[80])[1:] == (3, 41, 30, 1, 30_000, digest("0,40,2\n41,30,1\n72,30,1\n"), digest("a b stop c stop d"))
    assert tuple(rows[0])[1:] == (0, None, None, None, None, digest(""), digest(""))
