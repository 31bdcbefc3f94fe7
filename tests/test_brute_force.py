"""Column helpers against brute-force Python versions on generated values, including odd ones."""

import json
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlens.functions.columns import packed_seconds, round_ratio, utf16_slice
from fleetlens.plans import logs


def half_away(num: int, den: int, scale: int) -> Decimal:
    q = (Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return q


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=40),
       st.integers(0, 4))
def test_round_ratio_is_exact(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio("n", F.col("d"), scale)).collect()]
    assert got == [half_away(n, d, scale) for n, d in pairs]


def py_slice(text: str, start_unit: int, length):
    raw = text.encode("utf-16-le")
    first = max((start_unit - 1) * 2, 0)
    stop = len(raw) if length is None else min(first + max(length, 0) * 2, len(raw))
    if first + 1 < len(raw) and 0xDC <= raw[first + 1] <= 0xDF:
        first += 2
    if stop - 2 >= first and stop - 1 < len(raw) and 0xD8 <= raw[stop - 1] <= 0xDB:
        stop -= 2
    return raw[first:stop].decode("utf-16-le") if stop > first else ""


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.text(alphabet=st.sampled_from(list("ab é") + ["😀", "中"]), max_size=12),
                          st.integers(1, 14), st.one_of(st.none(), st.integers(-2, 14))), min_size=1, max_size=30))
def test_utf16_slice_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "t string, s int, n int")
    got = [r[0] for r in df.select(F.when(F.col("n").isNull(), utf16_slice("t", F.col("s"), None))
                                   .otherwise(utf16_slice("t", F.col("s"), F.col("n")))).collect()]
    assert got == [py_slice(t, s, n) for t, s, n in rows]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.integers(0, 99_99_99), min_size=1, max_size=30))
def test_packed_seconds(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(packed_seconds("v")).collect()]
    assert got == [v // 10000 * 3600 + v // 100 % 100 * 60 + v % 100 for v in values]


def test_error_digest_is_rooted_json_in_time_order(spark, sf001):
    digests = logs.error_log_digest(spark, sf001, lookback=timedelta(days=3)).collect()
    parsed = [json.loads(d.digest) for d in digests if d.digest.startswith("{")]
    assert parsed
    for doc in parsed:
        assert list(doc) == ["ErrorLogs"]
        dates = [e["LogDate"] for e in doc["ErrorLogs"]]
        assert dates == sorted(dates) and all(set(e) <= {"LogDate", "ProcessInfo", "Text"} for e in doc["ErrorLogs"])
    empty = [d for d in digests if not d.digest.startswith("{")]
    assert all(d.digest == "No errors found in last hour." for d in empty)


def test_os_events_keep_sql_providers_and_quoted_fields(spark, sf001):
    events = logs.sql_os_events(spark, sf001, lookback=timedelta(days=40)).collect()
    assert events and all("sql" in e.provider.lower() for e in events)
    assert all(e.event_time is not None and e.message is not None for e in events)
