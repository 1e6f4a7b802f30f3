"""Merged node usage against a minute-by-minute count on hand-made intervals."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.pricing import DAY_US, merged_usage

T0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def _at(minutes):
    return None if minutes is None else T0 + dt.timedelta(minutes=minutes)


def test_merged_usage_covers_exactly_the_used_minutes(spark):
    # (node, start minute, end minute or None for still running)
    intervals = [
        ("a", 0, 90), ("a", 60, 120), ("a", 60, 120), ("a", 120, 150),  # overlap, repeat, touching end
        ("a", 1400, 1500),  # crosses midnight
        ("a", 2000, None),  # still running at the end of the range
        ("b", 100, 50),  # ends before it starts: dropped
        ("b", 300, 300),  # empty
        ("b", -100, 30),  # starts before the range
        ("c", 5000, 5100),  # after the range
    ]
    usage = spark.createDataFrame(
        [(n, _at(s), _at(e)) for n, s, e in intervals], "node_name string, started_at timestamp, ended_at timestamp"
    )
    start, end = T0, T0 + dt.timedelta(minutes=3000)
    runs = merged_usage(usage, start, end).collect()

    expected = {}
    for n, s, e in intervals:
        if e is not None and e < s:
            continue
        lo, hi = max(s, 0), min(3000 if e is None else e, 3000)
        expected.setdefault(n, set()).update(range(lo, hi))
    got = {}
    for r in runs:
        assert r["s"] < r["e"]
        assert r["s"] // DAY_US == r["day"] == (r["e"] - 1) // DAY_US
        minutes = set(range(int((r["s"] - T0.timestamp() * 1e6) // 60e6), int((r["e"] - T0.timestamp() * 1e6) // 60e6)))
        assert not (got.get(r["node_name"], set()) & minutes), "runs of a node must not overlap"
        got.setdefault(r["node_name"], set()).update(minutes)
    assert {k: v for k, v in got.items() if v} == {k: v for k, v in expected.items() if v}
    per_day = merged_usage(usage, start, end).groupBy("node_name", "day").agg(F.count("*").alias("n"))
    assert {(r["node_name"], r["n"]) for r in per_day.filter(F.col("node_name") == "a").collect()} == {("a", 1), ("a", 2)}


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(-200, 4300), st.one_of(st.none(), st.integers(-200, 4400))),
        min_size=1,
        max_size=25,
    )
)
def test_random_intervals_cover_the_used_minutes(spark, intervals):
    usage = spark.createDataFrame(
        [(n, _at(s), _at(e)) for n, s, e in intervals], "node_name string, started_at timestamp, ended_at timestamp"
    )
    start, end = T0, T0 + dt.timedelta(minutes=4000)
    expected = {}
    for n, s, e in intervals:
        if e is not None and e < s:
            continue
        expected.setdefault(n, set()).update(range(max(s, 0), min(4000 if e is None else e, 4000)))
    got = {}
    for r in merged_usage(usage, start, end).collect():
        lo = int((r["s"] - T0.timestamp() * 1e6) // 60e6)
        hi = int((r["e"] - T0.timestamp() * 1e6) // 60e6)
        assert r["s"] // DAY_US == r["day"] == (r["e"] - 1) // DAY_US
        assert not (got.get(r["node_name"], set()) & set(range(lo, hi)))
        got.setdefault(r["node_name"], set()).update(range(lo, hi))
    assert {k: v for k, v in got.items() if v} == {k: v for k, v in expected.items() if v}
