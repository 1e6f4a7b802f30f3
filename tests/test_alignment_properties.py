"""Counter rates and gauge alignment against a step-by-step evaluation in plain Python."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import T0, naive_utc
from tidemark.operators.alignment import counter_rate, step_align

SCHEMA = "series_id string, metric string, labels map<string,string>, ts timestamp, value double"
STEP = dt.timedelta(minutes=5)


def _rows(series):
    return [
        (sid, "m", {}, T0 + dt.timedelta(microseconds=t), v)
        for sid, points in series.items()
        for t, v in points
    ]


def _windows(points, start, end, lookback):
    """(t, samples in (t - lookback, t] with a value, by time) for every step t in [start, end]."""
    t = start
    while t <= end:
        inside = sorted((ts, v) for ts, v in points if v is not None and t - lookback < ts <= t)
        yield t, inside
        t += STEP


def _rate(inside, t, range_):
    n = len(inside)
    first, last = inside[0][1], inside[-1][1]
    resets = sum(prev for (_, prev), (_, cur) in zip(inside, inside[1:]) if cur < prev)
    increase = last - first + resets
    span = (inside[-1][0] - inside[0][0]).total_seconds()
    gap = span / (n - 1)
    to_start = (inside[0][0] - (t - range_)).total_seconds()
    to_end = (t - inside[-1][0]).total_seconds()
    left = gap / 2 if to_start >= gap * 1.1 else to_start
    if increase > 0:
        left = min(left, span * first / increase)
    right = gap / 2 if to_end >= gap * 1.1 else to_end
    return increase, increase * (span + left + right) / span / range_.total_seconds()


def _counter(draw_steps):
    """Cumulative counter values from (increment, reset) draws; a reset restarts from the increment."""
    value, out = 0.0, []
    for inc, reset, missing in draw_steps:
        value = inc if reset else value + inc
        out.append(None if missing else value)
    return out


series_strategy = st.dictionaries(
    st.sampled_from(["a", "b"]),
    st.lists(
        st.tuples(
            st.integers(0, 3_600_000_000),
            st.floats(0, 50),
            st.booleans(),
            st.integers(0, 9).map(lambda x: x == 0),
        ),
        min_size=1,
        max_size=40,
        unique_by=lambda p: p[0],
    ),
    min_size=1,
)


@settings(max_examples=10, deadline=None)
@given(series_strategy, st.sampled_from([1, 2]))
def test_counter_rate_matches_step_by_step(spark, drawn, range_steps):
    series = {}
    for sid, draws in drawn.items():
        draws = sorted(draws)
        values = _counter([(inc, reset and i > 0, missing) for i, (_, inc, reset, missing) in enumerate(draws)])
        series[sid] = [(t, v) for (t, *_), v in zip(draws, values)]
    start, end = T0 + dt.timedelta(minutes=3), T0 + dt.timedelta(minutes=63)
    range_ = STEP * range_steps
    clean = spark.createDataFrame(_rows(series), SCHEMA)
    got = {
        (r["series_id"], naive_utc(r["ts"])): (r["increase"], r["rate"], r["n_samples"])
        for r in counter_rate(clean, "m", start, end, STEP, range_).collect()
    }
    want = {}
    for sid, points in series.items():
        timed = [(T0 + dt.timedelta(microseconds=t), v) for t, v in points]
        for t, inside in _windows(timed, start, end, range_):
            if len(inside) >= 2:
                want[(sid, naive_utc(t))] = (*_rate(inside, t, range_), len(inside))
    assert got.keys() == want.keys()
    for key, (inc, rate, n) in want.items():
        assert got[key][2] == n
        assert got[key][0] == pytest.approx(inc, rel=1e-9, abs=1e-9)
        assert got[key][1] == pytest.approx(rate, rel=1e-9, abs=1e-9)


@settings(max_examples=10, deadline=None)
@given(series_strategy, st.sampled_from([1, 2]))
def test_step_align_matches_step_by_step(spark, drawn, lookback_steps):
    series = {sid: [(t, None if missing else inc) for t, inc, _, missing in draws] for sid, draws in drawn.items()}
    start, end = T0 + dt.timedelta(minutes=3), T0 + dt.timedelta(minutes=63)
    lookback = STEP * lookback_steps
    clean = spark.createDataFrame(_rows(series), SCHEMA)
    got = {
        (r["series_id"], naive_utc(r["ts"])): (r["value"], naive_utc(r["sample_ts"]))
        for r in step_align(clean, "m", start, end, STEP, lookback).collect()
    }
    want = {}
    for sid, points in series.items():
        timed = [(T0 + dt.timedelta(microseconds=t), v) for t, v in points]
        for t, inside in _windows(timed, start, end, lookback):
            if inside:
                want[(sid, naive_utc(t))] = (inside[-1][1], naive_utc(inside[-1][0]))
    assert got == want
