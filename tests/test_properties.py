"""Randomized agreement with pandas and NumPy on hand-made series."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import T0, naive_utc
from tidemark.operators.resample import gap_fill, resample_mean

SCHEMA = "series_id string, metric string, labels map<string,string>, ts timestamp, value double"


def _samples(spark, times, values):
    rows = [("s", "m", {}, T0 + dt.timedelta(seconds=float(t)), None if v is None else float(v)) for t, v in zip(times, values)]
    return spark.createDataFrame(rows, SCHEMA)


@settings(max_examples=12, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 40_000), st.one_of(st.none(), st.floats(-1e3, 1e3))), min_size=1, max_size=60,
             unique_by=lambda x: x[0])
)
def test_filling_matches_pandas(spark, points):
    times = [p[0] for p in points]
    values = [p[1] for p in points]
    got = gap_fill(resample_mean(_samples(spark, times, values))).toPandas()
    got["bucket"] = got["bucket"].map(naive_utc)
    got = got.sort_values("bucket")

    index = pd.to_datetime([naive_utc(T0) + dt.timedelta(seconds=t) for t in times])
    series = pd.Series([np.nan if v is None else v for v in values], index=index, dtype=float).sort_index()
    want = series.resample("5min").mean().interpolate(method="time").ffill().bfill()
    assert len(got) == len(want)
    assert list(got["bucket"]) == [t.to_pydatetime() for t in want.index]
    np.testing.assert_allclose(got["value"].to_numpy(dtype=float), want.to_numpy(), rtol=1e-9, atol=1e-9)
