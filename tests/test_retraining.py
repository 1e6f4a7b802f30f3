"""The laws of the retraining replay: no look ahead, equal models on the first date, series apart."""

import datetime as dt

import pytest

from tests.test_forecast_model import START, planted
from tidemark.operators.features import event_calendar
from tidemark.plans.retraining import replay_retraining


@pytest.fixture(scope="module")
def events(spark):
    rows = [(1, "2026-06-10", "10:00"), (2, "2026-06-17", "10:00")]
    return event_calendar(spark.createDataFrame(rows, "match_id long, date string, kickoff_utc string"))


def replay(spark, events, frame):
    buckets = spark.createDataFrame(frame[["group_id", "bucket", "value"]], "group_id string, bucket timestamp, value double")
    return {(r["group_id"], r["date"]): (r["n_pairs"], r["mae_fresh"], r["mae_frozen"]) for r in replay_retraining(buckets, events).collect()}


def test_laws_of_the_replay(spark, events):
    import pandas as pd

    one, other = planted(18, 1), planted(16, 2).assign(group_id="other@x")
    one.loc[one.index > 15 * 288, "value"] *= 2
    one = one[(one.index % 50 > 3) | (one.index < 2) | (one.index == len(one) - 1)]
    whole = replay(spark, events, pd.concat([one, other]))
    # the first bucket lies at 9 in the morning in Seoul: the 15th midnight after it is the first to count
    dates = [dt.date(2026, 6, 16) + dt.timedelta(days=k) for k in range(4)]
    assert [date for group, date in sorted(whole) if group == "svc"] == dates
    assert [whole["svc", date][0] for date in dates] == [12 * 288] * 3 + [12 * 108]
    assert whole["svc", dates[0]][1] == pytest.approx(whole["svc", dates[0]][2])
    assert whole["svc", dates[3]][1] != pytest.approx(whole["svc", dates[3]][2])

    cut = START + dt.timedelta(days=16, hours=15)  # midnight in Seoul after the second date
    early = replay(spark, events, one[one["bucket"] < cut])
    assert set(early) == {("svc", date) for date in dates[:2]}
    assert early["svc", dates[0]] == pytest.approx(whole["svc", dates[0]])
