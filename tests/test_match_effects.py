"""Planted match traffic: a model that knows the schedule forecasts it better, with either head."""

import datetime as dt

import numpy as np
import pytest

from tests.test_forecast_model import START, planted
from tidemark.operators.features import event_calendar
from tidemark.plans.training import fit_models, score_grid


@pytest.mark.parametrize("model", ["linear", "hidden"])
def test_forecasts_near_matches_improve_with_the_schedule(spark, model):
    frame = planted()
    kickoffs = [START + dt.timedelta(days=day, hours=9 + day % 3) for day in range(1, 30, 3)] + [START + dt.timedelta(days=29, hours=12)]
    during = np.zeros(len(frame), bool)
    for kickoff in kickoffs:
        minutes = (frame["bucket"] - kickoff).dt.total_seconds() / 60
        during |= (minutes >= 0) & (minutes < 135)
    frame.loc[during, "value"] *= 3
    grid = spark.createDataFrame(frame, "group_id string, bucket timestamp, value double, is_filled boolean").checkpoint()
    rows = [(k, kickoff.strftime("%Y-%m-%d"), kickoff.strftime("%H:%M")) for k, kickoff in enumerate(kickoffs)]
    events = event_calendar(spark.createDataFrame(rows, "match_id long, date string, kickoff_utc string"))
    actual = dict(zip((t.replace(tzinfo=None) for t in frame["bucket"].dt.to_pydatetime()), frame["value"], strict=True))
    near = {t for t, inside in zip(actual, during, strict=True) if inside}
    cutoff = (START + dt.timedelta(days=28)).replace(tzinfo=None)

    def error(known, times):
        models = fit_models(grid, 2.0, model, known)
        scored = score_grid(grid, models, model, known).where("step = 12").collect()
        return np.mean([abs(actual[r["target_ts"]] - r["yhat"]) for r in scored if r["target_ts"] in times and r["target_ts"] > cutoff])

    assert error(events, near) < 0.5 * error(None, near)
