"""The traffic model on a planted signal, and Spark scoring against a NumPy restatement."""

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tidemark.operators.features import lag_features
from tidemark.operators.forecast import N_PARAMS, forecast_fit, forecast_predict, forecast_predict_grid, predict_numpy

STEP = 300
START = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def planted(n_days=30, seed=7):
    """Synthetic traffic: bent trend × daily and weekly cycles, AR(1) noise and a few spikes."""
    rng = np.random.default_rng(seed)
    n = n_days * 288
    t = np.arange(n) * STEP
    u = np.arange(n) / n
    trend = 100 + 40 * u + 60 * np.maximum(0, u - 0.6)
    daily = 0.35 * np.sin(2 * math.pi * t / 86400) + 0.1 * np.cos(4 * math.pi * t / 86400)
    weekly = 0.1 * np.sin(2 * math.pi * t / 604800)
    noise = np.zeros(n)
    for i in range(1, n):
        noise[i] = 0.9 * noise[i - 1] + rng.normal(0, 3)
    y = trend * (1 + daily + weekly) + noise
    y[rng.choice(n, 10, replace=False)] += 80
    ts = [START + dt.timedelta(seconds=int(s)) for s in t]
    return pd.DataFrame({"group_id": "svc", "bucket": ts, "value": y, "is_filled": False})


def test_fit_beats_naive_forecasts_at_step_12(spark):
    pdf = planted()
    grid = spark.createDataFrame(pdf, "group_id string, bucket timestamp, value double, is_filled boolean")
    models = forecast_fit(grid, val_days=2.0)
    rows = models.collect()
    assert len(rows) == 1 and len(rows[0]["params"]) == N_PARAMS
    cutoff = pdf["bucket"].max() - dt.timedelta(days=2)
    validation = grid.filter(F.col("bucket") > F.lit(cutoff))
    scored = forecast_predict(lag_features(validation), models).filter(F.col("step") == 12).toPandas()
    actual = pdf.set_index("bucket")["value"]
    target = pd.to_datetime(scored["target_ts"], utc=True)
    ok = target.isin(actual.index)
    y = actual.loc[target[ok]].to_numpy()
    origin = pd.to_datetime(scored["origin_ts"], utc=True)[ok]
    model_mae = np.mean(np.abs(y - scored["yhat"][ok].to_numpy()))
    last_value = actual.loc[origin].to_numpy()
    seasonal = actual.loc[target[ok] - pd.Timedelta(days=1)].to_numpy()
    assert model_mae < np.mean(np.abs(y - last_value))
    assert model_mae < np.mean(np.abs(y - seasonal))


def test_spark_scoring_matches_numpy(spark):
    rng = np.random.default_rng(3)
    params = rng.normal(0, 0.05, N_PARAMS)
    t0 = START.timestamp()
    t1 = t0 + 10 * 86400
    models = spark.createDataFrame(
        [("g", 100, 50.0, 5.0, START, START + dt.timedelta(days=10), params.tolist())],
        "group_id string, n_train bigint, mean double, sd double, t_min timestamp, t_max timestamp, params array<double>",
    )
    pdf = planted(n_days=1)
    pdf["group_id"] = "g"
    grid = spark.createDataFrame(pdf, "group_id string, bucket timestamp, value double, is_filled boolean")
    lags = lag_features(grid)
    got = forecast_predict(lags, models).toPandas()
    first = lags.orderBy("origin").first()
    origin = first["origin"].replace(tzinfo=dt.timezone.utc)
    want = predict_numpy(np.array(first["lags"]), origin.timestamp(), params, 50.0, 5.0, t0, t1)
    mine = got[pd.to_datetime(got["origin_ts"]).dt.tz_localize(None) == pd.Timestamp(origin).tz_localize(None)]
    mine = mine.sort_values("step")
    assert len(mine) == 12
    np.testing.assert_allclose(mine["yhat"].to_numpy(), want, rtol=1e-9, atol=1e-9)
    assert len(got) == (288 - 35) * 12


def test_groups_without_enough_rows_get_no_model(spark):
    pdf = planted(n_days=1).head(40)
    grid = spark.createDataFrame(pdf, "group_id string, bucket timestamp, value double, is_filled boolean")
    assert forecast_fit(grid, val_days=0.0).count() == 0


def test_grid_scoring_equals_lag_scoring(spark):
    pdf = planted(n_days=3)
    grid = spark.createDataFrame(pdf, "group_id string, bucket timestamp, value double, is_filled boolean")
    models = forecast_fit(grid, val_days=1.0)
    a = forecast_predict(lag_features(grid), models).toPandas().sort_values(["origin_ts", "step"]).reset_index(drop=True)
    b = forecast_predict_grid(grid, models).toPandas().sort_values(["origin_ts", "step"]).reset_index(drop=True)
    assert len(a) == len(b) == (3 * 288 - 35) * 12
    assert (a["target_ts"] == b["target_ts"]).all()
    np.testing.assert_allclose(a["yhat"].to_numpy(), b["yhat"].to_numpy(), rtol=1e-9, atol=1e-9)
