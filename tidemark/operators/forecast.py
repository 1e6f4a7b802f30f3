"""Per-series traffic model: piecewise-linear trend, multiplicative seasonality, 12-step autoregression.

    u = (t - t_min) / (t_max - t_min)            over training buckets
    T(t) = mean + sd * (a + b*u + sum_j d_j * max(0, u - 0.9*j/21))      j = 1..20
    S(t) = daily Fourier terms (order 6) + weekly terms (order 3)
    base(t) = T(t) * (1 + S(t))
    yhat(o + h) = base(o + h) + sd * AR_h((y - base) / sd over the 36 buckets ending at o)

Fitting runs in stages — trend on z-scores, then seasonality on the trend's
residual, then one autoregression per horizon — each a weighted ridge
regression with Huber reweighting and recency weights.  Spark builds every
feature; ``applyInPandas`` solves the small per-series systems.  One group
is one series' training grid, whose length is bounded by the lookback over
the step (8,640 rows for 30 days), not by the raw sample volume, and groups
are spread over tasks by the shuffle.

Scoring needs no Python: the stored parameters are applied with
higher-order functions (``transform``, ``zip_with``, ``aggregate``).
"""

from __future__ import annotations

import math
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.features import (
    CHANGEPOINT_RANGE,
    DAILY_ORDER,
    DAY_SECONDS,
    N_CHANGEPOINTS,
    N_FORECASTS,
    N_LAGS,
    WEEK_SECONDS,
    WEEKLY_ORDER,
    holdout_split,
    recency_weights,
    seasonal_features,
    standardize,
    trend_features,
)

MIN_TRAIN_ROWS = 48
N_TREND = 2 + N_CHANGEPOINTS
N_SEASONAL = 2 * (DAILY_ORDER + WEEKLY_ORDER)
AR_OFFSET = N_TREND + N_SEASONAL
N_PARAMS = AR_OFFSET + N_FORECASTS * N_LAGS
# Ridge penalties per stage (on standardized targets) and the Huber threshold in robust sigmas.
TREND_PENALTY = 1.0
SEASONAL_PENALTY = 0.5
AR_PENALTY = 1.0
HUBER_DELTA = 1.345
IRLS_ROUNDS = 3

MODEL_SCHEMA = "group_id string, n_train bigint, mean double, sd double, t_min timestamp, t_max timestamp, params array<double>"


def _huber_ridge(x: np.ndarray, y: np.ndarray, w: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """Weighted ridge regression with a few Huber reweighting rounds; ``y`` may have several columns."""
    y2 = y.reshape(len(y), -1)
    coef = np.zeros((x.shape[1], y2.shape[1]))
    robust = np.ones_like(y2)
    for _ in range(IRLS_ROUNDS):
        for c in range(y2.shape[1]):
            ww = w * robust[:, c]
            xtw = x.T * ww
            a = xtw @ x + np.diag(penalty)
            coef[:, c] = np.linalg.solve(a, xtw @ y2[:, c])
        resid = y2 - x @ coef
        scale = np.median(np.abs(resid), axis=0) / 0.6745
        scale = np.where(scale > 1e-12, scale, 1.0)
        r = np.abs(resid) / (HUBER_DELTA * scale)
        robust = np.where(r <= 1.0, 1.0, 1.0 / np.maximum(r, 1e-12))
    return coef if y.ndim > 1 else coef[:, 0]


MODEL_COLUMNS = ["group_id", "n_train", "mean", "sd", "t_min_s", "t_max_s", "params"]
FIT_SCHEMA = "group_id string, n_train bigint, mean double, sd double, t_min_s double, t_max_s double, params array<double>"


def fit_base(pdf: pd.DataFrame) -> dict | None:
    """Trend and seasonality of one series' training rows, and the standardized residual they leave.

    Returns ``None`` when the series has fewer than 48 (valued) rows.  Missing
    values leave a residual of 0 and are marked in ``ok``.
    """
    pdf = pdf.sort_values("bucket_s")
    y = pdf["value"].to_numpy(dtype=float)
    ok = ~np.isnan(y)
    n = len(pdf)
    if n < MIN_TRAIN_ROWS or ok.sum() < MIN_TRAIN_ROWS:
        return None
    mean, sd = float(pdf["mean"].iloc[0]), float(pdf["sd"].iloc[0])
    w = pdf["weight"].to_numpy(dtype=float)
    u = pdf["u"].to_numpy(dtype=float)
    hinges = np.stack(pdf["hinges"].to_numpy())
    fourier = np.hstack([np.stack(pdf["daily"].to_numpy()), np.stack(pdf["weekly"].to_numpy())])
    z = (y - mean) / sd

    xt = np.column_stack([np.ones(n), u, hinges])
    pen_t = np.full(N_TREND, TREND_PENALTY)
    pen_t[:2] = 1e-6
    beta_t = _huber_ridge(xt[ok], z[ok], w[ok], pen_t)
    trend = mean + sd * (xt @ beta_t)

    xs = trend[:, None] * fourier
    beta_s = _huber_ridge(xs[ok] / sd, (y[ok] - trend[ok]) / sd, w[ok], np.full(N_SEASONAL, SEASONAL_PENALTY))
    base = trend * (1.0 + fourier @ beta_s)
    return {
        "group_id": pdf["group_id"].iloc[0],
        "n": n,
        "mean": mean,
        "sd": sd,
        "t_min_s": float(pdf["t_min_s"].iloc[0]),
        "t_max_s": float(pdf["t_max_s"].iloc[0]),
        "base_params": np.concatenate([beta_t, beta_s]),
        "resid": np.where(ok, (y - base) / sd, 0.0),
        "ok": ok,
        "weight": w,
    }


def ar_windows(resid: np.ndarray, ok: np.ndarray, weight: np.ndarray):
    """Every origin's 36 lagged residuals, its 12 target residuals, which targets exist and their weights."""
    n = len(resid)
    origins = np.arange(N_LAGS - 1, n - 1)
    lag_idx = origins[:, None] + np.arange(-(N_LAGS - 1), 1)[None, :]
    tgt_idx = origins[:, None] + np.arange(1, N_FORECASTS + 1)[None, :]
    valid = tgt_idx < n
    safe = np.minimum(tgt_idx, n - 1)
    targets = np.where(valid, resid[safe], 0.0)
    present = valid & ok[safe]
    return resid[lag_idx], targets, present, weight[safe]


def model_row(base: dict, params: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame(
        {
            "group_id": [base["group_id"]],
            "n_train": [int(base["n"])],
            "mean": [base["mean"]],
            "sd": [base["sd"]],
            "t_min_s": [base["t_min_s"]],
            "t_max_s": [base["t_max_s"]],
            "params": [params.tolist()],
        }
    )


def _fit_one(pdf: pd.DataFrame) -> pd.DataFrame:
    base = fit_base(pdf)
    if base is None:
        return pd.DataFrame(columns=MODEL_COLUMNS)
    ar = np.zeros((N_FORECASTS, N_LAGS))
    x_ar, y_ar, present, w_ar = ar_windows(base["resid"], base["ok"], base["weight"])
    for h in range(N_FORECASTS):
        rows = present[:, h]
        if rows.sum() >= 2:
            ar[h] = _huber_ridge(x_ar[rows], y_ar[rows, h], w_ar[rows, h], np.full(N_LAGS, AR_PENALTY))
    return model_row(base, np.concatenate([base["base_params"], ar.ravel()]))


def training_features(grid: DataFrame, val_days: float = 2.0) -> DataFrame:
    """Train rows of a grid with every model input: z-score statistics, trend basis, seasonality, weight."""
    split = standardize(trend_features(holdout_split(grid, val_days)))
    train = recency_weights(split)
    return seasonal_features(train)


def fit_inputs(grid: DataFrame, val_days: float = 2.0) -> DataFrame:
    """The columns the per-series fit reads, times as epoch seconds."""
    return training_features(grid, val_days).select(
        "group_id",
        (F.unix_micros("bucket") / 1e6).alias("bucket_s"),
        "value",
        "mean",
        "sd",
        "u",
        (F.col("t_min_us") / 1e6).alias("t_min_s"),
        (F.col("t_max_us") / 1e6).alias("t_max_s"),
        "hinges",
        "daily",
        "weekly",
        "weight",
    )


def model_table(fitted: DataFrame) -> DataFrame:
    """Per-series fit output in the model table's columns."""
    return fitted.select(
        "group_id",
        "n_train",
        "mean",
        "sd",
        F.timestamp_micros(F.round(F.col("t_min_s") * 1e6).cast("long")).alias("t_min"),
        F.timestamp_micros(F.round(F.col("t_max_s") * 1e6).cast("long")).alias("t_max"),
        "params",
    )


def forecast_fit(grid: DataFrame, val_days: float = 2.0) -> DataFrame:
    """One model row per series with at least 48 training rows.

    ``params`` holds 22 trend, 18 seasonal and 12 × 36 autoregressive
    coefficients in that order.
    """
    return model_table(fit_inputs(grid, val_days).groupBy("group_id").applyInPandas(_fit_one, FIT_SCHEMA))


def linear_models(models: DataFrame) -> DataFrame:
    """Model rows in the linear layout (``N_PARAMS`` numbers); rows of other heads are not scored as linear."""
    return models.filter(F.size("params") == F.lit(N_PARAMS))


def _base_at(seconds, p, mean, sd, t_min_s, t_max_s):
    """``T(t) * (1 + S(t))`` from stored parameters, as a column expression of epoch seconds."""
    span = t_max_s - t_min_s
    u = F.when(span == 0, F.lit(0.0)).otherwise((seconds - t_min_s) / span)
    hinge_sum = F.aggregate(
        F.sequence(F.lit(1), F.lit(N_CHANGEPOINTS)),
        F.lit(0.0),
        lambda acc, j: acc
        + F.get(p, j + 1)
        * F.greatest(F.lit(0.0), u - F.lit(CHANGEPOINT_RANGE) * j / F.lit(float(N_CHANGEPOINTS + 1))),
    )
    trend = mean + sd * (F.get(p, 0) + F.get(p, 1) * u + hinge_sum)
    season = F.lit(0.0)
    pos = N_TREND
    for period, order in ((DAY_SECONDS, DAILY_ORDER), (WEEK_SECONDS, WEEKLY_ORDER)):
        for k in range(1, order + 1):
            angle = F.lit(2.0 * math.pi * k) * seconds / F.lit(float(period))
            season = season + F.get(p, pos) * F.sin(angle) + F.get(p, pos + 1) * F.cos(angle)
            pos += 2
    return trend * (F.lit(1.0) + season)


def forecast_predict(lags: DataFrame, models: DataFrame, step_seconds: int = 300) -> DataFrame:
    """12 forecasts from every origin with 36 lags, for groups that have a model.

    The model table holds one row per series, joined on ``group_id``; the
    prediction itself is an expression over the row's lags and parameters.
    """
    m = linear_models(models).select(
        "group_id",
        F.col("params").alias("p"),
        F.col("mean").alias("m_mean"),
        F.col("sd").alias("m_sd"),
        (F.unix_micros("t_min") / 1e6).alias("t0"),
        (F.unix_micros("t_max") / 1e6).alias("t1"),
    )
    rows = lags.join(m, "group_id")
    o_s = F.unix_micros("origin") / 1e6
    p, mean, sd, t0, t1 = F.col("p"), F.col("m_mean"), F.col("m_sd"), F.col("t0"), F.col("t1")
    offsets = F.sequence(F.lit(-(N_LAGS - 1)), F.lit(N_FORECASTS))
    bases = F.transform(offsets, lambda k: _base_at(o_s + k * F.lit(float(step_seconds)), p, mean, sd, t0, t1))
    rows = rows.withColumn("bases", bases)
    resid = F.zip_with(F.col("lags"), F.slice(F.col("bases"), 1, N_LAGS), lambda y, b: (y - b) / sd)
    rows = rows.withColumn("resid", resid).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(N_FORECASTS))))
    h = F.col("step")
    ar = F.aggregate(
        F.sequence(F.lit(0), F.lit(N_LAGS - 1)),
        F.lit(0.0),
        lambda acc, i: acc + F.get(p, F.lit(AR_OFFSET) + (h - 1) * F.lit(N_LAGS) + i) * F.get(F.col("resid"), i),
    )
    yhat = F.get(F.col("bases"), h + F.lit(N_LAGS - 1)) + sd * ar
    return rows.select(
        "group_id",
        F.col("origin").alias("origin_ts"),
        h.cast("int").alias("step"),
        F.timestamp_add("SECOND", h * F.lit(step_seconds), F.col("origin")).alias("target_ts"),
        yhat.alias("yhat"),
    )


def base_numpy(seconds: np.ndarray, params: np.ndarray, mean: float, sd: float, t0: float, t1: float) -> np.ndarray:
    """``T(t) * (1 + S(t))`` for an array of epoch seconds (any shape)."""
    s = np.asarray(seconds, dtype=float)
    u = np.zeros_like(s) if t1 == t0 else (s - t0) / (t1 - t0)
    js = np.arange(1, N_CHANGEPOINTS + 1)
    hinge = np.maximum(0.0, u[..., None] - CHANGEPOINT_RANGE * js / (N_CHANGEPOINTS + 1)) @ params[2:N_TREND]
    trend = mean + sd * (params[0] + params[1] * u + hinge)
    season = np.zeros_like(s)
    pos = N_TREND
    for period, order in ((DAY_SECONDS, DAILY_ORDER), (WEEK_SECONDS, WEEKLY_ORDER)):
        for k in range(1, order + 1):
            a = 2.0 * math.pi * k * s / period
            season = season + params[pos] * np.sin(a) + params[pos + 1] * np.cos(a)
            pos += 2
    return trend * (1.0 + season)


def predict_numpy(lags: np.ndarray, origin_s: float, params: np.ndarray, mean: float, sd: float, t0: float, t1: float,
                  step_seconds: int = 300) -> np.ndarray:
    """The same prediction for one origin in NumPy, used to check the Spark expression."""

    def base(s):
        u = 0.0 if t1 == t0 else (s - t0) / (t1 - t0)
        js = np.arange(1, N_CHANGEPOINTS + 1)
        trend = mean + sd * (params[0] + params[1] * u + np.sum(params[2:N_TREND] * np.maximum(0.0, u - CHANGEPOINT_RANGE * js / (N_CHANGEPOINTS + 1))))
        season, pos = 0.0, N_TREND
        for period, order in ((DAY_SECONDS, DAILY_ORDER), (WEEK_SECONDS, WEEKLY_ORDER)):
            for k in range(1, order + 1):
                a = 2.0 * math.pi * k * s / period
                season += params[pos] * math.sin(a) + params[pos + 1] * math.cos(a)
                pos += 2
        return trend * (1.0 + season)

    lag_bases = np.array([base(origin_s + k * step_seconds) for k in range(-(N_LAGS - 1), 1)])
    e = (lags - lag_bases) / sd
    w = params[AR_OFFSET:].reshape(N_FORECASTS, N_LAGS)
    return np.array([base(origin_s + h * step_seconds) + sd * float(w[h - 1] @ e) for h in range(1, N_FORECASTS + 1)])


def forecast_predict_grid(grid: DataFrame, models: DataFrame, step_seconds: int = 300) -> DataFrame:
    """The same forecasts as :func:`forecast_predict`, computed from the grid itself.

    The trend-seasonal base is evaluated once per bucket, and for the 12
    buckets after each series' last, instead of at 48 offsets per origin;
    lagged residuals and target bases are then window offsets over the
    group's buckets (the grid has no holes, so positions are times).  Only
    those two numbers per bucket are shuffled and sorted: the autoregression's
    parameters join after the window.
    """
    m = linear_models(models)
    ends = grid.groupBy("group_id").agg(F.max("bucket").alias("last"))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(N_FORECASTS)))
    later = ends.select("group_id", "last", ahead.alias("h")).select(
        "group_id",
        F.timestamp_add("SECOND", F.col("h") * F.lit(step_seconds), F.col("last")).alias("bucket"),
        F.lit(None).cast("double").alias("value"),
        F.lit(True).alias("later"),
    )
    buckets = grid.select("group_id", "bucket", "value", F.lit(False).alias("later")).unionByName(later)

    curve = m.select(
        "group_id",
        F.slice("params", 1, AR_OFFSET).alias("p"),
        "mean",
        "sd",
        (F.unix_micros("t_min") / 1e6).alias("t0"),
        (F.unix_micros("t_max") / 1e6).alias("t1"),
    )
    base = _base_at(F.unix_micros("bucket") / 1e6, F.col("p"), F.col("mean"), F.col("sd"), F.col("t0"), F.col("t1"))
    rows = buckets.join(curve, "group_id").withColumn("base", base)
    rows = rows.select("group_id", "bucket", "later", "base", ((F.col("value") - F.col("base")) / F.col("sd")).alias("r"))

    w = Window.partitionBy("group_id").orderBy("bucket")
    origins = rows.select(
        "group_id",
        "bucket",
        "later",
        F.array(*[F.lag("r", k).over(w) for k in range(N_LAGS - 1, 0, -1)], F.col("r")).alias("resid"),
        F.array(*[F.lead("base", h).over(w) for h in range(1, N_FORECASTS + 1)]).alias("ahead"),
        F.row_number().over(w).alias("rn"),
    ).filter((F.col("rn") >= N_LAGS) & ~F.col("later"))

    head = m.select("group_id", F.slice("params", AR_OFFSET + 1, N_FORECASTS * N_LAGS).alias("ar"), "sd")
    h = F.col("step")
    weighted = F.zip_with(F.slice("ar", (h - 1) * N_LAGS + 1, F.lit(N_LAGS)), F.col("resid"), lambda a, r: a * r)
    step = F.explode(F.sequence(F.lit(1), F.lit(N_FORECASTS)))
    return origins.join(head, "group_id").withColumn("step", step).select(
        "group_id",
        F.col("bucket").alias("origin_ts"),
        h.cast("int").alias("step"),
        F.timestamp_add("SECOND", h * F.lit(step_seconds), F.col("bucket")).alias("target_ts"),
        (F.get("ahead", h - 1) + F.col("sd") * F.aggregate(weighted, F.lit(0.0), lambda x, y: x + y)).alias("yhat"),
    )
