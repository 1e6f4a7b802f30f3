"""Whole training and inference jobs over traffic grids, with the dated model table."""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import label_or_empty
from tidemark.operators.features import MIN_VALIDATE, N_LAGS, event_calendar, history_gate, holdout_split, lag_features
from tidemark.operators.forecast import forecast_fit, forecast_predict, forecast_predict_grid
from tidemark.operators.gauges import append_pushes, signal_pushes
from tidemark.operators.hidden_ar import forecast_fit_hidden, forecast_predict_hidden
from tidemark.operators.match_effects import (
    match_lifts,
    match_phases,
    scaled_by_matches,
    stored_lifts,
    with_stored_lifts,
)
from tidemark.operators.selection import as_utc, calendar_bounds
from tidemark.operators.signals import error_metrics, scale_signals
from tidemark.plans.defaults import load_clean, sample_span
from tidemark.plans.grid import TRAFFIC_METRIC, traffic_grid, workload_grid
from tidemark.session import checkpointed, scratch_path
from tidemark.sinks.reports import write_json_records
from tidemark.sinks.models import latest_models, read_models, resolve_models, write_models
from tidemark.sources.tables import read_table

ZONE = "Asia/Seoul"
# Autoregressive heads of the traffic model: 12 linear maps, or the hidden-layer network.
MODELS = ("linear", "hidden")
# Head of the whole training, inference and streaming jobs.
JOB_MODEL = "hidden"


def _check_model(model: str) -> None:
    if model not in MODELS:
        raise ValueError(f"model must be one of {MODELS}, not {model!r}")


def fit_models(
    grid: DataFrame, val_days: float = 2.0, model: str = JOB_MODEL, events: DataFrame | None = None, zone: str = ZONE
) -> DataFrame:
    """Model table rows for every series of ``grid`` with the chosen autoregressive head.

    ``events`` are the timed events of matches, past and future ones; without them matches have no effect.
    """
    _check_model(model)
    lifts = None
    if events is not None:
        phases = match_phases(events)
        lifts = checkpointed(match_lifts(grid, phases, val_days, zone))
        grid = scaled_by_matches(grid, "value", "bucket", phases, lifts, remove=True)
    fitted = forecast_fit_hidden(grid, val_days) if model == "hidden" else forecast_fit(grid, val_days)
    return with_stored_lifts(fitted, lifts)


def score_grid(grid: DataFrame, models: DataFrame, model: str = JOB_MODEL, events: DataFrame | None = None) -> DataFrame:
    """Twelve-step forecasts from every origin of a gap-free grid with the chosen head."""
    _check_model(model)
    score = forecast_predict_hidden if model == "hidden" else forecast_predict_grid
    return _score_without_matches(grid, models, events, score)


def _score_without_matches(grid: DataFrame, models: DataFrame, events: DataFrame | None, score) -> DataFrame:
    """What ``score`` makes of traffic without its matches, with the lifts of matches ahead."""
    own, lifts = stored_lifts(models)
    if events is None:
        return score(grid, own)
    phases = match_phases(events)
    forecasts = score(scaled_by_matches(grid, "value", "bucket", phases, lifts, remove=True), own)
    return scaled_by_matches(forecasts, "yhat", "target_ts", phases, lifts, remove=False)


def traffic_window_grid(clean: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """The traffic grid per series built only from samples inside ``[start, end]``.

    Cutting before filling keeps values after the cut from leaking back into
    the grid.
    """
    inside = clean.filter(F.col("ts").between(F.lit(as_utc(start)), F.lit(as_utc(end))))
    return traffic_grid(workload_grid(inside, start, end))


def local_date(now: dt.datetime, zone: str = ZONE) -> dt.date:
    return as_utc(now).astimezone(ZoneInfo(zone)).date()


def training_report(
    clean: DataFrame,
    now: dt.datetime,
    models_path: str,
    zone: str = ZONE,
    lookback_days: int = 30,
    val_days: float = 2.0,
    model: str = JOB_MODEL,
    events: DataFrame | None = None,
) -> DataFrame:
    """Fit every traffic series on its window, store the models, and score the holdout.

    The holdout is scored on its own, so its first 36 buckets only serve as
    lags; errors are reported when it has at least 48 buckets.  ``model``
    picks the autoregressive head (``"linear"`` or ``"hidden"``).
    """
    start, end = calendar_bounds(now, zone, lookback_days)
    grid = checkpointed(traffic_window_grid(clean, start, end))
    return grid_training_report(grid, start, end, local_date(now, zone), models_path, val_days, model, events)


def grid_training_report(
    grid: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    train_date: dt.date,
    models_path: str,
    val_days: float = 2.0,
    model: str = JOB_MODEL,
    events: DataFrame | None = None,
) -> DataFrame:
    """:func:`training_report` on a traffic grid already built for the window ``[start, end]``."""
    split = holdout_split(grid, val_days)
    counts = split.groupBy("group_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("part") == "train").alias("n_train"),
        F.count_if(F.col("part") == "validation").alias("n_validation"),
    )
    write_models(fit_models(grid, val_days, model, events), models_path, train_date)
    spark = grid.sparkSession
    models = latest_models(read_models(spark, models_path).filter(F.col("train_date") == F.lit(train_date)))

    validation = split.filter(F.col("part") == "validation").select("group_id", "bucket", "value")
    scored = score_grid(validation, models, model, events).filter(F.col("step") == 1)
    actual = validation.select("group_id", F.col("bucket").alias("target_ts"), F.col("value").alias("actual"))
    pairs = scored.join(actual, ["group_id", "target_ts"])
    errors = pairs.groupBy("group_id").agg(*error_metrics(F.col("actual"), F.col("yhat")))

    out = counts.join(errors, "group_id", "left")
    enough = F.col("n_validation") >= MIN_VALIDATE
    return out.select(
        "group_id",
        F.lit(start).alias("window_start"),
        F.lit(end).alias("window_end"),
        "n_rows",
        "n_train",
        "n_validation",
        F.when(enough, F.col("mae")).alias("mae"),
        F.when(enough, F.col("rmse")).alias("rmse"),
        F.when(enough, F.col("mape")).alias("mape"),
        F.lit(train_date).cast("date").alias("train_date"),
    )


def prediction_report(
    clean: DataFrame,
    models: DataFrame,
    now: dt.datetime,
    history: dt.timedelta = dt.timedelta(hours=4),
    model: str = JOB_MODEL,
    services: DataFrame | None = None,
    events: DataFrame | None = None,
) -> DataFrame:
    """Next-hour horizon and scale signals per service from the latest model and recent history.

    ``services`` (``group_id``) lists further services to report, such as those that are silent now.

    Services without a model or with under 36 buckets of history are
    reported as skipped, with the other outputs null.  ``model`` names the
    head the stored models were fitted with.
    """
    _check_model(model)
    end = as_utc(now)
    grid = checkpointed(traffic_window_grid(clean, end - history, end))
    gate = history_gate(grid)
    groups = gate.select("group_id").union(models.select("group_id"))
    groups = (groups if services is None else groups.union(services.select("group_id"))).distinct()
    resolved = resolve_models(models, groups)
    have = resolved.filter(F.col("error").isNull())

    last = gate.filter("can_predict").select("group_id", F.col("last_bucket").alias("origin"))
    def score(history: DataFrame, known: DataFrame) -> DataFrame:
        if model == "hidden":
            origins = last.withColumnRenamed("origin", "origin_ts")
            return forecast_predict_hidden(history, known).join(origins, ["group_id", "origin_ts"], "left_semi")
        return forecast_predict(lag_features(history).join(last, ["group_id", "origin"], "left_semi"), known)

    pred = _score_without_matches(grid, have, events, score)
    rps = F.when(F.col("yhat").isNull() | F.isnan("yhat"), F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), F.col("yhat")))
    horizon = pred.groupBy("group_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.col("step").cast("int").alias("step"),
                    (F.col("step") * 5).cast("int").alias("minutes_ahead"),
                    rps.alias("predicted_rps"),
                )
            )
        ).alias("horizon"),
        F.max(rps).alias("predicted_rps_peak"),
    )
    current = grid.join(last, "group_id").filter(F.col("bucket") == F.col("origin")).select(
        "group_id", F.col("value").alias("current_rps")
    )
    peaks = horizon.join(current, "group_id", "left").withColumn("namespace", F.lit("")).withColumn("service", F.col("group_id"))
    signals = scale_signals(peaks).select(
        F.col("service").alias("group_id"),
        "predicted_rps_peak_1h",
        "current_rps",
        "recommended_pods",
        "recommended_nodes",
    )
    out = (
        groups.join(gate.select("group_id", "n_rows", "last_bucket"), "group_id", "left")
        .join(resolved.select("group_id", "error"), "group_id", "left")
        .join(horizon.select("group_id", "horizon"), "group_id", "left")
        .join(signals, "group_id", "left")
    )
    skipped = (
        F.when(F.col("error").isNotNull(), F.lit("no model for this service"))
        .when(F.coalesce(F.col("n_rows"), F.lit(0)) < N_LAGS, F.format_string(
            f"too little history: %d of {N_LAGS} buckets", F.coalesce(F.col("n_rows"), F.lit(0))))
        .when(F.col("horizon").isNull(), F.lit("no forecast"))
    )
    ok = skipped.isNull()
    ns_svc = F.split(F.col("group_id"), "/", 2)
    return out.select(
        F.get(ns_svc, 0).alias("namespace"),
        F.get(ns_svc, 1).alias("service"),
        F.col("last_bucket").alias("inference_ts"),
        F.when(ok, F.col("horizon")).alias("horizon"),
        F.when(ok, F.col("predicted_rps_peak_1h")).alias("predicted_rps_peak_1h"),
        F.when(ok, F.col("current_rps")).alias("current_rps"),
        F.when(ok, F.col("recommended_pods")).alias("recommended_pods"),
        F.when(ok, F.col("recommended_nodes")).alias("recommended_nodes"),
        skipped.alias("skipped"),
    )


def known_services(samples: DataFrame, now: dt.datetime) -> DataFrame:
    """Every service that a request counter up to ``now`` names, as ``group_id``; missing labels read as empty."""
    counted = samples.filter((F.col("metric") == TRAFFIC_METRIC) & (F.col("ts") <= F.lit(as_utc(now))))
    name = F.concat_ws("/", label_or_empty("labels", "namespace"), label_or_empty("labels", "service"))
    return counted.select(name.alias("group_id")).distinct()


def publish_predictions(report: DataFrame, full_signals: DataFrame, out_dir: str, push_log: str, now: dt.datetime) -> None:
    """Write predictions and signals as JSON and append the signal gauges to the push log as one PUT."""
    report.write.mode("overwrite").json(f"{out_dir}/predictions")
    full_signals.write.mode("overwrite").json(f"{out_dir}/scale_signals")
    append_pushes(signal_pushes(full_signals, now), push_log)


def _now(spark: SparkSession, tables_dir: str) -> dt.datetime:
    _, now = sample_span(spark, tables_dir)
    return now


def scheduled_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The timed events of all scheduled matches."""
    return event_calendar(read_table(spark, tables_dir, "match_schedule"))


def fit_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One traffic model per series, fitted on the 30 local days before the latest sample."""
    now = _now(spark, tables_dir)
    start, end = calendar_bounds(now, ZONE, 30)
    path = scratch_path(spark, "models")
    grid = checkpointed(traffic_window_grid(load_clean(spark, tables_dir), start, end))
    models = fit_models(grid, model="linear", events=scheduled_events(spark, tables_dir))
    write_models(models, path, local_date(now))
    return read_models(spark, path).drop("train_date")


def model_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models for the last two training days stored by date, then the latest version per series."""
    now = _now(spark, tables_dir)
    clean = load_clean(spark, tables_dir)
    path = scratch_path(spark, "models")
    for day in (1, 0):
        at = now - dt.timedelta(days=day)
        start, end = calendar_bounds(at, ZONE, 30)
        write_models(forecast_fit(traffic_window_grid(clean, start, end)), path, local_date(at))
    return latest_models(read_models(spark, path)).select("group_id", "train_date", "n_train", "params")


def forecast_predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-step forecasts from every origin of every traffic series, with freshly fitted models."""
    now = _now(spark, tables_dir)
    start, end = calendar_bounds(now, ZONE, 30)
    grid = checkpointed(traffic_window_grid(load_clean(spark, tables_dir), start, end))
    events = scheduled_events(spark, tables_dir)
    return score_grid(grid, checkpointed(fit_models(grid, model="linear", events=events)), "linear", events)


def fit_hidden_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One traffic model per series with the hidden-layer autoregression, on the 30 local days before the latest sample."""
    now = _now(spark, tables_dir)
    start, end = calendar_bounds(now, ZONE, 30)
    grid = checkpointed(traffic_window_grid(load_clean(spark, tables_dir), start, end))
    return fit_models(grid, events=scheduled_events(spark, tables_dir))


def forecast_predict_hidden_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twelve-step forecasts from every origin of every traffic series with freshly fitted hidden-layer models."""
    now = _now(spark, tables_dir)
    start, end = calendar_bounds(now, ZONE, 30)
    grid = checkpointed(traffic_window_grid(load_clean(spark, tables_dir), start, end))
    events = scheduled_events(spark, tables_dir)
    return score_grid(grid, checkpointed(fit_models(grid, events=events)), events=events)


def training_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily training job at the latest sample time, models stored in a fresh table."""
    now = _now(spark, tables_dir)
    events, path = scheduled_events(spark, tables_dir), scratch_path(spark, "models")
    report = checkpointed(training_report(load_clean(spark, tables_dir), now, path, events=events))
    write_json_records(report, scratch_path(spark, "training-report"))
    return report


def holdout_comparison(clean: DataFrame, now: dt.datetime, models_root: str, zone: str = ZONE) -> DataFrame:
    """Holdout errors of both autoregressive heads per traffic series, and the head with the lower MAE.

    Both heads are trained on one traffic grid of the 30 local days before
    ``now`` and scored as :func:`training_report` does, each into its own
    model table under ``models_root``; errors are null where the holdout is
    too short to score, and then no head is preferred.
    """
    errors = ("mae", "rmse", "mape")
    start, end = calendar_bounds(now, zone, 30)
    grid = checkpointed(traffic_window_grid(clean, start, end))
    day = local_date(now, zone)

    def report(model: str) -> DataFrame:
        return grid_training_report(grid, start, end, day, f"{models_root}/{model}", model=model)

    linear = report("linear").select(
        "group_id", "n_rows", "n_validation", *[F.col(c).alias(f"{c}_linear") for c in errors]
    )
    hidden = report("hidden").select("group_id", *[F.col(c).alias(f"{c}_hidden") for c in errors])
    better = (
        F.when(F.col("mae_hidden") < F.col("mae_linear"), F.lit("hidden"))
        .when(F.col("mae_linear") <= F.col("mae_hidden"), F.lit("linear"))
    )
    return linear.join(hidden, "group_id", "left").withColumn("lower_mae", better)


def holdout_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear against hidden-layer holdout errors for every traffic series at the latest sample time."""
    now = _now(spark, tables_dir)
    return holdout_comparison(load_clean(spark, tables_dir), now, scratch_path(spark, "models-compare"))


def prediction_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inference job at the latest sample time, with models trained on the preceding days."""
    now = _now(spark, tables_dir)
    clean = load_clean(spark, tables_dir)
    path = scratch_path(spark, "models")
    events = scheduled_events(spark, tables_dir)
    training_report(clean, now, path, events=events).count()
    services = known_services(read_table(spark, tables_dir, "metric_samples"), now)
    report = checkpointed(prediction_report(clean, read_models(spark, path), now, services=services, events=events))
    scored = report.filter(F.col("skipped").isNull())
    cores = F.greatest(F.lit(1.0), F.col("predicted_rps_peak_1h") * 1.2 / 200)
    folder = scratch_path(spark, "predictions")
    publish_predictions(report, scored.withColumn("required_cpu_cores", cores), folder, f"{folder}/gauge_pushes", now)
    return report


def model_resolution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every traffic series with its latest stored model, or an error naming the missing model.

    Models are trained for the latest day only on series with enough rows;
    series that never got one are reported, not dropped.
    """
    now = _now(spark, tables_dir)
    clean = load_clean(spark, tables_dir)
    start, end = calendar_bounds(now, ZONE, 30)
    grid = traffic_window_grid(clean, start, end)
    path = scratch_path(spark, "models")
    write_models(forecast_fit(grid), path, local_date(now))
    resolved = resolve_models(read_models(spark, path), grid.select("group_id").distinct())
    return resolved.select("group_id", "train_date", "n_train", "error")
