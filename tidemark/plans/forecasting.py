"""Jobs over traffic grids and stored forecasts: features, horizons, signals, errors, gauges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.capacity_reports import match_traffic, scaling_comparison
from tidemark.operators.features import (
    anomaly_clean,
    event_calendar,
    event_features,
    history_gate,
    holdout_split,
    lag_features,
    recency_weights,
    seasonal_features,
    standardize,
    trend_features,
)
from tidemark.operators.gauges import signal_gauges, write_signal_exposition
from tidemark.operators.signals import (
    forecast_backtest,
    forecast_errors,
    forecast_peak,
    forecast_residuals,
    forecast_steps,
    horizon_timeline,
    scale_signals,
    scaling_lead_time,
)
from tidemark.plans.defaults import load_clean, sample_span
from tidemark.plans.grid import traffic_grid, workload_grid
from tidemark.session import checkpointed, scratch_path
from tidemark.sources.tables import read_table


def traffic_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled request-rate grid per service, over the whole sample span."""
    start, end = sample_span(spark, tables_dir)
    grid = workload_grid(load_clean(spark, tables_dir), start, end)
    return grid.filter(F.col("resource") == "traffic").select(
        "namespace", F.col("workload").alias("service"), "bucket", "value", "is_filled"
    )


def traffic_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The traffic grid keyed by ``group_id = namespace/service``, the unit of forecasting."""
    start, end = sample_span(spark, tables_dir)
    return traffic_grid(workload_grid(load_clean(spark, tables_dir), start, end))


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "forecast_log")


def holdout_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic grids split two days before their last bucket."""
    return holdout_split(traffic_series(spark, tables_dir)).select("group_id", "bucket", "value", "part", "cutoff")


def history_gate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each traffic grid has enough history to predict and validate."""
    return history_gate(traffic_series(spark, tables_dir))


def standardize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic grids z-scored with their training statistics."""
    out = standardize(holdout_split(traffic_series(spark, tables_dir)))
    return out.select("group_id", "bucket", "value", "z", "mean", "sd", "part")


def trend_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled time and changepoint hinges of every traffic grid row."""
    out = trend_features(holdout_split(traffic_series(spark, tables_dir)))
    return out.select("group_id", "bucket", "u", "hinges")


def seasonal_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily and weekly Fourier terms of every traffic grid row."""
    return seasonal_features(traffic_series(spark, tables_dir)).select("group_id", "bucket", "daily", "weekly")


def recency_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training-row weights that favour the newest fifth of each traffic grid."""
    out = recency_weights(trend_features(holdout_split(traffic_series(spark, tables_dir))))
    return out.select("group_id", "bucket", "weight")


def lag_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """36 lags and 12 targets for every forecast origin of every traffic grid."""
    return lag_features(traffic_series(spark, tables_dir))


def event_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed match events from the schedule."""
    return event_calendar(read_table(spark, tables_dir, "match_schedule"))


def event_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match event flags on every traffic grid row."""
    events = event_calendar(read_table(spark, tables_dir, "match_schedule"))
    return event_features(traffic_series(spark, tables_dir), events)


def anomaly_clean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic outliers outside match windows flagged and refilled."""
    events = event_calendar(read_table(spark, tables_dir, "match_schedule"))
    return anomaly_clean(traffic_series(spark, tables_dir), events)


def forecast_steps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service's latest usable stored forecast as a 12-step horizon."""
    return forecast_steps(_log(spark, tables_dir))


def forecast_peak_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peak forecast and current traffic per service."""
    return forecast_peak(forecast_steps(_log(spark, tables_dir)), traffic_by_service(spark, tables_dir))


def scale_signals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pods, cores, nodes and scale-out flags per service from its stored forecast."""
    peaks = forecast_peak(forecast_steps(_log(spark, tables_dir)), traffic_by_service(spark, tables_dir))
    return scale_signals(peaks)


def signal_gauges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposition lines of the five scale gauges per service."""
    gauges = checkpointed(signal_gauges(scale_signals_job(spark, tables_dir)))
    write_signal_exposition(gauges, scratch_path(spark, "signal-gauges"))
    return gauges.drop("pos")


def forecast_residuals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step stored forecasts against actual traffic."""
    return forecast_residuals(traffic_by_service(spark, tables_dir), _log(spark, tables_dir))


def forecast_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE and MAPE of one-step stored forecasts per service."""
    return forecast_errors(forecast_residuals_job(spark, tables_dir))


def forecast_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy per service and horizon step over all stored forecasts."""
    return forecast_backtest(_log(spark, tables_dir), traffic_by_service(spark, tables_dir))


def horizon_timeline_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 36 actual buckets and the 12 forecast steps per service."""
    return horizon_timeline(traffic_by_service(spark, tables_dir), forecast_steps(_log(spark, tables_dir)))


def scaling_lead_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How early stored forecasts warned of each upward traffic crossing."""
    return scaling_lead_time(traffic_by_service(spark, tables_dir), _log(spark, tables_dir))


def scaling_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short buckets and pod hours per service with and without the stored forecasts."""
    return scaling_comparison(traffic_by_service(spark, tables_dir), _log(spark, tables_dir))


def match_traffic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic that every scheduled match brought to every service."""
    events = event_calendar(read_table(spark, tables_dir, "match_schedule"))
    return match_traffic(checkpointed(traffic_by_service(spark, tables_dir)), events)
