"""Stored forecasts to horizons, peaks, scale signals, errors and warning lead times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import round_half_away
from tidemark.operators.selection import as_utc

SERVICE = ["namespace", "service"]
HEADROOM = 1.2
RPS_PER_POD = 150.0
RPS_PER_CORE = 200.0
CORES_PER_NODE = 8.0
MIN_PODS = 1
MIN_NODES = 1
STEP_MINUTES = 5
HOUR_US = 3_600_000_000


def _number(c):
    """A forecast value, with NaN read as missing."""
    return F.when(~F.isnan(c), c)


def _non_negative(c):
    """``max(0, x)`` with null and NaN read as 0."""
    return F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), c))


def latest_forecasts(log: DataFrame) -> DataFrame:
    """One row per (service, origin, step): the forecast created last; NaN becomes null."""
    keys = [*SERVICE, "origin_ts", "step"]
    best = log.groupBy(*keys).agg(
        F.max_by(F.struct("yhat", "target_ts", "created_at"), F.struct("created_at", "yhat")).alias("f")
    )
    return best.select(
        *keys,
        F.col("f.target_ts").alias("target_ts"),
        _number(F.col("f.yhat")).alias("yhat"),
        F.col("f.created_at").alias("created_at"),
    )


def forecast_steps(log: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """The 12-step horizon of each service's latest usable forecast.

    The origin is the latest ``origin_ts <= at`` whose step-1 value is a
    number; negative and missing values become 0.
    """
    latest = latest_forecasts(log)
    if at is not None:
        latest = latest.filter(F.col("origin_ts") <= F.lit(as_utc(at)))
    usable = latest.filter((F.col("step") == 1) & F.col("yhat").isNotNull())
    origins = usable.groupBy(*SERVICE).agg(F.max("origin_ts").alias("origin_ts"))
    rows = latest.join(origins, [*SERVICE, "origin_ts"])
    return rows.select(
        *SERVICE,
        "origin_ts",
        F.col("step").cast("int").alias("step"),
        (F.col("step") * STEP_MINUTES).cast("int").alias("minutes_ahead"),
        _non_negative(F.col("yhat")).alias("predicted_rps"),
    )


def forecast_peak(steps: DataFrame, traffic: DataFrame) -> DataFrame:
    """Peak predicted traffic over the horizon and the last observed traffic at or before the origin.

    ``traffic`` is a grid with ``namespace, service, bucket, value``.
    """
    peaks = steps.groupBy(*SERVICE, "origin_ts").agg(F.max("predicted_rps").alias("predicted_rps_peak"))
    seen = traffic.join(peaks.select(*SERVICE, "origin_ts"), SERVICE).filter(F.col("bucket") <= F.col("origin_ts"))
    current = seen.groupBy(*SERVICE).agg(F.max_by("value", "bucket").alias("current_rps"))
    return peaks.join(current, SERVICE, "left").select(
        *SERVICE, "origin_ts", "predicted_rps_peak", "current_rps"
    )


def scale_signals(
    peaks: DataFrame,
    headroom: float = HEADROOM,
    rps_per_pod: float = RPS_PER_POD,
    rps_per_core: float = RPS_PER_CORE,
    cores_per_node: float = CORES_PER_NODE,
    min_pods: int = MIN_PODS,
    min_nodes: int = MIN_NODES,
    horizon_minutes: int = 60,
) -> DataFrame:
    """Pods, cores and nodes for the peak with headroom, against what current traffic needs.

    There is no scale-in signal.  RPS and cores are rounded to 2 places for
    output only, after every other use.
    """
    peak = F.col("predicted_rps_peak")
    current = F.coalesce(F.col("current_rps"), F.lit(0.0))
    target = peak * F.lit(headroom)
    pods = F.greatest(F.lit(min_pods), F.ceil(target / F.lit(rps_per_pod))).cast("int")
    current_pods = F.greatest(F.lit(min_pods), F.ceil(current * F.lit(headroom) / F.lit(rps_per_pod))).cast("int")
    cores = F.greatest(F.lit(1.0), target / F.lit(rps_per_core))
    nodes = F.greatest(F.lit(min_nodes), F.ceil(cores / F.lit(cores_per_node))).cast("int")
    current_nodes = F.greatest(
        F.lit(min_nodes), F.ceil(current * F.lit(headroom) / F.lit(rps_per_core) / F.lit(cores_per_node))
    ).cast("int")
    return peaks.select(
        *SERVICE,
        round_half_away(current, 2).alias("current_rps"),
        round_half_away(peak, 2).alias("predicted_rps_peak_1h"),
        round_half_away(target, 2).alias("predicted_rps_with_headroom"),
        pods.alias("recommended_pods"),
        current_pods.alias("current_pods"),
        round_half_away(cores, 2).alias("required_cpu_cores"),
        nodes.alias("recommended_nodes"),
        current_nodes.alias("current_nodes"),
        (pods > current_pods).alias("pod_scale_out_trigger"),
        (nodes > current_nodes).alias("node_scale_out_trigger"),
        F.lit(horizon_minutes).cast("int").alias("forecast_horizon_minutes"),
    )


def forecast_residuals(traffic: DataFrame, log: DataFrame) -> DataFrame:
    """One-step forecasts joined to the actual grid value at their target time."""
    one = latest_forecasts(log.filter(F.col("step") == 1))
    grid = traffic.select(*SERVICE, F.col("bucket").alias("target_ts"), F.col("value").alias("actual"))
    joined = one.join(grid, [*SERVICE, "target_ts"])
    return joined.select(
        *SERVICE, "target_ts", "actual", "yhat", (F.col("actual") - F.col("yhat")).alias("error")
    )


def error_metrics(actual, predicted):
    """``n_pairs, mae, rmse, mape`` aggregate columns over pairs where both sides are numbers.

    MAPE is a percentage over pairs with a non-zero actual; no pairs give nulls.
    """
    pair = actual.isNotNull() & predicted.isNotNull() & ~F.isnan(actual) & ~F.isnan(predicted)
    diff = F.when(pair, actual - predicted)
    ape = F.when(pair & (actual != 0), F.abs(actual - predicted) / F.abs(actual))
    return [
        F.count(diff).alias("n_pairs"),
        F.avg(F.abs(diff)).alias("mae"),
        F.sqrt(F.avg(diff * diff)).alias("rmse"),
        (F.avg(ape) * F.lit(100.0)).alias("mape"),
    ]


def forecast_errors(residuals: DataFrame, keys=SERVICE) -> DataFrame:
    """MAE, RMSE and MAPE of one-step forecasts per service."""
    return residuals.groupBy(*keys).agg(*error_metrics(F.col("actual"), F.col("yhat")))


def forecast_backtest(
    log: DataFrame, traffic: DataFrame, start: dt.datetime | None = None, end: dt.datetime | None = None
) -> DataFrame:
    """Accuracy per service and horizon step over stored forecasts whose target lies in ``[start, end]``."""
    f = latest_forecasts(log)
    if start is not None:
        f = f.filter(F.col("target_ts") >= F.lit(as_utc(start)))
    if end is not None:
        f = f.filter(F.col("target_ts") <= F.lit(as_utc(end)))
    grid = traffic.select(*SERVICE, F.col("bucket").alias("target_ts"), F.col("value").alias("actual"))
    joined = f.join(grid, [*SERVICE, "target_ts"], "left")
    return joined.groupBy(*SERVICE, "step").agg(
        F.count("*").alias("n_forecasts"), *error_metrics(F.col("actual"), F.col("yhat"))
    ).select(*SERVICE, F.col("step").cast("int").alias("step"), "n_forecasts", "n_pairs", "mae", "rmse", "mape")


def horizon_timeline(traffic: DataFrame, steps: DataFrame, n_actual: int = 36) -> DataFrame:
    """The last ``n_actual`` grid buckets at or before the origin, then the forecast steps."""
    origins = steps.select(*SERVICE, "origin_ts").distinct()
    seen = traffic.join(origins, SERVICE).filter(F.col("bucket") <= F.col("origin_ts"))
    w = Window.partitionBy(*SERVICE).orderBy(F.col("bucket").desc())
    actual = seen.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n_actual)
    actual = actual.select(*SERVICE, F.lit("actual").alias("kind"), F.col("bucket").alias("ts"), "value")
    ahead = steps.select(
        *SERVICE,
        F.lit("forecast").alias("kind"),
        F.timestamp_add("MINUTE", F.col("minutes_ahead"), F.col("origin_ts")).alias("ts"),
        F.col("predicted_rps").alias("value"),
    )
    return actual.unionByName(ahead)


def scaling_lead_time(
    traffic: DataFrame, log: DataFrame, threshold_factor: float = 1.5, warning_minutes: int = 60
) -> DataFrame:
    """For each upward crossing of a traffic threshold, how early a forecast peak reached it.

    The threshold is ``threshold_factor`` × the service's median grid value.
    Crossings and forecast origins are joined on (service, hour) after each
    crossing is listed under the at most two hours its look-back window
    touches, so the range join never pairs a crossing with far origins.
    """
    thresholds = traffic.groupBy(*SERVICE).agg((F.median("value") * F.lit(threshold_factor)).alias("threshold"))
    w = Window.partitionBy(*SERVICE).orderBy("bucket")
    g = traffic.join(thresholds, SERVICE).withColumn("prev", F.lag("value").over(w))
    crossings = g.filter((F.col("value") >= F.col("threshold")) & (F.col("prev") < F.col("threshold"))).select(
        *SERVICE, F.col("bucket").alias("crossing_ts"), "threshold"
    )
    f = latest_forecasts(log)
    peaks = f.groupBy(*SERVICE, "origin_ts").agg(F.max(_non_negative(F.col("yhat"))).alias("peak"))
    peaks = peaks.withColumn("hour", F.floor(F.unix_micros("origin_ts") / F.lit(HOUR_US)).cast("long"))
    look_us = warning_minutes * 60_000_000
    c_us = F.unix_micros("crossing_ts")
    hours = F.sequence(
        F.floor((c_us - F.lit(look_us)) / F.lit(HOUR_US)).cast("long"), F.floor((c_us - 1) / F.lit(HOUR_US)).cast("long")
    )
    keyed = crossings.withColumn("hour", F.explode(hours))
    hits = keyed.join(peaks, [*SERVICE, "hour"]).filter(
        (F.col("origin_ts") >= F.timestamp_add("MINUTE", F.lit(-warning_minutes), F.col("crossing_ts")))
        & (F.col("origin_ts") < F.col("crossing_ts"))
        & (F.col("peak") >= F.col("threshold"))
    )
    first = hits.groupBy(*SERVICE, "crossing_ts").agg(F.min("origin_ts").alias("first_warning_origin"))
    out = crossings.join(first, [*SERVICE, "crossing_ts"], "left")
    lead = (F.unix_micros("crossing_ts") - F.unix_micros("first_warning_origin")) / F.lit(60_000_000.0)
    return out.select(*SERVICE, "crossing_ts", "threshold", "first_warning_origin", lead.alias("lead_minutes"))
