"""A replay of the nightly training schedule: what retraining every night gains over keeping the first model."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.features import N_FORECASTS, N_LAGS
from tidemark.operators.resample import bucket_mean, gap_fill
from tidemark.plans.defaults import load_clean, sample_span
from tidemark.plans.grid import workload_sums
from tidemark.plans.training import ZONE, fit_models, scheduled_events, score_grid
from tidemark.session import checkpointed

STEP = dt.timedelta(minutes=5)


def _midnight(date: Column, zone: str) -> Column:
    return F.to_utc_timestamp(date.cast("timestamp"), zone)


def replay_retraining(
    buckets: DataFrame, events: DataFrame, zone: str = ZONE, first_days: int = 14, lookback_days: int = 30
) -> DataFrame:
    """Errors of each series' fresh and frozen model on every date: ``group_id, date, n_pairs, mae_fresh, mae_frozen``.

    ``buckets`` holds 5-minute means with gaps. A date is scored if it starts at least ``first_days`` after the series'
    first bucket. Its fresh model knows the buckets before its local midnight, at most ``lookback_days`` old, and gaps are
    filled from these alone; the frozen model is the fresh one of the series' first scored date. Both forecast every
    bucket of the date 1 to 12 steps ahead.

    Each series and date is a series of its own here, so that all models are fitted in one job.
    """
    buckets = checkpointed(buckets.select("group_id", "bucket", "value"))
    grid = checkpointed(gap_fill(buckets).select("group_id", "bucket", "value"))
    local = F.to_date(F.from_utc_timestamp("bucket", zone))
    spans = grid.groupBy("group_id").agg(F.min("bucket").alias("first"), F.max(local).alias("last_date"), F.min(local).alias("first_date"))
    dates = spans.select("group_id", "first", F.explode(F.sequence("first_date", "last_date")).alias("date"))
    dates = dates.withColumn("midnight", _midnight(F.col("date"), zone))
    dates = dates.where(F.col("midnight") >= F.col("first") + F.lit(dt.timedelta(days=first_days)))
    run = F.concat_ws("@", F.col("date").cast("string"), "group_id")
    dates = checkpointed(dates.select("group_id", "date", "midnight", run.alias("run"), F.min("date").over(Window.partitionBy("group_id")).alias("start")))

    known = (F.col("bucket") < F.col("midnight")) & (F.col("bucket") > F.col("midnight") - F.lit(dt.timedelta(days=lookback_days)))
    history = buckets.join(dates, "group_id").where(known).select(F.col("run").alias("group_id"), "bucket", "value")
    fresh = checkpointed(fit_models(gap_fill(history), 0.0, "linear", events, zone))
    starts = dates.select("run", F.concat_ws("@", F.col("start").cast("string"), "group_id").alias("group_id"))
    frozen = starts.join(fresh, "group_id").drop("group_id").withColumnRenamed("run", "group_id").select(*fresh.columns)

    lags = F.lit((N_LAGS + N_FORECASTS - 1) * STEP)
    that_day = (F.col("bucket") >= F.col("midnight") - lags) & (local <= F.col("date"))
    scored_rows = grid.join(dates, "group_id").where(that_day).select(F.col("run").alias("group_id"), "bucket", "value")
    scored_rows = checkpointed(scored_rows)
    actual = scored_rows.withColumnRenamed("bucket", "target_ts")

    def errors(models: DataFrame, name: str) -> DataFrame:
        forecasts = score_grid(scored_rows, models, "linear", events).join(actual, ["group_id", "target_ts"])
        on_date = forecasts.join(dates.select(F.col("run").alias("group_id"), "midnight"), "group_id")
        on_date = on_date.where(F.col("target_ts") >= F.col("midnight"))
        return on_date.groupBy(F.col("group_id").alias("run")).agg(
            F.count("yhat").alias("n_pairs"), F.avg(F.abs(F.col("value") - F.col("yhat"))).alias(name)
        )

    both = errors(fresh, "mae_fresh").join(errors(frozen, "mae_frozen").drop("n_pairs"), "run")
    return dates.join(both, "run").select("group_id", "date", "n_pairs", "mae_fresh", "mae_frozen")


def daily_retraining_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The replay for every service's traffic over the whole sample span."""
    start, end = sample_span(spark, tables_dir)
    sums = workload_sums(load_clean(spark, tables_dir), start, end).where(F.col("resource") == "traffic")
    keyed = sums.select(F.to_json(F.struct("namespace", "workload")).alias("group_id"), "ts", "value")
    report = replay_retraining(bucket_mean(keyed, ["group_id"]), scheduled_events(spark, tables_dir))
    names = F.from_json("group_id", "namespace string, workload string")
    return report.select(
        names["namespace"].alias("namespace"), names["workload"].alias("service"), "date", "n_pairs", "mae_fresh", "mae_frozen"
    )
