"""Clock-aligned bucket means and grid completion with linear interpolation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import bucket_start, group_key

STEP_SECONDS = 300


def pooled_group(keys: Sequence[str] | None):
    """``series_id`` when pooling by series, else ``metric{k="v",...}`` of the key labels."""
    if keys is None:
        return F.col("series_id")
    return group_key(F.col("metric"), F.col("labels"), keys)


def resample_mean(
    samples: DataFrame,
    step_seconds: int = STEP_SECONDS,
    keys: Sequence[str] | None = None,
    group: str = "group_id",
) -> DataFrame:
    """Mean of non-null values per group and epoch-aligned bucket ``[t, t + step)``.

    Buckets holding only nulls still appear, with a null mean and
    ``n_values`` 0.  The average is a partial aggregate, so a hot workload is
    combined map-side before the shuffle.
    """
    keyed = samples.select(pooled_group(keys).alias(group), "ts", "value")
    return bucket_mean(keyed, [group], step_seconds)


def bucket_mean(
    rows: DataFrame, keys: Sequence[str], step_seconds: int = STEP_SECONDS, ts: str = "ts", value: str = "value"
) -> DataFrame:
    """Mean and count of non-null values per key and bucket."""
    keyed = rows.select(*keys, bucket_start(ts, step_seconds).alias("bucket"), F.col(value).alias("value"))
    return keyed.groupBy(*keys, "bucket").agg(
        F.avg("value").alias("value"),
        F.count("value").alias("n_values"),
    )


def gap_fill(buckets: DataFrame, step_seconds: int = STEP_SECONDS, keys: Sequence[str] = ("group_id",)) -> DataFrame:
    """Complete each group's grid from its first to its last bucket and fill the gaps.

    A valued bucket keeps its mean.  An empty bucket between valued buckets
    ``(t0, v0)`` and ``(t1, v1)`` gets ``v0 + (v1 - v0) * (t - t0) / (t1 - t0)``;
    buckets before the first or after the last value copy the nearest value;
    a group with no value at all stays null.  ``is_filled`` marks every
    bucket whose value did not come from its own samples.

    Each valued bucket emits the run of grid points up to the next valued
    bucket with ``sequence``/``explode``, so the work is linear in the grid.
    The window works on bucket rows, whose count per group is bounded by the
    time range over the step however many raw samples a hot series has.
    """
    step_us = step_seconds * 1_000_000
    keys = list(keys)
    by_group = Window.partitionBy(*keys)
    ordered = Window.partitionBy(*keys).orderBy("b_us")
    rows = buckets.select(*keys, F.unix_micros("bucket").alias("b_us"), "value")
    rows = (
        rows.withColumn("first_us", F.min("b_us").over(by_group))
        .withColumn("last_us", F.max("b_us").over(by_group))
        .withColumn("n_valued", F.count("value").over(by_group))
    )
    anchors = rows.filter(F.col("value").isNotNull() | ((F.col("n_valued") == 0) & (F.col("b_us") == F.col("first_us"))))
    anchors = (
        anchors.withColumn("next_us", F.lead("b_us").over(ordered))
        .withColumn("next_v", F.lead("value").over(ordered))
        .withColumn("is_first", F.lag("b_us").over(ordered).isNull())
    )
    seg_start = F.when(F.col("is_first"), F.col("first_us")).otherwise(F.col("b_us"))
    seg_end = F.when(F.col("next_us").isNull(), F.col("last_us")).otherwise(F.col("next_us") - F.lit(step_us))
    points = anchors.select(
        *keys,
        "b_us",
        "value",
        "next_us",
        "next_v",
        F.explode(F.sequence(seg_start, seg_end, F.lit(step_us).cast("long"))).alias("t_us"),
    )
    t = F.col("t_us")
    interpolated = F.col("value") + (F.col("next_v") - F.col("value")) * (t - F.col("b_us")) / (
        F.col("next_us") - F.col("b_us")
    )
    value = (
        F.when(F.col("value").isNull(), F.lit(None).cast("double"))
        .when((t <= F.col("b_us")) | F.col("next_us").isNull(), F.col("value"))
        .otherwise(interpolated)
    )
    return points.select(
        *keys,
        F.timestamp_micros(t).alias("bucket"),
        value.alias("value"),
        ((t != F.col("b_us")) | F.col("value").isNull()).alias("is_filled"),
    )
