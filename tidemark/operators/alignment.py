"""Evaluation-step views of samples: gauge alignment, counter rates and cross-series sums.

Both alignments avoid a range join: each sample is assigned to the few steps
whose lookback covers it (``lookback / step`` of them) with
``explode(sequence(..))``, then the steps are reduced with plain aggregates.
Groups are ``(series, step)``, so a hot series spreads over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import group_key
from tidemark.operators.selection import as_utc

STEP = dt.timedelta(minutes=5)
RANGE = dt.timedelta(minutes=5)


def _us(delta: dt.timedelta) -> int:
    return int(round(delta.total_seconds() * 1_000_000))


def _floor_div(a: Column, b: int) -> Column:
    # the difference is an exact multiple of b, so the division is exact
    return ((a - F.pmod(a, F.lit(b).cast("long"))) / F.lit(b)).cast("long")


def _covering_steps(
    samples: DataFrame, start: dt.datetime, end: dt.datetime, step: dt.timedelta, lookback: dt.timedelta
) -> DataFrame:
    """Each sample once per step ``t`` with ``t - lookback < ts <= t`` and start <= t <= end."""
    start_us = int(as_utc(start).timestamp() * 1_000_000)
    end_us = int(as_utc(end).timestamp() * 1_000_000)
    step_us, look_us = _us(step), _us(lookback)
    last_k = (end_us - start_us) // step_us
    rel = F.unix_micros("ts") - F.lit(start_us)
    # smallest k with start + k*step >= ts, and largest with start + k*step < ts + lookback
    k_lo = F.greatest(-_floor_div(-rel, step_us), F.lit(0)).cast("long")
    k_hi = F.least(-_floor_div(-(rel + F.lit(look_us)), step_us) - F.lit(1), F.lit(last_k)).cast("long")
    within = samples.filter(
        (F.col("ts") > F.lit(as_utc(start) - lookback)) & (F.col("ts") <= F.lit(as_utc(end)))
    ).withColumn("k_lo", k_lo).withColumn("k_hi", k_hi)
    within = within.filter(F.col("k_lo") <= F.col("k_hi"))
    return within.withColumn("k", F.explode(F.sequence("k_lo", "k_hi"))).withColumn(
        "t_us", F.lit(start_us) + F.col("k") * F.lit(step_us)
    )


def _carry(carry: Mapping[str, Column] | None) -> list[Column]:
    return [c.alias(n) for n, c in (carry or {}).items()]


def step_align(
    clean: DataFrame,
    metric: str | Sequence[str],
    start: dt.datetime,
    end: dt.datetime,
    step: dt.timedelta = STEP,
    lookback: dt.timedelta = RANGE,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Latest sample of each gauge series within ``(t - lookback, t]`` at each step ``t``.

    ``carry`` adds per-series columns computed from the labels (for grouping
    later) without shuffling the label map itself.
    """
    names = [metric] if isinstance(metric, str) else list(metric)
    base = clean.filter(F.col("metric").isin(names) & F.col("value").isNotNull()).select(
        "series_id", "ts", "value", *_carry(carry)
    )
    steps = _covering_steps(base, start, end, step, lookback)
    keys = ["series_id", "t_us", *(carry or {}).keys()]
    out = steps.groupBy(*keys).agg(
        F.max_by("value", "ts").alias("value"),
        F.max("ts").alias("sample_ts"),
    )
    return out.select(
        "series_id", F.timestamp_micros("t_us").alias("ts"), "value", "sample_ts", *(carry or {}).keys()
    )


def counter_rate(
    clean: DataFrame,
    metric: str | Sequence[str],
    start: dt.datetime,
    end: dt.datetime,
    step: dt.timedelta = STEP,
    range_: dt.timedelta = RANGE,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per-second rate of each counter series over ``(t - range, t]`` at each step.

    increase = last - first, plus the earlier value at each drop between
    consecutive samples inside the range (a counter reset).  The sampled span
    is extended towards each range boundary, by at most half the mean gap
    when the boundary is far, and the left extension stops where the counter
    would reach zero.  Steps with fewer than two samples give no row.

    Samples are sorted once, by a digest of their series, and summed up in that
    order, so a task holds no table of its steps.  Names that the caller doesn't
    use are neither shuffled nor sorted.
    """
    names = [metric] if isinstance(metric, str) else list(metric)
    base = clean.filter(F.col("metric").isin(names) & F.col("value").isNotNull()).select(
        "series_id", "ts", "value", *_carry(carry)
    )
    # two hashes of 64 bits, in which different series don't meet by chance
    digest = {"one": F.xxhash64("series_id"), "two": F.xxhash64(F.lit(1), "series_id")}
    steps = _covering_steps(base.withColumns(digest), start, end, step, range_)
    keys = ["one", "two", "t_us"]
    steps = steps.withColumn("prev", F.lag("value").over(Window.partitionBy(*keys).orderBy("ts")))
    sample = F.struct("ts", "value")
    agg = steps.groupBy(*keys).agg(
        F.count("*").alias("n"),
        F.min(sample).alias("head"),
        F.max(sample).alias("tail"),
        F.sum(F.when(F.col("value") < F.col("prev"), F.col("prev")).otherwise(F.lit(0.0))).alias("resets"),
        *[F.any_value(c).alias(c) for c in ("series_id", *(carry or {}))],
    ).filter(F.col("n") >= 2)
    range_s = range_.total_seconds()
    t_s = F.col("t_us") / F.lit(1e6)
    first_s = F.unix_micros("head.ts") / F.lit(1e6)
    last_s = F.unix_micros("tail.ts") / F.lit(1e6)
    increase = F.col("tail.value") - F.col("head.value") + F.col("resets")
    span = last_s - first_s
    gap = span / (F.col("n") - F.lit(1))
    to_start = first_s - (t_s - F.lit(range_s))
    to_end = t_s - last_s
    left = F.when(to_start >= gap * 1.1, gap / 2).otherwise(to_start)
    left = F.when(increase > 0, F.least(left, span * F.col("head.value") / increase)).otherwise(left)
    right = F.when(to_end >= gap * 1.1, gap / 2).otherwise(to_end)
    rate = increase * (span + left + right) / span / F.lit(range_s)
    return agg.select(
        "series_id",
        F.timestamp_micros("t_us").alias("ts"),
        increase.alias("increase"),
        rate.alias("rate"),
        F.col("n").cast("int").alias("n_samples"),
        *(carry or {}).keys(),
    )


def by_labels(by: Sequence[str]) -> dict[str, Column]:
    """The ``group_key`` carry column for :func:`series_sum`: ``{k="v",...}`` or ``{}``."""
    return {"group_key": group_key(None, F.col("labels"), list(by))}


def series_sum(per_series: DataFrame, value: str = "rate", keys: Sequence[str] = ("group_key",)) -> DataFrame:
    """Sum of per-series values at each step within each group, with the series count."""
    return per_series.groupBy(*keys, "ts").agg(
        F.sum(value).alias("value"),
        F.count(value).alias("n_series"),
    )
