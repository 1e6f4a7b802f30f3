"""Model inputs over filled grids: splits, gates, scaling, trend and seasonal bases, lags, events.

All features are column expressions or windows over one group's grid rows;
a grid has one row per bucket, so a group's size is bounded by its time
span over the step, whatever the raw sample volume.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import epoch_seconds
from tidemark.operators.selection import as_utc

GROUP = ["group_id"]
N_LAGS = 36
N_FORECASTS = 12
MIN_VALIDATE = 48
N_CHANGEPOINTS = 20
CHANGEPOINT_RANGE = 0.9
DAILY_ORDER = 6
WEEKLY_ORDER = 3
DAY_SECONDS = 86_400
WEEK_SECONDS = 604_800
NEWER_SAMPLES_START = 0.8
# Match events and their offsets from kickoff, in minutes.
EVENT_OFFSETS = (("match_start", 0), ("half_time", 45), ("second_half", 60), ("match_end", 105))
EVENT_KINDS = tuple(name for name, _ in EVENT_OFFSETS)


def holdout_split(grid: DataFrame, val_days: float = 2.0, keys: Sequence[str] = GROUP) -> DataFrame:
    """``part``: "train" up to ``max(bucket) - val_days`` per group, "validation" after it."""
    w = Window.partitionBy(*keys)
    cutoff_us = F.max(F.unix_micros("bucket")).over(w) - F.lit(int(round(val_days * DAY_SECONDS * 1_000_000)))
    out = grid.withColumn("cutoff", F.timestamp_micros(cutoff_us))
    return out.withColumn(
        "part", F.when(F.col("bucket") <= F.col("cutoff"), F.lit("train")).otherwise(F.lit("validation"))
    )


def history_gate(
    grid: DataFrame, at: dt.datetime | None = None, keys: Sequence[str] = GROUP, n_lags: int = N_LAGS
) -> DataFrame:
    """Per group: rows at or before ``at``, the last such bucket, and whether that is enough."""
    before = F.lit(True) if at is None else (F.col("bucket") <= F.lit(as_utc(at)))
    stats = grid.groupBy(*keys).agg(
        F.count_if(before).alias("n_rows"), F.max(F.when(before, F.col("bucket"))).alias("last_bucket")
    )
    n = F.col("n_rows")
    return stats.select(
        *keys,
        "n_rows",
        "last_bucket",
        (n >= n_lags).alias("can_predict"),
        (n >= MIN_VALIDATE).alias("can_validate"),
        F.when(n < n_lags, F.format_string(f"too little history: %d of {n_lags} buckets", n)).alias("skipped"),
    )


def standardize(split: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """``z = (value - mean) / sd`` with the mean and sample deviation of the group's train rows.

    ``sd`` is 1 when the deviation is 0 or undefined.
    """
    w = Window.partitionBy(*keys)
    train_v = F.when(F.col("part") == "train", F.col("value"))
    sd = F.stddev_samp(train_v).over(w)
    out = split.withColumn("mean", F.avg(train_v).over(w)).withColumn(
        "sd", F.when(sd.isNull() | F.isnan(sd) | (sd == 0), F.lit(1.0)).otherwise(sd)
    )
    return out.withColumn("z", (F.col("value") - F.col("mean")) / F.col("sd"))


def hinge_array(u):
    """``max(0, u - 0.9*j/21)`` for j = 1..20: changepoints spread over the first 90% of training time."""
    n = N_CHANGEPOINTS
    return F.transform(
        F.sequence(F.lit(1), F.lit(n)),
        lambda j: F.greatest(F.lit(0.0), u - F.lit(CHANGEPOINT_RANGE) * j / F.lit(float(n + 1))),
    )


def trend_features(split: DataFrame, keys: Sequence[str] = GROUP) -> DataFrame:
    """Scaled time ``u`` (0 at the first, 1 at the last train bucket) and the hinge basis."""
    w = Window.partitionBy(*keys)
    train_us = F.when(F.col("part") == "train", F.unix_micros("bucket"))
    out = split.withColumn("t_min_us", F.min(train_us).over(w)).withColumn("t_max_us", F.max(train_us).over(w))
    span = F.col("t_max_us") - F.col("t_min_us")
    u = F.when(span == 0, F.lit(0.0)).otherwise((F.unix_micros("bucket") - F.col("t_min_us")) / span)
    out = out.withColumn("u", u.cast("double"))
    return out.withColumn("hinges", hinge_array(F.col("u")))


def fourier_array(seconds, period: int, order: int):
    """``[sin(2πk s/P), cos(2πk s/P)]`` for k = 1..order, flattened in that order."""
    terms = []
    for k in range(1, order + 1):
        angle = F.lit(2.0 * math.pi * k) * seconds / F.lit(float(period))
        terms += [F.sin(angle), F.cos(angle)]
    return F.array(*terms)


def seasonal_features(grid: DataFrame) -> DataFrame:
    """Daily (order 6) and weekly (order 3) Fourier terms of each bucket's epoch time."""
    s = epoch_seconds("bucket")
    return grid.withColumn("daily", fourier_array(s, DAY_SECONDS, DAILY_ORDER)).withColumn(
        "weekly", fourier_array(s, WEEK_SECONDS, WEEKLY_ORDER)
    )


def recency_weight(u):
    """0.5 up to ``u = 0.8``, rising on a half cosine to 1 at the newest training row."""
    x = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (u - F.lit(NEWER_SAMPLES_START)) / F.lit(1.0 - NEWER_SAMPLES_START)))
    r = (F.lit(1.0) - F.cos(F.lit(math.pi) * x)) / F.lit(2.0)
    return (F.lit(1.0) + r) / F.lit(2.0)


def recency_weights(trend: DataFrame) -> DataFrame:
    """Training rows with their weight; validation rows are dropped."""
    return trend.filter(F.col("part") == "train").withColumn("weight", recency_weight(F.col("u")))


def lag_features(
    grid: DataFrame, n_lags: int = N_LAGS, n_forecasts: int = N_FORECASTS, keys: Sequence[str] = GROUP
) -> DataFrame:
    """Lagged inputs (oldest first, ending at the origin) and future targets for each origin.

    Origins need ``n_lags - 1`` earlier buckets; targets past the end of the
    grid are null.  Offsets are ``lag``/``lead`` over one ordered window.
    """
    w = Window.partitionBy(*keys).orderBy("bucket")
    v = F.col("value")
    lags = F.array(*[F.lag(v, k).over(w) for k in range(n_lags - 1, 0, -1)], v)
    targets = F.array(*[F.lead(v, h).over(w) for h in range(1, n_forecasts + 1)])
    rows = grid.select(*keys, "bucket", lags.alias("lags"), targets.alias("targets"), F.row_number().over(w).alias("rn"))
    return rows.filter(F.col("rn") >= n_lags).select(*keys, F.col("bucket").alias("origin"), "lags", "targets")


def event_calendar(schedule: DataFrame) -> DataFrame:
    """Four timed events per distinct scheduled match; unreadable dates or kickoffs give none.

    Kickoff is ``H:MM`` or ``HH:MM`` in UTC on the given date.
    """
    matches = schedule.select("match_id", "date", F.trim("kickoff_utc").alias("kickoff"))
    kickoff = F.col("kickoff")
    ok = kickoff.rlike(r"^[0-9]{1,2}:[0-9]{2}$") & F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    text = F.concat(F.col("date"), F.lit(" "), F.lpad(kickoff, 5, "0"))
    start = F.when(ok, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm")))
    matches = matches.withColumn("kickoff_ts", start.cast("timestamp")).filter(F.col("kickoff_ts").isNotNull())
    matches = matches.select("match_id", "kickoff_ts").distinct()
    offsets = F.array(*[F.struct(F.lit(n).alias("event"), F.lit(m).alias("minutes")) for n, m in EVENT_OFFSETS])
    events = matches.select("match_id", "kickoff_ts", F.inline(offsets))
    return events.select(
        "match_id", "event", F.timestamp_add("MINUTE", F.col("minutes"), F.col("kickoff_ts")).alias("ts")
    )


def event_features(grid: DataFrame, events: DataFrame, step_seconds: int = 300, keys: Sequence[str] = GROUP) -> DataFrame:
    """0/1 columns per event kind on the bucket ``[bucket, bucket + step)`` holding an event.

    Events become one row per bucket (a set bounded by the schedule), joined
    to the grid on the bucket.
    """
    from tidemark.functions import bucket_start

    flags = (
        events.select(bucket_start("ts", step_seconds).alias("bucket"), "event")
        .groupBy("bucket")
        .pivot("event", list(EVENT_KINDS))
        .agg(F.lit(1))
    )
    out = grid.join(flags, "bucket", "left")
    return out.select(*keys, "bucket", *[F.coalesce(F.col(k), F.lit(0)).cast("int").alias(k) for k in EVENT_KINDS])


def match_windows(events: DataFrame, before_minutes: int = 15, after_minutes: int = 30) -> DataFrame:
    """``[match_start - before, match_end + after]`` per kickoff; a match id may have several."""
    length = dict(EVENT_OFFSETS)["match_end"]
    return events.filter(F.col("event") == "match_start").select(
        "match_id",
        F.col("ts").alias("kickoff"),
        F.timestamp_add("MINUTE", F.lit(-before_minutes), F.col("ts")).alias("window_start"),
        F.timestamp_add("MINUTE", F.lit(length + after_minutes), F.col("ts")).alias("window_end"),
    )


def window_buckets(windows: DataFrame, step_seconds: int = 300) -> DataFrame:
    """``match_id``, ``kickoff`` and each ``bucket`` that starts inside the match's window, its ends included."""
    step_us = step_seconds * 1_000_000
    low, high = F.unix_micros("window_start"), F.unix_micros("window_end")
    first, last = low + F.pmod(-low, F.lit(step_us)), high - F.pmod(high, F.lit(step_us))
    starts = F.explode(F.sequence(first, last, F.lit(step_us).cast("long")))
    inside = windows.filter(first <= last).select("match_id", "kickoff", starts.alias("us"))
    return inside.select("match_id", "kickoff", F.timestamp_micros("us").alias("bucket"))


def anomaly_clean(
    grid: DataFrame,
    events: DataFrame,
    threshold: float = 5.0,
    zone: str = "Asia/Seoul",
    step_seconds: int = 300,
    keys: Sequence[str] = GROUP,
) -> DataFrame:
    """Robust score per group and local hour of day; outliers outside match windows are refilled.

    ``score = |value - median| / (1.4826 * MAD)`` within (group, local hour);
    rows scoring above ``threshold`` are anomalies unless their bucket lies in
    a match window.  Anomalies are set null and refilled by linear
    interpolation between the nearest remaining values (edges copy them).

    Medians are window aggregates over (group, hour), so no aggregate is
    joined back.  Spared buckets come from the match schedule, a set bounded
    by the schedule rather than the samples.  The refill
    uses two running frames (forward and backward), linear in the grid.
    """
    keys = list(keys)
    by_hour = Window.partitionBy(*keys, "hod")
    rows = grid.select(*keys, "bucket", "value").withColumn("hod", F.hour(F.from_utc_timestamp("bucket", zone)))
    rows = rows.withColumn("m", F.median("value").over(by_hour))
    rows = rows.withColumn("dev", F.abs(F.col("value") - F.col("m"))).withColumn("mad", F.median("dev").over(by_hour))
    score = F.when((F.col("mad") != 0) & F.col("value").isNotNull(), F.col("dev") / (F.lit(1.4826) * F.col("mad")))
    rows = rows.withColumn("score", score)

    spared = window_buckets(match_windows(events), step_seconds).select("bucket", F.lit(True).alias("spared")).distinct()
    rows = rows.join(spared, "bucket", "left")
    is_anomaly = F.coalesce(F.col("score") > F.lit(threshold), F.lit(False)) & F.col("spared").isNull()
    rows = rows.withColumn("is_anomaly", is_anomaly)

    b_us = F.unix_micros("bucket")
    kept = F.when(~F.col("is_anomaly") & F.col("value").isNotNull(), F.struct(b_us.alias("b"), F.col("value").alias("v")))
    forward = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backward = Window.partitionBy(*keys).orderBy(F.col("bucket").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rows = rows.withColumn("prev", F.last(kept, ignorenulls=True).over(forward))
    rows = rows.withColumn("next", F.last(kept, ignorenulls=True).over(backward))
    pb, pv, nb, nv = F.col("prev.b"), F.col("prev.v"), F.col("next.b"), F.col("next.v")
    clean = (
        F.when(pv.isNull(), nv)
        .when(nv.isNull(), pv)
        .when(nb == pb, pv)
        .otherwise(pv + (nv - pv) * (b_us - pb) / (nb - pb))
    )
    return rows.select(*keys, "bucket", "value", "score", "is_anomaly", clean.alias("clean_value"))
