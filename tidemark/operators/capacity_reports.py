"""How well services are scaled with and without forecasts, and what traffic scheduled matches bring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.features import match_windows, window_buckets
from tidemark.operators.selection import as_utc
from tidemark.operators.signals import (
    CORES_PER_NODE,
    HEADROOM,
    MIN_NODES,
    MIN_PODS,
    RPS_PER_CORE,
    RPS_PER_POD,
    SERVICE,
    latest_forecasts,
)

STEP = dt.timedelta(minutes=5)
HORIZON = dt.timedelta(minutes=60)


def pods_for(rps: Column) -> Column:
    """Pods that serve a request rate with headroom."""
    return F.greatest(F.lit(MIN_PODS), F.ceil(rps * F.lit(HEADROOM) / F.lit(RPS_PER_POD)))


def nodes_for(rps: Column) -> Column:
    """Nodes whose cores serve a request rate with headroom."""
    return F.greatest(F.lit(MIN_NODES), F.ceil(rps * F.lit(HEADROOM) / F.lit(RPS_PER_CORE) / F.lit(CORES_PER_NODE)))


def peaks_in_time(log: DataFrame, delay: dt.timedelta) -> DataFrame:
    """For each service and bucket, the `peak` of the latest forecast made between an hour and ``delay`` before it."""
    value = F.when(F.isnan("yhat"), 0.0).otherwise(F.greatest(F.coalesce("yhat", F.lit(0.0)), F.lit(0.0)))
    peaks = latest_forecasts(log).groupBy(*SERVICE, "origin_ts").agg(F.max(value).alias("peak"))
    ahead = int((HORIZON - delay) / STEP) + 1
    served = F.transform(F.sequence(F.lit(0), F.lit(ahead - 1)), lambda k: F.col("origin_ts") + F.lit(delay) + k * F.lit(STEP))
    buckets = peaks.select(*SERVICE, "origin_ts", "peak", F.explode(served if ahead > 0 else F.array()).alias("bucket"))
    return buckets.groupBy(*SERVICE, "bucket").agg(F.max_by("peak", "origin_ts").alias("peak"))


def scaling_comparison(traffic: DataFrame, log: DataFrame, delay: dt.timedelta = STEP) -> DataFrame:
    """Short buckets and pod hours of each service, scaled by its current traffic alone and by forecasts as well.

    ``traffic`` is a gap-free 5-minute grid. A new pod serves after ``delay``, so each bucket has the pods that were asked
    for so long before. A bucket is short if its traffic exceeds what its pods can take. Buckets without traffic known
    ``delay`` earlier don't count.
    """
    earlier = F.lag("value", int(delay / STEP)).over(Window.partitionBy(*SERVICE).orderBy("bucket"))
    buckets = traffic.select(*SERVICE, "bucket", "value", earlier.alias("earlier")).where("earlier is not null")
    buckets = buckets.select(*SERVICE, "bucket", "value", pods_for(F.col("earlier")).alias("without"))
    buckets = buckets.join(peaks_in_time(log, delay), [*SERVICE, "bucket"], "left")
    buckets = buckets.withColumn("with", F.greatest("without", F.when(F.col("peak").isNotNull(), pods_for(F.col("peak")))))

    def short(pods: str) -> Column:
        return F.count_if(F.col("value") > F.lit(RPS_PER_POD) * F.col(pods)).alias(f"short_buckets_{pods}")

    def hours(pods: str) -> Column:
        return (F.sum(pods) / F.lit(dt.timedelta(hours=1) / STEP)).alias(f"pod_hours_{pods}")

    return buckets.groupBy(*SERVICE).agg(
        F.count("*").alias("n_buckets"), short("without"), short("with"), hours("without"), hours("with")
    )


def match_traffic(traffic: DataFrame, events: DataFrame, zone: str = "Asia/Seoul") -> DataFrame:
    """Each service's traffic around each match, against the same local time of day without any match.

    ``lift`` is the traffic in the match's window as a multiple of the baseline, the median of buckets outside all
    windows; buckets without a baseline are left out of it. Buckets that several matches share count for each.
    """
    time_of_day = F.date_format(F.from_utc_timestamp("bucket", zone), "HH:mm:ss")
    known = traffic.where(F.col("value").isNotNull()).withColumn("time_of_day", time_of_day)
    inside = window_buckets(match_windows(events))
    usual = known.join(inside.select("bucket").distinct(), "bucket", "left_anti")
    usual = usual.groupBy(*SERVICE, "time_of_day").agg(F.median("value").alias("baseline"))
    during = known.join(inside, "bucket").join(usual, [*SERVICE, "time_of_day"], "left")
    minute = ((F.unix_micros("bucket") - F.unix_micros("kickoff")) / 60_000_000).cast("int")
    compared = F.when(F.col("baseline").isNotNull(), F.col("value"))
    found = during.groupBy("match_id", "kickoff", *SERVICE).agg(
        F.max(F.struct("value", (-minute).alias("back"))).alias("peak"),
        F.try_divide(F.sum(compared), F.sum("baseline")).alias("lift"),
    )
    return found.select(
        "match_id", "kickoff", *SERVICE, F.col("peak.value").alias("peak_rps"), (-F.col("peak.back")).alias("peak_minute"),
        "lift", pods_for(F.col("peak.value")).cast("int").alias("peak_pods"),
    )


def match_plan(traffic: DataFrame, events: DataFrame, now: dt.datetime, zone: str = "Asia/Seoul") -> DataFrame:
    """Traffic, pods and nodes to expect of each service around every kickoff after ``now``.

    ``traffic`` is known up to ``now``. What a service usually has at that time of day, outside all match windows, is
    multiplied by the median lift that past matches gave it as long before or after kickoff. Buckets for which either is
    unknown are left out; kickoffs whose windows overlap are planned each on its own.
    """
    time_of_day = F.date_format(F.from_utc_timestamp("bucket", zone), "HH:mm:ss")
    kickoff_bucket = F.unix_micros("kickoff") - F.pmod(F.unix_micros("kickoff"), F.lit(int(STEP.total_seconds() * 1_000_000)))
    windows = match_windows(events).withColumn("match_id", F.lit(0)).distinct()
    inside = window_buckets(windows).select(
        "kickoff", "bucket", ((F.unix_micros("bucket") - kickoff_bucket) / 60_000_000).cast("int").alias("offset_minutes")
    )
    known = traffic.where("value is not null").select(*SERVICE, "bucket", "value").withColumn("time_of_day", time_of_day)
    usual = known.join(inside.select("bucket").distinct(), "bucket", "left_anti")
    usual = usual.groupBy(*SERVICE, "time_of_day").agg(F.median("value").alias("baseline"))

    now = F.lit(as_utc(now))
    over = windows.where(F.col("window_end") <= now).select("kickoff")
    past = known.join(inside.join(over, "kickoff"), "bucket").join(usual.where("baseline != 0"), [*SERVICE, "time_of_day"])
    lifts = past.groupBy(*SERVICE, "offset_minutes").agg(
        F.median(F.col("value") / F.col("baseline")).alias("lift"), F.count("*").alias("past_matches")
    )
    coming = inside.where(F.col("kickoff") > now).withColumn("time_of_day", time_of_day)
    planned = coming.join(usual, "time_of_day").join(lifts, [*SERVICE, "offset_minutes"])
    planned = planned.withColumn("expected_rps", F.col("baseline") * F.col("lift"))
    return planned.select(
        "kickoff", *SERVICE, "bucket", "offset_minutes", "lift", "past_matches", "expected_rps",
        pods_for(F.col("expected_rps")).cast("int").alias("pods"), nodes_for(F.col("expected_rps")).cast("int").alias("nodes"),
    )
