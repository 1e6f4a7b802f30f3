"""Replay of pod sizing: every day's sizes from the week before, held against what the pods then used."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import label_or_empty
from tidemark.operators.alignment import counter_rate, step_align
from tidemark.operators.resample import bucket_mean, gap_fill
from tidemark.operators.segments import DEFAULT_ZONE, segment_tag, segmented_quantiles
from tidemark.operators.sizing import BYTES_PER_MIB, pod_sizing

CPU_METRIC = "container_cpu_usage_seconds_total"
MEMORY_METRIC = "container_memory_working_set_bytes"
WORKLOAD = ["namespace", "container", "resource"]


def container_usage(clean: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """CPU cores and memory bytes of every container series at each step from ``start``: one row per series and step."""
    names = {"namespace": label_or_empty("labels", "namespace"), "container": label_or_empty("labels", "container")}
    real = clean.where(~names["container"].isin("", "POD"))
    cpu = counter_rate(real, CPU_METRIC, start, end, carry=names).withColumnRenamed("rate", "value")
    memory = step_align(real, MEMORY_METRIC, start, end, carry=names)
    columns = ["namespace", "container", "series_id", "ts", "value"]
    cpu, memory = (f.select(*columns, F.lit(r).alias("resource")) for f, r in ((cpu, "cpu"), (memory, "memory")))
    return cpu.unionByName(memory)


def daily_sizes(usage: DataFrame, zone: str = DEFAULT_ZONE, lookback_days: int = 7) -> DataFrame:
    """Sizes of each workload for each local ``date``, from the whole local days before it.

    Means over a workload's pods are taken first; only they are repeated for the dates that look back on them.
    """
    means = bucket_mean(usage, WORKLOAD)
    day = F.to_date(F.from_utc_timestamp("bucket", zone))
    dates = F.explode(F.sequence(F.date_add(day, 1), F.date_add(day, lookback_days))).alias("date")
    keys = ["date", *WORKLOAD]
    grid = gap_fill(means.select(*WORKLOAD, "bucket", "value", dates), keys=keys)
    sizes = pod_sizing(segmented_quantiles(segment_tag(grid, zone), keys), keys)

    def amount(quantity: str):
        return F.regexp_extract(quantity, "[0-9]+", 0).cast("long")

    return sizes.select(
        *keys, F.col("request_value").alias("request"), F.col("limit_value").alias("limit"),
        amount("recommended_request_normal").alias("request_normal"), amount("recommended_limit_normal").alias("limit_normal"),
    )


def sizing_backtest(usage: DataFrame, zone: str = DEFAULT_ZONE, lookback_days: int = 7) -> DataFrame:
    """How often pods outgrew each day's sizes, and which share of their requests they left unused.

    Sizes are in millicores and MiB. Every value of ``usage`` is held against the sizes of its own part of the day.
    Dates without values, or without any in their lookback, have no row.
    """
    sizes = daily_sizes(usage, zone, lookback_days)
    unit = F.when(F.col("resource") == "cpu", F.col("value") * 1000.0).otherwise(F.col("value") / BYTES_PER_MIB)
    used = segment_tag(usage.withColumnRenamed("ts", "bucket"), zone).where("value is not null").select(
        F.to_date(F.from_utc_timestamp("bucket", zone)).alias("date"), *WORKLOAD, "segment", unit.alias("used")
    )
    peak = F.col("segment") == "match"
    compared = used.join(sizes, ["date", *WORKLOAD]).withColumns({
        "own_request": F.when(peak, F.col("request")).otherwise(F.col("request_normal")),
        "own_limit": F.when(peak, F.col("limit")).otherwise(F.col("limit_normal")),
    })
    return compared.groupBy("date", *WORKLOAD, "request", "limit", "request_normal", "limit_normal").agg(
        F.count("*").alias("n_values"),
        F.count_if(F.col("used") > F.col("own_request")).alias("over_request"),
        F.count_if(F.col("used") > F.col("own_limit")).alias("over_limit"),
        (1 - F.sum("used") / F.sum("own_request")).alias("unused_share"),
    )
