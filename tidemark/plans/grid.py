"""Raw samples to filled 5-minute CPU, memory and traffic grids per workload."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import label_or_empty
from tidemark.operators.alignment import counter_rate, series_sum, step_align
from tidemark.operators.resample import bucket_mean, gap_fill
from tidemark.plans.defaults import load_clean, sample_span
from tidemark.session import scratch_path

CPU_METRIC = "container_cpu_usage_seconds_total"
MEMORY_METRIC = "container_memory_working_set_bytes"
TRAFFIC_METRIC = "http_requests_total"
NODE_CPU_METRIC = "node_cpu_seconds_total"
GRID_KEYS = ["resource", "namespace", "workload"]
# Container names that are not workloads: pod-level totals and pause containers.
NON_WORKLOAD_CONTAINERS = ("", "POD")


def _container_carry():
    return {
        "namespace": label_or_empty("labels", "namespace"),
        "workload": label_or_empty("labels", "container"),
    }


def workload_sums(
    clean: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    step: dt.timedelta = dt.timedelta(minutes=5),
    range_: dt.timedelta = dt.timedelta(minutes=5),
) -> DataFrame:
    """Per-step sums over pods: CPU cores, memory bytes and requests per second.

    Rates are taken per series before summing.  Rows: resource, namespace,
    workload, ts, value.
    """
    is_workload = ~F.col("workload").isin(*NON_WORKLOAD_CONTAINERS)
    cpu = counter_rate(clean, CPU_METRIC, start, end, step, range_, carry=_container_carry()).filter(is_workload)
    mem = step_align(clean, MEMORY_METRIC, start, end, step, range_, carry=_container_carry()).filter(is_workload)
    traffic = counter_rate(
        clean,
        TRAFFIC_METRIC,
        start,
        end,
        step,
        range_,
        carry={"namespace": label_or_empty("labels", "namespace"), "workload": label_or_empty("labels", "service")},
    )
    parts = [
        series_sum(cpu, "rate", ["namespace", "workload"]).withColumn("resource", F.lit("cpu")),
        series_sum(mem, "value", ["namespace", "workload"]).withColumn("resource", F.lit("memory")),
        series_sum(traffic, "rate", ["namespace", "workload"]).withColumn("resource", F.lit("traffic")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("resource", "namespace", "workload", "ts", "value")


def workload_grid(
    clean: DataFrame,
    start: dt.datetime,
    end: dt.datetime,
    step: dt.timedelta = dt.timedelta(minutes=5),
    range_: dt.timedelta = dt.timedelta(minutes=5),
    bucket_seconds: int = 300,
) -> DataFrame:
    """One filled grid per (resource, namespace, workload) over its own first to last bucket."""
    sums = workload_sums(clean, start, end, step, range_)
    buckets = bucket_mean(sums, GRID_KEYS, bucket_seconds)
    return gap_fill(buckets, bucket_seconds, GRID_KEYS)


def write_grid(grid: DataFrame, path: str, zone: str = "Asia/Seoul") -> None:
    """Store a grid partitioned by resource and local date, replacing only rewritten partitions.

    A rebalance clusters rows by those columns and lets adaptive execution
    split a very large partition across tasks.
    """
    (
        grid.withColumn("local_date", F.to_date(F.from_utc_timestamp("bucket", zone)))
        .hint("rebalance", "resource", "local_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("resource", "local_date")
        .parquet(path)
    )


def traffic_grid(grid: DataFrame) -> DataFrame:
    """The traffic part of a workload grid, keyed by ``group_id = namespace/service``."""
    return grid.filter(F.col("resource") == "traffic").select(
        F.concat_ws("/", "namespace", "workload").alias("group_id"),
        "bucket",
        "value",
        "is_filled",
    )


def grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workload grids over the whole sample span."""
    start, end = sample_span(spark, tables_dir)
    path = scratch_path(spark, "workload-grid")
    grid = workload_grid(load_clean(spark, tables_dir), start, end)
    write_grid(grid, path)
    return spark.read.schema(grid.schema).parquet(path).select(*grid.columns)
