"""Capacity planning jobs: match plans, load scenarios, bot cleaning, sizing replays and spot risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import capacity_reports, exposure, requests, sizing_backtest
from tidemark.operators.features import event_calendar
from tidemark.operators.selection import as_utc
from tidemark.plans.defaults import align_down, column_span
from tidemark.plans.grid import TRAFFIC_METRIC, workload_grid
from tidemark.session import checkpoint_dir, checkpointed, scratch_path
from tidemark.sources.samples import clean_samples
from tidemark.sources.tables import read_table

PLAN_AHEAD = dt.timedelta(days=5)


def match_plan_job(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Traffic, pods and nodes to expect around each kickoff after ``now``, by default five days before the last sample."""
    samples = read_table(spark, tables_dir, "dense_samples")
    events = event_calendar(read_table(spark, tables_dir, "match_schedule"))
    first, last = column_span(samples, "ts")
    now = as_utc(now) if now else (last or dt.datetime.now(dt.timezone.utc)) - PLAN_AHEAD
    known = clean_samples(samples.where((F.col("metric") == TRAFFIC_METRIC) & (F.col("ts") <= F.lit(now))))
    grid = workload_grid(known, align_down(min(first or now, now)), now).where("resource = 'traffic'")
    traffic = checkpointed(grid.withColumnRenamed("workload", "service"))
    return capacity_reports.match_plan(traffic, events, now)


def load_scenario_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests to send per minute around a kickoff, as past matches brought them."""
    events = event_calendar(read_table(spark, tables_dir, "match_schedule"))
    return requests.load_scenario(read_table(spark, tables_dir, "access_log"), events)


def bot_traffic_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Every client's days with their bot score; writes the traffic without flagged clients to ``output``."""
    checkpoint_dir(spark)
    log = read_table(spark, tables_dir, "access_log")
    clients = checkpointed(requests.client_days(log))
    requests.human_traffic(log, clients).write.parquet(output or scratch_path(spark, "human-traffic"))
    return clients


def sizing_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's pod sizes from the week before against what pods used on that day."""
    samples = read_table(spark, tables_dir, "dense_samples")
    first, last = column_span(samples, "ts")
    last = last or dt.datetime.now(dt.timezone.utc)
    # the step after the last sample still sees it
    end = align_down(last) + dt.timedelta(minutes=5)
    usage = sizing_backtest.container_usage(clean_samples(samples), align_down(first or last), end)
    return sizing_backtest.sizing_backtest(checkpointed(usage))


def spot_exposure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pods of each workload and hour that the loss of one spot pool would take down."""
    return exposure.spot_exposure(read_table(spark, tables_dir, "metric_samples"), read_table(spark, tables_dir, "node_inventory"))
