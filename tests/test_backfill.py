"""Backfill of the bucket table with late and corrected samples. All samples are made up."""

import datetime as dt

from tidemark.operators.resample import resample_mean
from tidemark.plans.backfill import backfill_buckets
from tidemark.sources.samples import clean_samples
from tidemark.sources.tables import SCHEMAS

TIME = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
SINCE = TIME + dt.timedelta(days=3)


def _after(minutes, days=0):
    return TIME + dt.timedelta(days=days, minutes=minutes)


def test_backfill_recomputes_touched_buckets_without_shuffling_raw_samples(spark):
    early = [
        ("m", {"a": "1"}, _after(1), "1", _after(1)),
        ("m", {"a": "1"}, _after(2), "3", _after(2)),
        ("m", {"a": "1"}, _after(7), "5", None),
        ("m", {"a": "1"}, _after(1, days=1), "7", _after(1, days=1)),
        ("m", {"a": "1"}, _after(9, days=1), "NaN", _after(9, days=1)),
    ]
    late = [
        ("m", {"a": "1"}, _after(2), "5", _after(1, days=4)),  # corrects a value
        ("m", {"a": "1"}, _after(12), "9", _after(1, days=4)),  # opens a bucket
        ("m", {"a": "2"}, _after(3), "x", _after(1, days=4)),  # opens one without a value
    ]
    stored = resample_mean(clean_samples(spark.createDataFrame(early, SCHEMAS["metric_samples"])))
    raw = spark.createDataFrame(early + late, SCHEMAS["metric_samples"])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = backfill_buckets(stored, raw, SINCE)
        plan = merged._jdf.queryExecution().executedPlan().toString()
        found = {tuple(row) for row in merged.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert found == {tuple(row) for row in resample_mean(clean_samples(raw)).collect()}
    assert len(found) == 6
    assert not [line for line in plan.splitlines() if "SortMergeJoin" in line and "LeftSemi" in line]
