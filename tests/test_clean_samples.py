"""Cleaning of raw samples: what is grouped and which rows come back. All samples are made up."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.session import tasks_of_at_most
from tidemark.sources import samples
from tidemark.sources.samples import clean_samples, read_clean_samples, write_clean_samples
from tidemark.sources.tables import SCHEMAS

TIME = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def test_samples_are_grouped_and_shuffled_without_their_labels(spark):
    rows = [("m", {"a": "1", "b": ""}, TIME, "1", None), ("m", {"a": "1"}, TIME, "2", TIME), ("m", {"a": "2"}, TIME, "3", None), (None, {}, TIME, "4", None)]
    clean = clean_samples(spark.createDataFrame(rows, SCHEMAS["metric_samples"]))
    found = {(r["series_id"], r["metric"], tuple(r["labels"].items()), r["value"]) for r in clean.collect()}
    assert found == {('m{a="1"}', "m", (("a", "1"),), 2.0), ('m{a="2"}', "m", (("a", "2"),), 3.0), (None, None, (), 4.0)}
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    (grouped,) = [line for line in plan.splitlines() if "Aggregate" in line and "max_by" in line]
    assert "labels" not in grouped and "entries" not in grouped


def test_a_days_samples_of_one_series_stay_in_one_partition(spark):
    rows = [("m", {"a": str(k % 3)}, TIME + dt.timedelta(minutes=k), "1", None) for k in range(60)]
    clean = clean_samples(spark.createDataFrame(rows, SCHEMAS["metric_samples"]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        places = clean.select("series_id", F.spark_partition_id()).distinct().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(places) == 3


def test_stored_samples_get_their_series_name_where_they_are_written(spark, tmp_path):
    rows = [("m", {"b": "2", "a": "1"}, TIME, "1", TIME), ("n", {}, TIME, "2", TIME)]
    clean = clean_samples(spark.createDataFrame(rows, SCHEMAS["metric_samples"]))
    write_clean_samples(clean.drop("series_id"), str(tmp_path / "table"))
    stored = read_clean_samples(spark, str(tmp_path / "table"))
    assert {(r["series_id"], r["metric"], r["value"]) for r in stored.collect()} == {('m{a="1",b="2"}', "m", 1.0), ("n{}", "n", 2.0)}


def test_a_busy_day_is_written_by_tasks_of_limited_size(spark, tmp_path, monkeypatch):
    rows = [("m", {"a": str(k % 50)}, TIME + dt.timedelta(seconds=k), str(k * k), TIME) for k in range(20_000)]
    rows += [(None, {}, TIME, "1", None), ("m", {"a": ""}, TIME, "x", None), ("m", {"a": ""}, TIME, "x", None)]
    raw = spark.createDataFrame(rows, SCHEMAS["metric_samples"]).repartition(8)
    monkeypatch.setattr(samples, "WRITE_BYTES", 16 * 1024)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_clean_samples(clean_samples(raw), str(tmp_path / "table"))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(list((tmp_path / "table" / "metric=m").glob("*/*.parquet"))) > 1
    stored = read_clean_samples(spark, str(tmp_path / "table"))
    assert stored.count() == 20_002 and stored.where("value is null").count() == 1


def test_a_task_size_holds_for_its_block_and_never_exceeds_the_sessions(spark):
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    usual = spark.conf.get(name)
    try:
        for own, inside in [("64m", 2**20), ("1GB", 2**20), ("16k", 2**14), ("4096", 4096)]:
            spark.conf.set(name, own)
            with tasks_of_at_most(spark, 2**20):
                assert spark.conf.get(name) == str(inside)
            assert spark.conf.get(name) == own
    finally:
        spark.conf.set(name, usual)
