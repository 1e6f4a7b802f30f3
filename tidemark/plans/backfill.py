"""Late and corrected samples: recompute the touched buckets and merge them into the bucket table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import bucket_start
from tidemark.operators.resample import resample_mean
from tidemark.operators.selection import as_utc
from tidemark.session import checkpoint_dir
from tidemark.sources.samples import clean_samples

BUCKET_TABLE_SCHEMA = "group_id string, bucket timestamp, value double, n_values bigint, date date"


def late_dates(raw: DataFrame, since: dt.datetime) -> DataFrame:
    """UTC dates of samples that arrived after ``since``.

    Epoch-aligned buckets divide a day, so a sample's bucket lies on the
    sample's UTC date.  There is one row for a date, few enough to broadcast,
    so the tables that are narrowed to these dates aren't shuffled for it.
    """
    late = raw.filter(F.col("received_at") > F.lit(as_utc(since)))
    return F.broadcast(late.select(F.to_date("ts").alias("late_date")).distinct())


def backfill_buckets(stored: DataFrame, raw: DataFrame, since: dt.datetime, step_seconds: int = 300) -> DataFrame:
    """The bucket table after recomputing every bucket touched by arrivals after ``since``.

    Touched buckets are recomputed from all clean samples; the others keep
    their stored values.  Only raw rows on the UTC dates that received
    samples after ``since`` are deduplicated: every copy of a late sample, and
    every sample of its bucket, lies on such a date.  Stored and recomputed
    buckets meet in one aggregation.
    """
    keys = ["group_id", "bucket"]
    clean = clean_samples(raw.join(late_dates(raw, since), F.to_date("ts") == F.col("late_date"), "left_semi"))
    keyed = clean.select(F.col("series_id").alias("group_id"), bucket_start("ts", step_seconds).alias("bucket"), "value", "received_at")
    means = keyed.groupBy(*keys).agg(
        F.avg("value").alias("new_v"), F.count("value").alias("new_n"), F.max("received_at").alias("latest")
    )
    recomputed = means.filter(F.col("latest") > F.lit(as_utc(since))).drop("latest")
    old = stored.select(*keys, F.col("value").alias("old_v"), F.col("n_values").alias("old_n"))
    both = old.unionByName(recomputed, allowMissingColumns=True).groupBy(*keys)
    both = both.agg(*[F.max(c).alias(c) for c in ("old_v", "old_n", "new_v", "new_n")])
    # A mean recomputed from the same samples can differ in the last binary digit, since floating-point
    # sums depend on the order partial sums meet; keeping the stored mean then makes reruns byte-stable.
    same = (F.col("old_n") == F.col("new_n")) & (
        (F.col("old_v").isNull() & F.col("new_v").isNull())
        | (F.abs(F.col("old_v") - F.col("new_v")) <= F.lit(1e-12) * F.greatest(F.abs("old_v"), F.abs("new_v")))
    )
    return both.select(
        *keys,
        F.when(F.col("new_n").isNull() | same, F.col("old_v")).otherwise(F.col("new_v")).alias("value"),
        F.coalesce("new_n", "old_n").alias("n_values"),
    )


def write_bucket_table(buckets: DataFrame, path: str) -> None:
    """Store buckets partitioned by UTC date, replacing only the dates written.

    Rows are clustered by date with a rebalance, which adaptive execution
    splits where one date holds very many buckets, so no single task writes it.
    """
    (
        buckets.withColumn("date", F.to_date("bucket"))
        .hint("rebalance", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def read_bucket_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BUCKET_TABLE_SCHEMA).parquet(path).select("group_id", "bucket", "value", "n_values")


def upsert_backfill(spark: SparkSession, path: str, raw: DataFrame, since: dt.datetime) -> DataFrame:
    """Upsert recomputed buckets into the stored table; rerunning with the same ``since`` changes nothing.

    Only dates that received samples after ``since`` are read and rewritten: a
    superset of the touched buckets' dates that needs no deduplication, and
    their untouched buckets are rewritten unchanged.  The merged dates are
    checkpointed to the shared folder first, since the table cannot be
    overwritten while it is read.
    """
    checkpoint_dir(spark)
    dates = late_dates(raw, since).withColumnRenamed("late_date", "date")
    stored = spark.read.schema(BUCKET_TABLE_SCHEMA).parquet(path).join(dates, "date", "left_semi")
    merged = backfill_buckets(stored, raw, since)
    write_bucket_table(merged.checkpoint(eager=True), path)
    return read_bucket_table(spark, path)


def full_buckets(raw: DataFrame) -> DataFrame:
    """``resample_mean`` by series over all samples, the table a backfill must reproduce."""
    return resample_mean(clean_samples(raw))
