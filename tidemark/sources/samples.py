"""Raw scraped samples to a clean sample table keyed by series and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import clean_entries, parse_number, series_id
from tidemark.session import tasks_of_at_most

CLEAN_COLUMNS = ["series_id", "metric", "labels", "ts", "value", "received_at"]
CLEAN_TABLE_SCHEMA = (
    "series_id string, labels map<string,string>, ts timestamp, value double, received_at timestamp, "
    "metric string, date date"
)

#: Partitions over which the days of one series are dealt at most.
SPREAD = 16

#: Shuffled bytes that a task takes in to write clean samples.
WRITE_BYTES = 16 * 1024 * 1024


def clean_samples(raw: DataFrame) -> DataFrame:
    """One row per distinct ``(series_id, ts)``; resends are resolved deterministically.

    The latest ``received_at`` wins (null counts as earliest); remaining ties
    keep the greatest value with nulls last.  Exact repeats collapse.

    Samples are shuffled once, by a digest of their series, not by its labels,
    which take ten times the room; the labels come back by a join with the
    distinct series in the same partitions.  The days of one series are dealt
    over several partitions, so no hot series lands in one task.  Rows leave
    in order of series and time, so a later shuffle, which compresses
    neighbouring rows together, carries repeated names at little cost.
    Filters on metric or time written after this step are pushed below it,
    down to the Parquet scan.  The winner is a lexicographic maximum, whose
    struct buffer plans as a sort aggregate.
    """
    return latest_of_each(raw.withColumn("value", parse_number("value")))


def latest_of_each(samples: DataFrame) -> DataFrame:
    """The samples that win under the rule of :func:`clean_samples`, of rows whose values are numbers already.

    The rule gives the same table whether it is applied at once or to parts and then to their results.
    """
    entries = clean_entries("labels")
    # two hashes of 64 bits, in which different series don't meet by chance
    digest = [F.xxhash64("metric", entries).alias("one"), F.xxhash64(F.lit(1), entries, "metric").alias("two")]
    days = F.pmod(F.unix_date(F.to_date("ts")), F.lit(SPREAD)).alias("days")
    typed = samples.select("metric", *digest, days, "ts", "value", "received_at").repartition("one", "two", "days")
    order = F.struct(
        F.col("received_at").isNotNull(),
        F.col("received_at"),
        F.col("value").isNotNull(),
        F.col("value"),
    )
    winners = typed.groupBy("one", "two", "days", "ts", "metric").agg(F.max_by(F.struct("value", "received_at"), order).alias("w"))
    series = samples.select(F.col("metric").alias("name"), entries.alias("entries")).distinct()
    labels = F.map_from_entries("entries")
    series = series.select(
        F.xxhash64("name", "entries").alias("one"),
        F.xxhash64(F.lit(1), "entries", "name").alias("two"),
        series_id("name", labels).alias("series_id"),
        labels.alias("labels"),
        F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("days"),
    )
    return winners.join(series, ["one", "two", "days"]).select(
        "series_id",
        "metric",
        "labels",
        "ts",
        F.col("w.value").alias("value"),
        F.col("w.received_at").alias("received_at"),
    )


def write_clean_samples(clean: DataFrame, path: str) -> None:
    """Store the clean table partitioned by metric and UTC date.

    Dynamic partition overwrite replaces only the partitions present in
    ``clean``, so a rerun over the same input (after a stop, say) rewrites
    the same partitions with the same rows and leaves the others alone.
    Rows are clustered by the partition columns with a rebalance, which adaptive
    execution splits where one partition is very large (a busy metric on one
    day), so no single task writes it all.  The name of a series is as long as
    its labels and follows from them, so it is neither shuffled nor sorted with
    them, but made again as rows are written.

    Samples of one series follow each other in the shuffle, where their labels
    take hardly any room; in memory every sample has its own, ten times as much.
    So a task takes in less than usual, or it would spill as it sorts.
    """
    writer = (
        clean.drop("series_id")
        .withColumn("date", F.to_date("ts"))
        .hint("rebalance", "metric", "date")
        .sortWithinPartitions("metric", "date")
        .withColumn("series_id", series_id("metric", "labels"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("metric", "date")
    )
    with tasks_of_at_most(clean.sparkSession, WRITE_BYTES):
        writer.parquet(path)


def read_clean_samples(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean table."""
    return spark.read.schema(CLEAN_TABLE_SCHEMA).parquet(path).select(*CLEAN_COLUMNS)
