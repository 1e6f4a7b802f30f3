"""Streaming sample jobs over a folder of arriving Parquet files with the raw sample schema."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators.selection import as_utc
from tidemark.session import configure
from tidemark.sources.samples import (
    CLEAN_COLUMNS,
    CLEAN_TABLE_SCHEMA,
    clean_samples,
    latest_of_each,
    write_clean_samples,
)
from tidemark.sources.tables import SCHEMAS

def sample_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw samples as a stream from a folder that receives Parquet files."""
    configure(spark)
    reader = spark.readStream.schema(SCHEMAS["metric_samples"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def append_samples(batch: DataFrame, batch_id: int, log: str) -> None:
    """Appends one micro-batch to the sample log, a folder for each batch, partitioned by metric and UTC date.

    Nothing stored is read or rewritten, so a few late samples cost only themselves. Resends are resolved within the
    batch here and between batches when the log is read. Running a batch again replaces its own folder.
    """
    write_clean_samples(clean_samples(batch), os.path.join(log, f"batch={batch_id}"))


def read_sample_log(spark: SparkSession, log: str, since: dt.datetime | None = None) -> DataFrame:
    """The clean sample table that the log holds, or its samples from ``since`` on; earlier dates aren't read."""
    rows = spark.read.schema(f"{CLEAN_TABLE_SCHEMA}, batch bigint").parquet(log)
    if since is not None:
        since = F.lit(as_utc(since))
        rows = rows.filter((F.col("date") >= F.to_date(since)) & (F.col("ts") >= since))
    return latest_of_each(rows).select(*CLEAN_COLUMNS)


def compact_sample_log(spark: SparkSession, log: str, table: str) -> None:
    """Writes what the log holds into a clean table with few files; only the partitions it holds are replaced."""
    write_clean_samples(read_sample_log(spark, log), table)


def start_ingest_stream(
    stream: DataFrame, log: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Continuously append arriving samples to the sample log with ``foreachBatch``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        append_samples(batch, batch_id, log)

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
