"""Default parameters derived from the data, each a one-row aggregate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.samples import clean_samples
from tidemark.sources.tables import read_table

STEP_SECONDS = 300


def _aware(value: dt.datetime | None) -> dt.datetime | None:
    if value is None:
        return None
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def column_span(df: DataFrame, column: str) -> tuple[dt.datetime | None, dt.datetime | None]:
    """``(min, max)`` of a timestamp column, computed on the executors; one row reaches the driver."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return _aware(row["lo"]), _aware(row["hi"])


def align_down(instant: dt.datetime, step_seconds: int = STEP_SECONDS) -> dt.datetime:
    epoch = int(instant.timestamp() * 1_000_000)
    step = step_seconds * 1_000_000
    return dt.datetime.fromtimestamp((epoch - epoch % step) / 1_000_000, tz=dt.timezone.utc)


def sample_span(spark: SparkSession, tables_dir: str, metrics: list[str] | None = None):
    """Step-aligned start and latest sample time of ``metric_samples`` (optionally of some metrics)."""
    raw = read_table(spark, tables_dir, "metric_samples")
    if metrics:
        raw = raw.filter(F.col("metric").isin(metrics))
    lo, hi = column_span(raw, "ts")
    if lo is None:
        now = dt.datetime.now(dt.timezone.utc)
        return align_down(now), now
    return align_down(lo), hi


def load_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_samples(read_table(spark, tables_dir, "metric_samples"))
