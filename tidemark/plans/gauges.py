"""Jobs over the gauge push log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.gauges import gauge_snapshot
from tidemark.sources.tables import read_table


def gauge_snapshot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gateway's state after every logged push."""
    return gauge_snapshot(read_table(spark, tables_dir, "gauge_pushes"))
