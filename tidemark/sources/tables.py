"""Declared schemas and a reader for the capacity tables.

Schemas are declared, never inferred, so a changed file fails loudly instead
of silently changing a type downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidemark.session import configure

_STR_MAP = T.MapType(T.StringType(), T.StringType())

SCHEMAS: dict[str, T.StructType] = {
    "metric_samples": T.StructType(
        [
            T.StructField("metric", T.StringType()),
            T.StructField("labels", _STR_MAP),
            T.StructField("ts", T.TimestampType()),
            T.StructField("value", T.StringType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
    "range_docs": T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("query", T.StringType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "node_inventory": T.StructType(
        [
            T.StructField("node_name", T.StringType()),
            T.StructField("labels", _STR_MAP),
            T.StructField("internal_ip", T.StringType()),
            T.StructField("seen_at", T.TimestampType()),
        ]
    ),
    "node_usage": T.StructType(
        [
            T.StructField("node_name", T.StringType()),
            T.StructField("started_at", T.TimestampType()),
            T.StructField("ended_at", T.TimestampType()),
        ]
    ),
    "spot_price_history": T.StructType(
        [
            T.StructField("instance_type", T.StringType()),
            T.StructField("zone", T.StringType()),
            T.StructField("product", T.StringType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("price", T.StringType()),
        ]
    ),
    "price_products": T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("attributes", _STR_MAP),
            T.StructField("document", T.StringType()),
        ]
    ),
    "workload_targets": T.StructType(
        [
            T.StructField("label", T.StringType()),
            T.StructField("namespace", T.StringType()),
            T.StructField("candidates", T.ArrayType(T.StringType())),
            T.StructField("report_group", T.StringType()),
        ]
    ),
    "match_schedule": T.StructType(
        [
            T.StructField("match_id", T.LongType()),
            T.StructField("date", T.StringType()),
            T.StructField("kickoff_utc", T.StringType()),
        ]
    ),
    "gauge_pushes": T.StructType(
        [
            T.StructField("job", T.StringType()),
            T.StructField("instance", T.StringType()),
            T.StructField("method", T.StringType()),
            T.StructField("pushed_at", T.TimestampType()),
            T.StructField("metric", T.StringType()),
            T.StructField("labels", _STR_MAP),
            T.StructField("value", T.DoubleType()),
        ]
    ),
    "forecast_log": T.StructType(
        [
            T.StructField("namespace", T.StringType()),
            T.StructField("service", T.StringType()),
            T.StructField("origin_ts", T.TimestampType()),
            T.StructField("step", T.IntegerType()),
            T.StructField("target_ts", T.TimestampType()),
            T.StructField("yhat", T.DoubleType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    configure(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))
