"""Shuffling a corpus into shards in two passes.

The first pass scatters records by a seeded hash into buckets that fit in memory. The second shuffles each bucket with
Fisher-Yates and gives every record its place in the whole shuffled order. Shards are equal runs of that order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text (none for null) plus one."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def shuffle_into_shards(documents: DataFrame, shards: int = 16, seed: int = 11, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Adds `shard` (0 to `shards` - 1) and `slot` (the place in the shard, from 0) to every row.

    Numbers of rows differ by at most one between shards. The same rows give the same order again, whatever their
    order in the table; equal rows are interchangeable. Every column is kept; existing columns `shard` and `slot` are
    replaced. A bucket holds about `bucket_bytes` of text.
    """
    documents = documents.drop("shard", "slot")
    ranked = documents.withColumn("_turn", F.xxhash64(F.lit(seed), "doc_id", "text"))
    whole = documents.agg(F.sum(text_bytes(F.col("text"))).alias("size"), F.count("*").alias("rows")).first()
    buckets = max(1, -(-(whole["size"] or 0) // bucket_bytes))
    ranked = ranked.withColumn("_bucket", F.pmod("_turn", F.lit(buckets)))

    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranked.groupBy("_bucket").agg(F.count("*").alias("_rows"))
    starts = starts.select("_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))

    def shuffle(bucket: pa.Table) -> pa.Table:
        ordered = np.argsort(bucket.column("_turn").to_numpy(), kind="stable")
        generator = np.random.Generator(np.random.PCG64([seed, bucket.column("_bucket")[0].as_py()]))
        generator.shuffle(ordered)
        place = np.empty(len(ordered), np.int64)
        place[ordered] = np.arange(len(ordered))
        return bucket.append_column("_place", pa.array(place))

    schema = T.StructType([*ranked.schema.fields, T.StructField("_place", T.LongType())])
    placed = ranked.groupBy("_bucket").applyInArrow(shuffle, schema).join(starts, "_bucket")
    rows = max(whole["rows"], 1)
    place = F.col("_start") + F.col("_place")
    return (
        placed.withColumn("shard", F.expr(f"int((_start + _place) * {shards} div {rows})"))
        .withColumn("slot", place - F.expr(f"(shard * {rows}L + {shards - 1}) div {shards}"))
        .drop("_turn", "_bucket", "_place", "_start")
    )


def write_shards(documents: DataFrame, path: str, shards: int = 16, seed: int = 11) -> None:
    """Writes the shuffled records as Parquet under `path`, a folder for each shard; `slot` is their order in it."""
    shuffle_into_shards(documents, shards, seed).write.partitionBy("shard").parquet(path)
