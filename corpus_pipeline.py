"""Prepares a document corpus for training: from raw documents to shuffled shards of a clean, balanced mix.

Every stage takes (spark, docs, tables_dir) and returns the documents it keeps. Its result is written as Parquet and
read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import benchmark_leaks
from tidemark.llm.language import UNDETERMINED, identify_languages, learn_profiles
from tidemark.llm.mixing import mix_sources
from tidemark.llm.near_dedup import keep_one_of_each
from tidemark.llm.sharding import shuffle_into_shards
from tidemark.session import scratch_path
from tidemark.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters, also if no document's language is known.

    How near a text is to its language doesn't count: short texts in scripts with many characters are far from every
    profile, however clean they are.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:  # nothing to compare with
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, profiles, "_language")
    return found.where(F.col("_language.lang") != UNDETERMINED).drop("_language")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark."""
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    texts = docs.select(digest.alias("doc_id"), "text")
    leaks = benchmark_leaks(texts, read_table(spark, tables_dir, "benchmark")).select(F.col("doc_id").alias("_leak"))
    return docs.join(leaks.distinct(), digest == F.col("_leak"), "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Balances the sources; a document that the mix takes twice comes twice."""
    return mix_sources(docs, (3, 1, 2))


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Shuffles the mix into 16 shards: adds `shard` and `slot`."""
    return shuffle_into_shards(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table `documents`."""
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"corpus-stage-{number}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
