"""Jobs over stored corpus tables: each takes (spark, tables_dir) and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination,
    divergence,
    fingerprints,
    html_extraction,
    language,
    licenses,
    mixing,
    near_dedup,
    packing,
    quality,
    sharding,
    toxicity,
)
from tidemark.llm.text import held_out
from tidemark.sources.tables import read_table


def _training(frame: DataFrame) -> DataFrame:
    return frame.where(~held_out(F.col("doc_id")))


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, by a model learned from the labels outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents")
    model = quality.train_quality(_training(documents), _training(read_table(spark, tables_dir, "labels")))
    scored = quality.score_quality(documents.select("doc_id", "text"), model, "score")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model learned from the labels outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents")
    model = toxicity.train_toxicity(_training(documents), _training(read_table(spark, tables_dir, "labels")))
    scored = toxicity.score_toxicity(documents.select("doc_id", "text"), model, "score")
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by profiles learned outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents")
    profiles = language.learn_profiles(_training(documents))
    found = language.identify_languages(documents.select("doc_id", "text"), profiles, "found")
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class of every document: five-word runs, similarity of at least 0.8."""
    classes = near_dedup.near_duplicate_classes(read_table(spark, tables_dir, "documents"))
    return classes.select("doc_id", "class_id")


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document: weights 3, 1, 2 by source, one and a half times all words."""
    return mixing.document_shares(read_table(spark, tables_dir, "documents"), (3, 1, 2))


def shards_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a shuffle over 16 shards with equal numbers of rows."""
    placed = sharding.shuffle_into_shards(read_table(spark, tables_dir, "documents"))
    return placed.select(
        "doc_id",
        sharding.text_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_leaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the best place of each item."""
    return decontamination.benchmark_leaks(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in documents."""
    return licenses.scan_licenses(read_table(spark, tables_dir, "documents"))


def fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document and of its edited text, and how alike it is to that and to the next document."""
    return fingerprints.compare_neighbours(read_table(spark, tables_dir, "documents"))


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    texts = html_extraction.extract_text(read_table(spark, tables_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the sources of each language differ in their words, and the words that mark a source."""
    return divergence.source_divergence(read_table(spark, tables_dir, "documents"))


def packed_sequences_job(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 1,024 tokens; ids are given as checksums.

    `tokenizers` is the folder of tokenizer files, by default what TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), path)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def run_digests(collapsed: DataFrame) -> DataFrame:
    """The longest periodic run of each text, and checksums of all its runs and of the text without repeats."""
    longest = F.array_max(
        F.transform("runs", lambda run: F.struct(run["length"].alias("length"), (-run["start"]).alias("back"), (-run["period"]).alias("brief")))
    )
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    found = collapsed.withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.back")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.brief")).alias("period"),
        F.expr("1000 * longest.length div -longest.brief").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
