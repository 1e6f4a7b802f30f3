"""Licence notices in documents: texts compared with licence templates by Dice coefficient over word bigrams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.license_texts import LICENSE_TEXTS
from tidemark.llm.passages import anchors, run_hashes, windows
from tidemark.llm.text import word_array

BIGRAM = 2


def scan_licenses(
    documents: DataFrame, templates: Sequence[tuple[str, str, str]] = LICENSE_TEXTS, threshold: float = 0.8
) -> DataFrame:
    """Licences that documents name or quote: `doc_id`, `family`, `license`, `dice`, `start_word`, `notice`.

    One row for each document and licence, with its best place. Every part of a text counts for the template nearest to
    it, at a Dice coefficient of at least `threshold`. Case and punctuation don't count. A part is as long as the template; texts so short that
    they can't reach the threshold are not compared with it. Null texts count as empty; equal coefficients go to the
    earlier place. The table may have any other columns.
    """
    spark = documents.sparkSession
    rows = [(number, *template) for number, template in enumerate(templates)]
    table = spark.createDataFrame(rows, "passage_id int, family string, license string, text string")
    table = table.select("passage_id", "family", "license", word_array(F.col("text")).alias("words"))
    known = table.select("passage_id", "family", "license", run_hashes(F.col("words"), BIGRAM).alias("pairs"))

    least = threshold / (2 - threshold)
    equal = F.array_repeat(F.lit(1.0), F.size("words") - BIGRAM + 1)
    found = windows(documents, anchors(table.withColumn("weights", equal), BIGRAM, least), BIGRAM)
    found = found.where(F.size("window") - 1 >= F.floor((F.col("size") - 1) * least)).join(F.broadcast(known), "passage_id")
    found = found.withColumn("own", run_hashes(F.col("window"), BIGRAM))
    common = F.size(F.array_intersect("own", "pairs"))
    found = found.withColumn("dice", 2 * common / (F.size("own") + F.size("pairs"))).where(F.col("dice") >= threshold - 1e-9)
    place = F.struct((-F.col("dice")).alias("rank"), (-F.col("size")).alias("brief"), "start", "license", "family", "notice")
    notice = F.array_join("window", " ").alias("notice")
    found = found.select("doc_id", "start", "size", "dice", "license", "family", notice).distinct()
    so_far = Window.partitionBy("doc_id").orderBy("start", "size")
    reached = F.max(F.col("start") + F.col("size")).over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    found = found.withColumn("apart", F.coalesce((F.col("start") >= reached).cast("int"), F.lit(1)))
    found = found.withColumn("cluster", F.sum("apart").over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    clusters = found.groupBy("doc_id", "cluster").agg(F.sort_array(F.collect_list(place)).alias("places"))
    kept = clusters.select("doc_id", F.explode(_best_apart("places")).alias("best"))
    first = kept.groupBy("doc_id", "best.family", "best.license").agg(F.min("best").alias("best"))
    return first.select(
        "doc_id", "family", "license", (-F.col("best.rank")).alias("dice"), F.col("best.start").alias("start_word"), "best.notice"
    )


def _best_apart(places: str) -> Column:
    """Of places from the best down, those that overlap no better one that is kept."""

    def overlaps(one: Column, other: Column) -> Column:
        return (one["start"] < other["start"] - other["brief"]) & (other["start"] < one["start"] - one["brief"])

    return F.aggregate(
        places,
        F.slice(places, F.lit(1), F.lit(0)),
        lambda kept, place: F.when(F.exists(kept, lambda better: overlaps(better, place)), kept).otherwise(F.array_append(kept, place)),
    )
