"""Finding benchmark items inside documents by SimHash and exact similarity.

Windows as long as an item, placed where text and item share a run, get a 64-bit SimHash of their five-word runs. Fingerprints are cut into one block more than
the Hamming radius, so two fingerprints within the radius agree in at least one whole block, and blocks are joined by
equality. Candidates within the radius are then compared exactly, by the weight of the runs they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.passages import anchors, run_hash, run_hashes, windows
from tidemark.llm.text import word_array
from tidemark.session import checkpoint_dir

WORDS = 5
#: Bits by which fingerprints may differ. At a similarity of 0.8 about 10 differ, with a deviation of 3.
RADIUS = 20

_LANES = 0x0001000100010001


def simhash(hashes: Column) -> Column:
    """64-bit SimHash of an array of 64-bit hashes: each bit is what most of them have; ties and an empty array give 0.

    Four 16-bit counters share a long, which bounds an array to 65,535 hashes.
    """
    counters = F.transform(
        F.sequence(F.lit(0), F.lit(15)),
        lambda bit: F.aggregate(
            hashes, F.lit(0).cast("long"), lambda total, value: total + _lanes(value, bit)
        ),
    )
    half = F.size(hashes)

    def bits(total: Column, bit: Column) -> Column:
        lanes = [
            F.when(F.shiftrightunsigned(total, 16 * lane).bitwiseAND(F.lit(0xFFFF)) * 2 > half, F.lit(1 << 16 * lane if lane < 3 else 1 << 48)).otherwise(F.lit(0))
            for lane in range(4)
        ]
        return F.call_function("shiftleft", (lanes[0] + lanes[1] + lanes[2] + lanes[3]).cast("long"), bit)

    return F.aggregate(
        F.transform(counters, bits), F.lit(0).cast("long"), lambda total, value: total.bitwiseOR(value)
    )


def _lanes(value: Column, bit: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, bit).bitwiseAND(F.lit(_LANES))


def _blocks(fingerprint: Column, radius: int) -> Column:
    """The fingerprint's `radius` + 1 blocks of bits, each with its number."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*(
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit((1 << high - low) - 1)).alias("bits"))
        for k, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
    ))


def _weight(entries: Column) -> Column:
    return F.aggregate(entries, F.lit(0.0), lambda total, entry: total + entry["weight"])


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, radius: int = RADIUS) -> DataFrame:
    """Documents that hold a benchmark item: `doc_id`, `item_id`, `similarity`, `start_word`, `words`; the best place each.

    `documents` needs doc_id and text, `benchmark` item_id and text; other columns don't matter. Similarity is the
    weight of shared five-word runs by that of all runs of item and window, where a run that several items hold weighs
    less, and a run of the window alone as much as the item's runs on average. Null texts count as empty. Items of fewer than five words can't be told from chance and are left out; items
    with equal words are all reported.
    """
    checkpoint_dir(documents.sparkSession)
    items = benchmark.where("text is not null").select(F.col("item_id").alias("passage_id"), word_array(F.col("text")).alias("words"))
    items = items.where(F.size("words") >= WORDS).distinct()
    items = items.withColumn("hashes", run_hashes(F.col("words"), WORDS)).checkpoint()
    runs = items.select("passage_id", F.explode("hashes").alias("run"))
    weights = runs.groupBy("run").agg((F.lit(1.0) / F.countDistinct("passage_id")).alias("weight"))
    weighed = runs.join(weights, "run").groupBy("passage_id").agg(F.collect_list(F.struct("run", "weight")).alias("runs"))
    by_run = F.map_from_entries("runs")
    weighty = items.drop("hashes").join(weighed, "passage_id").withColumn("weights", F.transform(
        F.sequence(F.lit(0), F.size("words") - WORDS), lambda start: by_run[run_hash(F.col("words"), start, WORDS)]
    ))
    anchored = anchors(weighty, WORDS, threshold).checkpoint()
    prints = items.select("passage_id", simhash(F.col("hashes")).alias("item_print")).checkpoint()
    known = (
        anchored.join(prints, "passage_id")
        .select("passage_id", "size", "anchor", "item_print", F.inline(_blocks(F.col("item_print"), radius)))
        .distinct()
    )

    looked = windows(documents, anchored, WORDS).drop("passage_id").distinct()
    looked = looked.withColumn("hashes", run_hashes(F.col("window"), WORDS)).drop("window").checkpoint()
    looked = looked.withColumn("print", simhash(F.col("hashes"))).withColumn("window", F.monotonically_increasing_id()).checkpoint()
    # the search moves fingerprints only; the runs of a window are fetched once it is near an item
    prints = looked.select("window", "anchor", "size", "print", F.inline(_blocks(F.col("print"), radius)))
    near = prints.join(known, ["anchor", "size", "block", "bits"]).where(
        F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= radius
    )
    near = near.select("window", "passage_id").distinct()
    compared = near.join(looked.select("window", "doc_id", "size", "start", "hashes"), "window").join(weighed, "passage_id")
    shared = F.filter("runs", lambda entry: F.array_contains("hashes", entry["run"]))
    compared = compared.select(
        "doc_id", F.col("passage_id").alias("item_id"), F.col("start").alias("start_word"), F.col("size").alias("words"),
        (_weight(shared) / _weight(F.col("runs")) / (1 + (F.size("hashes") - F.size(shared)) / F.size("runs"))).alias("similarity"),
    )
    best = F.max(F.struct("similarity", (-F.col("start_word")).alias("back"), "words"))
    found = compared.where(F.col("similarity") >= threshold - 1e-9).groupBy("doc_id", "item_id").agg(best.alias("best"))
    return found.select("doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("start_word"), "best.words")
