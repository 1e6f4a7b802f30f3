"""Finding where texts may hold a given passage: windows as long as the passage, placed where the two share words.

A window that is similar enough to a passage can lack only a part of the weight of the passage's word runs, also where
the text is shorter than the passage. So it holds at least one of any runs that weigh more than that part, the passage's
anchors, and only windows around anchors need a look.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import word_array

#: Anchors that are sent to every task at once; more of them are sent in so many turns.
ANCHORS_AT_ONCE = 1_000_000


def run_hash(words: Column, start: Column, length: int) -> Column:
    """Hash of the `length` words from `start` (0 for the first)."""
    return F.xxhash64(*(F.get(words, start + k) for k in range(length)))


def run_hashes(words: Column, length: int) -> Column:
    """The distinct hashes of all runs of `length` words; a shorter array has none."""
    starts = F.sequence(F.lit(0), F.size(words) - length)
    hashes = F.transform(starts, lambda start: run_hash(words, start, length))
    return F.when(F.size(words) >= length, F.array_distinct(hashes)).otherwise(F.array().cast("array<bigint>"))


def anchors(passages: DataFrame, length: int, needed: float) -> DataFrame:
    """The anchor runs of each passage (`passage_id`, `words`, `weights` of its runs): `anchor`, `offset`, `size`, `drift`.

    `needed` is the share of the runs' weight that a similar window must hold. A repeated run weighs once. The
    heaviest runs are chosen, and of equal ones those with the most letters, as they are the rarest. `drift` is by how many words an anchor may have
    moved inside a similar window.
    """
    runs = F.size("words") - length + 1
    missing = F.floor(runs * (1 - needed) + 1e-9).cast("int")
    keys = F.transform(F.sequence(F.lit(0), runs - 1), lambda start: run_hash(F.col("words"), start, length))
    once = F.transform("weights", lambda weight, at: F.when(F.array_position("keys", F.get("keys", at)) == at + 1, weight).otherwise(0.0))
    lacking = F.aggregate("once", F.lit(0.0), lambda total, weight: total + weight) * (1 - needed) + 1e-9

    def ranked(weight: Column, start: Column) -> Column:
        letters = F.length(F.array_join(F.slice("words", start + 1, F.lit(length)), ""))
        return F.struct((-weight).alias("rank"), (-letters).alias("letters"), start.alias("start"))

    def choose(chosen: Column, run: Column) -> Column:
        more = F.struct((chosen["weight"] - run["rank"]).alias("weight"), F.array_append(chosen["starts"], run["start"]).alias("starts"))
        return F.when(chosen["weight"] > F.col("lacking"), chosen).otherwise(more)

    none = F.struct(F.lit(0.0).alias("weight"), F.array().cast("array<int>").alias("starts"))
    some = passages.where(runs > 0).withColumn("keys", keys).withColumn("once", once).select(
        "passage_id", F.size("words").alias("size"), F.floor(missing / length).cast("int").alias("drift"), "words",
        lacking.alias("lacking"), F.array_sort(F.transform("once", ranked)).alias("ranked"),
    )
    chosen = some.select("passage_id", "size", "drift", "words", F.explode(F.aggregate("ranked", none, choose)["starts"]).alias("offset"))
    return chosen.select("passage_id", "size", "drift", "offset", run_hash(F.col("words"), F.col("offset"), length).alias("anchor"))


def windows(documents: DataFrame, anchored: DataFrame, length: int) -> DataFrame:
    """Windows of whole texts around anchors: `doc_id`, `anchor`, `passage_id`, `size`, `start` and the `window` words.

    Only anchors are sent to all tasks, at most `ANCHORS_AT_ONCE` of them in one pass over the texts. A text shorter
    than a passage is one window. Windows found through several anchors come once for each.
    """
    turns = max(1, -(-anchored.count() // ANCHORS_AT_ONCE))
    texts = documents.select("doc_id", word_array(F.col("text")).alias("words"))
    places = texts.select("doc_id", "words", F.posexplode_outer("words").alias("at", "word"))
    key = run_hash(F.col("words"), F.col("at"), length)
    found = []
    for turn in range(turns):
        some = anchored if turns == 1 else anchored.where(F.pmod("anchor", F.lit(turns)) == turn)
        hits = places.join(F.broadcast(some), key == F.col("anchor"))
        found.append(hits.select(
            "doc_id", "anchor", "passage_id", "size",
            F.explode(F.transform(
                F.sequence(-F.col("drift"), F.col("drift")),
                lambda shift: F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset") + shift, F.size("words") - F.col("size"))),
            )).alias("start"),
            "words",
        ).select("doc_id", "anchor", "passage_id", "size", "start", F.slice("words", F.col("start") + 1, F.col("size")).alias("window")))
    return reduce(DataFrame.union, found)
