"""Mixing sources to target weights by weighted fair queueing.

Each source's documents stand in a queue in shuffled order, again and again up to a number of repeats. A document's
virtual finish time is the number of words its source has sent by then, divided by the source's target. All sources'
documents are then taken in order of finish time until the budget of words is spent.

Everything is a DataFrame operation. Running totals are taken in slices of a bounded number of rows, whose own totals
are summed up first, so that no source, however large, has to pass through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir

#: Rows of a slice, on average, over which one task takes running totals.
SLICE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Adds `target` to a table of `source` and `source_size`: how many words the mix should take of each source.

    Sources in code point order (null last) have the given weights, repeating, and share `share` times all words. No
    target exceeds `repeats` times its source's size; what is cut off is shared out again by weight. The table has one
    row for each source, which one task can order.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    most = repeats * F.col("source_size")
    fullest = Window.orderBy(most / F.col("weight"), "source")
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    return (
        sizes.withColumn("weight", weight)
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("level", F.max("level").over(everything))
        .withColumn("target", F.least(most.cast("double"), F.col("level") * F.col("weight")))
        .select("source", "source_size", "target")
    )


def running_total(rows: DataFrame, keys: list[str], place: Column, slices: Column, order: list[str], value: str, output: str) -> DataFrame:
    """Adds the running total of `value` in `order` within `keys`.

    `place` is where a row stands in that order, from 0 to 1, and `slices` into how many slices its key is cut.
    """
    rows = rows.withColumn("slice", F.least(F.floor(place * slices), slices - 1))
    totals = rows.groupBy(*keys, "slice").agg(F.sum(value).alias("sum"))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(*keys, "slice", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("start"))
    same = [F.col(f"x.{key}").eqNullSafe(F.col(f"y.{key}")) for key in [*keys, "slice"]]
    condition = same[0]
    for part in same[1:]:
        condition = condition & part
    within = Window.partitionBy(*keys, "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn(output, F.sum(value).over(within))
    joined = summed.alias("x").join(starts.alias("y"), condition)
    return joined.select("x.*", "y.start").withColumn(output, F.col(output) + F.col("start")).drop("start", "slice")


def mix_plan(documents: DataFrame, weights: Sequence[float], share: float, repeats: int, seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """How often the mix takes every document, and what it takes from each source.

    The first table has a row for each input row: `source`, `turn` (the row's place in the shuffled order, a hash of
    doc_id and text), `doc_id`, `size` in words. The second has `source`, `source_size`, `target` and `last`: for each
    repeat, the last turn that is taken. Null texts have size 0; equal rows share their turn and fate.
    """
    checkpoint_dir(documents.sparkSession)
    sized = documents.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), _turn(seed).alias("turn")
    ).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sources, weights, share, repeats)
    targets = targets.alias("x").join(sources.alias("y"), F.expr("x.source <=> y.source")).select("x.*", "y.documents").checkpoint()

    queue = sized.groupBy("source", "turn").agg(F.sum("size").alias("size")).alias("x")
    queue = queue.join(targets.alias("y"), F.expr("x.source <=> y.source")).select("x.*", "y.source_size", "y.target", "y.documents")
    place = F.col("turn") / F.lit(2.0**64) + 0.5
    slices = F.ceil(F.col("documents") / SLICE_ROWS)
    sent = running_total(queue, ["source"], place, slices, ["turn"], "size", "sent")
    finished = (
        sent.where("target > 0")
        .withColumn("turn_number", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("finish", (F.col("sent") + F.col("turn_number") * F.col("source_size")) / F.col("target"))
        .withColumn("everything", F.lit(0))
    )
    whole = targets.agg(F.sum("target").alias("budget"), F.sum("documents").alias("all"), F.max(F.try_divide(repeats * F.col("source_size"), F.col("target"))).alias("latest"))
    finished = finished.crossJoin(F.broadcast(whole))
    cut = F.ceil(repeats * F.col("all") / SLICE_ROWS)
    taken = running_total(finished, ["everything"], F.col("finish") / F.col("latest"), cut, ["finish", "source", "turn_number", "turn"], "size", "total")
    last = (
        taken.where(F.col("total") <= F.col("budget") + 0.5)
        .groupBy("source", "turn_number")
        .agg(F.max("turn").alias("turn"))
        .groupBy("source")
        .agg(F.map_from_entries(F.collect_list(F.struct("turn_number", "turn"))).alias("last"))
    )
    plan = targets.alias("x").join(last.alias("y"), F.expr("x.source <=> y.source"), "left")
    return sized, plan.select("x.source", "x.source_size", "x.target", "y.last").checkpoint()


def _turn(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def times_taken(turn: Column, last: Column, repeats: int) -> Column:
    """How often a document at `turn` is taken, by the `last` turns of its source."""
    kept = [F.coalesce((turn <= F.try_element_at(last, F.lit(k))).cast("int"), F.lit(0)) for k in range(repeats)]
    return sum(kept[1:], kept[0])


def document_shares(documents: DataFrame, weights: Sequence[float], share: float = 1.5, repeats: int = 2) -> DataFrame:
    """One row for each document: doc_id, size, source_size, target and `taken`, the words the mix takes of it.

    Null texts have size 0. Equal rows share their fate: all of them are taken or none.
    """
    sized, plan = mix_plan(documents, weights, share, repeats)
    joined = sized.alias("x").join(plan.alias("y"), F.expr("x.source <=> y.source"))
    taken = (F.col("size") * times_taken(F.col("turn"), F.col("last"), repeats)).alias("taken")
    return joined.select("doc_id", "size", "source_size", "target", taken)


def mix_sources(documents: DataFrame, weights: Sequence[float], share: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """The mix itself: every taken document with all its columns, once for each time it is taken.

    A source without words gives nothing. An empty table gives an empty mix.
    """
    _, plan = mix_plan(documents, weights, share, repeats, seed)
    chosen = documents.alias("x").join(plan.select("source", "last").alias("y"), F.expr("x.source <=> y.source"))
    turn = F.xxhash64(F.lit(seed), F.col("x.doc_id"), F.col("x.text"))
    copies = F.array_repeat(F.lit(0), times_taken(turn, F.col("y.last"), repeats))
    return chosen.select("x.*", F.explode(copies).alias("_copy")).drop("_copy")
