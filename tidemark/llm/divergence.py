"""How much the sources of a language differ in their words, and by which words.

Every source is compared with every other one of its language over all common terms. The work is cut into a
three-dimensional grid: a cell (row block, column block, term block) gets the slices of some sources and some terms, and
computes its part of all their divergences. Each slice is sent to the cells of its row and column. Adding up the parts
along the terms gives the divergences. One more column holds the language as a whole, against which the cells rank
the terms that set a source apart.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import scratch_path

#: Sources and terms of one cell: its table of shares takes 8 bytes for each pair of both.
BLOCK_SOURCES, BLOCK_TERMS = 64, 8192
#: All characters but letters of ASCII and those beyond it.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: The column of cells that holds the language as a whole.
WHOLE = -1

_CELL = ["lang", "row", "column", "block"]


def terms(text: Column) -> Column:
    """Runs of letters in a text, of which A to Z are lower-cased. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(translated)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences `count` and documents `docs` of every term by lang and source.

    Null languages and sources count as empty ones. Every group has a row without a term if a text of it has none.
    """
    group = [F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source")]
    found = documents.select(*group, terms(F.col("text")).alias("terms"))
    # each text's terms come twice: as they are, and once each
    lists = found.select("lang", "source", F.posexplode(F.array("terms", F.array_distinct("terms"))).alias("once", "terms"))
    single = lists.select("lang", "source", "once", F.explode_outer("terms").alias("term"))
    return single.groupBy("lang", "source", "term").agg(
        F.sum(1 - F.col("once")).alias("count"), F.sum("once").cast("long").alias("docs")
    )


def _share(count: str, total: str) -> Column:
    """A term's smoothed share of its group's occurrences in billionths, from 1 up, in exact whole numbers."""
    return F.expr(
        f"1 + (cast(1000000000 as decimal(10,0)) * cast({count} + 2 as decimal(20,0))) "
        f"div cast(greatest({total} + 2 * kept, 1) as decimal(20,0))"
    ).cast("long")


def _compare(top: int):
    def compare(key: tuple, cell: pd.DataFrame) -> pd.DataFrame:
        lang, row, column, _ = key
        shares = np.empty((len(cell), cell["width"].iloc[0]), np.int64)
        for k, (unseen, places, seen) in enumerate(zip(cell["unseen"], cell["places"], cell["shares"], strict=True)):
            shares[k] = unseen
            if places is not None:
                shares[k, places] = seen
        names, bands = cell["source"].to_numpy(), cell["band"].to_numpy()
        found = []
        if column == WHOLE:
            whole = int(np.flatnonzero(bands == WHOLE)[0])
            words = cell["terms"].iloc[whole]
            for k in np.flatnonzero(bands != WHOLE):
                places = cell["places"].iloc[k]
                if places is None:
                    continue
                mine, all_ = shares[k, places], shares[whole, places]
                above = mine > all_
                places, value = places[above], _distance(mine[above], all_[above])
                best = np.lexsort((places, -value))[:top]
                found += [(lang, names[k], "term", words[places[at]], value[at]) for at in best]
        else:
            others = np.flatnonzero(bands == column)
            for k in np.flatnonzero(bands == row):
                against = others[others > k] if row == column else others
                values = _distance(shares[k], shares[against]).sum(axis=1)
                found += [(lang, names[k], "pair", names[at], value) for at, value in zip(against, values, strict=True)]
        return pd.DataFrame(found, columns=["lang", "source", "part", "item", "value"])

    return compare


def _distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one - other) ** 2 // (one + other)


def source_divergence(documents: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """Compares the sources of every language: columns `lang`, `source`, `part`, `item`, `value` and `rank`.

    Terms that at least `least_documents` documents of a language hold are compared, by their smoothed shares p and q of
    all such occurrences: a term's value is (p - q)² / (p + q), rounded down, in billionths. Part `pair` has a row for
    each other source of the language, with the sum over all terms. Part `term` has the `top` terms that a source uses
    more than its language does. Ranks start at the greatest value; ties go by the item's bytes.

    Null texts, languages and sources count as empty. A source without any such term is compared all the same; if its
    language has none, all values are 0. An empty table gives no rows. Copies of a text count each time.
    """
    spark = documents.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        frame.write.parquet(path)
        return spark.read.parquet(path)

    counts = stored(term_counts(documents), "term-counts")
    sources = counts.select("lang", "source").distinct().withColumn("all", F.count("*").over(Window.partitionBy("lang")))
    common = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    common = stored(common.where(F.col("docs") >= least_documents), "common-terms")
    languages = (
        sources.groupBy("lang")
        .agg(F.ceil(F.first("all") / BLOCK_SOURCES).alias("bands"))
        .join(common.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("count").alias("whole")), "lang", "left")
        .na.fill(0, ["kept", "whole"])
        .withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("kept") / BLOCK_TERMS)))
    )
    languages = stored(languages, "languages")

    in_block = Window.partitionBy("lang", "block").orderBy("term")
    placed = common.join(languages, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks"))
    placed = placed.withColumn("place", F.row_number().over(in_block) - 1).withColumn("share", _share("count", "whole"))
    placed = stored(placed.select("lang", "term", "block", "place", "share"), "placed-terms")
    ordered = F.array_sort(F.collect_list(F.struct("place", "share", "term")))
    whole = placed.groupBy("lang", "block").agg(ordered.alias("entries"))
    widths = placed.groupBy("lang", "block").agg(F.count("*").cast("int").alias("width"))

    seen = counts.join(placed.select("lang", "term", "block", "place"), ["lang", "term"])
    totals = seen.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    sized = (
        sources.join(totals, ["lang", "source"], "left")
        .join(languages, "lang")
        .withColumn("total", F.coalesce("total", F.lit(0)))
        .withColumn("band", F.pmod(F.xxhash64("source"), "bands"))
        .withColumn("unseen", _share("0", "total"))
    )
    sized = stored(sized.select("lang", "source", "total", "kept", "bands", "band", "blocks", "unseen"), "sized-sources")
    entries = (
        seen.join(sized.select("lang", "source", "total", "kept"), ["lang", "source"])
        .groupBy("lang", "source", "block")
        .agg(F.collect_list(F.struct("place", _share("count", "total").alias("share"), F.lit(None).cast("string").alias("term"))).alias("entries"))
    )
    slices = sized.withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)"))).join(entries, ["lang", "source", "block"], "left")
    across = F.transform(
        F.expr("sequence(0L, bands - 1)"),
        lambda other: F.struct(F.least("band", other).alias("row"), F.greatest("band", other).alias("column")),
    )
    to_whole = F.array(F.struct(F.col("band").alias("row"), F.lit(WHOLE).cast("long").alias("column")))
    slices = slices.select("lang", "source", "block", "band", "unseen", "entries", F.inline(F.concat(across, to_whole)))
    whole = whole.join(languages, "lang").select(
        "lang", F.lit(None).cast("string").alias("source"), "block", F.lit(WHOLE).cast("long").alias("band"),
        F.lit(0).cast("long").alias("unseen"), "entries", F.explode(F.expr("sequence(0L, bands - 1)")).alias("row"),
        F.lit(WHOLE).cast("long").alias("column"),
    )
    cells = slices.where((F.col("column") != WHOLE) | F.col("entries").isNotNull()).unionByName(whole)
    cells = cells.join(widths, ["lang", "block"], "left").select(
        *_CELL, "source", "band", "unseen", F.coalesce("width", F.lit(0)).alias("width"), F.col("entries.place").alias("places"),
        F.col("entries.share").alias("shares"), F.when(F.col("band") == WHOLE, F.col("entries.term")).alias("terms"),
    )
    parts = cells.groupBy(*_CELL).applyInPandas(_compare(top), "lang string, source string, part string, item string, value long")
    parts = stored(parts, "partial-divergences")

    # a pair may come either way round from each term block
    couple = [F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item")]
    sums = parts.where("part = 'pair'").groupBy("lang", *couple, "part").agg(F.sum("value").alias("value"))
    both = F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = sums.select("lang", both, "part", "value").select("lang", "source", "part", "item", "value")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    ranked = parts.where("part = 'term'").select("*", rank).where(F.col("rank") <= top)
    return pairs.select("*", rank).union(ranked)
