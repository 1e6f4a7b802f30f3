"""Finding stretches of text that repeat themselves at once, such as a model stuck in a loop or a pasted block.

A run is a stretch of words that agrees with itself shifted by its period. Periods are sought by octaves: for those from
P to 2P, every text is cut into overlapping tiles with boundaries P words apart. A run of four periods or more always
covers a boundary whose next 2P words come again one period later, so tiles without such a boundary are dropped at
once. The others are dealt out as rows of their own, however long their text, and solved by themselves: Z-functions at a
boundary tell for all periods of the octave how far the words agree to its right and to its left. These fragments are
brought together by text and period and stitched into whole runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import in_small_batches
from tidemark.session import scratch_path

#: A run has at least so many periods, and at least so many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Words between the starts of two tiles: so many times the octave's least period, or more for short periods.
TILE_PERIODS, TILE_WORDS = 16, 1024

_TILES = "array<struct<octave:long,first:long,words:binary>>"
_RUNS = "array<struct<start:long,length:long,period:long>>"


def word_numbers(words: list[bytes]) -> np.ndarray:
    """A number for each word; equal words of the text, and only these, have the same one."""
    numbers: dict[bytes, int] = {}
    return np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int32, len(words))


def _longer(blocks: np.ndarray, period: int) -> np.ndarray:
    """Hashes of the 2 * `period` words from each place on, made of those of half the length."""
    blocks = (blocks[:-period] * np.uint64(0x9E3779B97F4A7C15) + blocks[period:]) * np.uint64(0xD6E8FEB86659FD93)
    return blocks ^ (blocks >> np.uint64(29))


def _recurring(blocks: np.ndarray, period: int) -> np.ndarray:
    """Boundaries whose block comes again after one to two times `period` words."""
    again = blocks[period:] == np.repeat(blocks[::period], period)[: max(len(blocks) - period, 0)]
    return np.unique(np.flatnonzero(again) // period) * period


def repeating_tiles(words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """The tiles of every octave that may hold a run: least period, number of the first word that counts, and the words.

    A tile has so many words more than counted: one least period before and five after, where the text has them.
    """
    period = 1
    blocks = words.astype(np.uint64)
    while period * LEAST_PERIODS <= len(words) and len(words) >= LEAST_WORDS:
        blocks = _longer(blocks, period)
        step = max(TILE_PERIODS * period, TILE_WORDS)
        for tile in np.unique(_recurring(blocks, period) // step):
            first = int(tile) * step
            yield period, first, words[max(0, first - period) : first + step + 5 * period]
        period *= 2


def z_function(words: list[int]) -> list[int]:
    """For every place, how many words from there on agree with the beginning."""
    count = len(words)
    agree = [count] + [0] * (count - 1)
    left = right = 0
    for at in range(1, count):
        length = min(right - at, agree[at - left]) if at < right else 0
        while at + length < count and words[length] == words[at + length]:
            length += 1
        agree[at] = length
        if at + length > right:
            left, right = at, at + length
    return agree


def fragments(octave: int, first: int, words: np.ndarray) -> list[tuple[int, int, int]]:
    """Stretches of a tile whose words come again one period later: period, first word and end of each.

    Stretches of one period that meet are one. Periods that are made of a shorter one are left out, as the shorter one
    gives the same run.
    """
    before = min(first, octave)
    offset = first - before
    numbers = words.tolist()
    step = max(TILE_PERIODS * octave, TILE_WORDS)
    stretches: dict[int, list[list[int]]] = {}
    blocks, width = words[before:].astype(np.uint64), 1
    while width <= octave:
        blocks, width = _longer(blocks, width), 2 * width
    for at in (before + _recurring(blocks, octave)).tolist():
        if at >= before + step:
            break
        right = numbers[at : at + 5 * octave]
        ahead = z_function(right)
        periods = [q for q in range(octave, min(2 * octave, len(right))) if ahead[q] >= 2 * octave]
        if not periods:
            continue
        whole = next((d for d in range(1, octave) if ahead[d] >= 2 * octave - d), 0)
        periods = [q for q in periods if not whole or q % whole]
        if not periods:
            continue
        # how far the words before the boundary agree with those before the place one period on
        mirrored = numbers[max(0, at - octave) : at][::-1]
        behind = z_function([*mirrored, -1, *numbers[at : at + 2 * octave][::-1], *mirrored])
        for q in periods:
            back = behind[len(mirrored) + 1 + min(2 * octave, len(numbers) - at) - q] if mirrored else 0
            start, end = offset + at - back, offset + at + ahead[q]
            known = stretches.setdefault(q, [])
            if known and start <= known[-1][1]:
                known[-1] = [min(known[-1][0], start), max(known[-1][1], end)]
            else:
                known.append([start, end])
    return [(q, start, end) for q, known in stretches.items() for start, end in known]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_small_batches(batches):
        counts, texts, tiles = [], [], []
        for text in batch.column("text"):
            words = (text.as_py() or "").encode().split()  # bytes are split at ASCII white space alone
            counts.append(len(words))
            texts.append(b" ".join(words).decode())
            found = repeating_tiles(word_numbers(words))
            tiles.append([{"octave": p, "first": first, "words": part.tobytes()} for p, first, part in found])
        kind = pa.list_(pa.struct([("octave", pa.int64()), ("first", pa.int64()), ("words", pa.binary())]))
        columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(texts, pa.string()), pa.array(tiles, kind)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "words", "text", "tiles"])


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["row", "period", "start", "end"]
    for batch in in_small_batches(batches):
        found = [
            (tile["row"], *fragment)
            for tile in batch.to_pylist()
            for fragment in fragments(tile["octave"], tile["first"], np.frombuffer(tile["words"], np.int32))
        ]
        columns = zip(*found, strict=True) if found else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in columns], names)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_small_batches(batches):
        texts = []
        for text, runs in zip(batch.column("text"), batch.column("runs"), strict=True):
            words = text.as_py().encode().split()
            change = np.zeros(len(words) + 1, np.int64)
            for run in runs.as_py():
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
            texts.append(b" ".join([words[k] for k in kept]).decode())
        columns = [batch.column("doc_id"), batch.column("words"), batch.column("runs"), pa.array(texts, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "words", "runs", "text"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Finds the periodic runs of every text and leaves one period of each.

    Words are separated by ASCII white space and numbered from 0. A run is a stretch of at least `LEAST_WORDS` words and
    `LEAST_PERIODS` of its smallest period that can't be extended on either side. Returns a row for each document:
    `doc_id`, its number of `words`, `runs` (`start`, `length` and `period`, by start and period) and `text`: the words
    that no run holds after its first period, with one space between them.

    Null and empty texts have no words. Rows that are equal or share an id are looked at each by itself; other columns
    don't matter.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    kind = dict(texts.dtypes)["doc_id"]
    path = scratch_path(spark, "repetition")
    tiled = texts.mapInArrow(_read, f"doc_id {kind}, words long, text string, tiles {_TILES}")
    tiled.withColumn("row", F.monotonically_increasing_id()).write.parquet(path, compression="zstd")
    stored = spark.read.parquet(path)

    tiles = stored.select("row", F.inline("tiles")).repartition("row", "octave", "first")
    found = tiles.mapInArrow(_solve, "row long, period long, start long, end long")
    by_start = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce((F.col("start") > reached).cast("int"), F.lit(1))
    stitched = (
        found.withColumn("apart", apart)
        .withColumn("part", F.sum("apart").over(by_start))
        .groupBy("row", "period", "part")
        .agg(F.min("start").alias("start"), (F.max("end") - F.min("start") + F.col("period")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    )
    runs = stitched.groupBy("row", "start", "length").agg(F.min("period").alias("period"))
    in_order = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    ordered = F.transform(in_order, lambda run: F.struct(run["start"].alias("start"), run["length"].alias("length"), run["period"].alias("period")))
    runs = runs.groupBy("row").agg(ordered.alias("runs"))

    none = F.array().cast(_RUNS)
    plain = stored.where(F.size("tiles") == 0).select("doc_id", "words", none.alias("runs"), "text")
    tiled = stored.where(F.size("tiles") > 0).join(runs, "row", "left")
    tiled = tiled.select("doc_id", "words", F.coalesce("runs", none).alias("runs"), "text")
    return plain.union(tiled.mapInArrow(_collapse, f"doc_id {kind}, words long, runs {_RUNS}, text string"))
