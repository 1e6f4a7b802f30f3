"""Similarity digests of texts from their most improbable byte windows.

Every window of 64 bytes has an entropy. Prose keeps close to its usual value, so a window counts as the rarer the
farther its entropy lies from it. The rarest window of each neighbourhood is selected, and the selected windows are
inserted into Bloom filters, a new one being chained on when the last is full. Two digests are compared filter by
filter: common bits, less those expected by chance, as a share of what equal contents would give.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import mixed

WINDOW = 64
#: Windows compete with all that start up to so many bytes before or after them.
REACH = 24
SHORT_TEXT, SHORT_WINDOW = 1024, 16
#: Usual entropies of 64 and 16 bytes of prose, in bits.
USUAL_ENTROPY, USUAL_SHORT_ENTROPY = 3.9, 3.1

FILTER_BITS, FILTER_ITEMS, HASHES = 2048, 128, 5

_BASE = 0x9E3779B97F4A7C15
_COUNTS = np.arange(WINDOW + 1)
_TERMS = np.where(_COUNTS > 0, _COUNTS * np.log2(np.maximum(_COUNTS, 1)), 0.0)
#: Change of the sum of count * log2(count) when a byte that occurs k times joins.
_JOINS = np.append(np.diff(_TERMS), 0.0)


def window_entropies(data: np.ndarray, window: int) -> np.ndarray:
    """Entropy in bits of every run of `window` bytes.

    When the window moves on by a byte, the sum of count * log2(count) changes by what the new byte adds and the old
    one takes away. Both follow from how often each byte occurs among those shortly before or after it, which pairs of
    neighbours among the places of equal bytes show.
    """
    order = np.argsort(data, kind="stable")
    kind = np.int32 if (len(data) + window) * 256 < 1 << 31 else np.int64
    places = data[order].astype(kind) * kind(len(data) + window) + order.astype(kind)
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for apart in range(1, window):
        close = (places[apart:] - places[:-apart] < window).view(np.uint8)
        if not close.any():
            break
        before[apart:] += close
        after[:-apart] += close
    joins, leaves = np.empty(len(data)), np.empty(len(data))
    joins[order], leaves[order] = _JOINS[before], _JOINS[after]
    head = _TERMS[np.bincount(data[:window], minlength=256)].sum()
    changes = joins[window:] - leaves[: len(data) - window]
    return np.log2(window) - (head + np.concatenate([[0.0], np.cumsum(changes)])) / window


def window_hashes(data: np.ndarray, window: int) -> np.ndarray:
    """A hash of every run of `window` bytes, a power of two, by doubling the length of the hashed runs."""
    hashes, width, factor = mixed(data.astype(np.uint64) + np.uint64(window)), 1, _BASE
    while width < window:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % (1 << 64)
    return mixed(hashes)


@dataclass(frozen=True)
class Windows:
    """All windows of some bytes: their hashes, and their ranks by rarity, which the hash settles if it is equal."""

    hashes: np.ndarray
    ranks: np.ndarray

    @staticmethod
    def of(data: np.ndarray, window: int = WINDOW, usual: float = USUAL_ENTROPY) -> Windows:
        if len(data) < window:
            return Windows(np.zeros(0, np.uint64), np.zeros(0, np.uint64))
        hashes = window_hashes(data, window)
        rarity = np.round(np.abs(window_entropies(data, window) - usual) * 1e4).astype(np.uint64)
        return Windows(hashes, rarity << np.uint64(40) | hashes >> np.uint64(24))

    def rarest(self, reach: int = REACH) -> np.ndarray:
        """Hashes of the windows that rank highest among all that start up to `reach` bytes before or after them."""
        best, width = np.pad(self.ranks, reach), 1
        while 2 * width <= 2 * reach + 1:
            best, width = np.maximum(best[:-width], best[width:]), 2 * width
        rest, count = 2 * reach + 1 - width, len(self.ranks)
        return self.hashes[self.ranks == np.maximum(best[:count], best[rest : rest + count])]


class Scan:
    """A text's bytes and windows, and its digest: Base64 of the chained filters, the empty string for an empty text.

    Texts of under 1,024 bytes, which have few windows of 64 bytes, add windows of 16 bytes, and a text of under 16
    bytes is one window.
    """

    def __init__(self, text: str, windows: Windows | None = None) -> None:
        self.text = text
        self.data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        self.windows = windows or Windows.of(self.data)
        self.digest = _digest(self._features())

    def _features(self) -> np.ndarray:
        found = self.windows.rarest()
        if 0 < len(self.data) < SHORT_TEXT:
            padded = np.pad(self.data, (0, max(0, SHORT_WINDOW - len(self.data))))
            short = Windows.of(padded, SHORT_WINDOW, USUAL_SHORT_ENTROPY)
            found = np.append(found, short.rarest(REACH // 4))
        return found

    def spliced(self, other: Scan) -> Scan:
        """Scan of this text with its last half (rounded down) replaced by as many first characters of the other.

        Only windows across the seam are new; all others are those of the two texts.
        """
        half = len(self.text) // 2
        start, end = self.text[: len(self.text) - half], other.text[:half]
        left, right = len(start.encode("utf-8", "surrogatepass")), len(end.encode("utf-8", "surrogatepass"))
        before, after = max(0, left - WINDOW + 1), max(0, right - WINDOW + 1)
        seam = Windows.of(np.concatenate([self.data[before:left], other.data[: min(right, WINDOW - 1)]]))
        parts = (
            (self.windows.hashes[:before], seam.hashes, other.windows.hashes[:after]),
            (self.windows.ranks[:before], seam.ranks, other.windows.ranks[:after]),
        )
        return Scan(start + end, Windows(*map(np.concatenate, parts)))


def _digest(features: np.ndarray) -> str:
    _, first = np.unique(features, return_index=True)
    features = features[np.sort(first)]
    if not len(features):
        return ""
    chained = np.zeros((-(-len(features) // FILTER_ITEMS), FILTER_BITS), np.uint8)
    row = np.arange(len(features)) // FILTER_ITEMS
    for k in range(HASHES):
        chained[row, (features >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = 1
    return base64.b64encode(np.packbits(chained)).decode()


def _filters(fingerprint: str) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(base64.b64decode(fingerprint), np.uint8))
    return bits.reshape(-1, FILTER_BITS).astype(np.float32)


def likeness(one: str, other: str) -> float:
    """How alike two digests are, from 0 to 1.

    Each filter of the digest with fewer is held against its best match in the other; filters count by their bits.
    Equal digests give 1, an empty one and another 0.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    less, more = sorted((_filters(one), _filters(other)), key=lambda filters: (len(filters), filters.sum()))
    common = less @ more.T
    own, theirs = less.sum(axis=1)[:, None], more.sum(axis=1)[None, :]
    chance = own * theirs / FILTER_BITS
    scores = (common - chance) / np.maximum(np.minimum(own, theirs) - chance, 1.0)
    best = np.clip(scores, 0.0, 1.0).max(axis=1)
    return float((best * own[:, 0]).sum() / own.sum())


def with_fingerprint(documents: DataFrame, output: str = "fingerprint") -> DataFrame:
    """Adds the digest of each whole text (null: empty); an existing column named `output` is replaced."""

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([Scan(text or "").digest for text in texts], dtype="object")

    return documents.withColumn(output, fingerprint("text"))


_COMPARED = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_neighbours(documents: DataFrame, block_bytes: int = 8 << 20) -> DataFrame:
    """Digests of every text and of its edited text, and how alike they are.

    Documents are ordered by descending doc_id, null last, equal ids by a hash of the text; after the last comes the
    first. The edited text has its last half replaced by the start of the next document. Only `doc_id` and `text` are
    read; null texts count as empty.

    The order is cut into blocks of about `block_bytes` of text, which tasks read as streams. Each block ends with a
    copy of the first document of the block after it.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, size // block_bytes)
    bounds = texts.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 100 * parts)).first()[0]
    below = F.size(F.filter(F.lit(bounds or [0]), lambda bound: bound > F.col("doc_id"))) if parts > 1 else F.lit(0)
    blocks = texts.select(
        F.when(F.col("doc_id").isNull(), parts).otherwise(below).alias("block"),
        F.lit(False).alias("copy"), "doc_id", F.xxhash64("text").alias("turn"), "text",
    )

    place = F.struct(F.col("doc_id").isNotNull().alias("known"), "doc_id", (-F.col("turn").cast("decimal(20)")).alias("back"))
    heads = blocks.groupBy("block").agg(F.max(place).alias("head"))
    order = Window.orderBy("block")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select(
        F.coalesce(F.lag("block").over(order), F.last("block").over(everything)).alias("block"),
        F.col("head.doc_id").alias("doc_id"), (-F.col("head.back")).cast("long").alias("turn"),
    )
    copies = (
        blocks.alias("x")
        .join(F.broadcast(heads).alias("y"), F.expr("x.doc_id <=> y.doc_id and x.turn = y.turn"))
        .groupBy("y.block", "x.doc_id", "x.turn")
        .agg(F.min("x.text").alias("text"))
        .select("block", F.lit(True).alias("copy"), "doc_id", "turn", "text")
    )
    ordered = blocks.union(copies).repartition("block")
    ordered = ordered.sortWithinPartitions("block", "copy", F.col("doc_id").desc_nulls_last(), "turn")
    return ordered.mapInArrow(_compare, f"doc_id {dict(texts.dtypes)['doc_id']}, {_COMPARED}")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: tuple[int | None, Scan] | None = None
    names = ["doc_id", *(field.split()[0] for field in _COMPARED.split(", "))]
    for batch in batches:
        rows = []
        for copy, doc_id, text in zip(*(batch.column(name).to_pylist() for name in ("copy", "doc_id", "text")), strict=True):
            scan = Scan(text)
            if held:
                rows.append((held[0], *_compared(held[1], scan)))
            held = None if copy else (doc_id, scan)
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        kinds = [batch.schema.field("doc_id").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names)


def _compared(scan: Scan, following: Scan) -> tuple[int, str, str, str, float, float]:
    edited = scan.spliced(following)
    return (
        len(scan.text),
        hashlib.sha256(edited.data).hexdigest(),
        scan.digest,
        edited.digest,
        likeness(scan.digest, edited.digest),
        likeness(scan.digest, following.digest),
    )
