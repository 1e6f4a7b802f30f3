"""Packing documents into training sequences along a space-filling curve.

A document's token counts are hashed into a vector and projected to a few dimensions, so that documents about alike
things lie close together. A Hilbert curve through that space puts them into one order in which neighbours are mostly
near each other. The corpus is sorted along the curve and packed in that order, so that a sequence holds related
documents.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import in_small_batches
from tidemark.session import scratch_path

#: Token that ends every document.
END = 0
FEATURES, DIMENSIONS, BITS = 4096, 6, 10
PIECE_COLUMNS = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

#: How byte-level tokenizers split a text before they merge bytes.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that is too long for the splitting pattern, which looks ahead.
_LONG_SPACE = regex.compile(r"\p{White_Space}{10000,}")
_ROWS_AT_ONCE = 1 << 14


class ByteTokenizer:
    """Token ids of whole texts by a byte-level vocabulary with merge ranks. Strings of special tokens are ordinary text."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.size = len(ranks)
        self.texts = tiktoken.Encoding("texts", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.pieces = tiktoken.Encoding("pieces", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        parts, at = [], 0
        for space in _LONG_SPACE.finditer(text) if len(text) >= 10000 else ():
            # its last character belongs to the word that follows
            end = space.end() - (space.end() < len(text))
            parts += [self._encode(self.texts, text[at : space.start()]), self._encode(self.pieces, text[space.start() : end])]
            at = end
        parts.append(self._encode(self.texts, text[at:]))
        return np.concatenate(parts) if len(parts) > 1 else parts[0]

    @staticmethod
    def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
        return encoding.encode_to_numpy(text, disallowed_special=())


@functools.cache
def _tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


@functools.cache
def _projection() -> np.ndarray:
    return np.random.Generator(np.random.PCG64(5)).standard_normal((FEATURES, DIMENSIONS))


def project(ids: np.ndarray) -> np.ndarray:
    """A document's place: its hashed token counts, damped and of unit length, in `DIMENSIONS` random directions."""
    features = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(52)).astype(np.int64)
    weights = np.log1p(np.bincount(features, minlength=FEATURES))
    return (weights / max(np.sqrt(weights @ weights), 1e-9)) @ _projection()


def hilbert_index(places: np.ndarray, bits: int) -> np.ndarray:
    """Index along the Hilbert curve of points with whole coordinates from 0 to 2**bits - 1, one row for each point.

    From the highest bit down, each coordinate's bit tells which half of the current cube the point lies in, and the
    rest of the point is mirrored or turned the way the curve runs through that half. What remains is a Gray code of the
    index (J. Skilling, Programming the Hilbert curve, 2004).
    """
    x = places.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for k in range(len(x)):
            upper = (x[k] >> bit & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(upper, low, swapped)
            x[k] ^= swapped
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flips = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            index = index << 1 | row >> bit & 1
    return index


def _tokenize(path: str):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        small = tokenizer.size <= 1 << 16
        for batch in in_small_batches(batches):
            packed, places = [], []
            for text in batch.column("text"):
                ids = np.append(tokenizer.ids(text.as_py() or ""), np.uint32(END))
                places.append(project(ids))
                packed.append(ids.astype("<u2" if small else "<u4").tobytes())
            columns = [batch.column("doc_id"), pa.array([small] * len(packed)), pa.array(packed, pa.binary()), pa.array(places, pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "small", "ids", "place"])

    return tokenize


def _pack(length: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        held: list[tuple] = []  # pieces of the sequence that isn't full yet
        used, kind = 0, pa.null()

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc_id, start, ids, tokens in pieces:
                rows.append((doc_id, start, len(ids), ids.tobytes(), tokens, sequence, offset))
                offset += len(ids)
            sequence += 1

        def written() -> pa.RecordBatch:
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(values, to) for values, to in zip(zip(*rows, strict=True), kinds, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, PIECE_COLUMNS)

        for batch in in_small_batches(batches):
            kind = batch.column("doc_id").type
            for doc_id, small, packed in zip(batch.column("doc_id"), batch.column("small"), batch.column("ids"), strict=True):
                ids = np.frombuffer(packed.as_py(), "<u2" if small.as_py() else "<u4").astype("<u4")
                at = 0
                while at < len(ids):
                    piece = ids[at : at + length - used]
                    held.append((doc_id.as_py(), at, piece, len(ids)))
                    at, used = at + len(piece), used + len(piece)
                    if used == length:
                        close(held)
                        held, used = [], 0
                    if len(rows) >= _ROWS_AT_ONCE:
                        yield written()
        while used:  # what is left fills sequences whose length is a power of two, which need no padding
            size = 1 << used.bit_length() - 1
            full, held, taken = [], held[:], 0
            while taken < size:
                doc_id, at, ids, tokens = held.pop(0)
                full.append((doc_id, at, ids[: size - taken], tokens))
                if len(ids) > size - taken:
                    held.insert(0, (doc_id, at + size - taken, ids[size - taken :], tokens))
                taken += len(full[-1][2])
            close(full)
            used -= size
        if rows:
            yield written()

    return pack


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 1024) -> DataFrame:
    """Packs all documents into sequences of at most `length` tokens, neighbours along the curve together.

    `tokenizer` is the path of a byte-level tokenizer's ranks file (a base64 token and its rank in each line), which every
    task reads. A document is its token ids
    and the id `END`; it is cut wherever a sequence is full. Returns a row for each piece: `doc_id`, `start` (the
    document's tokens before it), `length`, `ids` (little-endian unsigned 32-bit), `doc_tokens` (of the whole document),
    `sequence_id` and `offset` (the tokens before it in the sequence). Every sequence is full, but for the last ones of
    each part of the sorted corpus, whose lengths are powers of two.

    Null and empty texts are a document of one token. Equal rows are packed each. An empty table gives no rows.
    """
    spark = documents.sparkSession
    texts = documents.select("doc_id", "text")
    kind = dict(texts.dtypes)["doc_id"]
    tokenized = texts.mapInArrow(_tokenize(tokenizer), f"doc_id {kind}, small boolean, ids binary, place array<double>")
    path = scratch_path(spark, "tokenized")
    tokenized.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)

    columns = [F.get("place", F.lit(k)) for k in range(DIMENSIONS)]
    statistics = stored.agg(*(F.avg(c) for c in columns), *(F.stddev_pop(c) for c in columns)).first()
    middle = np.array(statistics[:DIMENSIONS], float)
    spread = np.maximum(np.array(statistics[DIMENSIONS:], float), 1e-9)

    @F.pandas_udf("long")
    def curve_key(place: pd.Series) -> pd.Series:
        # the logistic function is close to the normal distribution's: it spreads the points over the cube
        share = 1 / (1 + np.exp(-1.7 * (np.stack(place.to_numpy()) - middle) / spread))
        return pd.Series(hilbert_index(np.minimum(share * 2**BITS, 2**BITS - 1), BITS))

    keyed = stored.select("doc_id", "small", "ids", "row", curve_key("place").alias("key"))
    ordered = keyed.repartitionByRange("key", "row").sortWithinPartitions("key", "row").select("doc_id", "small", "ids")
    return ordered.mapInArrow(
        _pack(length),
        f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
