"""Helpers that the text operators share: hashed words of whole texts inside tasks and a few column expressions."""

from __future__ import annotations

import functools
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE, WORD, SYMBOL = 0, 1, 2

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_KEPT_POWERS = 1 << 20


@functools.cache
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, its kind (space, word character or symbol) and its lower-case form."""
    every = "".join(map(chr, range(sys.maxunicode + 1)))
    kinds = np.full(len(every), SYMBOL, np.uint8)
    for pattern, kind in ((r"\w+", WORD), (r"[\s\x00]+", SPACE)):
        for run in re.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    lower = np.arange(len(every), dtype=np.uint32)
    for code in range(0x20000):
        form = every[code].lower()
        if len(form) == 1:
            lower[code] = ord(form)
    return kinds, lower


def _powers(count: int, base: int) -> np.ndarray:
    """The first `count` powers of `base`; those that texts of up to a million characters need are kept."""
    return _kept_powers(base)[:count] if count <= _KEPT_POWERS else _new_powers(count, base)


def _new_powers(count: int, base: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


@functools.cache
def _kept_powers(base: int) -> np.ndarray:
    return _new_powers(_KEPT_POWERS, base)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes (a finaliser with odd multipliers; overflow wraps)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Tokens:
    """Words and symbol runs of a text, case-folded, as 64-bit hashes that are equal on every machine.

    Attributes: `hashes`, and per token `symbol` (a run of neither letters nor digits), `first` (its first code point)
    `upper` and `capital` (written in upper case throughout its ends; with an upper-case first letter).
    """

    def __init__(self, text: str) -> None:
        kinds, lower = character_tables()
        points = code_points(text)
        folded, kind = lower[points], kinds[points]
        change = np.flatnonzero(np.diff(kind, prepend=SPACE, append=SPACE))
        starts, ends = change[:-1], change[1:]
        kept = kind[starts] != SPACE if len(starts) else np.zeros(0, bool)
        starts, ends = starts[kept], ends[kept]
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum((folded.astype(np.uint64) + np.uint64(1)) * _powers(len(points), _STEP), out=sums[1:])
        self.hashes = mixed((sums[ends] - sums[starts]) * _powers(len(points), _STEP_INVERSE)[starts])
        self.symbol = kind[starts] == SYMBOL
        self.first = folded[starts]
        self.capital = points[starts] != folded[starts]
        self.upper = self.capital & (ends - starts > 1) & (points[ends - 1] != folded[ends - 1])

    def words(self) -> np.ndarray:
        return self.hashes[~self.symbol]


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash for each run of `n` words; a shorter text gives one hash of all its words, an empty one none."""
    n = min(n, len(words))
    if n == 0:
        return words
    total = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        total = total * np.uint64(_STEP) + words[k : len(words) - n + 1 + k]
    return mixed(total)


def in_small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, so that a task holds few texts as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def word_array(text: Column) -> Column:
    """Lower-case words (runs of letters, marks and digits) of a text as an array; null counts as empty."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), "")
