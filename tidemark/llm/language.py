"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams of one to three characters in order. A document takes the language
whose profile has its own most frequent n-grams at the nearest places: the out-of-place distance sums, over the
document's n-grams, how far each one's rank is from its rank in the profile, and the greatest distance if it is absent.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.text import character_tables, code_points

UNDETERMINED = "und"


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of all n-grams of one to three characters of a text; a text without letters has none.

    Letters are case-folded; every run of other characters counts as one space, which marks word boundaries. A code
    holds the code points of its n-gram.
    """
    points = code_points(text)
    _, lower = character_tables()
    letters = _letter_table()[points]
    if not letters.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    folded = np.where(letters, lower[points], 32)
    kept = np.ones(len(folded), bool)
    kept[1:] = letters[1:] | letters[:-1]
    padded = np.concatenate([[32], folded[kept], [32]]).astype(np.int64)
    padded = padded[1 if padded[1] == 32 else 0 : -1 if padded[-2] == 32 else None]
    pairs = padded[:-1] << 21 | padded[1:]
    singles = padded[padded != 32]
    return np.unique(np.concatenate([singles, pairs, pairs[:-1] << 21 | padded[2:]]), return_counts=True)


@functools.cache
def _letter_table() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The `size` most frequent codes, the most frequent first; ties go to the lesser code."""
    if len(codes) > size:
        least = np.partition(counts, len(counts) - size)[len(counts) - size]
        kept = counts >= least
        codes, counts = codes[kept], counts[kept]
    return codes[np.lexsort((codes, -counts))][:size]


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages, the n-grams of all profiles in ascending order, and each one's rank in each profile."""

    languages: tuple[str, ...]
    codes: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str) -> tuple[str, float]:
        """The nearest language and how near it is: 1 minus the share of the greatest possible distance."""
        grams = ranked(*ngram_counts(text), self.size)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        place = np.minimum(np.searchsorted(self.codes, grams), len(self.codes) - 1)
        ranks = np.where(self.codes[place] == grams, self.ranks[:, place], 2 * self.size)
        apart = np.minimum(np.abs(ranks - np.arange(len(grams))), self.size).sum(axis=1)
        best = int(apart.argmin())
        return self.languages[best], 1.0 - float(apart[best]) / (self.size * len(grams))


def learn_profiles(documents: DataFrame, sample_size: int = 2_000, size: int = 400) -> LanguageProfiles:
    """Learns one profile for each non-null value of `lang`.

    About `sample_size` documents of each language are read, or all if there are fewer, chosen by a hash of the id.
    Null texts and texts without letters teach nothing. N-grams are counted in Spark; only the profiles come back.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    share = known.groupBy("lang").agg((F.lit(float(sample_size)) / F.count("*")).alias("share"))
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1_000_000)) / 1_000_000
    sample = known.join(share, "lang").where(place < F.col("share")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frame = batch.to_pandas()
            for lang, texts in frame.groupby("lang")["text"]:
                found = [ngram_counts(text) for text in texts]
                codes, place = np.unique(np.concatenate([x[0] for x in found]), return_inverse=True)
                totals = np.bincount(place, np.concatenate([x[1] for x in found]), len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(codes), "code": codes, "n": totals})

    counts = sample.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    best = counts.groupBy("lang").agg(
        F.expr(f"slice(array_sort(collect_list(struct(-n AS n, code))), 1, {size})").alias("best")
    )
    profiles = {row["lang"]: np.array([x["code"] for x in row["best"]], np.int64) for row in best.collect()}
    languages = tuple(sorted(profiles))
    codes = np.unique(np.concatenate([np.zeros(0, np.int64), *profiles.values()]))
    ranks = np.full((len(languages), len(codes)), 2 * size)
    for k, lang in enumerate(languages):
        ranks[k, np.searchsorted(codes, profiles[lang])] = np.arange(len(profiles[lang]))
    return LanguageProfiles(languages, codes, ranks, size)


def language_column(text: Column, profiles: LanguageProfiles) -> Column:
    """Struct of `lang` (a learned language, or `und` for null and for texts without letters) and `score` (0 to 1)."""

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([profiles.identify(value or "") for value in texts], columns=["lang", "score"])

    return identify(text)


def identify_languages(documents: DataFrame, profiles: LanguageProfiles, output: str = "language") -> DataFrame:
    """Adds a struct column `output` with the language of each whole text and its score.

    Every row is kept, repeated ones too; an existing column named `output` is replaced. Equal distances go to the
    language that sorts first.
    """
    return documents.withColumn(output, language_column(F.col("text"), profiles))
