"""Quality classifier: logistic regression over hashed word n-grams and n-grams of word shapes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.linear import LinearModel, fit, hashed_counts, labelled_examples, score_column
from tidemark.llm.text import Tokens, mixed, ngram_hashes

UPPER, CAPITAL, PLAIN, REPEATED = (np.uint64(code) for code in (1, 2, 3, 4))
_SALTS = mixed(np.arange(4, dtype=np.uint64))


def quality_features(text: str, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, and runs of one to three word shapes.

    A word's shape is upper case, capitalised, plain, or a repeat of the word before; a symbol run is its own shape.
    Shapes let the model judge words it has never seen: shouting, stray symbols, stuttering, tables.
    """
    tokens = Tokens(text)
    shapes = np.where(tokens.upper, UPPER, np.where(tokens.capital, CAPITAL, PLAIN))
    shapes = np.where(tokens.symbol, tokens.hashes, shapes)
    shapes[1:][tokens.hashes[1:] == tokens.hashes[:-1]] = REPEATED
    shapes = mixed(shapes)
    runs = [ngram_hashes(shapes, n) ^ _SALTS[n] for n in (1, 2, 3)]
    return hashed_counts(np.concatenate([tokens.hashes, *runs]), bits)


def train_quality(
    documents: DataFrame, labels: DataFrame, label: str = "quality", sample_size: int = 8_000, bits: int = 18
) -> LinearModel:
    """Learns from at most `sample_size` documents with a 0/1 `label`, matched by doc_id; both tables may have more
    columns. Null and empty texts are examples without features."""
    return fit(labelled_examples(documents, labels, label, quality_features, bits, sample_size), bits)


def score_quality(documents: DataFrame, model: LinearModel, output: str = "quality_score") -> DataFrame:
    """Adds the probability that a document is of good quality, judged by its whole text.

    Every row is kept, repeated rows and null texts too (null scores as the empty text); an existing column named
    `output` is replaced.
    """
    return documents.withColumn(output, score_column(F.col("text"), model, quality_features))
