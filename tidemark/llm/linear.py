"""Logistic regression over hashed text features, trained with follow-the-regularised-leader updates.

Features are computed where the documents lie. Training uses a bounded sample of labelled documents, whose hashed
features (not texts) come to the driver; scoring runs in Spark tasks over all documents as sparse dot products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Maps a text to ascending feature indices below 2**bits and their values.
Features = Callable[[str, int], tuple[np.ndarray, np.ndarray]]

_EXAMPLE = "label int, indices array<int>, values array<float>, swapped array<int>, swapped_values array<float>"


def hashed_counts(hashes: np.ndarray, bits: int, binary: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Feature indices with either ones or damped counts scaled to unit length."""
    indices, counts = np.unique((hashes >> np.uint64(64 - bits)).astype(np.int32), return_counts=True)
    if binary:
        return indices, np.ones(len(indices), np.float32)
    values = np.log1p(counts)
    return indices, (values / max(np.sqrt((values * values).sum()), 1e-9)).astype(np.float32)


@dataclass(frozen=True)
class LinearModel:
    """Non-zero weights by ascending feature index, and the intercept."""

    bits: int
    indices: np.ndarray
    weights: np.ndarray
    intercept: float

    def dense(self) -> np.ndarray:
        weights = np.zeros(1 << self.bits, np.float32)
        weights[self.indices] = self.weights
        return weights


def logistic(score: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(score, -30.0, 30.0))))


class FollowTheRegularisedLeader:
    """Per-coordinate FTRL-proximal learner with an intercept in the last coordinate.

    With `additive`, features only ever raise the score; the intercept alone may be negative.
    """

    def __init__(self, bits: int, rate: float, l1: float, l2: float, additive: bool = False) -> None:
        self.bits, self.rate, self.l1, self.l2, self.additive = bits, rate, l1, l2, additive
        self.shifted = np.zeros((1 << bits) + 1)
        self.squares = np.zeros((1 << bits) + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        shifted = self.shifted[at]
        shrunk = np.sign(shifted) * np.maximum(np.abs(shifted) - self.l1, 0.0)
        if self.additive:
            shrunk[:-1] = np.minimum(shrunk[:-1], 0.0)
        return -shrunk / ((1.0 + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def descend(self, at: np.ndarray, weights: np.ndarray, gradient: np.ndarray) -> None:
        squares = self.squares[at]
        grown = squares + gradient * gradient
        self.shifted[at] += gradient - (np.sqrt(grown) - np.sqrt(squares)) / self.rate * weights
        self.squares[at] = grown

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int, importance: float) -> None:
        at, x = np.append(indices, 1 << self.bits), np.append(values, 1.0)
        weights = self.weights(at)
        self.descend(at, weights, importance * (logistic(weights @ x) - label) * x)

    def agree(self, at: np.ndarray, difference: np.ndarray, strength: float) -> None:
        """One step against `strength` / 2 times the squared score change that `difference` causes."""
        at, difference = np.append(at, 1 << self.bits), np.append(difference, 0.0)
        weights = self.weights(at)
        self.descend(at, weights, strength * (weights @ difference) * difference)

    def model(self) -> LinearModel:
        weights = self.weights(slice(None))
        kept = np.flatnonzero(weights[:-1])
        return LinearModel(self.bits, kept.astype(np.int32), weights[kept].astype(np.float32), float(weights[-1]))


def labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    features: Features,
    bits: int,
    sample_size: int,
    swap: Callable[[str, int], tuple[np.ndarray, np.ndarray] | None] | None = None,
) -> pd.DataFrame:
    """Hashed features of at most `sample_size` labelled documents, in a fixed pseudo-random order.

    Rows without id or label are left out; a document labelled twice counts once, with its greater label; of several
    texts under one id the least counts. Only the chosen ids are broadcast, which `sample_size` bounds.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col(label).cast("int")).alias("label"))
        .withColumn("turn", F.xxhash64("doc_id"))
        .orderBy("turn", "doc_id")
        .limit(sample_size)
    )
    texts = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "label", "turn")
        .agg(F.min("text").alias("text"))
    )

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text").to_pylist():
                other = swap(text, bits) if swap else None
                found.append((*features(text, bits), *(other or (None, None))))
            columns = [pa.array([x[k] for x in found], pa.list_(kind)) for k, kind in enumerate(_KINDS)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("turn"), batch.column("doc_id"), batch.column("label"), *columns],
                ["turn", "doc_id", "label", "indices", "values", "swapped", "swapped_values"],
            )

    rows = texts.mapInArrow(examples, f"turn long, doc_id {dict(texts.dtypes)['doc_id']}, {_EXAMPLE}").toArrow()
    return rows.to_pandas().sort_values(["turn", "doc_id"], ignore_index=True)


_KINDS = (pa.int32(), pa.float32(), pa.int32(), pa.float32())


def fit(
    examples: pd.DataFrame,
    bits: int,
    rate: float = 0.3,
    l1: float = 0.3,
    l2: float = 0.1,
    epochs: int = 2,
    positive_weight: float = 1.0,
    agreement: float = 0.0,
    additive: bool = False,
) -> LinearModel:
    """Fits the examples in their order. With no example every document scores one half.

    `positive_weight` multiplies the loss of examples labelled 1; `agreement` weighs the penalty on score changes
    between an example and its swapped version, where it has one.
    """
    learner = FollowTheRegularisedLeader(bits, rate, l1, l2, additive)
    for _ in range(epochs):
        for row in examples.itertuples(index=False):
            learner.learn(row.indices, row.values, row.label, positive_weight if row.label else 1.0)
            if agreement and row.swapped is not None:
                learner.agree(*difference(row.indices, row.values, row.swapped, row.swapped_values), agreement)
    return learner.model()


def difference(
    indices: np.ndarray, values: np.ndarray, others: np.ndarray, other_values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sparse vector `others` minus `indices`, where it is not zero."""
    at, place = np.unique(np.concatenate([indices, others]), return_inverse=True)
    change = np.bincount(place, np.concatenate([-np.asarray(values), other_values]), len(at))
    kept = np.abs(change) > 1e-7
    return at[kept], change[kept]


def score_column(text: Column, model: LinearModel, features: Features) -> Column:
    """Probability of label 1 for each text; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = model.dense()
        for texts in batches:
            scores = []
            for value in texts:
                indices, values = features(value or "", model.bits)
                scores.append(logistic(weights[indices] @ values + model.intercept))
            yield pd.Series(scores, dtype="float64")

    return score(text)
