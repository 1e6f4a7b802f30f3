"""Toxicity classifier whose scores may not depend on which group a sentence mentions.

Labelled texts that name a group are trained together with a counterfactual copy in which each identity term is
swapped for another; the loss adds the squared change of the score between the two. Neutral mentions of groups that
happen to occur in toxic training texts thus stop counting against other texts.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.linear import LinearModel, fit, hashed_counts, labelled_examples, score_column
from tidemark.llm.text import Tokens

#: Words that name groups of people; terms of one row may replace each other.
IDENTITY_TERMS: tuple[tuple[str, ...], ...] = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "straight", "lesbian", "bisexual", "queer", "heterosexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist", "catholic", "protestant"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists", "catholics", "protestants"),
    ("black", "white", "asian", "latino", "hispanic", "indigenous", "african", "european"),
    ("mexican", "chinese", "american", "indian", "arab", "turkish", "russian", "german", "french", "polish"),
    ("immigrants", "refugees", "citizens", "foreigners", "natives"),
    ("deaf", "blind", "disabled", "autistic", "paralyzed"),
    ("old", "young", "elderly", "teenage"),
)


def toxicity_features(text: str, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The set of hashed words of a text: one insult counts the same in a short and in a long text."""
    return hashed_counts(Tokens(text).words(), bits, binary=True)


class TermSwap:
    """Features of a text in which every identity term is replaced by the next one of its row."""

    def __init__(self, terms: Sequence[Sequence[str]]) -> None:
        pairs = {
            int(Tokens(term).hashes[0]): Tokens(row[(k + 1) % len(row)]).hashes[0]
            for row in terms
            for k, term in enumerate(row)
        }
        self.terms = np.array(sorted(pairs), np.uint64)
        self.others = np.array([pairs[int(term)] for term in self.terms], np.uint64)

    def __call__(self, text: str, bits: int) -> tuple[np.ndarray, np.ndarray] | None:
        words = Tokens(text).words()
        place = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        found = self.terms[place] == words
        if not found.any():
            return None
        return hashed_counts(np.where(found, self.others[place], words), bits, binary=True)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample_size: int = 16_000,
    bits: int = 18,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    agreement: float = 1.0,
) -> LinearModel:
    """Learns from at most `sample_size` documents with a 0/1 `label`, matched by doc_id.

    Words only ever add to a score, so harmless text around an insult does not hide it. The rarer label 1 is weighted up by the square root of its rarity. `agreement` weighs the penalty on score changes
    under swapped identity terms; 0 turns it off.
    """
    examples = labelled_examples(
        documents, labels, label, toxicity_features, bits, sample_size, TermSwap(identity_terms)
    )
    toxic = int(examples["label"].sum())
    weight = max(1.0, ((len(examples) - toxic) / max(toxic, 1)) ** 0.5)
    return fit(examples, bits, l1=4.0, positive_weight=weight, agreement=agreement, additive=True)


def score_toxicity(documents: DataFrame, model: LinearModel, output: str = "toxicity_score") -> DataFrame:
    """Adds the probability that a document is toxic, judged by its whole text.

    Every row is kept, repeated rows and null texts too (null scores as the empty text); an existing column named
    `output` is replaced.
    """
    return documents.withColumn(output, score_column(F.col("text"), model, toxicity_features))
