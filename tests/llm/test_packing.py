"""Packing along the curve: every token is in exactly one piece, and sequences are full."""

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing

SCHEMA = "doc_id long, text string, ids string, key int, place double"


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def plain():
    """Another implementation of the same vocabulary."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_neighbours_on_the_curve_are_neighbours_in_space():
    for dimensions, bits in ((2, 3), (3, 3), (6, 2)):
        points = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        index = packing.hilbert_index(points, bits)
        assert sorted(index) == list(range(len(points)))
        steps = np.abs(np.diff(points[np.argsort(index)], axis=0)).sum(axis=1)
        assert set(steps) == {1}


def test_ids_are_the_tokenizers_own(tokenizer_path, plain):
    draw = random.Random(3)
    odd = "aZé日ß  \t\n\r  ''s1٣½!?<|>_-́👍\x1c\x85"
    texts = ["".join(draw.choices(odd, k=draw.randint(0, 60))) for _ in range(2000)]
    texts += ["<|endoftext|>", "I'll  say   it's\n\n\n fine \n", " " * 5000 + "x", "a" * 5000, ""]
    texts += ["a" + " \n" * 30_000 + end for end in ("x", "\n", "?", "")] + [" " * 2_000_000 + "x"]
    encoder = packing.ByteTokenizer(tokenizer_path)
    for text in texts:
        assert encoder.ids(text).tolist() == plain.encode(text, add_special_tokens=False).ids, text[:80]


def test_every_token_is_packed_once(spark, tokenizer_path, plain):
    draw = random.Random(4)
    words = ["river", "stone", "Würde", "naïve", "12", "?!", "\n"]
    texts = [" ".join(draw.choices(words, k=draw.randint(0, 900))) for _ in range(80)] + [None, "", "same text", "same text", "long " * 30_000]
    rows = [(k, text, "x", 1, 0.5) for k, text in enumerate(texts)] + [(None, "no id", "x", 1, 0.5)]
    docs, sequences = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), tokenizer_path).collect():
        ids = np.frombuffer(row["ids"], "<u4")
        assert len(ids) == row["length"] > 0
        docs[row["doc_id"]].append((row["start"], ids, row["doc_tokens"]))
        sequences[row["sequence_id"]].append((row["offset"], len(ids)))
    assert len(docs) == len(rows)
    for doc_id, text, *_ in rows:
        pieces = sorted(docs[doc_id], key=lambda piece: piece[0])
        whole = [*plain.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert np.concatenate([ids for _, ids, _ in pieces]).tolist() == whole
        assert [start for start, *_ in pieces] == list(itertools.accumulate([0, *(len(ids) for _, ids, _ in pieces[:-1])]))
        assert {tokens for *_, tokens in pieces} == {len(whole)}
    for pieces in sequences.values():
        pieces.sort()
        assert [offset for offset, _ in pieces] == list(itertools.accumulate([0, *(n for _, n in pieces[:-1])]))
        assert sum(n for _, n in pieces).bit_count() == 1 and sum(n for _, n in pieces) <= 1024


def test_documents_on_one_subject_lie_together(spark, tokenizer_path):
    draw = random.Random(5)
    subjects = [["".join(draw.choices("abcdefghijklm", k=6)) for _ in range(60)] for _ in range(6)]
    rows = [(k, " ".join(draw.choices(subjects[k % 6], k=150)), "x", 1, 0.5) for k in range(240)]
    found = packing.pack_documents(spark.createDataFrame(rows, SCHEMA), tokenizer_path).orderBy("sequence_id", "offset").collect()
    order = [row["doc_id"] % 6 for row in found if row["start"] == 0]
    alike = np.mean([a == b for a, b in itertools.pairwise(order)])
    assert alike > 0.6  # a random order gives 0.17


def test_no_documents_give_no_pieces(spark, tokenizer_path):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA), tokenizer_path).count() == 0
