"""Periodic runs against a search through every period."""

import hashlib
import random

import pytest

from tidemark.llm import jobs, repetition

SCHEMA = "doc_id long, text string, runs string, period int, row string"


def by_every_period(words):
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(6, 4 * period):
                runs.setdefault((start, length), period)
            at += 1
    return sorted((start, period, length) for (start, length), period in runs.items())


def without_repeats(words, runs):
    dropped = {k for start, period, length in runs for k in range(start + period, start + length)}
    return " ".join(word for k, word in enumerate(words) if k not in dropped)


def made_up(count, seed):
    draw = random.Random(seed)
    texts = []
    for _ in range(count):
        words = [f"w{draw.randrange(draw.choice([1, 2, 3, 50]))}" for _ in range(draw.randint(0, 200))]
        for _ in range(draw.randint(0, 3)):
            if len(words) > 8:
                start, end = sorted(draw.sample(range(len(words)), 2))
                period = draw.randint(1, 1 + (end - start) // 3)
                for k in range(start, end):
                    words[k] = words[start + (k - start) % period]
        texts.append(draw.choice([" ", "\n", "\t "]).join(words))
    return texts


@pytest.mark.parametrize("tile_periods,tile_words", [(4, 8), (16, 1024)])
def test_runs_as_by_trying_every_period(spark, monkeypatch, tile_periods, tile_words):
    monkeypatch.setattr(repetition, "TILE_PERIODS", tile_periods)
    monkeypatch.setattr(repetition, "TILE_WORDS", tile_words)
    texts = [*made_up(400, tile_words), "no break " * 9, None, "", "again", " ".join(f"n{k % 700}" for k in range(9000)), "na " * 5000]
    texts += texts[:20]
    docs = spark.createDataFrame([(k // 2, text, "x", 1, "y") for k, text in enumerate(texts)], SCHEMA)
    expected = []
    for k, text in enumerate(texts):
        words = [word.decode() for word in (text or "").encode().split()]
        runs = by_every_period(words) if len(words) < 5000 else [(0, 700 if len(words) == 9000 else 1, len(words))]
        expected.append((k // 2, len(words), [(start, length, period) for start, period, length in runs], without_repeats(words, runs)))
    found = [(r["doc_id"], r["words"], [tuple(run) for run in r["runs"]], r["text"]) for r in repetition.collapse_runs(docs).collect()]
    assert sorted(found) == sorted(expected)


def test_digests_of_runs(spark):
    docs = spark.createDataFrame([(1, "x a b a b a b a b y y y y y y y y", "", 0, ""), (2, "plain", "", 0, "")], SCHEMA)
    first, second = jobs.run_digests(repetition.collapse_runs(docs)).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (1, 2, 1, 8, 2, 4000)
    assert first["runs_sha256"] == hashlib.sha256(b"1,8,2\n9,8,1\n").hexdigest()
    assert first["collapsed_sha256"] == hashlib.sha256(b"x a b y").hexdigest()
    assert tuple(second)[1:6] == (0, None, None, None, None)
    assert second["runs_sha256"] == hashlib.sha256(b"").hexdigest()


def test_no_documents_give_no_rows(spark):
    assert repetition.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0
