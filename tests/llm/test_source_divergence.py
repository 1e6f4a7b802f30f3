"""Source divergence against a plain restatement with Python integers."""

import itertools
import random
import re
from collections import Counter, defaultdict

from tidemark.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, count int, block string"


def restated(rows, least_documents=10, top=10):
    lower = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    groups, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        groups[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    result = []
    for lang, held in docs.items():
        kept = [word for word, n in held.items() if n >= least_documents]

        def shares(counts, kept=kept):
            total = sum(counts[word] for word in kept)
            return {word: 1 + 10**9 * (counts[word] + 2) // (total + 2 * len(kept)) for word in kept}

        mine = {source: counts for (of, source), counts in groups.items() if of == lang}
        p = {source: shares(counts) for source, counts in mine.items()}
        q = shares(sum(mine.values(), Counter()))
        for source in mine:
            pairs = [(sum((p[source][w] - p[o][w]) ** 2 // (p[source][w] + p[o][w]) for w in kept), o) for o in mine if o != source]
            terms = [((p[source][w] - q[w]) ** 2 // (p[source][w] + q[w]), w) for w in kept if mine[source][w] and p[source][w] > q[w]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(found, key=lambda pair: (-pair[0], pair[1].encode()))[:most]
                result += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)]
    return sorted(result)


def table(spark, rows):
    return spark.createDataFrame([(k, *row, "x", 1, "y") for k, row in enumerate(rows)], SCHEMA)


def made_up(seed, count):
    draw = random.Random(seed)
    words = ["Été", "naïve", "Straße", "ÉTÉ", "x1y", "don't", *("".join(pair) for pair in itertools.product("abCdE", "fGh"))]
    rows = []
    for _ in range(count):
        source = draw.choice([None, "", "s1", "s2", "s3", "s4", "s5", "é"])
        weights = [1 + (hash_of(word, source) % 7) for word in words]
        rows.append((" ".join(draw.choices(words, weights, k=draw.randint(0, 40))), draw.choice(["en", "de", None]), source))
    return rows


def hash_of(word, source):
    return sum(map(ord, word)) * 31 + sum(map(ord, source or ""))


def test_same_values_as_with_plain_integers(spark, monkeypatch):
    rows = [*made_up(1, 300), (None, "en", "silent"), ("?! 12", "de", "signs"), ("rare words", "zz", "a"), ("", "zz", "b"), ("word " * 50_000, "en", "s1")]
    expected = restated(rows)
    assert {row[2] for row in expected} == {"pair", "term"}
    docs = table(spark, rows)
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == expected
    # cells of two sources and five terms must add up to the same
    monkeypatch.setattr(divergence, "BLOCK_SOURCES", 2)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 5)
    assert sorted(map(tuple, divergence.source_divergence(docs).collect())) == expected


def test_no_documents_give_no_rows(spark):
    assert divergence.source_divergence(table(spark, [])).count() == 0
