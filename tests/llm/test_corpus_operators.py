"""Corpus operators on small tables that the tests make up, odd rows included."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import (
    decontamination,
    fingerprints,
    html_extraction,
    language,
    licenses,
    mixing,
    near_dedup,
    page_tree,
    quality,
    sharding,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"


def prose(seed, words, letters="abcdefghij"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, wordless, long and repeated texts, a repeated id, and a column named like a result."""
    rows = [(1, None), (2, ""), (3, "?!"), (4, prose(4, 30_000)), (5, prose(5, 60)), (5, prose(5, 60)), (None, prose(5, 60)), (6, "word")]
    return spark.createDataFrame([(k, text, "en", None, 0, "x") for k, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def assert_classes_as_by_all_pairs(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    sets, parent = [near_dedup.weighted_shingles(text) for text in texts], list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if near_dedup.similarity(sets[a], sets[b]) >= 0.8:
                old, new = sorted((parent[a], parent[b]), reverse=True)
                parent = [new if x == old else x for x in parent]
    assert found == dict(enumerate(parent))
    return parent


def test_texts_that_are_only_half_alike_are_not_compared_pair_by_pair(spark, tmp_path, monkeypatch):
    """Many edited copies of one text share large buckets, but are too far from each other to be linked."""
    draw, original, texts = random.Random(5), prose(5, 150).split(), []
    for k in range(240):
        words, size = list(original), 2 if k % 3 == 0 else 30
        start = draw.randrange(len(words) - size)
        words[start : start + size] = prose(f"edit {k}", size).split()
        texts.append(" ".join(words))
    verify, folder = near_dedup._verify, str(tmp_path)

    def counted(threshold):
        inner = verify(threshold)

        def run(batches):
            import uuid

            def seen():
                for batch in batches:
                    with open(f"{folder}/{uuid.uuid4().hex}", "w") as out:
                        out.write(str(batch.num_rows))
                    yield batch

            yield from inner(seen())

        return run

    monkeypatch.setattr(near_dedup, "_verify", counted)
    assert_classes_as_by_all_pairs(spark, texts)
    assert sum(int(path.read_text()) for path in tmp_path.iterdir()) < 12 * len(texts)


def test_near_copies_are_found_as_by_comparing_all_pairs(spark):
    texts = []
    for k in range(12):
        words = prose(k, 120).split()
        for copy in range(5):
            changed = list(words)
            for at in random.Random(copy).sample(range(120), copy):
                changed[at] = f"new{copy}"
            texts.append(" ".join(changed))
    assert_classes_as_by_all_pairs(spark, texts)


def test_edited_copies_of_copies_are_in_the_class_of_a_large_group(spark):
    original, copies, edited, draw = prose(1, 120).split(), [], [], random.Random(1)
    for copy in range(150):
        first, *further = draw.sample(range(5, 115), 3)
        copies.append([f"new{copy}" if k == first else word for k, word in enumerate(original)])
        edited.append([f"other{copy}" if k in further else word for k, word in enumerate(copies[-1])])
    assert set(assert_classes_as_by_all_pairs(spark, [" ".join(words) for words in [original, *copies, *edited]])) == {0}


def test_signatures_estimate_similarity():
    left, right = (np.sort(np.random.default_rng(1).integers(1, 2**63, 900).astype(np.uint64))[k : k + 600] for k in (0, 200))
    weights = np.ones(600)
    equal = near_dedup.signature(left, weights, 2000) == near_dedup.signature(right, weights, 2000)
    assert abs(equal.mean() - 0.5) < 0.05


def test_one_of_each_near_duplicate_stays(odd, nothing):
    kept = near_dedup.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4, 5, 6]  # 2 equals 1, as null counts as empty
    assert near_dedup.keep_one_of_each(nothing).count() == 0


def test_benchmark_items_are_found_and_clean_texts_left_alone(spark, odd):
    items = [(1, prose(100, 30)), (2, prose(101, 14)), (3, "too short"), (4, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [(1, prose(1, 50) + ", " + items[0][1].upper() + "! " + prose(2, 50)), (2, items[1][1]), (3, prose(3, 200)), (4, items[0][1][:80])]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["start_word"]) for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(1, 1, 50), (2, 2, 0)}
    assert decontamination.benchmark_leaks(odd, benchmark).count() == 0


def test_edited_copy_of_an_item_that_occurs_twice_is_found(spark):
    item = prose(100, 59)
    benchmark = spark.createDataFrame([(1, item), (2, item)], "item_id long, text string")
    words = item.split()
    words[30] = "changed"
    docs = spark.createDataFrame([(1, f"{prose(1, 50)} {' '.join(words)} {prose(2, 50)}")], "doc_id long, text string")
    found = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert sorted((r["item_id"], round(r["similarity"], 6)) for r in found) == [(1, round(50 / 60, 6)), (2, round(50 / 60, 6))]


def test_texts_shorter_than_an_item_are_found(spark):
    # the longest words, by which places are sought, stand in the part that is cut off
    item = f"{prose(100, 44)} {' '.join(f'longestwords{k}' for k in range(10))}"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    docs = spark.createDataFrame([(1, " ".join(item.split()[:44])), (2, " ".join(item.split()[:43]))], "doc_id long, text string")
    assert [(r["doc_id"], r["similarity"]) for r in decontamination.benchmark_leaks(docs, benchmark).collect()] == [(1, 0.8)]


def test_licence_notices(spark, odd):
    docs = spark.createDataFrame(
        [(1, prose(1, 40) + "\nReleased under the MIT License."), (2, "licensed under cc-by-nc 4.0"), (3, prose(3, 40))], "doc_id long, text string"
    )
    assert {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(docs).collect()} == {(1, "MIT"), (2, "CC-BY-NC-4.0")}
    assert licenses.scan_licenses(odd).count() == 0


def test_every_notice_in_a_text_is_found(spark, nothing):
    """Each template alone, two versions of one family side by side, and all of them in one text."""
    texts = {name: [text for _, license, text in licenses.LICENSE_TEXTS if license == name] for _, name, _ in licenses.LICENSE_TEXTS}
    docs = {name: {name} for name in texts}
    rows = [(name, prose(1, 9) + " " + notices[-1] + " " + prose(2, 9)) for name, notices in texts.items()]
    for names in (("GPL-2.0", "GPL-3.0"), ("CC-BY-4.0", "CC-BY-SA-4.0"), tuple(texts)):
        rows.append(("+".join(names), " ".join(texts[name][-1] for name in names)))
        docs["+".join(names)] = set(names)
    found = {}
    for row in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect():
        assert row["license"] not in found.setdefault(row["doc_id"], set()) and row["dice"] == pytest.approx(1.0)
        found[row["doc_id"]].add(row["license"])
    assert found == docs
    assert licenses.scan_licenses(nothing).count() == 0


def test_mix_comes_near_its_targets(spark, odd, nothing):
    rows = [(k, prose(k, 20 + k % 7), ("a", "b", None)[min(k % 10, 2)]) for k in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    shares = mixing.document_shares(docs, (3, 1, 2)).groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max(F.col("taken") - 2 * F.col("size")).alias("over"))
    for row in shares.collect():
        assert abs(row["taken"] - row["target"]) <= 60 and row["over"] <= 0 and row["target"] <= 2 * row["source_size"]
    assert mixing.document_shares(odd, (3, 1, 2)).count() == 8
    assert mixing.mix_sources(nothing, (3, 1, 2)).count() == 0


def test_shards_differ_by_one_row_and_keep_all(odd, nothing):
    placed = sharding.shuffle_into_shards(odd, shards=3).collect()
    by_shard = {k: sorted(r["slot"] for r in placed if r["shard"] == k) for k in range(3)}
    assert sorted(map(len, by_shard.values())) == [2, 3, 3]
    assert all(slots == list(range(len(slots))) for slots in by_shard.values())
    assert sharding.shuffle_into_shards(nothing).count() == 0


def test_digest_of_an_edited_text_is_that_of_the_whole(odd, nothing):
    for one, other in ((prose(1, 300), prose(2, 20)), (prose(3, 400), prose(4, 500)), ("é" * 90, ""), ("", "a"), ("ab", "c")):
        half = len(one) // 2
        assert fingerprints.Scan(one).spliced(fingerprints.Scan(other)).digest == fingerprints.Scan(one[: len(one) - half] + other[:half]).digest
    rows = fingerprints.compare_neighbours(odd).collect()
    assert len(rows) == 8 and all(0 <= r["near_edited"] <= 1 for r in rows)
    assert fingerprints.compare_neighbours(nothing).count() == 0


def test_languages(spark, odd, nothing):
    rows = [(k, prose(k, 40, ("abcde", "defgh")[k % 2]), ("xx", "yy")[k % 2]) for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language.learn_profiles(docs.where("doc_id < 40"))
    found = language.identify_languages(docs.where("doc_id >= 40"), profiles)
    assert found.where("language.lang = lang").count() == 40
    assert language.identify_languages(odd, profiles).where("language.lang = 'und'").count() == 3
    assert language.identify_languages(odd, language.learn_profiles(nothing)).where("language.lang = 'und'").count() == 8


def test_classifiers_learn_planted_signs(spark, odd, nothing):
    rows = [(k, prose(k, 50) + (" nasty" if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    model = toxicity.train_toxicity(table.where("doc_id < 300"), table, "bad")
    scored = toxicity.score_toxicity(table.where("doc_id >= 300"), model, "score")
    assert scored.where("int(score >= 0.5) = bad").count() == 100
    plain = table.withColumn("text", F.when(F.col("bad") == 1, F.upper("text")).otherwise(F.col("text")))
    good = quality.score_quality(plain, quality.train_quality(plain, plain, "bad"), "score")
    assert good.where("int(score >= 0.5) = bad").count() == 400
    assert quality.score_quality(odd, quality.train_quality(nothing, table, "bad")).where("quality_score = 0.5").count() == 8


def test_swapped_identity_terms_stop_counting(spark):
    # made up for the test: one group is named only in texts labelled toxic
    rows = [(k, f"{prose(k, 20)} {'muslim nasty' if k % 2 else 'calm'}", k % 2) for k in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = spark.createDataFrame([(1, "a muslim neighbour"), (2, "a christian neighbour")], "doc_id long, text string")

    def gap(agreement):
        scores = toxicity.score_toxicity(neutral, toxicity.train_toxicity(table, table, agreement=agreement)).orderBy("doc_id").collect()
        return abs(scores[0]["toxicity_score"] - scores[1]["toxicity_score"])

    assert gap(1.0) < 0.5 * gap(0.0)


def test_page_text(spark):
    page = """<!DOCTYPE html><body><nav><ul><li><a href=/>Home</a><li><a href=/a>News</a></ul></nav><script>var x = "</p>";</script>
    <article><h1>Title &amp; more</h1><p>First   <b>bold</b> paragraph of the text, long enough.<p>Second one<br>goes on.</article>
    <div class="comments"><p>Nice article, thanks.</p></div><footer>Imprint</footer>"""
    pages = spark.createDataFrame([(1, page), (2, None), (3, "<p")], "page_id long, html string")
    texts = [r["text"] for r in html_extraction.extract_text(pages).orderBy("page_id").collect()]
    assert texts[0] == "Title & more\nFirst bold paragraph of the text, long enough.\nSecond one goes on."
    assert texts[1] == ""


def test_page_whose_head_has_no_end_tag():
    for page in ("<head><title>T</title><meta charset=utf-8><body><p>Some text", "<head><title>T</title><p>Some text", "<head><title>T</title>Some text"):
        assert [node.text for node in page_tree.parse_page(page) if node.text] == ["Some text"]


def test_short_texts_in_a_script_with_many_characters_stay(spark):
    draw, letters = random.Random(1), [chr(0x4E00 + k) for k in range(3000)]
    shares = [1 / (k + 10) for k in range(3000)]
    rows = [(k, "".join(draw.choices(letters, shares, k=30 if k < 20 else 600)), "zh") for k in range(120)]
    docs = spark.createDataFrame([*rows, (120, "?!", None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 120
