"""The pipeline from end to end, and the order in which the mix takes documents. All texts are made up."""

import random

import corpus_pipeline
from tidemark.llm import mixing


def prose(seed, words):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 8))) for _ in range(words))


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, last string"


def test_documents_of_unknown_languages_pass_all_stages(spark, tmp_path):
    item = prose("item", 60)
    texts = {k: prose(k, 80) for k in range(40)}
    texts |= {100: texts[0], 101: texts[1] + " more", 102: prose(102, 30) + " " + item + " " + prose(103, 30)}
    texts |= {103: None, 104: "", 105: "?! 12"}
    rows = [(k, text, None, None if k % 3 == 0 else "abc"[k % 3], 0, "x") for k, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {row["doc_id"] for row in result}
    assert kept <= set(range(40)) and len(kept) > 25
    assert {row["last"] for row in result} == {"x"} and {row["lang"] for row in result} == {None}
    assert {row["text"] for row in result} <= set(texts.values())


def test_the_mix_does_not_depend_on_the_order_of_rows(spark):
    for seed in range(4):
        draw = random.Random(seed)
        rows = [(k, "w " * draw.choice([0, 0, 1, 3]), None, draw.choice("abc"), 0, "x") for k in range(60)]
        found = [
            sorted(map(tuple, mixing.document_shares(spark.createDataFrame(some, SCHEMA).coalesce(1), (1, 1, 1)).collect()))
            for some in (rows, rows[::-1])
        ]
        assert found[0] == found[1]
