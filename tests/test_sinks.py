"""Writers and state rules: partition rewrites, model versions, exposition text, push-log state."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, at, raw_samples
from tidemark.sources.samples import clean_samples, write_clean_samples

LABELS = {"namespace": "shop", "container": "api"}


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="tidemark-test-")


def test_clean_table_rerun_replaces_only_its_partitions(spark, folder):
    day1 = raw_samples(spark, [("a", LABELS, 10, "1", 11), ("b", LABELS, 20, "2", 21)])
    day2 = raw_samples(spark, [("a", LABELS, 86400 * 2, "3", 86400 * 2 + 1)])
    path = os.path.join(folder, "clean")
    write_clean_samples(clean_samples(day1), path)
    write_clean_samples(clean_samples(day2), path)
    write_clean_samples(clean_samples(day2), path)
    table = spark.read.parquet(path)
    assert table.count() == 3
    assert table.filter(F.col("metric") == "a").count() == 2


def _models(spark, groups, value):
    return spark.createDataFrame(
        [(g, 100, 1.0, 1.0, T0, T0, [value]) for g in groups],
        "group_id string, n_train bigint, mean double, sd double, t_min timestamp, t_max timestamp, params array<double>",
    )


def _pushes(spark, rows):
    return spark.createDataFrame(
        [(j, i, m, at(t), name, lab, v) for j, i, m, t, name, lab, v in rows],
        "job string, instance string, method string, pushed_at timestamp, metric string, "
        "labels map<string,string>, value double",
    )


def test_sizing_text_sections_and_dashes(spark):
    from tidemark.plans.sizing import REPORT_COLUMNS, sizing_report_text

    cols = ", ".join(f"{c} {'double' if c in ('p99', 'recommended_cores') else 'bigint' if c == 'match_samples' else 'string'}"
                     for c in REPORT_COLUMNS)
    rows = [
        ("api", "worker", "api", "cpu", 0.25, "300m", "500m", "120m", "200m", None, None, "match", 40, None),
        ("api", "worker", "api", "memory", None, None, None, None, None, None, None, "match", 40, None),
        ("gone", "system", "", None, None, None, None, None, None, None, None, None, None, "no live container"),
        ("node", "node", None, "cpu", None, None, None, None, None, 2.6, "4 cores", "match", 12, None),
    ]
    text = sizing_report_text(spark.createDataFrame(rows, cols)).orderBy("position").collect()
    assert [r["report_group"] for r in text] == ["worker", "system", "node", "footer"]
    assert "api cpu: peak 300m..500m, off-peak 120m..200m (p99 250m)" in text[0]["text"]
    assert "api memory: peak -..-, off-peak -..- (p99 -)" in text[0]["text"]
    assert text[1]["text"].endswith("gone: skipped, no live container")
    assert text[2]["text"].endswith("4 cores, 2.60 cores (p95 2.00)")
