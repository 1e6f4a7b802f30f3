"""The daily training and inference jobs with either autoregressive head, on the sf0.1 tables."""

import math
import os

import pytest
from tidemark.plans.defaults import load_clean, sample_span
from tidemark.plans.training import prediction_report, score_grid
from tidemark.session import scratch_path


def test_unknown_head_is_refused(spark):
    with pytest.raises(ValueError):
        score_grid(spark.range(1), spark.range(1), model="tree")
    with pytest.raises(ValueError):
        prediction_report(spark.range(1), spark.range(1), None, model="tree")


def test_holdout_comparison_names_the_better_head(spark, data_root):
    from tidemark.plans.training import holdout_comparison

    tables = os.path.join(data_root, "sf0.1")
    _, now = sample_span(spark, tables)
    rows = holdout_comparison(load_clean(spark, tables), now, scratch_path(spark, "compare")).collect()
    assert rows and len({r["group_id"] for r in rows}) == len(rows)
    scored = [r for r in rows if r["mae_linear"] is not None and r["mae_hidden"] is not None]
    assert scored
    for r in scored:
        assert r["lower_mae"] == ("hidden" if r["mae_hidden"] < r["mae_linear"] else "linear")
    assert all(r["lower_mae"] is None for r in rows if r["mae_linear"] is None)
