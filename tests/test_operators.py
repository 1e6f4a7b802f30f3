"""Worked examples and edge rules of the operators, on rows built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import T0, at, naive_utc, raw_samples
from tidemark.operators.alignment import counter_rate, step_align
from tidemark.operators.features import event_calendar, holdout_split
from tidemark.operators.resample import gap_fill, resample_mean
from tidemark.operators.selection import calendar_bounds, label_select
from tidemark.operators.signals import error_metrics, forecast_steps, scale_signals
from tidemark.sources.samples import clean_samples

CPU = {"namespace": "shop", "container": "api", "pod": "api-1"}


def test_bucket_means_then_interpolation(spark):
    raw = raw_samples(spark, [("g", CPU, 0, "10", 1), ("g", CPU, 60, "20", 61), ("g", CPU, 900, "45", 901)])
    grid = gap_fill(resample_mean(clean_samples(raw))).orderBy("bucket").collect()
    assert [r["value"] for r in grid] == [15.0, 25.0, 35.0, 45.0]
    assert [r["is_filled"] for r in grid] == [False, True, True, False]
    assert [naive_utc(r["bucket"]) for r in grid] == [naive_utc(at(s)) for s in (0, 300, 600, 900)]


def test_nan_edges_copy_the_nearest_value(spark):
    raw = raw_samples(spark, [("g", CPU, 0, "NaN", 1), ("g", CPU, 300, "4", 301), ("g", CPU, 600, "+Inf", 601)])
    grid = gap_fill(resample_mean(clean_samples(raw))).orderBy("bucket").collect()
    assert [r["value"] for r in grid] == [4.0, 4.0, 4.0]
    assert [r["is_filled"] for r in grid] == [True, False, True]


def test_group_without_values_stays_null(spark):
    raw = raw_samples(spark, [("g", CPU, 0, "NaN", 1), ("g", CPU, 700, "x", 701)])
    grid = gap_fill(resample_mean(clean_samples(raw))).collect()
    assert len(grid) == 3 and all(r["value"] is None and r["is_filled"] for r in grid)


def test_resends_and_repeats_resolve_by_arrival_then_value(spark):
    # (series, ts) sent three times: a backfilled row, a later arrival, and an exact repeat of it
    raw = raw_samples(
        spark,
        [
            ("g", CPU, 10, "1", None),
            ("g", CPU, 10, "7", 50),
            ("g", CPU, 10, "7", 50),
            ("g", CPU, 20, "3", 60),
            ("g", CPU, 20, "5", 60),
            ("g", CPU, 30, "NaN", 70),
            ("g", CPU, 30, "2", 70),
            ("g", {**CPU, "image": ""}, 40, " 8 ", None),
        ],
    )
    rows = {naive_utc(r["ts"]): r for r in clean_samples(raw).collect()}
    assert rows[naive_utc(at(10))]["value"] == 7.0
    assert rows[naive_utc(at(20))]["value"] == 5.0
    assert rows[naive_utc(at(30))]["value"] == 2.0
    assert rows[naive_utc(at(40))]["value"] == 8.0
    assert {r["series_id"] for r in rows.values()} == {'g{container="api",namespace="shop",pod="api-1"}'}


def test_label_matchers(spark):
    raw = raw_samples(
        spark,
        [
            ("m", {"namespace": "shop", "container": "api"}, 0, "1", 1),
            ("m", {"namespace": "shop", "container": "POD"}, 0, "1", 1),
            ("m", {"namespace": "shop"}, 0, "1", 1),
            ("m", {"namespace": "Shop", "container": "api-2"}, 0, "1", 1),
        ],
    )
    got = label_select(clean_samples(raw), "m", [("container", "!=", ""), ("container", "=~", "api.*")])
    assert got.count() == 2
    got = label_select(clean_samples(raw), "m", [("namespace", "=", "shop"), ("container", "=~", "ap")])
    assert got.count() == 0


def test_counter_rate_with_a_reset(spark):
    raw = raw_samples(spark, [("c", CPU, s, v, s + 1) for s, v in [(30, "100"), (90, "160"), (150, "30"), (210, "90"), (270, "150")]])
    r = counter_rate(clean_samples(raw), "c", at(300), at(300)).collect()
    assert len(r) == 1
    assert r[0]["increase"] == pytest.approx(210.0)
    assert r[0]["rate"] == pytest.approx(0.875)
    assert r[0]["n_samples"] == 5


def test_counter_rate_needs_two_samples_and_caps_left_extension(spark):
    raw = raw_samples(spark, [("c", CPU, 250, "5", 251), ("c", CPU, 280, "20", 281), ("c", CPU, 590, "7", 591)])
    rows = counter_rate(clean_samples(raw), "c", at(300), at(600)).collect()
    assert len(rows) == 1
    # increase 15 over 30 s; the far left boundary allows half the gap (15 s), capped at 30*5/15 = 10 s
    # by the zero point; the right boundary is 20 s away, inside 1.1 gaps, so it is reached in full
    assert rows[0]["rate"] == pytest.approx(15.0 * (30 + 10 + 20) / 30 / 300)


def test_counter_rates_are_summed_up_in_sorted_order_without_unused_names(spark):
    samples = spark.createDataFrame([], "series_id string, metric string, labels map<string,string>, ts timestamp, value double")
    rates = counter_rate(samples.repartition("ts"), "c", at(300), at(600), carry={"pod": F.col("labels")["pod"]})
    plan = rates.select("pod", "rate")._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "HashAggregate" not in plan and plan.count("Sort [") == 1
    (summed,) = [line for line in plan.splitlines() if "partial_count" in line]
    assert "series_id" not in summed and "pod" in summed


def test_step_align_takes_the_latest_sample_in_the_lookback(spark):
    raw = raw_samples(spark, [("g", CPU, 10, "1", 11), ("g", CPU, 290, "2", 291), ("g", CPU, 300, "3", 301)])
    rows = step_align(clean_samples(raw), "g", at(0), at(900)).orderBy("ts").collect()
    # the sample at 300 s serves (0, 300] only; nothing falls in (300, 600] or later
    assert [(naive_utc(r["ts"]), r["value"]) for r in rows] == [(naive_utc(at(300)), 3.0)]


def _tagged(spark, match, normal):
    rows = [("g", "match", float(v)) for v in match] + [("g", "normal", float(v)) for v in normal]
    return spark.createDataFrame(rows, "group_id string, segment string, value double")


def _stats(spark, rows):
    return spark.createDataFrame(
        rows, "workload string, resource string, p50 double, p90 double, p99 double, p99_normal double, "
        "used_segment string, match_sample_count bigint"
    )


def test_scale_signals_examples(spark):
    peaks = spark.createDataFrame([("a", "x", 2000.0, 100.0), ("a", "y", 0.0, None)],
                                  "namespace string, service string, predicted_rps_peak double, current_rps double")
    rows = {r["service"]: r for r in scale_signals(peaks).collect()}
    x, y = rows["x"], rows["y"]
    assert (x["recommended_pods"], x["required_cpu_cores"], x["recommended_nodes"]) == (16, 12.0, 2)
    assert (x["current_pods"], x["current_nodes"], x["pod_scale_out_trigger"], x["node_scale_out_trigger"]) == (1, 1, True, True)
    assert (y["recommended_pods"], y["required_cpu_cores"], y["recommended_nodes"]) == (1, 1.0, 1)
    assert (y["pod_scale_out_trigger"], y["node_scale_out_trigger"], y["current_rps"]) == (False, False, 0.0)


def test_error_metrics_example(spark):
    df = spark.createDataFrame([(100.0, 110.0), (0.0, 5.0), (50.0, 40.0), (None, 7.0)], "a double, p double")
    r = df.agg(*error_metrics(F.col("a"), F.col("p"))).first()
    assert r["n_pairs"] == 3
    assert r["mae"] == pytest.approx(8.333333, abs=1e-6)
    assert r["rmse"] == pytest.approx(8.660254, abs=1e-6)
    assert r["mape"] == pytest.approx(15.0)


def test_forecast_steps_zero_negative_and_missing(spark):
    o = T0
    log = spark.createDataFrame(
        [("a", "x", o, 1, o + dt.timedelta(minutes=5), 5.0, o), ("a", "x", o, 2, o + dt.timedelta(minutes=10), -2.0, o),
         ("a", "x", o, 3, o + dt.timedelta(minutes=15), float("nan"), o),
         # a later origin whose first step is missing is not usable
         ("a", "x", o + dt.timedelta(minutes=5), 1, o + dt.timedelta(minutes=10), float("nan"), o)],
        "namespace string, service string, origin_ts timestamp, step int, target_ts timestamp, yhat double, created_at timestamp",
    )
    rows = forecast_steps(log).orderBy("step").collect()
    assert [(r["minutes_ahead"], r["predicted_rps"]) for r in rows] == [(5, 5.0), (10, 0.0), (15, 0.0)]


def test_event_calendar_crosses_midnight(spark):
    sched = spark.createDataFrame([(1, "2026-06-15", "23:00"), (1, "2026-06-15", "23:00"), (2, "2026-06-16", None),
                                   (3, "2026-06-17", " 9:30 "), (4, "bad", "10:00")],
                                  "match_id bigint, date string, kickoff_utc string")
    rows = event_calendar(sched).orderBy("match_id", "ts").collect()
    one = [naive_utc(r["ts"]) for r in rows if r["match_id"] == 1]
    assert one == [dt.datetime(2026, 6, 15, 23, 0), dt.datetime(2026, 6, 15, 23, 45),
                   dt.datetime(2026, 6, 16, 0, 0), dt.datetime(2026, 6, 16, 0, 45)]
    assert {r["match_id"] for r in rows} == {1, 3}


def test_calendar_bounds_example():
    start, end = calendar_bounds(dt.datetime(2026, 7, 22, 16, 30, tzinfo=dt.timezone.utc), "Asia/Seoul", 30)
    assert start == dt.datetime(2026, 6, 22, 15, 0, tzinfo=dt.timezone.utc)
    assert end == dt.datetime(2026, 7, 22, 15, 0, tzinfo=dt.timezone.utc)


def test_holdout_counts(spark):
    grid = spark.range(8641).select(
        F.lit("g").alias("group_id"), F.timestamp_seconds(F.col("id") * 300).alias("bucket"), F.lit(1.0).alias("value")
    )
    parts = {r["part"]: r["count"] for r in holdout_split(grid, 2.0).groupBy("part").count().collect()}
    assert parts == {"train": 8065, "validation": 576}


def test_results_do_not_depend_on_partitioning(spark):
    rows = [("g", {**CPU, "pod": f"p{i % 3}"}, 37 * i, str((i * 7) % 11), 37 * i + 5) for i in range(400)]
    raw = raw_samples(spark, rows)
    one = gap_fill(resample_mean(clean_samples(raw.coalesce(1)), keys=["namespace", "container"])).collect()
    many = gap_fill(resample_mean(clean_samples(raw.repartition(7)), keys=["namespace", "container"])).collect()
    def key(r):
        return (r["group_id"], naive_utc(r["bucket"]))

    assert sorted(one, key=key) == sorted(many, key=key)


def test_adding_a_series_changes_no_other_series(spark):
    base = [("g", CPU, 100 * i, str(i), 100 * i) for i in range(30)]
    other = [("g", {**CPU, "pod": "api-2"}, 50 + 300 * i, "9", 50 + 300 * i) for i in range(5)]
    a = gap_fill(resample_mean(clean_samples(raw_samples(spark, base))))
    b = gap_fill(resample_mean(clean_samples(raw_samples(spark, base + other))))
    sid = 'g{container="api",namespace="shop",pod="api-1"}'
    assert sorted(a.collect()) == sorted(b.filter(F.col("group_id") == sid).collect())
