"""The bucket stream against a restatement that looks at one sample at a time."""

import datetime as dt
import random

import pytest

from tests.helpers import at, naive_utc, raw_samples
from tidemark.operators.resample import resample_mean
from tidemark.sources.samples import clean_samples
from tidemark.sources.tables import SCHEMAS
from tidemark.streaming.buckets import advance, finish_bucket_stream, in_time, read_buckets, start_bucket_stream
from tidemark.streaming.samples import sample_stream


def made_up(seed, count=300):
    """Samples of three series in order of arrival, some of them late by up to an hour and some without arrival time."""
    draw = random.Random(seed)
    rows, arrival = [], 0
    for _ in range(count):
        arrival += draw.choice([0, 0, 20, 40])
        late = draw.choice([0, 0, 0, 30, 500, 700, 3600])
        rows.append(("cpu", {"pod": draw.choice("abc")}, arrival - late, str(draw.randint(0, 9)), arrival))
    rows += draw.sample(rows, 10)
    rows.sort(key=lambda row: row[4])
    return rows + [(*row[:4], None) for row in draw.sample(rows, 30)] + [("cpu", {"pod": "a"}, arrival + 5000, "1", None)]


def kept_in_time(rows, delay=600):
    stamped = [row for row in rows if row[4] is not None]
    kept = [row for row in stamped if row[2] >= max(r[2] for r in stamped if r[4] <= row[4]) - delay]
    greatest = max((row[2] for row in stamped), default=float("-inf"))
    for row in sorted((row for row in rows if row[4] is None), key=lambda row: row[2]):
        greatest = max(greatest, row[2])
        if row[2] >= greatest - delay:
            kept.append(row)
    return kept


def _rows(frame):
    return sorted((r["group_id"], naive_utc(r["bucket"]), round(r["value"], 9), r["n_values"]) for r in frame.collect())


@pytest.mark.parametrize("cuts", [[], [150], [1, 2, 90, 91, 200, 305]])
def test_result_does_not_depend_on_the_batches(spark, tmp_path, cuts):
    rows = made_up(3)
    expected = _rows(resample_mean(clean_samples(raw_samples(spark, kept_in_time(rows)))))
    assert len(kept_in_time(rows)) < len(rows) - 30
    table, state = str(tmp_path / "buckets"), str(tmp_path / "state")
    edges = [0, *cuts, len(rows)]
    for number, (start, end) in enumerate(zip(edges, edges[1:])):
        advance(raw_samples(spark, rows[start:end]), number, table, state)
        if number == 2:  # the job stops before its batch is committed and runs it again
            advance(raw_samples(spark, rows[start:end]), number, table, state)
    early = _rows(read_buckets(spark, table))
    assert len(early) < len(expected)
    finish_bucket_stream(spark, table, state)
    assert _rows(read_buckets(spark, table)) == expected
    assert set(early) <= set(expected)


def test_only_samples_near_the_watermark_are_shuffled_to_judge_them(spark):
    rows = made_up(5)
    found = in_time(raw_samples(spark, rows), None)
    times = sorted(naive_utc(r["ts"]) for r in found.collect())
    assert times == sorted(naive_utc(r["ts"]) for r in raw_samples(spark, kept_in_time(rows)).collect())
    parts = found._jdf.queryExecution().optimizedPlan().children()
    ordered_in_minutes = ["RangeFrame" in parts.apply(k).toString() for k in range(parts.size())]
    assert ordered_in_minutes == [False, True]


def test_a_batch_is_read_at_most_four_times(spark, tmp_path):
    rows, read = made_up(6), spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    batch = spark.createDataFrame(raw_samples(spark, rows).rdd.map(counted), SCHEMAS["metric_samples"])
    advance(batch, 0, str(tmp_path / "buckets"), str(tmp_path / "state"))
    assert read.value <= 4 * len(rows)


def test_odd_samples_are_judged_or_wait_like_others(spark, tmp_path):
    a, b = {"pod": "a"}, {"pod": "b"}
    odd = [
        ("cpu", a, None, "1", at(30)),  # without a time it is in no bucket
        ("cpu", a, None, "1", None),
        ("cpu", None, at(10), "2", at(20)),
        ("cpu", b, at(10), None, at(20)),
        ("cpu", b, at(10), "3", at(20)),
        ("cpu", b, at(10), "3", at(20)),
        ("cpu", b, at(2000), "4", at(2100)),
        ("cpu", b, at(1000), "5", at(2100)),
        ("cpu", b, at(1500), "6", None),
    ]
    table, state = str(tmp_path / "buckets"), str(tmp_path / "state")
    advance(spark.createDataFrame([], SCHEMAS["metric_samples"]), 0, table, state)
    advance(spark.createDataFrame(odd, SCHEMAS["metric_samples"]), 1, table, state)
    assert read_buckets(spark, table).count() == 0
    finish_bucket_stream(spark, table, state)
    found = {(r["group_id"], naive_utc(r["bucket"]), r["value"]) for r in read_buckets(spark, table).collect()}
    expected = [(None, 0, 2.0), ('cpu{pod="b"}', 0, 3.0), ('cpu{pod="b"}', 1800, 4.0), ('cpu{pod="b"}', 1500, 6.0)]
    assert found == {(group, naive_utc(at(bucket)), value) for group, bucket, value in expected}


def test_restarted_stream_goes_on_where_it_stopped(spark, tmp_path):
    rows = made_up(4, 120)
    folder, table, checkpoint = (str(tmp_path / name) for name in ("arrivals", "buckets", "checkpoint"))
    for part in (rows[:70], rows[70:]):
        raw_samples(spark, part).repartition(2).write.mode("append").parquet(folder)
        start_bucket_stream(sample_stream(spark, folder), table, checkpoint, dt.timedelta(minutes=10)).awaitTermination()
    finish_bucket_stream(spark, table, checkpoint)
    assert _rows(read_buckets(spark, table)) == _rows(resample_mean(clean_samples(raw_samples(spark, kept_in_time(rows)))))


def test_a_stream_that_never_started_has_nothing_to_finish(spark, tmp_path):
    finish_bucket_stream(spark, str(tmp_path / "none"), str(tmp_path / "state"))
    assert not (tmp_path / "none").exists()
