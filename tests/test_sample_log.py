"""The append-only sample log: resends between batches, replays, and reading a part of it."""

from tests.helpers import at, naive_utc, raw_samples
from tidemark.sources.samples import clean_samples, read_clean_samples
from tidemark.streaming.samples import append_samples, compact_sample_log, read_sample_log


def _rows(frame):
    return sorted((r["series_id"], naive_utc(r["ts"]), r["value"]) for r in frame.collect())


def test_log_of_batches_is_the_clean_table_of_all_samples(spark, tmp_path):
    log, table = str(tmp_path / "log"), str(tmp_path / "table")
    day = 86_400
    batches = [
        [("cpu", {"pod": "a"}, s, "1", s) for s in (0, 60, day)],
        [("cpu", {"pod": "a"}, 60, "7", 90), ("cpu", {"pod": "a"}, 0, "9", None), ("mem", {}, 5, "NaN", 91)],
        [("mem", {}, 5, "3", 91), ("cpu", {"pod": "a"}, day, "2", day)],
    ]
    frames = [raw_samples(spark, rows) for rows in batches]
    for number in (0, 1, 1, 2, 0):  # two of them run again
        append_samples(frames[number], number, log)
    expected = _rows(clean_samples(frames[0].union(frames[1]).union(frames[2])))
    assert [value for *_, value in expected] == [1.0, 7.0, 2.0, 3.0]
    assert _rows(read_sample_log(spark, log)) == expected
    assert _rows(read_sample_log(spark, log, at(60))) == [row for row in expected if row[1] >= naive_utc(at(60))]
    compact_sample_log(spark, log, table)
    assert _rows(read_clean_samples(spark, table)) == expected
