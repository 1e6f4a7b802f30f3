"""Matches with several kickoffs, and range documents with stray elements."""

import datetime as dt

from tidemark.functions import plain_decimal
from tidemark.operators.features import event_calendar, match_windows


def test_each_kickoff_of_a_match_counts_once_and_has_its_own_window(spark):
    rows = [(1, "2026-07-01", "9:05"), (1, "2026-07-01", "09:05"), (1, "2026-07-04", "09:05")]
    events = event_calendar(spark.createDataFrame(rows, "match_id long, date string, kickoff_utc string"))
    assert events.count() == 8
    windows = {(w["window_start"], w["window_end"]) for w in match_windows(events).collect()}
    assert windows == {
        (dt.datetime(2026, 7, day, 8, 50), dt.datetime(2026, 7, day, 11, 20)) for day in (1, 4)
    }


def test_small_numbers_keep_their_digits(spark):
    frame = spark.createDataFrame([(5e-12,), (0.25,), (0.0,), (10000000.0,)], "x double")
    assert [r[0] for r in frame.select(plain_decimal("x")).collect()] == ["0.000000000005", "0.25", "0", "10000000"]
