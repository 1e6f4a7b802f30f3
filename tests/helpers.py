"""Small builders for hand-made test rows."""

import datetime as dt

T0 = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)

RAW_SCHEMA = "metric string, labels map<string,string>, ts timestamp, value string, received_at timestamp"


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def raw_samples(spark, rows):
    """``rows`` of (metric, labels, seconds after T0, value text, received seconds or None)."""
    data = [(m, lab, at(s), v, None if r is None else at(r)) for m, lab, s, v, r in rows]
    return spark.createDataFrame(data, RAW_SCHEMA)


def naive_utc(value: dt.datetime) -> dt.datetime:
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value
