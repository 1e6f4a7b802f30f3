"""Series selection by label matchers and time windows over clean samples."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import label_or_empty

Matcher = tuple[str, str, str]


def as_utc(instant: dt.datetime) -> dt.datetime:
    """An aware UTC datetime; a naive one is read as UTC."""
    if instant.tzinfo is None:
        return instant.replace(tzinfo=dt.timezone.utc)
    return instant.astimezone(dt.timezone.utc)


def matcher_condition(labels: str, matchers: Sequence[Matcher]):
    """All matchers must hold; a missing label equals the empty string.

    ``=`` and ``!=`` compare exactly; ``=~`` and ``!~`` must match the whole value.
    """
    cond = F.lit(True)
    for key, op, text in matchers:
        value = label_or_empty(labels, key)
        if op == "=":
            c = value == F.lit(text)
        elif op == "!=":
            c = value != F.lit(text)
        elif op == "=~":
            c = value.rlike(rf"^(?:{text})\z")
        elif op == "!~":
            c = ~value.rlike(rf"^(?:{text})\z")
        else:
            raise ValueError(f"unknown matcher operator {op!r}")
        cond = cond & c
    return cond


def label_select(clean: DataFrame, metric: str | Sequence[str], matchers: Sequence[Matcher] = ()) -> DataFrame:
    """Clean samples of the named metric(s) whose labels satisfy every matcher."""
    names = [metric] if isinstance(metric, str) else list(metric)
    cond = F.col("metric").isin(names) & matcher_condition("labels", matchers)
    return clean.filter(cond).select("series_id", "metric", "labels", "ts", "value")


def local_midnight(now: dt.datetime, zone: str) -> dt.datetime:
    """``now`` truncated to midnight in ``zone``, as a UTC instant."""
    tz = ZoneInfo(zone)
    local = as_utc(now).astimezone(tz)
    return dt.datetime(local.year, local.month, local.day, tzinfo=tz).astimezone(dt.timezone.utc)


def calendar_bounds(
    now: dt.datetime, zone: str = "Asia/Seoul", lookback_days: int = 30, start: dt.datetime | None = None
) -> tuple[dt.datetime, dt.datetime]:
    """``(start, end)``: N whole local days ending at the last local midnight.

    A given ``start`` overrides the lookback and is used as given.
    """
    end = local_midnight(now, zone)
    if start is not None:
        return as_utc(start), end
    tz = ZoneInfo(zone)
    local_end = end.astimezone(tz).date()
    first = local_end - dt.timedelta(days=lookback_days)
    begin = dt.datetime(first.year, first.month, first.day, tzinfo=tz).astimezone(dt.timezone.utc)
    return begin, end


def calendar_window(
    clean: DataFrame,
    now: dt.datetime,
    zone: str = "Asia/Seoul",
    lookback_days: int = 30,
    start: dt.datetime | None = None,
) -> DataFrame:
    """Samples of N whole local days ending at the last local midnight, both ends included."""
    begin, end = calendar_bounds(now, zone, lookback_days, start)
    return clean.filter(F.col("ts").between(F.lit(begin), F.lit(end))).select(
        "series_id",
        "ts",
        "value",
        F.lit(begin).alias("window_start"),
        F.lit(end).alias("window_end"),
    )


def trailing_window(clean: DataFrame, now: dt.datetime, span: dt.timedelta = dt.timedelta(hours=4)) -> DataFrame:
    """Samples with ``now - span <= ts <= now``; arrival time plays no part."""
    end = as_utc(now)
    return clean.filter(F.col("ts").between(F.lit(end - span), F.lit(end))).select("series_id", "ts", "value")
