"""Column builders for series identity, number parsing, time buckets and text output.

Everything here composes built-in Spark functions, so expressions stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MICROS_PER_SECOND = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(text: Column | str) -> Column:
    """Trimmed text read as a finite double; NaN, infinities and anything else give null.

    The pattern check keeps the JVM's lenient parser from accepting forms such
    as ``1d`` or hexadecimal floats.
    """
    t = F.trim(_col(text))
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def clean_labels(labels: Column | str) -> Column:
    """Labels without entries whose value is null or empty."""
    return F.map_filter(_col(labels), lambda k, v: v.isNotNull() & (v != F.lit("")))


def _entries_text(entries: Column, escape: bool) -> Column:
    def one(e: Column) -> Column:
        value = prom_escape(e["value"]) if escape else e["value"]
        return F.concat(e["key"], F.lit('="'), value, F.lit('"'))

    return F.concat(F.lit("{"), F.array_join(F.transform(entries, one), ","), F.lit("}"))


def series_id(metric: Column | str, labels: Column | str) -> Column:
    """``metric{k="v",...}`` over the label entries sorted by key (byte order).

    ``labels`` must already be cleaned; keys are unique in a map, so sorting
    the entry structs sorts by key.  ``sort_array`` is used rather than
    ``array_sort``, whose comparator form is interpreted and slower.
    """
    return F.concat(_col(metric), _entries_text(F.sort_array(F.map_entries(_col(labels))), escape=False))


def labels_key(labels: Column | str, escape: bool = True) -> Column:
    """``{k="v",...}`` over all entries of a map, sorted by key, values escaped."""
    return _entries_text(F.sort_array(F.map_entries(_col(labels))), escape=escape)


def clean_entries(labels: Column | str) -> Column:
    """Label entries with a non-empty value, sorted by key (byte order)."""
    entries = F.map_entries(_col(labels))
    return F.sort_array(F.filter(entries, lambda e: e["value"].isNotNull() & (e["value"] != F.lit(""))))


def label_or_empty(labels: Column | str, key: str) -> Column:
    """A label's value, with a missing label reading as the empty string."""
    return F.coalesce(F.try_element_at(_col(labels), F.lit(key)), F.lit(""))


def group_key(prefix: Column | str | None, labels: Column | str, keys: Sequence[str]) -> Column:
    """``prefix{k1="v1",...}`` over the given label names in the given order, missing as empty."""
    parts: list[Column] = []
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit(","))
        parts.extend([F.lit(f'{k}="'), label_or_empty(labels, k), F.lit('"')])
    body = F.concat(F.lit("{"), *parts, F.lit("}"))
    if prefix is None:
        return body
    return F.concat(_col(prefix), body)


def prom_escape(text: Column | str) -> Column:
    """Escape backslash, double quote and newline for exposition label values."""
    t = F.regexp_replace(_col(text), r"\\", r"\\\\")
    t = F.regexp_replace(t, '"', '\\\\"')
    return F.regexp_replace(t, "\n", r"\\n")


def plain_decimal(value: Column | str) -> Column:
    """A number as plain decimal text with no exponent and no trailing zeros.

    Numbers from 0.001 up keep ten decimals, smaller ones thirty.
    """
    small = (F.abs(_col(value)) < 1e-3) & (_col(value) != 0)
    text = F.when(small, _col(value).try_cast("decimal(38,30)").cast("string")).otherwise(F.format_string("%.10f", _col(value)))
    stripped = F.regexp_replace(text, r"\.?0+$", "")
    # format_string keeps a fraction, so only zeros after the point are stripped.
    return F.when(F.isnan(_col(value)), F.lit("NaN")).otherwise(
        F.when(stripped.isin("", "-"), F.lit("0")).otherwise(stripped)
    )


def round_half_away(value: Column | str, places: int) -> Column:
    """Round to ``places`` decimals with halves away from zero, done in binary arithmetic.

    ``sign(x) * floor(|x| * 10^n + 0.5) / 10^n`` gives the same result in any
    engine; values too large for exact scaling are left as they are.
    """
    v = _col(value)
    scale = float(10**places)
    rounded = F.signum(v) * F.floor(F.abs(v) * scale + 0.5) / scale
    return F.when(F.abs(v) * scale >= F.lit(2.0**53), v).otherwise(rounded)


def to_micros(ts: Column | str) -> Column:
    return F.unix_micros(_col(ts))


def from_micros(us: Column | str) -> Column:
    return F.timestamp_micros(_col(us))


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since the epoch as a double, exact to the microsecond."""
    return F.unix_micros(_col(ts)) / F.lit(float(MICROS_PER_SECOND))


def bucket_start(ts: Column | str, step_seconds: int) -> Column:
    """Start of the epoch-aligned bucket ``[t, t + step)`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    step = F.lit(step_seconds * MICROS_PER_SECOND).cast("long")
    return F.timestamp_micros(us - F.pmod(us, step))
