"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tidemark.functions.columns import (
    bucket_start,
    clean_entries,
    clean_labels,
    epoch_seconds,
    from_micros,
    group_key,
    label_or_empty,
    labels_key,
    parse_number,
    plain_decimal,
    prom_escape,
    round_half_away,
    series_id,
    to_micros,
)

__all__ = [
    "bucket_start",
    "clean_entries",
    "clean_labels",
    "epoch_seconds",
    "from_micros",
    "group_key",
    "label_or_empty",
    "labels_key",
    "parse_number",
    "plain_decimal",
    "prom_escape",
    "round_half_away",
    "series_id",
    "to_micros",
]
