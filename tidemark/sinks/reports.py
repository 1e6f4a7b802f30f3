"""JSON report writers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON record per row, as JSON-lines files."""
    df.write.mode("overwrite").json(path)
