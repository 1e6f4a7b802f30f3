"""Whole jobs: read the stored tables, derive default parameters, chain operators.

Every job function takes ``(spark, tables_dir)`` and returns a DataFrame; the
folder holds one Parquet file per table (``metric_samples.parquet``, ...).
"""
