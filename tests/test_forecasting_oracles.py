"""Traffic-grid features and stored-forecast jobs against their reference SQL."""

import os

import pytest

from tests.oracle import assert_same_rows
from tidemark.plans import forecasting as fc
from tidemark.plans import forecasting_sql as sql
from tidemark.plans import gauges

SVC = ["namespace", "service"]
CASES = [
    (fc.holdout_split_job, sql.HOLDOUT_SPLIT_SQL, ["group_id", "bucket"]),
    (fc.history_gate_job, sql.HISTORY_GATE_SQL, ["group_id"]),
    (fc.standardize_job, sql.STANDARDIZE_SQL, ["group_id", "bucket"]),
    (fc.trend_features_job, sql.TREND_FEATURES_SQL, ["group_id", "bucket"]),
    (fc.seasonal_features_job, sql.SEASONAL_FEATURES_SQL, ["group_id", "bucket"]),
    (fc.recency_weights_job, sql.RECENCY_WEIGHTS_SQL, ["group_id", "bucket"]),
    (fc.lag_features_job, sql.LAG_FEATURES_SQL, ["group_id", "origin"]),
    (fc.event_calendar_job, sql.EVENT_CALENDAR_SQL, ["match_id", "event", "ts"]),
    (fc.event_features_job, sql.EVENT_FEATURES_SQL, ["group_id", "bucket"]),
    (fc.forecast_steps_job, sql.FORECAST_STEPS_SQL, SVC + ["step"]),
    (fc.forecast_peak_job, sql.FORECAST_PEAK_SQL, SVC),
    (fc.scale_signals_job, sql.SCALE_SIGNALS_SQL, SVC),
    (fc.signal_gauges_job, sql.SIGNAL_GAUGES_SQL, SVC + ["gauge"]),
    (fc.forecast_residuals_job, sql.FORECAST_RESIDUALS_SQL, SVC + ["target_ts"]),
    (fc.forecast_errors_job, sql.FORECAST_ERRORS_SQL, SVC),
    (fc.forecast_backtest_job, sql.FORECAST_BACKTEST_SQL, SVC + ["step"]),
    (fc.horizon_timeline_job, sql.HORIZON_TIMELINE_SQL, SVC + ["kind", "ts"]),
    (fc.scaling_lead_time_job, sql.SCALING_LEAD_TIME_SQL, SVC + ["crossing_ts"]),
    (fc.anomaly_clean_job, sql.ANOMALY_CLEAN_SQL, ["group_id", "bucket"]),
    (gauges.gauge_snapshot_job, sql.GAUGE_SNAPSHOT_SQL, ["job", "instance", "metric", "labels_key"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,query,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, query, key):
    tables = os.path.join(data_root, scale)
    assert_same_rows(job(spark, tables), tables, query, key, rel=1e-9, abs_=1e-9)
