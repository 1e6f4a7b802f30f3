"""Reference SQL (DuckDB dialect) for the traffic-grid and stored-forecast jobs.

The traffic grid is the ``traffic`` part of the workload grid; ``tseries``
keys it by ``group_id = namespace/service``.
"""

import math

from tidemark.plans.series_sql import WORKLOAD_GRID_CTE

TRAFFIC_CTE = f"""{WORKLOAD_GRID_CTE},
traffic AS (SELECT namespace, workload AS service, b, value FROM wgrid WHERE resource = 'traffic'),
tseries AS (SELECT namespace || '/' || workload AS group_id, b, value, is_filled FROM wgrid WHERE resource = 'traffic'),
split AS (
  SELECT *, max(b) OVER (PARTITION BY group_id) - 172800000000 AS cut_us FROM tseries
),
parts AS (SELECT *, CASE WHEN b <= cut_us THEN 'train' ELSE 'validation' END AS part FROM split)"""

HOLDOUT_SPLIT_SQL = f"""
WITH {TRAFFIC_CTE}
SELECT group_id, make_timestamp(b) AS bucket, value, part, make_timestamp(cut_us) AS cutoff FROM parts
"""

HISTORY_GATE_SQL = f"""
WITH {TRAFFIC_CTE}
SELECT group_id, count(*) AS n_rows, make_timestamp(max(b)) AS last_bucket,
       count(*) >= 36 AS can_predict, count(*) >= 48 AS can_validate,
       CASE WHEN count(*) < 36 THEN 'too little history: ' || count(*) || ' of 36 buckets' END AS skipped
FROM tseries GROUP BY group_id
"""

STANDARDIZE_SQL = f"""
WITH {TRAFFIC_CTE},
stats AS (
  SELECT group_id, avg(value) FILTER (WHERE part = 'train') AS mean,
         stddev_samp(value) FILTER (WHERE part = 'train') AS sd0
  FROM parts GROUP BY group_id
)
SELECT p.group_id, make_timestamp(p.b) AS bucket, p.value,
       (p.value - s.mean) / CASE WHEN s.sd0 IS NULL OR isnan(s.sd0) OR s.sd0 = 0 THEN 1.0 ELSE s.sd0 END AS z,
       s.mean, CASE WHEN s.sd0 IS NULL OR isnan(s.sd0) OR s.sd0 = 0 THEN 1.0 ELSE s.sd0 END AS sd, p.part
FROM parts p JOIN stats s USING (group_id)
"""

TREND_CTE = f"""{TRAFFIC_CTE},
tspan AS (
  SELECT group_id, min(b) FILTER (WHERE part = 'train') AS t0, max(b) FILTER (WHERE part = 'train') AS t1
  FROM parts GROUP BY group_id
),
trend AS (
  SELECT p.*, CASE WHEN t.t1 = t.t0 THEN 0.0 ELSE (p.b - t.t0) / CAST(t.t1 - t.t0 AS DOUBLE) END AS u
  FROM parts p JOIN tspan t USING (group_id)
)"""

TREND_FEATURES_SQL = f"""
WITH {TREND_CTE}
SELECT group_id, make_timestamp(b) AS bucket, u,
       list_transform(range(1, 21), lambda j: greatest(0.0, u - 0.9 * j / 21.0)) AS hinges
FROM trend
"""

RECENCY_WEIGHTS_SQL = f"""
WITH {TREND_CTE}
SELECT group_id, make_timestamp(b) AS bucket,
       (1.0 + (1.0 - cos(pi() * least(1.0, greatest(0.0, (u - 0.8) / 0.19999999999999996)))) / 2.0) / 2.0 AS weight
FROM trend WHERE part = 'train'
"""


def _fourier(period: int, order: int) -> str:
    terms = []
    for k in range(1, order + 1):
        c = repr(2.0 * math.pi * k)
        terms += [f"sin({c} * (epoch_us(make_timestamp(b)) / 1e6) / {float(period)})",
                  f"cos({c} * (epoch_us(make_timestamp(b)) / 1e6) / {float(period)})"]
    return "[" + ", ".join(terms) + "]"


SEASONAL_FEATURES_SQL = f"""
WITH {TRAFFIC_CTE}
SELECT group_id, make_timestamp(b) AS bucket, {_fourier(86400, 6)} AS daily, {_fourier(604800, 3)} AS weekly
FROM tseries
"""

_LAGS = ", ".join([f"lag(value, {k}) OVER w" for k in range(35, 0, -1)] + ["value"])
_LEADS = ", ".join(f"lead(value, {h}) OVER w" for h in range(1, 13))

LAG_FEATURES_SQL = f"""
WITH {TRAFFIC_CTE},
lagged AS (
  SELECT group_id, b, [{_LAGS}] AS lags, [{_LEADS}] AS targets, row_number() OVER w AS rn
  FROM tseries WINDOW w AS (PARTITION BY group_id ORDER BY b)
)
SELECT group_id, make_timestamp(b) AS origin, lags, targets FROM lagged WHERE rn >= 36
"""

EVENTS_CTE = r"""
matches AS (SELECT DISTINCT match_id, date, trim(kickoff_utc) AS kickoff FROM match_schedule),
kicks AS (
  SELECT DISTINCT match_id,
         TRY_CAST(try_strptime(date || ' ' || lpad(kickoff, 5, '0'), '%Y-%m-%d %H:%M') AS TIMESTAMP) AS k
  FROM matches
  WHERE regexp_full_match(kickoff, '[0-9]{1,2}:[0-9]{2}') AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
),
events AS (
  SELECT match_id, e.event, k + to_minutes(CAST(e.minutes AS BIGINT)) AS ts
  FROM kicks, (VALUES ('match_start', 0), ('half_time', 45), ('second_half', 60), ('match_end', 105)) e(event, minutes)
  WHERE k IS NOT NULL
)"""

EVENT_CALENDAR_SQL = f"WITH {EVENTS_CTE} SELECT match_id, event, ts FROM events"

EVENT_FEATURES_SQL = f"""
WITH {TRAFFIC_CTE}, {EVENTS_CTE},
flags AS (
  SELECT epoch_us(ts) - (epoch_us(ts) % 300000000) AS b,
         max(CASE WHEN event = 'match_start' THEN 1 ELSE 0 END) AS match_start,
         max(CASE WHEN event = 'half_time' THEN 1 ELSE 0 END) AS half_time,
         max(CASE WHEN event = 'second_half' THEN 1 ELSE 0 END) AS second_half,
         max(CASE WHEN event = 'match_end' THEN 1 ELSE 0 END) AS match_end
  FROM events GROUP BY 1
)
SELECT group_id, make_timestamp(t.b) AS bucket,
       CAST(coalesce(match_start, 0) AS INTEGER) AS match_start, CAST(coalesce(half_time, 0) AS INTEGER) AS half_time,
       CAST(coalesce(second_half, 0) AS INTEGER) AS second_half, CAST(coalesce(match_end, 0) AS INTEGER) AS match_end
FROM tseries t LEFT JOIN flags f USING (b)
"""

LATEST_FORECASTS_CTE = """
latest AS (
  SELECT namespace, service, origin_ts, step, target_ts, CASE WHEN isnan(yhat) THEN NULL ELSE yhat END AS yhat
  FROM (SELECT *, row_number() OVER (PARTITION BY namespace, service, origin_ts, step
                                     ORDER BY created_at DESC, yhat DESC NULLS LAST) AS rn FROM forecast_log)
  WHERE rn = 1
)"""

STEPS_CTE = f"""{LATEST_FORECASTS_CTE},
origins AS (
  SELECT namespace, service, max(origin_ts) AS origin_ts FROM latest
  WHERE step = 1 AND yhat IS NOT NULL GROUP BY namespace, service
),
steps AS (
  SELECT l.namespace, l.service, l.origin_ts, CAST(l.step AS INTEGER) AS step,
         CAST(l.step * 5 AS INTEGER) AS minutes_ahead,
         CASE WHEN l.yhat IS NULL THEN 0.0 ELSE greatest(0.0, l.yhat) END AS predicted_rps
  FROM latest l JOIN origins o USING (namespace, service, origin_ts)
)"""

FORECAST_STEPS_SQL = f"WITH {STEPS_CTE} SELECT * FROM steps"

PEAK_CTE = f"""{TRAFFIC_CTE}, {STEPS_CTE},
peaks AS (
  SELECT namespace, service, origin_ts, max(predicted_rps) AS predicted_rps_peak FROM steps GROUP BY ALL
),
currents AS (
  SELECT p.namespace, p.service, arg_max(t.value, t.b) AS current_rps
  FROM peaks p JOIN traffic t ON p.namespace = t.namespace AND p.service = t.service
  WHERE t.b <= epoch_us(p.origin_ts) GROUP BY ALL
),
peak AS (SELECT p.*, c.current_rps FROM peaks p LEFT JOIN currents c USING (namespace, service))"""

FORECAST_PEAK_SQL = f"WITH {PEAK_CTE} SELECT namespace, service, origin_ts, predicted_rps_peak, current_rps FROM peak"


def _r2(x: str) -> str:
    return f"(sign({x}) * floor(abs({x}) * 100.0 + 0.5) / 100.0)"


SIGNALS_CTE = f"""{PEAK_CTE},
sig0 AS (
  SELECT namespace, service, predicted_rps_peak AS peak, coalesce(current_rps, 0.0) AS cur,
         predicted_rps_peak * 1.2 AS target FROM peak
),
sig1 AS (
  SELECT *, CAST(greatest(1, ceil(target / 150.0)) AS INTEGER) AS pods,
         CAST(greatest(1, ceil(cur * 1.2 / 150.0)) AS INTEGER) AS cur_pods,
         greatest(1.0, target / 200.0) AS cores,
         CAST(greatest(1, ceil(cur * 1.2 / 200.0 / 8.0)) AS INTEGER) AS cur_nodes
  FROM sig0
),
signals AS (
  SELECT namespace, service, {_r2('cur')} AS current_rps, {_r2('peak')} AS predicted_rps_peak_1h,
         {_r2('target')} AS predicted_rps_with_headroom, pods AS recommended_pods, cur_pods AS current_pods,
         {_r2('cores')} AS required_cpu_cores,
         CAST(greatest(1, ceil(cores / 8.0)) AS INTEGER) AS recommended_nodes, cur_nodes AS current_nodes,
         pods > cur_pods AS pod_scale_out_trigger,
         CAST(greatest(1, ceil(cores / 8.0)) AS INTEGER) > cur_nodes AS node_scale_out_trigger,
         60 AS forecast_horizon_minutes
  FROM sig1
)"""

SCALE_SIGNALS_SQL = f"WITH {SIGNALS_CTE} SELECT * FROM signals"


def _plain(x: str) -> str:
    text = f"regexp_replace(printf('%.10f', {x}), '\\.?0+$', '')"
    return f"CASE WHEN isnan({x}) THEN 'NaN' WHEN {text} IN ('', '-') THEN '0' ELSE {text} END"


def _esc(x: str) -> str:
    return f"replace(replace(replace({x}, '\\', '\\\\'), '\"', '\\\"'), chr(10), '\\n')"


SIGNAL_GAUGES_SQL = f"""
WITH {SIGNALS_CTE},
g AS (
  SELECT namespace, service, 'capacity_predicted_rps_peak' AS gauge, predicted_rps_peak_1h AS value, 'keda' AS target FROM signals
  UNION ALL SELECT namespace, service, 'capacity_recommended_pods', CAST(recommended_pods AS DOUBLE), 'keda' FROM signals
  UNION ALL SELECT namespace, service, 'capacity_predicted_cpu_cores_required', required_cpu_cores, 'karpenter' FROM signals
  UNION ALL SELECT namespace, service, 'capacity_recommended_nodes', CAST(recommended_nodes AS DOUBLE), 'karpenter' FROM signals
  UNION ALL SELECT namespace, service, 'capacity_current_rps', current_rps, 'keda' FROM signals
)
SELECT namespace, service, gauge, value,
       gauge || '{{target="' || {_esc('target')} || '",namespace="' || {_esc('namespace')} || '",service="'
             || {_esc('service')} || '"}} ' || {_plain('value')} AS line
FROM g
"""

RESIDUALS_CTE = f"""{TRAFFIC_CTE}, {LATEST_FORECASTS_CTE},
residuals AS (
  SELECT l.namespace, l.service, l.target_ts, t.value AS actual, l.yhat, t.value - l.yhat AS error
  FROM latest l JOIN traffic t ON l.namespace = t.namespace AND l.service = t.service AND epoch_us(l.target_ts) = t.b
  WHERE l.step = 1
)"""

FORECAST_RESIDUALS_SQL = f"WITH {RESIDUALS_CTE} SELECT * FROM residuals"


def _errors(actual: str, pred: str) -> str:
    pair = f"{actual} IS NOT NULL AND {pred} IS NOT NULL AND NOT isnan({actual}) AND NOT isnan({pred})"
    return f"""count(*) FILTER (WHERE {pair}) AS n_pairs,
       avg(abs({actual} - {pred})) FILTER (WHERE {pair}) AS mae,
       sqrt(avg(({actual} - {pred}) * ({actual} - {pred})) FILTER (WHERE {pair})) AS rmse,
       avg(abs({actual} - {pred}) / abs({actual})) FILTER (WHERE {pair} AND {actual} <> 0) * 100.0 AS mape"""


FORECAST_ERRORS_SQL = f"""
WITH {RESIDUALS_CTE}
SELECT namespace, service, {_errors('actual', 'yhat')} FROM residuals GROUP BY namespace, service
"""

FORECAST_BACKTEST_SQL = f"""
WITH {TRAFFIC_CTE}, {LATEST_FORECASTS_CTE},
paired AS (
  SELECT l.*, t.value AS actual FROM latest l
  LEFT JOIN traffic t ON l.namespace = t.namespace AND l.service = t.service AND epoch_us(l.target_ts) = t.b
)
SELECT namespace, service, CAST(step AS INTEGER) AS step, count(*) AS n_forecasts, {_errors('actual', 'yhat')}
FROM paired GROUP BY namespace, service, step
"""

HORIZON_TIMELINE_SQL = f"""
WITH {TRAFFIC_CTE}, {STEPS_CTE},
o AS (SELECT DISTINCT namespace, service, origin_ts FROM steps),
recent AS (
  SELECT t.namespace, t.service, t.b, t.value,
         row_number() OVER (PARTITION BY t.namespace, t.service ORDER BY t.b DESC) AS rn
  FROM traffic t JOIN o ON t.namespace = o.namespace AND t.service = o.service
  WHERE t.b <= epoch_us(o.origin_ts)
)
SELECT namespace, service, 'actual' AS kind, make_timestamp(b) AS ts, value FROM recent WHERE rn <= 36
UNION ALL
SELECT namespace, service, 'forecast', origin_ts + to_minutes(CAST(minutes_ahead AS BIGINT)), predicted_rps FROM steps
"""

SCALING_LEAD_TIME_SQL = f"""
WITH {TRAFFIC_CTE}, {LATEST_FORECASTS_CTE},
thr AS (SELECT namespace, service, median(value) * 1.5 AS threshold FROM traffic GROUP BY ALL),
marked AS (
  SELECT t.*, h.threshold, lag(t.value) OVER (PARTITION BY t.namespace, t.service ORDER BY t.b) AS prev
  FROM traffic t JOIN thr h USING (namespace, service)
),
crossings AS (
  SELECT namespace, service, b AS c_us, threshold FROM marked WHERE value >= threshold AND prev < threshold
),
opeaks AS (
  SELECT namespace, service, origin_ts,
         max(CASE WHEN yhat IS NULL THEN 0.0 ELSE greatest(0.0, yhat) END) AS peak
  FROM latest GROUP BY ALL
),
firsts AS (
  SELECT c.namespace, c.service, c.c_us, min(o.origin_ts) AS first_warning_origin
  FROM crossings c JOIN opeaks o ON c.namespace = o.namespace AND c.service = o.service
  WHERE epoch_us(o.origin_ts) >= c.c_us - 3600000000 AND epoch_us(o.origin_ts) < c.c_us AND o.peak >= c.threshold
  GROUP BY ALL
)
SELECT c.namespace, c.service, make_timestamp(c.c_us) AS crossing_ts, c.threshold, f.first_warning_origin,
       (c.c_us - epoch_us(f.first_warning_origin)) / 60000000.0 AS lead_minutes
FROM crossings c LEFT JOIN firsts f USING (namespace, service, c_us)
"""

GAUGE_SNAPSHOT_SQL = """
WITH p AS (SELECT *, CASE WHEN method = 'PUT' THEN 0 ELSE 1 END AS rnk FROM gauge_pushes),
lp AS (SELECT job, instance, max(pushed_at) FILTER (WHERE rnk = 0) AS last_put FROM p GROUP BY ALL),
alive AS (
  SELECT p.* FROM p JOIN lp USING (job, instance) WHERE lp.last_put IS NULL OR p.pushed_at >= lp.last_put
),
win AS (SELECT job, instance, metric, max(epoch_us(pushed_at) * 2 + rnk) AS w FROM alive GROUP BY ALL),
state AS (
  SELECT a.*, '{' || array_to_string(list_transform(list_sort(map_entries(a.labels)),
                   lambda e: e.key || '="' || e.value || '"'), ',') || '}' AS labels_key
  FROM alive a JOIN win USING (job, instance, metric) WHERE epoch_us(a.pushed_at) * 2 + a.rnk = win.w
)
SELECT job, instance, metric, labels_key,
       CASE WHEN bool_or(isnan(value)) THEN 'NaN'::DOUBLE ELSE max(value) END AS value, max(pushed_at) AS pushed_at
FROM state GROUP BY ALL
"""

ANOMALY_CLEAN_SQL = f"""
WITH {TRAFFIC_CTE}, {EVENTS_CTE},
h AS (
  SELECT group_id, b, value, hour(make_timestamp(b) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Seoul') AS hod FROM tseries
),
m1 AS (SELECT *, median(value) OVER (PARTITION BY group_id, hod) AS m FROM h),
m2 AS (SELECT *, abs(value - m) AS dev FROM m1),
m3 AS (SELECT *, median(dev) OVER (PARTITION BY group_id, hod) AS mad FROM m2),
wins AS (
  SELECT match_id, epoch_us(ts) - 900000000 AS ws, epoch_us(ts) + 8100000000 AS we
  FROM events WHERE event = 'match_start'
),
scored AS (
  SELECT m3.*, CASE WHEN mad <> 0 AND value IS NOT NULL THEN dev / (1.4826 * mad) END AS score,
         EXISTS (SELECT 1 FROM wins WHERE m3.b BETWEEN wins.ws AND wins.we) AS spared
  FROM m3
),
flagged AS (
  SELECT *, coalesce(score > 5.0, false) AND NOT spared AS is_anomaly FROM scored
),
kept AS (SELECT *, CASE WHEN NOT is_anomaly AND value IS NOT NULL THEN value END AS kv FROM flagged),
nb AS (
  SELECT *,
         max(CASE WHEN kv IS NOT NULL THEN b END) OVER (PARTITION BY group_id ORDER BY b
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pb,
         min(CASE WHEN kv IS NOT NULL THEN b END) OVER (PARTITION BY group_id ORDER BY b
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS qb
  FROM kept
)
SELECT n.group_id, make_timestamp(n.b) AS bucket, n.value, n.score, n.is_anomaly,
       CASE WHEN p.kv IS NULL THEN q.kv WHEN q.kv IS NULL THEN p.kv WHEN n.qb = n.pb THEN p.kv
            ELSE p.kv + (q.kv - p.kv) * (n.b - n.pb) / (n.qb - n.pb) END AS clean_value
FROM nb n LEFT JOIN kept p ON p.group_id = n.group_id AND p.b = n.pb
LEFT JOIN kept q ON q.group_id = n.group_id AND q.b = n.qb
"""
