"""Reference SQL (DuckDB dialect) for the sample and grid jobs, over tables registered as views.

Each statement restates a job's definition in plain SQL so the Spark plans
can be checked against an independent engine.  ``CLEAN_SAMPLES_CTE`` is
shared: it is the clean sample table as a CTE named ``clean``.
"""

CLEAN_SAMPLES_CTE = r"""
typed AS (
  SELECT metric,
         map_from_entries(list_filter(map_entries(labels), lambda e: e.value IS NOT NULL AND e.value <> '')) AS labels,
         ts,
         CASE WHEN regexp_full_match(trim(value), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(value) AS DOUBLE) END AS v0,
         received_at
  FROM metric_samples
),
typed2 AS (
  SELECT metric || '{' || array_to_string(list_transform(list_sort(map_entries(labels)),
                          lambda e: e.key || '="' || e.value || '"'), ',') || '}' AS series_id,
         metric, labels, ts,
         CASE WHEN isnan(v0) OR isinf(v0) THEN NULL ELSE v0 END AS value,
         received_at
  FROM typed
),
clean AS (
  SELECT series_id, metric, labels, ts, value, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY series_id, ts
                                 ORDER BY received_at DESC NULLS LAST, value DESC NULLS LAST) AS rn
    FROM typed2) WHERE rn = 1
)
"""

CLEAN_SAMPLES_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}
SELECT series_id, metric, labels, ts, value, received_at FROM clean
"""

SERIES_BUCKET_MEANS_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}
SELECT series_id AS group_id,
       make_timestamp((epoch_us(ts) - (epoch_us(ts) % 300000000))) AS bucket,
       avg(value) AS value, count(value) AS n_values
FROM clean GROUP BY 1, 2
"""

# Grid completion: every bucket from first to last per group, interpolated between valued buckets.
SERIES_GRID_CTE = f"""
{CLEAN_SAMPLES_CTE},
means AS (
  SELECT series_id AS group_id, (epoch_us(ts) - (epoch_us(ts) % 300000000)) AS b, avg(value) AS v
  FROM clean GROUP BY 1, 2
),
bounds AS (SELECT group_id, min(b) AS lo, max(b) AS hi FROM means GROUP BY 1),
grid AS (
  SELECT group_id, unnest(range(lo, hi + 1, 300000000)) AS b FROM bounds
),
joined AS (
  SELECT g.group_id, g.b, m.v,
         max(CASE WHEN m.v IS NOT NULL THEN g.b END) OVER (PARTITION BY g.group_id ORDER BY g.b
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pb,
         min(CASE WHEN m.v IS NOT NULL THEN g.b END) OVER (PARTITION BY g.group_id ORDER BY g.b
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nb
  FROM grid g LEFT JOIN means m ON m.group_id = g.group_id AND m.b = g.b
),
filled AS (
  SELECT j.group_id, j.b,
         CASE WHEN j.v IS NOT NULL THEN j.v
              WHEN pv.v IS NULL THEN nv.v
              WHEN nv.v IS NULL THEN pv.v
              ELSE pv.v + (nv.v - pv.v) * (j.b - j.pb) / (j.nb - j.pb) END AS value,
         j.v IS NULL AS is_filled
  FROM joined j
  LEFT JOIN means pv ON pv.group_id = j.group_id AND pv.b = j.pb
  LEFT JOIN means nv ON nv.group_id = j.group_id AND nv.b = j.nb
)
"""

SERIES_GRID_SQL = f"""
WITH {SERIES_GRID_CTE}
SELECT group_id, make_timestamp(b) AS bucket, value, is_filled FROM filled
"""

SERIES_SEGMENTS_SQL = f"""
WITH {SERIES_GRID_CTE}
SELECT group_id, make_timestamp(b) AS bucket, value, is_filled,
       CASE WHEN hour(make_timestamp(b) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Seoul') BETWEEN 12 AND 23
            THEN 'match' ELSE 'normal' END AS segment
FROM filled
"""


def rounded6(x: str) -> str:
    return f"(sign({x}) * floor(abs({x}) * 1e6 + 0.5) / 1e6)"


def _fallback(seg: str, q: float) -> str:
    cond = "segment = 'match'" if seg == "match" else "segment = 'normal'"
    return (
        f"CASE WHEN count(value) FILTER (WHERE {cond}) >= 10 "
        f"THEN quantile_cont(value, {q}) FILTER (WHERE {cond}) ELSE quantile_cont(value, {q}) END"
    )


SERIES_QUANTILES_SQL = f"""
WITH tagged AS ({SERIES_SEGMENTS_SQL})
SELECT group_id,
       {rounded6(_fallback('match', 0.5))} AS p50,
       {rounded6(_fallback('match', 0.9))} AS p90,
       {rounded6(_fallback('match', 0.99))} AS p99,
       {rounded6(_fallback('normal', 0.5))} AS p50_normal,
       {rounded6(_fallback('normal', 0.9))} AS p90_normal,
       {rounded6(_fallback('normal', 0.99))} AS p99_normal,
       count(value) FILTER (WHERE segment = 'match') AS match_sample_count,
       count(value) FILTER (WHERE segment = 'normal') AS normal_sample_count,
       count(value) AS total_sample_count,
       CASE WHEN count(value) FILTER (WHERE segment = 'match') >= 10 THEN 'match' ELSE 'all' END AS used_segment
FROM tagged GROUP BY group_id
"""

# Sample span of some metrics: the step-aligned first sample time and the last one, in microseconds.
def span_cte(name: str, metrics: str) -> str:
    return f"""{name} AS (
  SELECT epoch_us(min(ts)) - (epoch_us(min(ts)) % 300000000) AS start_us, epoch_us(max(ts)) AS end_us
  FROM metric_samples WHERE metric IN ({metrics})
)"""


def covering_steps_cte(name: str, source: str, span: str, lookback_us: int = 300000000) -> str:
    """Each sample once per step t with t - lookback < ts <= t, start <= t <= end."""
    return f"""{name} AS (
  SELECT s.*, p.start_us + k * 300000000 AS t_us FROM (
    SELECT b.*, unnest(range(
        CAST(greatest(0, ceil((b.ts_us - p.start_us) / 300000000.0)) AS BIGINT),
        CAST(least((p.end_us - p.start_us) // 300000000,
                   ceil((b.ts_us - p.start_us + {lookback_us}) / 300000000.0) - 1) AS BIGINT) + 1)) AS k
    FROM {source} b, {span} p
    WHERE b.ts_us > p.start_us - {lookback_us} AND b.ts_us <= p.end_us
  ) s, {span} p
)"""


def rate_cte(name: str, steps: str, carry: str = "", range_s: float = 300.0) -> str:
    """Extrapolated counter rate per (series, step) from its covering samples."""
    c = f", {carry}" if carry else ""
    return f"""{name}_pre AS (
  SELECT *, lag(value) OVER (PARTITION BY series_id, t_us ORDER BY ts_us) AS prev FROM {steps}
),
{name}_agg AS (
  SELECT series_id, t_us{c}, count(*) AS n, min(ts_us) / 1e6 AS f_s, max(ts_us) / 1e6 AS l_s,
         arg_min(value, ts_us) AS first_v, arg_max(value, ts_us) AS last_v,
         sum(CASE WHEN value < prev THEN prev ELSE 0 END) AS resets
  FROM {name}_pre GROUP BY series_id, t_us{c} HAVING count(*) >= 2
),
{name}_ext AS (
  SELECT *, last_v - first_v + resets AS increase, l_s - f_s AS span, (l_s - f_s) / (n - 1) AS gap,
         f_s - (t_us / 1e6 - {range_s}) AS to_start, t_us / 1e6 - l_s AS to_end
  FROM {name}_agg
),
{name}_l AS (
  SELECT *, CASE WHEN to_start >= gap * 1.1 THEN gap / 2 ELSE to_start END AS left0,
            CASE WHEN to_end >= gap * 1.1 THEN gap / 2 ELSE to_end END AS right_ext
  FROM {name}_ext
),
{name} AS (
  SELECT series_id, t_us{c}, increase, n,
         increase * (span + CASE WHEN increase > 0 THEN least(left0, span * first_v / increase) ELSE left0 END
                     + right_ext) / span / {range_s} AS rate
  FROM {name}_l
)"""


COUNTERS = "'container_cpu_usage_seconds_total', 'node_cpu_seconds_total', 'http_requests_total'"

LABEL_SELECT_SQL = f"""
WITH {CLEAN_SAMPLES_CTE}
SELECT series_id, metric, labels, ts, value FROM clean
WHERE metric = 'container_cpu_usage_seconds_total'
  AND coalesce(labels['namespace'], '') = 'shop'
  AND coalesce(labels['container'], '') <> ''
  AND coalesce(labels['container'], '') <> 'POD'
"""

CALENDAR_WINDOW_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
bounds AS (
  SELECT timezone('Asia/Seoul', date_trunc('day', timezone('Asia/Seoul', max(ts))) - INTERVAL 30 DAY) AS ws,
         timezone('Asia/Seoul', date_trunc('day', timezone('Asia/Seoul', max(ts)))) AS we
  FROM metric_samples
)
SELECT series_id, ts, value, ws AS window_start, we AS window_end
FROM clean, bounds WHERE ts BETWEEN ws AND we
"""

TRAILING_WINDOW_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
bounds AS (SELECT max(ts) AS now FROM metric_samples)
SELECT series_id, ts, value FROM clean, bounds WHERE ts BETWEEN now - INTERVAL 4 HOUR AND now
"""

COUNTER_RATE_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
{span_cte('span', COUNTERS)},
base AS (
  SELECT series_id, epoch_us(ts) AS ts_us, value FROM clean
  WHERE metric IN ({COUNTERS}) AND value IS NOT NULL
),
{covering_steps_cte('steps', 'base', 'span')},
{rate_cte('rates', 'steps')}
SELECT series_id, make_timestamp(t_us) AS ts, increase, rate, CAST(n AS INTEGER) AS n_samples FROM rates
"""

STEP_ALIGN_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
{span_cte('span', "'container_memory_working_set_bytes'")},
base AS (
  SELECT series_id, epoch_us(ts) AS ts_us, value FROM clean
  WHERE metric = 'container_memory_working_set_bytes' AND value IS NOT NULL
),
{covering_steps_cte('steps', 'base', 'span')}
SELECT series_id, make_timestamp(t_us) AS ts, arg_max(value, ts_us) AS value, make_timestamp(max(ts_us)) AS sample_ts
FROM steps GROUP BY series_id, t_us
"""

SERIES_SUM_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
{span_cte('span', "'http_requests_total'")},
base AS (
  SELECT series_id, epoch_us(ts) AS ts_us, value FROM clean
  WHERE metric = 'http_requests_total' AND value IS NOT NULL
),
{covering_steps_cte('steps', 'base', 'span')},
{rate_cte('rates', 'steps')}
SELECT '{{}}' AS group_key, make_timestamp(t_us) AS ts, sum(rate) AS value, count(rate) AS n_series
FROM rates GROUP BY t_us
"""


def grid_fill_cte(name: str, means: str, keys: str) -> str:
    """Complete each group's grid from ``means(keys, b, v)`` and fill it (see the grid job)."""
    on = " AND ".join(f"g.{k.strip()} = m.{k.strip()}" for k in keys.split(","))
    on_p = on.replace("m.", "pv.")
    on_n = on.replace("m.", "nv.")
    gk = ", ".join(f"g.{k.strip()}" for k in keys.split(","))
    jk = ", ".join(f"j.{k.strip()}" for k in keys.split(","))
    return f"""{name}_bounds AS (SELECT {keys}, min(b) AS lo, max(b) AS hi FROM {means} GROUP BY {keys}),
{name}_grid AS (SELECT {keys}, unnest(range(lo, hi + 1, 300000000)) AS b FROM {name}_bounds),
{name}_joined AS (
  SELECT {gk}, g.b, m.v,
         max(CASE WHEN m.v IS NOT NULL THEN g.b END) OVER (PARTITION BY {gk} ORDER BY g.b
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pb,
         min(CASE WHEN m.v IS NOT NULL THEN g.b END) OVER (PARTITION BY {gk} ORDER BY g.b
             ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nb
  FROM {name}_grid g LEFT JOIN {means} m ON {on} AND g.b = m.b
),
{name} AS (
  SELECT {jk}, j.b,
         CASE WHEN j.v IS NOT NULL THEN j.v
              WHEN pv.v IS NULL THEN nv.v
              WHEN nv.v IS NULL THEN pv.v
              ELSE pv.v + (nv.v - pv.v) * (j.b - j.pb) / (j.nb - j.pb) END AS value,
         j.v IS NULL AS is_filled
  FROM {name}_joined j
  LEFT JOIN {means} pv ON {on_p.replace('g.', 'j.')} AND pv.b = j.pb
  LEFT JOIN {means} nv ON {on_n.replace('g.', 'j.')} AND nv.b = j.nb
)"""


ALL_METRICS_SPAN = """span AS (
  SELECT epoch_us(min(ts)) - (epoch_us(min(ts)) % 300000000) AS start_us, epoch_us(max(ts)) AS end_us
  FROM metric_samples
)"""

# CPU, memory and traffic per workload: per-series rates or aligned gauges summed per step, then filled.
WORKLOAD_GRID_CTE = f"""
{CLEAN_SAMPLES_CTE},
{ALL_METRICS_SPAN},
cpu_base AS (
  SELECT series_id, epoch_us(ts) AS ts_us, value, coalesce(labels['namespace'], '') AS namespace,
         coalesce(labels['container'], '') AS workload
  FROM clean WHERE metric = 'container_cpu_usage_seconds_total' AND value IS NOT NULL
),
{covering_steps_cte('cpu_steps', 'cpu_base', 'span')},
{rate_cte('cpu_rates', 'cpu_steps', 'namespace, workload')},
mem_base AS (
  SELECT series_id, epoch_us(ts) AS ts_us, value, coalesce(labels['namespace'], '') AS namespace,
         coalesce(labels['container'], '') AS workload
  FROM clean WHERE metric = 'container_memory_working_set_bytes' AND value IS NOT NULL
),
{covering_steps_cte('mem_steps', 'mem_base', 'span')},
mem_aligned AS (
  SELECT series_id, t_us, namespace, workload, arg_max(value, ts_us) AS value
  FROM mem_steps GROUP BY series_id, t_us, namespace, workload
),
http_base AS (
  SELECT series_id, epoch_us(ts) AS ts_us, value, coalesce(labels['namespace'], '') AS namespace,
         coalesce(labels['service'], '') AS workload
  FROM clean WHERE metric = 'http_requests_total' AND value IS NOT NULL
),
{covering_steps_cte('http_steps', 'http_base', 'span')},
{rate_cte('http_rates', 'http_steps', 'namespace, workload')},
sums AS (
  SELECT 'cpu' AS resource, namespace, workload, t_us, sum(rate) AS v FROM cpu_rates
  WHERE workload NOT IN ('', 'POD') GROUP BY ALL
  UNION ALL
  SELECT 'memory', namespace, workload, t_us, sum(value) FROM mem_aligned
  WHERE workload NOT IN ('', 'POD') GROUP BY ALL
  UNION ALL
  SELECT 'traffic', namespace, workload, t_us, sum(rate) FROM http_rates GROUP BY ALL
),
wmeans AS (
  SELECT resource, namespace, workload, t_us - (t_us % 300000000) AS b, avg(v) AS v
  FROM sums GROUP BY ALL
),
{grid_fill_cte('wgrid', 'wmeans', 'resource, namespace, workload')}
"""

WORKLOAD_GRID_SQL = f"""
WITH {WORKLOAD_GRID_CTE}
SELECT resource, namespace, workload, make_timestamp(b) AS bucket, value, is_filled FROM wgrid
"""


def _wq(seg: str, q: float) -> str:
    cond = "segment = 'match'" if seg == "match" else "segment = 'normal'"
    return rounded6(
        f"CASE WHEN count(value) FILTER (WHERE {cond}) >= 10 "
        f"THEN quantile_cont(value, {q}) FILTER (WHERE {cond}) ELSE quantile_cont(value, {q}) END"
    )


def _units(x: str) -> str:
    return (
        f"CAST(CASE WHEN {x} IS NULL THEN NULL WHEN resource = 'cpu' THEN greatest(1, floor({x} * 1000.0)) "
        f"ELSE greatest(1, floor({x} / 1048576.0)) END AS BIGINT)"
    )


def _qty(x: str) -> str:
    return f"CAST({_units(x)} AS VARCHAR) || CASE WHEN resource = 'cpu' THEN 'm' ELSE 'Mi' END"


POD_SIZING_SQL = f"""
WITH {WORKLOAD_GRID_CTE},
tagged AS (
  SELECT resource, namespace, workload, value,
         CASE WHEN hour(make_timestamp(b) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Seoul') BETWEEN 12 AND 23
              THEN 'match' ELSE 'normal' END AS segment
  FROM wgrid WHERE resource IN ('cpu', 'memory')
),
stats AS (
  SELECT resource, namespace || '/' || workload AS workload,
         {_wq('match', 0.5)} AS p50, {_wq('match', 0.9)} AS p90, {_wq('match', 0.99)} AS p99,
         {_wq('normal', 0.99)} AS p99_normal,
         count(value) FILTER (WHERE segment = 'match') AS match_samples,
         CASE WHEN count(value) FILTER (WHERE segment = 'match') >= 10 THEN 'match' ELSE 'all' END AS used_segment
  FROM tagged GROUP BY resource, namespace, workload
)
SELECT workload, resource, p50, p90, p99,
       {_qty('p99 * 1.2')} AS recommended_request,
       {_qty('p99 * 2.0')} AS recommended_limit,
       {_qty('p99_normal * 1.2')} AS recommended_request_normal,
       {_qty('p99_normal * 2.0')} AS recommended_limit_normal,
       {_units('p99 * 1.2')} AS request_value,
       {_units('p99 * 2.0')} AS limit_value,
       used_segment, match_samples
FROM stats
"""
