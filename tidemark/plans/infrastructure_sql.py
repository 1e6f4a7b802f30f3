"""Reference SQL (DuckDB dialect) for the node, price and discovery jobs."""

from tidemark.plans.series_sql import CLEAN_SAMPLES_CTE, covering_steps_cte, grid_fill_cte, rate_cte, rounded6, span_cte

AS_OF_CTE = "as_of AS (SELECT max(seen_at) AS t FROM node_inventory)"

LATEST_SNAPSHOT_CTE = f"""{AS_OF_CTE},
ranked AS (
  SELECT i.*, row_number() OVER (PARTITION BY node_name ORDER BY seen_at DESC,
             labels['node.kubernetes.io/instance-type'] DESC NULLS LAST,
             labels['topology.kubernetes.io/zone'] DESC NULLS LAST) AS rn
  FROM node_inventory i, as_of WHERE seen_at <= as_of.t
),
running AS (SELECT r.* FROM ranked r, as_of WHERE rn = 1 AND seen_at > as_of.t - INTERVAL 12 HOUR)"""

SPOT_NODES_CTE = f"""{LATEST_SNAPSHOT_CTE},
spot AS (
  SELECT node_name, labels['node.kubernetes.io/instance-type'] AS instance_type,
         labels['topology.kubernetes.io/zone'] AS zone
  FROM running
  WHERE labels['karpenter.sh/capacity-type'] = 'spot'
    AND coalesce(labels['node.kubernetes.io/instance-type'], '') <> ''
    AND coalesce(labels['topology.kubernetes.io/zone'], '') <> ''
)"""

SPOT_NODES_SQL = f"WITH {SPOT_NODES_CTE} SELECT node_name, instance_type, zone FROM spot"

POOL_ADDRESSES_SQL = f"""
WITH {LATEST_SNAPSHOT_CTE},
members AS (SELECT node_name FROM running WHERE labels['karpenter.sh/nodepool'] = 'spot-worker')
SELECT DISTINCT i.node_name, trim(i.internal_ip) AS internal_ip
FROM node_inventory i, as_of
WHERE i.node_name IN (SELECT node_name FROM members)
  AND i.seen_at > as_of.t - INTERVAL 12 HOUR AND i.seen_at <= as_of.t
  AND i.internal_ip IS NOT NULL AND trim(i.internal_ip) <> ''
"""

CATALOG_CTE = r"""
products AS (
  SELECT product_id, attributes['instanceType'] AS instance_type,
         CASE WHEN json_valid(document) THEN document::JSON END AS doc
  FROM price_products
  WHERE attributes['location'] = 'Asia Pacific (Seoul)' AND attributes['operatingSystem'] = 'Linux'
    AND attributes['tenancy'] = 'Shared' AND attributes['preInstalledSw'] = 'NA'
    AND attributes['capacitystatus'] = 'Used' AND attributes['instanceType'] IS NOT NULL
),
chosen AS (
  SELECT instance_type, min(product_id) AS product_id, arg_min(doc, product_id) AS doc
  FROM products GROUP BY instance_type
),
offers AS (
  SELECT instance_type, product_id, o_i, (doc->'terms'->'OnDemand'->o_key) AS offer FROM (
    SELECT *, unnest(json_keys(doc->'terms'->'OnDemand')) AS o_key,
           generate_subscripts(json_keys(doc->'terms'->'OnDemand'), 1) AS o_i
    FROM chosen)
),
dims AS (
  SELECT instance_type, product_id, o_i, d_i, (offer->'priceDimensions'->d_key->'pricePerUnit'->>'USD') AS usd FROM (
    SELECT *, unnest(json_keys(offer->'priceDimensions')) AS d_key,
           generate_subscripts(json_keys(offer->'priceDimensions'), 1) AS d_i
    FROM offers)
),
first_usd AS (
  SELECT instance_type, arg_min(usd, o_i * 100000 + d_i) AS usd FROM dims
  WHERE usd IS NOT NULL AND usd <> '' GROUP BY instance_type
),
catalog AS (
  SELECT c.instance_type, c.product_id,
         CASE WHEN regexp_full_match(trim(f.usd), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(f.usd) AS DOUBLE) END AS price_usd
  FROM chosen c LEFT JOIN first_usd f USING (instance_type)
)
"""

PRICE_CATALOG_SQL = f"WITH {CATALOG_CTE} SELECT instance_type, product_id, price_usd FROM catalog"

SPOT_PRICE_CTE = r"""
usable AS (
  SELECT instance_type, zone, ts,
         max(CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(trim(price) AS DOUBLE) END) AS price_usd
  FROM spot_price_history, as_of
  WHERE product = 'Linux/UNIX' AND ts <= as_of.t
  GROUP BY instance_type, zone, ts HAVING price_usd IS NOT NULL
),
current_price AS (
  SELECT instance_type, zone, arg_max(price_usd, ts) AS price_usd, max(ts) AS price_ts
  FROM usable GROUP BY instance_type, zone
)
"""

SPOT_PRICE_JOIN_SQL = f"""
WITH {SPOT_NODES_CTE}, {SPOT_PRICE_CTE}
SELECT s.node_name, s.instance_type, s.zone, p.price_usd, p.price_ts
FROM spot s JOIN current_price p USING (instance_type, zone)
"""

ONDEMAND_PRICE_JOIN_SQL = f"""
WITH {SPOT_NODES_CTE}, {CATALOG_CTE}
SELECT s.node_name, s.instance_type, s.zone, c.price_usd FROM spot s LEFT JOIN catalog c USING (instance_type)
"""

SPOT_PRICE_EXPORT_SQL = f"""
WITH {SPOT_NODES_CTE}, {SPOT_PRICE_CTE}, {CATALOG_CTE}
SELECT s.node_name, s.instance_type, s.zone, p.price_usd AS spot_price_usd, c.price_usd AS ondemand_price_usd,
       c.price_usd - p.price_usd AS saving_per_hour
FROM spot s LEFT JOIN current_price p USING (instance_type, zone) LEFT JOIN catalog c USING (instance_type)
"""

CONTAINER_DISCOVERY_SQL = f"""
WITH {CLEAN_SAMPLES_CTE},
now_t AS (SELECT max(ts) AS t FROM metric_samples WHERE metric = 'container_cpu_usage_seconds_total'),
live AS (
  SELECT DISTINCT coalesce(labels['namespace'], '') AS namespace, coalesce(labels['container'], '') AS container
  FROM clean, now_t
  WHERE metric = 'container_cpu_usage_seconds_total' AND ts > now_t.t - INTERVAL 5 MINUTE AND ts <= now_t.t
),
cands AS (
  SELECT label, namespace, unnest(candidates) AS container, generate_subscripts(candidates, 1) AS pos
  FROM workload_targets
),
firsts AS (
  SELECT c.label, arg_min(c.container, c.pos) AS container
  FROM cands c JOIN live l ON c.namespace = l.namespace AND c.container = l.container GROUP BY c.label
)
SELECT t.label, t.namespace, coalesce(f.container, '') AS container, t.report_group
FROM workload_targets t LEFT JOIN firsts f USING (label)
"""


BUSY_RATES_CTE = f"""{CLEAN_SAMPLES_CTE},
{span_cte('span', "'node_cpu_seconds_total'")},
busy_base AS (
  SELECT series_id, epoch_us(ts) AS ts_us, value, coalesce(labels['instance'], '') AS instance FROM clean
  WHERE metric = 'node_cpu_seconds_total' AND value IS NOT NULL AND coalesce(labels['mode'], '') <> 'idle'
),
{covering_steps_cte('busy_steps', 'busy_base', 'span')},
{rate_cte('busy', 'busy_steps', 'instance')}"""

POOL_CPU_CTE = f"""{BUSY_RATES_CTE},
{LATEST_SNAPSHOT_CTE},
members AS (SELECT node_name FROM running WHERE labels['karpenter.sh/nodepool'] = 'spot-worker'),
addr AS (
  SELECT DISTINCT trim(i.internal_ip) || ':9100' AS instance FROM node_inventory i, as_of
  WHERE i.node_name IN (SELECT node_name FROM members)
    AND i.seen_at > as_of.t - INTERVAL 12 HOUR AND i.seen_at <= as_of.t
    AND i.internal_ip IS NOT NULL AND trim(i.internal_ip) <> ''
),
fallback AS (SELECT count(*) = 0 AS used FROM addr),
pool_rows AS (
  SELECT 'spot-worker' AS pool, t_us, sum(rate) AS cores, (SELECT used FROM fallback) AS used_fallback
  FROM busy WHERE (SELECT used FROM fallback) OR instance IN (SELECT instance FROM addr)
  GROUP BY t_us
)"""

POOL_CPU_SQL = f"WITH {POOL_CPU_CTE} SELECT pool, make_timestamp(t_us) AS ts, cores, used_fallback FROM pool_rows"


def _nq(seg: str, q: float) -> str:
    cond = "segment = 'match'"
    return rounded6(
        f"CASE WHEN count(value) FILTER (WHERE {cond}) >= 10 "
        f"THEN quantile_cont(value, {q}) FILTER (WHERE {cond}) ELSE quantile_cont(value, {q}) END"
    )


NODE_SIZING_SQL = f"""
WITH {POOL_CPU_CTE},
pmeans AS (SELECT pool, t_us - (t_us % 300000000) AS b, avg(cores) AS v FROM pool_rows GROUP BY ALL),
{grid_fill_cte('pgrid', 'pmeans', 'pool')},
tagged AS (
  SELECT pool, value,
         CASE WHEN hour(make_timestamp(b) AT TIME ZONE 'UTC' AT TIME ZONE 'Asia/Seoul') BETWEEN 12 AND 23
              THEN 'match' ELSE 'normal' END AS segment
  FROM pgrid
),
stats AS (
  SELECT pool, {_nq('match', 0.5)} AS p50, {_nq('match', 0.9)} AS p90, {_nq('match', 0.95)} AS p95,
         count(value) FILTER (WHERE segment = 'match') AS match_samples,
         CASE WHEN count(value) FILTER (WHERE segment = 'match') >= 10 THEN 'match' ELSE 'all' END AS used_segment
  FROM tagged GROUP BY pool
)
SELECT pool, p50 * 1000.0 AS p50_m, p90 * 1000.0 AS p90_m, p95 * 1000.0 AS p95_m, match_samples,
       (sign(p95 * 1.3) * floor(abs(p95 * 1.3) * 100.0 + 0.5) / 100.0) AS recommended_cores,
       CASE WHEN p95 IS NULL THEN NULL WHEN p95 * 1.3 <= 2.0 THEN '2 cores' WHEN p95 * 1.3 <= 4.0 THEN '4 cores'
            WHEN p95 * 1.3 <= 8.0 THEN '8 cores' ELSE 'needs review' END AS recommended_instance,
       used_segment
FROM stats
"""

LABEL_JOIN_SQL = f"""
WITH {BUSY_RATES_CTE},
{LATEST_SNAPSHOT_CTE},
workers AS (
  SELECT regexp_replace(labels['kubernetes.io/hostname'], '^ip-([0-9]+)-([0-9]+)-([0-9]+)-([0-9]+)$',
                        '\\1.\\2.\\3.\\4') || ':9100' AS instance, count(*) AS n FROM running
  WHERE labels['role'] = 'worker' AND labels['kubernetes.io/hostname'] != '' GROUP BY 1
)
SELECT b.instance, make_timestamp(b.t_us) AS ts, sum(b.rate) AS cores
FROM busy b JOIN workers w ON b.instance = w.instance WHERE w.n = 1 GROUP BY b.instance, b.t_us
"""

PRICE_GAUGES_SQL = f"""
WITH {SPOT_NODES_CTE}, {SPOT_PRICE_CTE}, {CATALOG_CTE},
rows AS (
  SELECT 'spot_realtime_price_usd' AS metric, s.node_name, s.instance_type, s.zone, p.price_usd
  FROM spot s JOIN current_price p USING (instance_type, zone)
  UNION ALL
  SELECT 'ondemand_realtime_price_usd', s.node_name, s.instance_type, s.zone, c.price_usd
  FROM spot s JOIN catalog c USING (instance_type) WHERE c.price_usd IS NOT NULL
)
SELECT metric, node_name, instance_type, zone, price_usd,
       metric || '{{node="' || replace(replace(replace(node_name, '\\', '\\\\'), '"', '\\"'), chr(10), '\\n')
       || '",instance_type="' || replace(replace(replace(instance_type, '\\', '\\\\'), '"', '\\"'), chr(10), '\\n')
       || '",zone="' || replace(replace(replace(zone, '\\', '\\\\'), '"', '\\"'), chr(10), '\\n') || '"}} '
       || CASE WHEN regexp_replace(printf('%.10f', price_usd), '\\.?0+$', '') IN ('', '-') THEN '0'
               ELSE regexp_replace(printf('%.10f', price_usd), '\\.?0+$', '') END AS line
FROM rows
"""

SPOT_SAVINGS_SQL = f"""
WITH {CATALOG_CTE},
span AS (
  SELECT epoch_us(min(ts)) - (epoch_us(min(ts)) % 300000000) AS s0, epoch_us(max(ts)) AS e0 FROM metric_samples
),
u0 AS (SELECT DISTINCT * FROM node_usage WHERE ended_at IS NULL OR ended_at >= started_at),
u1 AS (
  SELECT node_name, greatest(epoch_us(started_at), s0) AS s, least(epoch_us(coalesce(ended_at, make_timestamp(e0))), e0) AS e
  FROM u0, span
),
u2 AS (
  SELECT *, max(e) OVER (PARTITION BY node_name ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM u1 WHERE e > s
),
u3 AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
             OVER (PARTITION BY node_name ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS run
  FROM u2
),
runs AS (SELECT node_name, run, min(s) AS s, max(e) AS e FROM u3 GROUP BY ALL),
snap AS (
  SELECT node_name, labels['node.kubernetes.io/instance-type'] AS instance_type,
         labels['topology.kubernetes.io/zone'] AS zone
  FROM (SELECT *, row_number() OVER (PARTITION BY node_name ORDER BY seen_at DESC,
            labels['node.kubernetes.io/instance-type'] DESC NULLS LAST,
            labels['topology.kubernetes.io/zone'] DESC NULLS LAST) AS rn FROM node_inventory) WHERE rn = 1
),
prices0 AS (
  SELECT instance_type, zone, ts,
         max(CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                  THEN TRY_CAST(trim(price) AS DOUBLE) END) AS price_usd
  FROM spot_price_history WHERE product = 'Linux/UNIX' GROUP BY ALL HAVING price_usd IS NOT NULL
),
prices AS (
  SELECT instance_type, zone, price_usd, epoch_us(ts) AS ps,
         coalesce(epoch_us(lead(ts) OVER (PARTITION BY instance_type, zone ORDER BY ts)), (SELECT e0 FROM span)) AS pe
  FROM prices0
),
pairs AS (
  SELECT r.node_name, (least(r.e, p.pe) - greatest(r.s, p.ps)) / 3.6e9 AS hours, c.price_usd - p.price_usd AS diff
  FROM runs r JOIN snap n USING (node_name)
  JOIN prices p ON p.instance_type = n.instance_type AND p.zone = n.zone AND p.ps < r.e AND p.pe > r.s
  JOIN catalog c ON c.instance_type = n.instance_type
  WHERE c.price_usd IS NOT NULL AND p.pe > p.ps
),
used AS (SELECT node_name, sum(e - s) / 3.6e9 AS used_hours FROM runs GROUP BY ALL),
priced AS (SELECT node_name, sum(hours) AS priced_hours, sum(hours * diff) AS savings_usd FROM pairs GROUP BY ALL),
nodes AS (SELECT DISTINCT node_name FROM node_usage)
SELECT n.node_name, s.instance_type, s.zone, coalesce(u.used_hours, 0.0) AS used_hours,
       coalesce(p.priced_hours, 0.0) AS priced_hours,
       coalesce(u.used_hours, 0.0) - coalesce(p.priced_hours, 0.0) AS unpriced_hours,
       coalesce(p.savings_usd, 0.0) AS savings_usd
FROM nodes n LEFT JOIN snap s USING (node_name) LEFT JOIN used u USING (node_name) LEFT JOIN priced p USING (node_name)
"""
