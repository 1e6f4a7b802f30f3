"""Reference SQL (DuckDB dialect) for the range-document jobs."""

DOCS_CTE = r"""
docs AS (
  SELECT doc_id, fetched_at,
         CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS j
  FROM range_docs
),
matrix AS (
  SELECT doc_id, j FROM docs
  WHERE j IS NOT NULL AND (j->>'status') = 'success' AND (j->'data'->>'resultType') = 'matrix'
),
series AS (
  SELECT doc_id, i AS series_pos, j->'data'->'result'->(i::INTEGER) AS s
  FROM (SELECT doc_id, j, unnest(range(CAST(coalesce(json_array_length(j->'data'->'result'), 0) AS BIGINT))) AS i FROM matrix)
),
points AS (
  SELECT doc_id, series_pos, k AS sample_pos, s, s->'values'->(k::INTEGER) AS p
  FROM (SELECT doc_id, series_pos, s, unnest(range(CAST(coalesce(json_array_length(s->'values'), 0) AS BIGINT))) AS k FROM series)
),
typed AS (
  SELECT doc_id, series_pos, sample_pos,
         coalesce(CAST(s->'metric' AS MAP(VARCHAR, VARCHAR)), MAP {}) AS metric,
         TRY_CAST((p->>0) AS DOUBLE) AS t,
         CASE WHEN regexp_full_match(trim((p->>1)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim((p->>1)) AS DOUBLE) END AS v0
  FROM points WHERE json_array_length(p) = 2
)
"""

MATRIX_SAMPLES_SQL = f"""
WITH {DOCS_CTE}
SELECT doc_id, CAST(series_pos AS INTEGER) AS series_pos, CAST(sample_pos AS INTEGER) AS sample_pos, metric,
       make_timestamp(CAST(round(t * 1e6) AS BIGINT)) AS ts,
       CASE WHEN isnan(v0) OR isinf(v0) THEN NULL ELSE v0 END AS value
FROM typed WHERE t IS NOT NULL AND NOT isnan(t) AND abs(t) < 1e12
"""

FIRST_SERIES_SQL = f"""
WITH {DOCS_CTE},
first_points AS (
  SELECT doc_id, sample_pos, make_timestamp(CAST(round(t * 1e6) AS BIGINT)) AS ts,
         CASE WHEN isnan(v0) OR isinf(v0) THEN NULL ELSE v0 END AS value
  FROM typed WHERE series_pos = 0 AND t IS NOT NULL AND NOT isnan(t) AND abs(t) < 1e12
)
SELECT doc_id, ts, arg_max(value, sample_pos) AS value FROM first_points GROUP BY doc_id, ts
"""

DOCUMENT_AUDIT_SQL = f"""
WITH {DOCS_CTE}
SELECT doc_id, fetched_at,
       CASE WHEN j IS NULL THEN 'unreadable'
            WHEN coalesce((j->>'status'), '') <> 'success' THEN 'failed'
            WHEN coalesce(json_array_length(j->'data'->'result'), 0) = 0 THEN 'no_series'
            ELSE 'ok' END AS verdict,
       CAST(coalesce(json_array_length(j->'data'->'result'), 0) AS INTEGER) AS series_count,
       CAST(coalesce((SELECT sum(coalesce(json_array_length(x->'values'), 0))
                      FROM (SELECT unnest(CAST(j->'data'->'result' AS JSON[])) AS x)), 0) AS BIGINT) AS sample_count,
       CASE WHEN j IS NOT NULL AND coalesce((j->>'status'), '') <> 'success' THEN (j->>'error') END AS error,
       (j->'meta'->>'query') AS meta_query,
       (j->'meta'->>'step') AS meta_step,
       (j->'meta'->>'start') AS meta_start,
       (j->'meta'->>'end') AS meta_end,
       (j->'meta'->>'purpose') AS meta_purpose,
       CAST(coalesce(json_array_length(j->'meta'->'matches'), 0) AS INTEGER) AS match_count
FROM docs
"""
