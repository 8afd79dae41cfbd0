"""Reference SQL (DuckDB dialect) for the usage quality jobs, at their
default parameters (weekly runs on Fridays 06:00 UTC from 2024-01-05 to
2024-04-05; idle cut-off 2024-04-01)."""

UNPRICED_USAGE_SQL = """
SELECT sku_name, count(*) AS usage_rows, count(DISTINCT workspace_id) AS workspaces,
       CAST(sum(usage_quantity) AS DECIMAL(28,6)) AS total_quantity,
       min(usage_start_time) AS first_start, max(usage_end_time) AS last_end
FROM usage_records u
WHERE NOT EXISTS (SELECT 1 FROM list_prices p WHERE p.sku_name = u.sku_name)
GROUP BY sku_name
"""

UNUSED_PRICES_SQL = """
SELECT sku_name, count(*) AS price_rows, count(DISTINCT currency_code) AS currencies,
       max(price_start_time) AS newest_start
FROM list_prices p
WHERE NOT EXISTS (SELECT 1 FROM usage_records u WHERE u.sku_name = p.sku_name)
GROUP BY sku_name
"""

DEDUP_USAGE_RECORDS_SQL = """
SELECT record_id, any_value(workspace_id), any_value(sku_name), any_value(usage_start_time),
       any_value(usage_end_time), any_value(usage_quantity), any_value(ingestion_time),
       count(*) AS copies
FROM usage_records GROUP BY record_id
"""

USAGE_QUALITY_REPORT_SQL = """
WITH f AS (
  SELECT u.*,
         u.workspace_id IS NOT NULL
           AND u.workspace_id NOT IN (SELECT workspace_id FROM workspaces
                                      WHERE workspace_id IS NOT NULL) AS unknown_ws,
         NOT EXISTS (SELECT 1 FROM list_prices p WHERE p.sku_name = u.sku_name) AS unpriced
  FROM usage_records u),
n AS (SELECT count(*) AS total FROM usage_records),
c AS (
  SELECT 'null_workspace' AS check_name, count(*) FILTER (WHERE workspace_id IS NULL) AS k FROM f
  UNION ALL SELECT 'null_start', count(*) FILTER (WHERE usage_start_time IS NULL) FROM f
  UNION ALL SELECT 'null_end', count(*) FILTER (WHERE usage_end_time IS NULL) FROM f
  UNION ALL SELECT 'null_quantity', count(*) FILTER (WHERE usage_quantity IS NULL) FROM f
  UNION ALL SELECT 'end_before_start', count(*) FILTER (WHERE usage_end_time < usage_start_time) FROM f
  UNION ALL SELECT 'negative_quantity', count(*) FILTER (WHERE usage_quantity < 0) FROM f
  UNION ALL SELECT 'extra_copy', count(*) - count(DISTINCT record_id) FROM f
  UNION ALL SELECT 'unknown_workspace', count(*) FILTER (WHERE unknown_ws) FROM f
  UNION ALL SELECT 'unpriced_sku', count(*) FILTER (WHERE unpriced) FROM f
  UNION ALL SELECT 'late_arrival',
            count(*) FILTER (WHERE ingestion_time > usage_end_time + INTERVAL 24 HOUR) FROM f)
SELECT check_name, CAST(k AS BIGINT) AS failing_rows,
       CAST(k AS DOUBLE) / CAST(total AS DOUBLE) AS failing_share
FROM c, n
"""

_RUNS = """
runs AS (SELECT r AS run_at FROM generate_series(TIMESTAMPTZ '2024-01-05 06:00:00+00',
                                                 TIMESTAMPTZ '2024-04-05 06:00:00+00',
                                                 INTERVAL 7 DAY) AS t(r)),
recs AS (SELECT record_id, any_value(workspace_id) AS workspace_id,
                any_value(usage_start_time) AS s, any_value(usage_end_time) AS e,
                any_value(usage_quantity) AS q, any_value(ingestion_time) AS ingested
         FROM usage_records GROUP BY record_id),
member AS (SELECT recs.record_id, runs.run_at FROM recs JOIN runs
             ON recs.s > CAST(CAST(runs.run_at AS DATE) - INTERVAL 7 DAY AS TIMESTAMPTZ)
            AND recs.e < runs.run_at)
"""

LATE_USAGE_REPORT_SQL = "WITH " + _RUNS + """,
first_run AS (SELECT record_id, min(run_at) AS run_at FROM member GROUP BY record_id)
SELECT f.run_at, count(*) AS late_records, CAST(sum(r.q) AS DECIMAL(28,6)) AS late_quantity,
       count(DISTINCT r.workspace_id) AS workspaces
FROM first_run f JOIN recs r ON f.record_id = r.record_id
WHERE r.ingested >= f.run_at
GROUP BY f.run_at
"""

USAGE_MISSED_BY_WEEKLY_REPORTS_SQL = "WITH " + _RUNS + """
SELECT r.record_id, r.workspace_id, r.s AS usage_start_time, r.e AS usage_end_time,
       r.q AS quantity,
       CAST((SELECT count(*) FROM member m WHERE m.record_id = r.record_id) AS INTEGER) AS reports
FROM recs r
WHERE r.s IS NOT NULL AND r.e IS NOT NULL
  AND (SELECT count(*) FROM member m WHERE m.record_id = r.record_id) <> 1
"""

IDLE_WORKSPACES_SQL = """
WITH l AS (SELECT workspace_id, max(usage_start_time) AS last_usage FROM usage_records
           WHERE usage_start_time < TIMESTAMPTZ '2024-04-01 00:00:00+00' GROUP BY workspace_id)
SELECT w.workspace_id, w.workspace_name, l.last_usage,
       CAST(floor((epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(l.last_usage))
                  / 86400000000) AS INTEGER) AS idle_days
FROM workspaces w LEFT JOIN l ON w.workspace_id = l.workspace_id
WHERE w.status = 'RUNNING'
  AND NOT EXISTS (SELECT 1 FROM usage_records u
                  WHERE u.workspace_id = w.workspace_id
                    AND u.usage_start_time >= TIMESTAMPTZ '2024-03-02 00:00:00+00'
                    AND u.usage_start_time < TIMESTAMPTZ '2024-04-01 00:00:00+00')
"""

UNIT_MISMATCH_SQL = """
WITH ranked AS (SELECT *, rank() OVER (PARTITION BY sku_name
                                       ORDER BY price_start_time DESC NULLS LAST) AS rk
                FROM list_prices),
units AS (SELECT DISTINCT sku_name, usage_unit AS price_unit FROM ranked WHERE rk = 1)
SELECT u.sku_name, u.usage_unit, n.price_unit, count(*) AS usage_rows,
       CAST(sum(u.usage_quantity) AS DECIMAL(28,6)) AS quantity
FROM usage_records u JOIN units n ON u.sku_name = n.sku_name
WHERE u.usage_unit IS DISTINCT FROM n.price_unit
GROUP BY 1, 2, 3
"""
