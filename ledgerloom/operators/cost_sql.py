"""Reference SQL (DuckDB dialect) for the cost report family.

Each constant restates what one job returns, at its documented default
parameters, over tables registered as views under their own names. Tests
run them on DuckDB and compare with the Spark jobs row for row.
"""

LATEST_PRICES_SQL = """
SELECT price_start_time, sku_name, currency_code, pricing."default" AS price
FROM (SELECT *, rank() OVER (PARTITION BY sku_name ORDER BY price_start_time DESC NULLS LAST) AS rk
      FROM list_prices)
WHERE rk = 1
"""

RECENT_USAGE_SQL = """
SELECT record_id, workspace_id, sku_name, billing_origin_product, usage_unit, usage_quantity,
       usage_start_time, usage_end_time
FROM usage_records
WHERE usage_start_time > TIMESTAMPTZ '2024-03-22 00:00:00+00'
  AND usage_end_time < TIMESTAMPTZ '2024-03-29 06:00:00+00'
"""

WORKSPACE_USAGE_SQL = """
SELECT record_id, workspace_id, sku_name, usage_quantity, usage_start_time, usage_end_time
FROM usage_records
WHERE workspace_id IN (SELECT workspace_id FROM workspaces ORDER BY workspace_id LIMIT 10)
"""

PRICED_USAGE_SQL = """
WITH latest AS (""" + LATEST_PRICES_SQL + """)
SELECT u.record_id, u.workspace_id, u.sku_name, u.usage_quantity, p.currency_code, p.price,
       CAST(CAST(u.usage_quantity AS DECIMAL(38,6)) * p.price AS DECIMAL(38,12)) AS usage_cost
FROM usage_records u LEFT JOIN latest p ON u.sku_name = p.sku_name
"""

USAGE_TOTALS_SQL = """
WITH priced AS (
  SELECT u.*, p.currency_code, p.price,
         CAST(u.usage_quantity AS DECIMAL(38,6)) * p.price AS usage_cost
  FROM usage_records u LEFT JOIN (""" + LATEST_PRICES_SQL + """) p ON u.sku_name = p.sku_name)
SELECT workspace_id, sku_name, billing_origin_product, usage_unit, currency_code, price,
       CAST(sum(usage_quantity) AS DECIMAL(28,6)) AS total_quantity,
       CAST(sum(usage_cost) AS DECIMAL(38,12)) AS total_cost
FROM priced
GROUP BY workspace_id, sku_name, billing_origin_product, usage_unit, currency_code, price
"""

COST_REPORT_SQL = """
WITH latest AS (""" + LATEST_PRICES_SQL + """),
win AS (
  SELECT * FROM usage_records
  WHERE usage_start_time > TIMESTAMPTZ '2024-03-22 00:00:00+00'
    AND usage_end_time < TIMESTAMPTZ '2024-03-29 06:00:00+00')
SELECT workspace_id, u.sku_name, billing_origin_product,
       CAST(round(sum(usage_quantity), 2) AS DECIMAL(38,2)) AS usage_quantity,
       usage_unit,
       CAST(round(sum(CAST(usage_quantity AS DECIMAL(38,6)) * price), 2) AS DECIMAL(38,2)) AS usage_cost,
       currency_code,
       CAST(round(price, 2) AS DECIMAL(38,2)) AS cost_per_dbu
FROM win u LEFT JOIN latest p ON u.sku_name = p.sku_name
GROUP BY workspace_id, u.sku_name, billing_origin_product, usage_unit, currency_code, price
ORDER BY usage_cost DESC NULLS LAST
"""

COST_REPORT_BACKFILL_SQL = """
WITH latest AS (""" + LATEST_PRICES_SQL + """),
runs AS (
  SELECT CAST(r AS TIMESTAMPTZ) AS run_at
  FROM generate_series(TIMESTAMPTZ '2024-01-05 06:00:00+00', TIMESTAMPTZ '2024-03-29 06:00:00+00',
                       INTERVAL 7 DAY) AS t(r)),
win AS (
  SELECT r.run_at, u.*
  FROM usage_records u JOIN runs r
    ON u.usage_start_time > CAST(CAST(r.run_at AS DATE) - INTERVAL 7 DAY AS TIMESTAMPTZ)
   AND u.usage_end_time < r.run_at)
SELECT run_at, workspace_id, u.sku_name, billing_origin_product,
       CAST(round(sum(usage_quantity), 2) AS DECIMAL(38,2)) AS usage_quantity,
       usage_unit,
       CAST(round(sum(CAST(usage_quantity AS DECIMAL(38,6)) * price), 2) AS DECIMAL(38,2)) AS usage_cost,
       currency_code,
       CAST(round(price, 2) AS DECIMAL(38,2)) AS cost_per_dbu
FROM win u LEFT JOIN latest p ON u.sku_name = p.sku_name
GROUP BY run_at, workspace_id, u.sku_name, billing_origin_product, usage_unit, currency_code, price
"""
