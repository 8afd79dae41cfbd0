"""Reference SQL (DuckDB dialect) for the scheduled jobs: what their tables
hold after running over the whole input at the default parameters."""

from ..operators.cost_sql import COST_REPORT_BACKFILL_SQL

WEEKLY_COST_REPORT_JOB_SQL = COST_REPORT_BACKFILL_SQL

INCREMENTAL_USAGE_LOAD_SQL = """
SELECT DISTINCT record_id, workspace_id, sku_name, usage_start_time, usage_end_time,
       usage_quantity, record_type, ingestion_time
FROM usage_records
"""

UPSERT_DAILY_USAGE_SQL = """
WITH r AS (SELECT DISTINCT record_id, usage_date, workspace_id, sku_name, usage_quantity
           FROM usage_records WHERE usage_date IS NOT NULL)
SELECT usage_date, workspace_id, sku_name, count(*) AS records,
       CAST(sum(usage_quantity) AS DECIMAL(28,6)) AS quantity
FROM r GROUP BY usage_date, workspace_id, sku_name
"""

INGEST_USAGE_RECORDS_SQL = """
SELECT DISTINCT record_id, workspace_id, sku_name, usage_start_time, usage_end_time, usage_unit,
       usage_quantity, record_type, ingestion_time
FROM usage_records
WHERE workspace_id IS NOT NULL AND usage_start_time IS NOT NULL AND usage_end_time IS NOT NULL
  AND usage_quantity IS NOT NULL AND usage_end_time > usage_start_time
  AND usage_unit IN ('DBU', 'GB', 'GB_MONTH')
"""

TABLE_SCAN_SQL = "SELECT * FROM usage_records"
