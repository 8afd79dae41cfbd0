"""Declared schemas of the billing and replication tables.

Streaming sources and raw-file ingestion need a schema up front (no
inference on a live feed), and batch reads use them to fail fast when a
delivered file drifts from the declared layout.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)

USAGE_METADATA = T.StructType([
    T.StructField("cluster_id", T.StringType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("job_run_id", T.LongType()),
    T.StructField("warehouse_id", T.StringType()),
    T.StructField("notebook_id", T.LongType()),
])

USAGE_RECORDS = T.StructType([
    T.StructField("record_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("workspace_id", T.StringType()),
    T.StructField("sku_name", T.StringType()),
    T.StructField("cloud", T.StringType()),
    T.StructField("usage_start_time", T.TimestampType()),
    T.StructField("usage_end_time", T.TimestampType()),
    T.StructField("usage_date", T.DateType()),
    T.StructField("usage_unit", T.StringType()),
    T.StructField("usage_quantity", MONEY),
    T.StructField("billing_origin_product", T.StringType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("ingestion_time", T.TimestampType()),
    T.StructField("usage_metadata", USAGE_METADATA),
    T.StructField("identity_metadata", T.StructType([T.StructField("run_as", T.StringType())])),
    T.StructField("custom_tags", T.ArrayType(T.StringType())),
])

LIST_PRICES = T.StructType([
    T.StructField("sku_name", T.StringType()),
    T.StructField("cloud", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("usage_unit", T.StringType()),
    T.StructField("price_start_time", T.TimestampType()),
    T.StructField("price_end_time", T.TimestampType()),
    T.StructField("pricing", T.StructType([
        T.StructField("default", MONEY),
        T.StructField("promotional", MONEY),
    ])),
])

WORKSPACES = T.StructType([
    T.StructField("workspace_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("workspace_name", T.StringType()),
    T.StructField("cloud", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("create_time", T.TimestampType()),
    T.StructField("monthly_budget", MONEY),
    T.StructField("budget_currency", T.StringType()),
])

CATALOG_TABLES = T.StructType([
    T.StructField("table_id", T.LongType()),
    T.StructField("table_catalog", T.StringType()),
    T.StructField("table_schema", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("table_type", T.StringType()),
    T.StructField("data_source_format", T.StringType()),
    T.StructField("table_owner", T.StringType()),
    T.StructField("comment", T.StringType()),
    T.StructField("partition_columns", T.ArrayType(T.StringType())),
    T.StructField("estimated_rows", T.LongType()),
    T.StructField("created", T.TimestampType()),
    T.StructField("last_altered", T.TimestampType()),
    T.StructField("listed_at", T.TimestampType()),
])

TABLE_COLUMNS = T.StructType([
    T.StructField("table_id", T.LongType()),
    T.StructField("side", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("ordinal_position", T.IntegerType()),
    T.StructField("data_type", T.StringType()),
    T.StructField("is_nullable", T.BooleanType()),
    T.StructField("comment", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])

COPY_MANIFEST = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("manifest_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("source_catalog", T.StringType()),
    T.StructField("source_schema", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("target_catalog", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

COPY_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("table_id", T.LongType()),
    T.StructField("target_catalog", T.StringType()),
    T.StructField("target_schema", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("error_message", T.StringType()),
])

SCHEMAS = {
    "usage_records": USAGE_RECORDS,
    "list_prices": LIST_PRICES,
    "workspaces": WORKSPACES,
    "catalog_tables": CATALOG_TABLES,
    "table_columns": TABLE_COLUMNS,
    "copy_manifest": COPY_MANIFEST,
    "copy_events": COPY_EVENTS,
}
