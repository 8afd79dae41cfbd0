"""Output schemas of every entry point: column names, order and types are
part of each job's interface."""

import pytest

from ledgerloom import runners

EXPECTED = {
    'approx_distinct_users_per_workspace':
        'struct<workspace_id:string,distinct_users:bigint>',
    'approx_heavy_hitter_workspaces':
        'struct<workspace_id:string,records:bigint>',
    'approx_quantity_percentiles':
        'struct<sku_name:string,n:bigint,p50:decimal(18,6),p90:decimal(18,6),p99:decimal(18,6)>',
    'catalog_copy_plan':
        'struct<table_id:bigint,source_catalog:string,source_schema:string,table_name:string,target_catalog:string,target_schema:string,target_table:string>',
    'catalog_inventory_summary':
        'struct<table_catalog:string,table_schema:string,table_type:string,tables:bigint,formats:bigint,partitioned:bigint,estimated_rows:bigint,newest_change:timestamp>',
    'cluster_uptime_sessions':
        'struct<cluster_id:string,session_start:timestamp,session_end:timestamp,records:bigint,hours:double>',
    'copy_activity_by_day':
        'struct<day:date,job_name:string,runs:bigint,copied:bigint,failed:bigint,skipped:bigint,rows_written:bigint>',
    'copy_duration_by_table':
        'struct<run_id:bigint,table_id:bigint,job_name:string,started_at:timestamp,copied_at:timestamp,seconds:double,rows_written:bigint>',
    'copy_throughput_by_table_size':
        'struct<size_from:bigint,copies:bigint,tables:bigint,untimed_copies:bigint,rows_written:bigint,seconds:double,rows_per_second:double>',
    'copy_failure_summary':
        'struct<job_name:string,error_class:string,failures:bigint,tables:bigint,runs:bigint,first_seen:timestamp,last_seen:timestamp>',
    'copy_retry_outcomes':
        'struct<job_name:string,table_id:bigint,failed_runs:bigint,first_failed_at:timestamp,last_failed_at:timestamp,copied_after_at:timestamp,recovered:boolean>',
    'copy_run_status':
        'struct<run_id:bigint,job_name:string,started_at:timestamp,ended_at:timestamp,started:bigint,copied:bigint,failed:bigint,skipped:bigint,rows_written:bigint,unfinished:bigint,outcome:string>',
    'cost_anomalies':
        'struct<workspace_id:string,usage_date:date,cost:double,baseline_mean:double,baseline_std:double,z:double>',
    'budget_forecast_breach':
        'struct<workspace_id:string,month:date,monthly_budget:decimal(18,6),month_to_date_cost:decimal(38,2),daily_rate:double,projected_cost:double,projected_used:double>',
    'cost_by_cloud_region':
        'struct<cloud:string,region:string,workspaces:bigint,records:bigint,cost:decimal(38,2)>',
    'cost_by_job':
        'struct<job_id:bigint,currency_code:string,runs:bigint,workspaces:bigint,quantity:decimal(38,2),cost:decimal(38,2),first_start:timestamp,last_end:timestamp>',
    'cost_by_product_rollup':
        'struct<currency_code:string,level:int,billing_origin_product:string,workspace_id:string,quantity:decimal(38,2),cost:decimal(38,2)>',
    'cost_by_tag':
        'struct<team:string,records:bigint,quantity:decimal(38,2),cost:decimal(38,2)>',
    'cost_by_run_as_and_product':
        'struct<run_as:string,billing_origin_product:string,records:bigint,workspaces:bigint,quantity:decimal(38,2),cost:decimal(38,2)>',
    'cost_by_user':
        'struct<run_as:string,records:bigint,workspaces:bigint,cost:decimal(38,2)>',
    'cost_report':
        'struct<workspace_id:string,sku_name:string,billing_origin_product:string,usage_quantity:decimal(38,2),usage_unit:string,usage_cost:decimal(38,2),currency_code:string,cost_per_dbu:decimal(38,2)>',
    'cost_report_backfill':
        'struct<run_at:timestamp,workspace_id:string,sku_name:string,billing_origin_product:string,usage_quantity:decimal(38,2),usage_unit:string,usage_cost:decimal(38,2),currency_code:string,cost_per_dbu:decimal(38,2)>',
    'cost_report_repricing_gap':
        'struct<workspace_id:string,week_start:date,report_cost:decimal(38,2),time_of_use_cost:decimal(38,2),gap:decimal(38,2)>',
    'cost_share_by_workspace':
        'struct<workspace_id:string,cost:decimal(38,2),share:double,cumulative_share:double>',
    'cost_week_over_week':
        'struct<workspace_id:string,week_start:date,cost:decimal(38,2),prev_cost:decimal(38,2),change:decimal(38,2)>',
    'daily_cost_by_workspace':
        'struct<usage_date:date,workspace_id:string,currency_code:string,records:bigint,quantity:decimal(38,2),cost:decimal(38,2)>',
    'daily_cost_forecast':
        'struct<workspace_id:string,forecast_date:date,predicted_cost:double>',
    'dedup_usage_records':
        'struct<record_id:string,workspace_id:string,sku_name:string,usage_start_time:timestamp,usage_end_time:timestamp,usage_quantity:decimal(18,6),ingestion_time:timestamp,copies:bigint>',
    'idle_workspaces':
        'struct<workspace_id:string,workspace_name:string,last_usage:timestamp,idle_days:int>',
    'incremental_usage_load':
        'struct<record_id:string,workspace_id:string,sku_name:string,usage_start_time:timestamp,usage_end_time:timestamp,usage_quantity:decimal(18,6),record_type:string,ingestion_time:timestamp>',
    'ingest_usage_records':
        'struct<record_id:string,workspace_id:string,sku_name:string,usage_start_time:timestamp,usage_end_time:timestamp,usage_unit:string,usage_quantity:decimal(18,6),record_type:string,ingestion_time:timestamp>',
    'late_usage_report':
        'struct<run_at:timestamp,late_records:bigint,late_quantity:decimal(28,6),workspaces:bigint>',
    'latest_copy_status':
        'struct<table_id:bigint,last_status:string,last_event_time:timestamp,last_run_id:bigint,last_success_time:timestamp,last_rows_written:bigint,failures:bigint>',
    'latest_prices':
        'struct<price_start_time:timestamp,sku_name:string,currency_code:string,price:decimal(18,6)>',
    'manifest_copy_plan':
        'struct<entry_id:bigint,manifest_name:string,step:int,source_catalog:string,source_schema:string,table_name:string,target_catalog:string,target_schema:string,target_table:string,mapped:boolean>',
    'manifest_validation':
        'struct<entry_id:bigint,manifest_name:string,issues:array<string>>',
    'month_to_date_cost':
        'struct<workspace_id:string,usage_date:date,daily_cost:decimal(38,2),month_to_date:decimal(38,2)>',
    'overlapping_usage_records':
        'struct<cluster_id:string,sku_name:string,record_id_a:string,record_id_b:string,overlap_seconds:bigint>',
    'price_changes':
        'struct<sku_name:string,currency_code:string,changed_at:timestamp,old_price:decimal(18,6),new_price:decimal(18,6),pct_change:double>',
    'price_validity_intervals':
        'struct<sku_name:string,currency_code:string,price:decimal(18,6),valid_from:timestamp,valid_to:timestamp>',
    'priced_usage':
        'struct<record_id:string,workspace_id:string,sku_name:string,usage_quantity:decimal(18,6),currency_code:string,price:decimal(18,6),usage_cost:decimal(38,12)>',
    'product_mix_by_workspace':
        'struct<workspace_id:string,jobs:decimal(28,6),sql:decimal(28,6),interactive:decimal(28,6),pipelines:decimal(28,6),model_serving:decimal(28,6),storage:decimal(28,6),networking:decimal(28,6)>',
    'recent_usage':
        'struct<record_id:string,workspace_id:string,sku_name:string,billing_origin_product:string,usage_unit:string,usage_quantity:decimal(18,6),usage_start_time:timestamp,usage_end_time:timestamp>',
    'replication_lag_by_catalog':
        'struct<table_catalog:string,copied_tables:bigint,stale_tables:bigint,max_lag_hours:double,mean_lag_hours:double>',
    'resume_copy_plan':
        'struct<run_id:bigint,table_id:bigint,job_name:string,table_catalog:string,table_schema:string,table_name:string,target_catalog:string,target_schema:string>',
    'schema_drift':
        'struct<table_id:bigint,column_name:string,change:string,source_type:string,target_type:string>',
    'stale_replicas':
        'struct<table_id:bigint,table_catalog:string,table_schema:string,table_name:string,last_altered:timestamp,last_copied_at:timestamp,lag_hours:double>',
    'table_scan':
        'struct<record_id:string,account_id:string,workspace_id:string,sku_name:string,cloud:string,usage_start_time:timestamp,usage_end_time:timestamp,usage_date:date,usage_unit:string,usage_quantity:decimal(18,6),billing_origin_product:string,record_type:string,ingestion_time:timestamp,usage_metadata:struct<cluster_id:string,job_id:bigint,job_run_id:bigint,warehouse_id:string,notebook_id:bigint>,identity_metadata:struct<run_as:string>,custom_tags:array<string>>',
    'target_name_collisions':
        'struct<table_id:bigint,table_catalog:string,table_schema:string,table_name:string,target_key:string,sources:bigint>',
    'sku_cost_week_over_week':
        'struct<sku_name:string,week_start:date,records:bigint,quantity:decimal(38,2),cost:decimal(38,2),prev_quantity:decimal(38,2),prev_cost:decimal(38,2),cost_change:decimal(38,2)>',
    'top_skus_per_workspace':
        'struct<workspace_id:string,sku_name:string,rank:int,cost:decimal(38,2)>',
    'unit_mismatch':
        'struct<sku_name:string,usage_unit:string,price_unit:string,usage_rows:bigint,quantity:decimal(28,6)>',
    'unpriced_usage':
        'struct<sku_name:string,usage_rows:bigint,workspaces:bigint,total_quantity:decimal(28,6),first_start:timestamp,last_end:timestamp>',
    'unused_prices':
        'struct<sku_name:string,price_rows:bigint,currencies:bigint,newest_start:timestamp>',
    'upsert_daily_usage':
        'struct<usage_date:date,workspace_id:string,sku_name:string,records:bigint,quantity:decimal(28,6)>',
    'usage_cost_at_time_of_use':
        'struct<record_id:string,sku_name:string,usage_start_time:timestamp,usage_quantity:decimal(18,6),price_start_time:timestamp,price:decimal(18,6),cost:decimal(38,12)>',
    'usage_missed_by_weekly_reports':
        'struct<record_id:string,workspace_id:string,usage_start_time:timestamp,usage_end_time:timestamp,quantity:decimal(18,6),reports:int>',
    'usage_quality_report':
        'struct<check_name:string,failing_rows:bigint,failing_share:double>',
    'usage_totals':
        'struct<workspace_id:string,sku_name:string,billing_origin_product:string,usage_unit:string,currency_code:string,price:decimal(18,6),total_quantity:decimal(28,6),total_cost:decimal(38,12)>',
    'weekly_cost_report_job':
        'struct<run_at:timestamp,workspace_id:string,sku_name:string,billing_origin_product:string,usage_quantity:decimal(38,2),usage_unit:string,usage_cost:decimal(38,2),currency_code:string,cost_per_dbu:decimal(38,2)>',
    'workspace_budget_status':
        'struct<workspace_id:string,month:date,monthly_budget:decimal(18,6),cost:decimal(38,2),used:double,over_budget:boolean>',
    'workspace_cost_with_names':
        'struct<workspace_id:string,workspace_name:string,account_id:string,status:string,usd_cost:decimal(38,2),known:boolean>',
    'workspace_usage':
        'struct<record_id:string,workspace_id:string,sku_name:string,usage_quantity:decimal(18,6),usage_start_time:timestamp,usage_end_time:timestamp>',
    'workspace_usage_clusters':
        'struct<workspace_id:string,cluster:int,distance:double>',
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_output_schema(spark, sf001, name):
    assert getattr(runners, name)(spark, sf001).schema.simpleString() == EXPECTED[name]
