"""Batch jobs as functions of DataFrames: the cost report and its steps,
cost breakdowns, price history, usage quality, replication log and catalog
inventory analytics, sketches, interval jobs and models. Each module with
jobs whose result can be stated in SQL has a ``*_sql`` companion holding
that SQL (DuckDB dialect) for testing."""
