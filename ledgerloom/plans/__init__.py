"""Jobs with side effects: catalog replication and the scheduled jobs that
keep tables current (weekly report table, incremental load, daily merge,
ingestion)."""
