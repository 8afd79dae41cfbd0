"""ledgerloom: usage cost reporting and catalog replication on Apache Spark.

The package prices metered usage against list prices and reports cost by
workspace, product, SKU, user, tag and time; it also clones or copies whole
catalogs, or a chosen list of tables, into managed tables with a report of
what happened to each table, and analyses the replication event log.

Everything is written against the DataFrame API so Catalyst can push filters
and column selections into the Parquet scans, plan broadcast or sort-merge
joins from table statistics, and aggregate partially before each shuffle.

Sub-packages:

* ``sources``   - reading billing tables, catalog names, staged table writes.
* ``functions`` - column expressions shared by many jobs (money, schedule,
                  tags, names).
* ``operators`` - the batch jobs, each a function of DataFrames.
* ``plans``     - multi-step jobs with side effects: replication, scheduled
                  report tables, incremental loads, merges.
* ``streaming`` - Structured Streaming versions of the live-feed jobs.
* ``runners``   - one ``(spark, folder)`` entry point per job that reads the
                  standard tables from a folder of Parquet files.
"""

__version__ = "0.1.0"
