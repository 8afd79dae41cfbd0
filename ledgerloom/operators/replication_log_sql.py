"""Reference SQL (DuckDB dialect) for the replication log and catalog
inventory jobs, at their default parameters."""

_EVENTS = """
ev AS (SELECT event_id, any_value(run_id) AS run_id, any_value(job_name) AS job_name,
              any_value(table_id) AS table_id, any_value(target_catalog) AS target_catalog,
              any_value(target_schema) AS target_schema, any_value(event_type) AS event_type,
              any_value(event_time) AS event_time, any_value(rows_written) AS rows_written,
              any_value(error_message) AS error_message
       FROM copy_events GROUP BY event_id)
"""

COPY_RUN_STATUS_SQL = "WITH " + _EVENTS + """,
r AS (SELECT run_id, min(job_name) AS job_name, min(event_time) AS started_at,
             max(event_time) AS ended_at,
             count(*) FILTER (WHERE event_type = 'started') AS started,
             count(*) FILTER (WHERE event_type = 'copied') AS copied,
             count(*) FILTER (WHERE event_type = 'failed') AS failed,
             count(*) FILTER (WHERE event_type = 'skipped') AS skipped,
             CAST(coalesce(sum(rows_written) FILTER (WHERE event_type = 'copied'), 0) AS BIGINT)
               AS rows_written
      FROM ev GROUP BY run_id)
SELECT *, started - copied - failed AS unfinished,
       CASE WHEN started - copied - failed > 0 THEN 'stopped'
            WHEN failed > 0 THEN 'failed' ELSE 'succeeded' END AS outcome
FROM r
"""

LATEST_COPY_STATUS_SQL = "WITH " + _EVENTS + """,
o AS (SELECT *, row_number() OVER (PARTITION BY table_id ORDER BY event_time DESC, event_id DESC) AS rn
      FROM ev WHERE table_id IS NOT NULL AND event_type IN ('copied', 'failed')),
c AS (SELECT *, row_number() OVER (PARTITION BY table_id ORDER BY event_time DESC, event_id DESC) AS rn
      FROM ev WHERE table_id IS NOT NULL AND event_type = 'copied')
SELECT o.table_id, o.event_type AS last_status, o.event_time AS last_event_time,
       o.run_id AS last_run_id, c.event_time AS last_success_time,
       c.rows_written AS last_rows_written,
       (SELECT count(*) FROM ev f WHERE f.table_id = o.table_id AND f.event_type = 'failed')
         AS failures
FROM o LEFT JOIN c ON o.table_id = c.table_id AND c.rn = 1
WHERE o.rn = 1
"""

RESUME_COPY_PLAN_SQL = "WITH " + _EVENTS + """,
p AS (SELECT run_id, table_id,
             count(*) FILTER (WHERE event_type = 'started') AS s,
             count(*) FILTER (WHERE event_type IN ('copied', 'failed')) AS f,
             max(event_id) FILTER (WHERE event_type = 'started') AS last_start
      FROM ev GROUP BY run_id, table_id)
SELECT p.run_id, p.table_id, e.job_name, t.table_catalog, t.table_schema, t.table_name,
       e.target_catalog, e.target_schema
FROM p JOIN ev e ON e.event_id = p.last_start
LEFT JOIN catalog_tables t ON t.table_id = p.table_id
WHERE p.s > p.f
"""

COPY_FAILURE_SUMMARY_SQL = "WITH " + _EVENTS + r""",
f AS (SELECT *,
             regexp_replace(split_part(split_part(error_message, chr(10), 1), ':', 1),
                            '^\s+|\s+$', '', 'g') AS error_class
      FROM ev WHERE event_type = 'failed')
SELECT job_name, error_class, count(*) AS failures, count(DISTINCT table_id) AS tables,
       count(DISTINCT run_id) AS runs, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM f GROUP BY job_name, error_class
"""

STALE_REPLICAS_SQL = """
WITH c AS (SELECT table_id, max(event_time) AS last_copied_at FROM copy_events
           WHERE event_type = 'copied' AND table_id IS NOT NULL GROUP BY table_id)
SELECT t.table_id, t.table_catalog, t.table_schema, t.table_name, t.last_altered,
       c.last_copied_at,
       CAST(epoch_us(t.last_altered) - epoch_us(c.last_copied_at) AS DOUBLE) / 3600000000.0
         AS lag_hours
FROM catalog_tables t JOIN c ON t.table_id = c.table_id
WHERE t.last_altered IS NOT NULL AND t.last_altered > c.last_copied_at
"""

COPY_ACTIVITY_BY_DAY_SQL = "WITH " + _EVENTS + """
SELECT CAST(event_time AS DATE) AS day, job_name, count(DISTINCT run_id) AS runs,
       count(*) FILTER (WHERE event_type = 'copied') AS copied,
       count(*) FILTER (WHERE event_type = 'failed') AS failed,
       count(*) FILTER (WHERE event_type = 'skipped') AS skipped,
       CAST(coalesce(sum(rows_written) FILTER (WHERE event_type = 'copied'), 0) AS BIGINT)
         AS rows_written
FROM ev GROUP BY 1, 2
"""

CATALOG_COPY_PLAN_SQL = r"""
SELECT table_id, table_catalog AS source_catalog, table_schema AS source_schema, table_name,
       'prd_core-managed' AS target_catalog, replace(table_schema, '\', '_') AS target_schema,
       table_name AS target_table
FROM catalog_tables
WHERE table_catalog = 'prd_core-fs' AND table_type <> 'VIEW'
  AND replace(table_schema, '\', '_') <> 'information_schema'
"""

MANIFEST_COPY_PLAN_SQL = """
WITH e AS (SELECT DISTINCT * FROM copy_manifest)
SELECT entry_id, manifest_name,
       CAST(row_number() OVER (PARTITION BY manifest_name ORDER BY position, entry_id) AS INTEGER)
         AS step,
       source_catalog, source_schema, table_name, target_catalog, source_schema AS target_schema,
       table_name AS target_table, target_catalog IS NOT NULL AS mapped
FROM e
"""

TARGET_NAME_COLLISIONS_SQL = r"""
WITH k AS (SELECT *, lower(table_catalog || '.' || replace(table_schema, '\', '_') || '.'
                           || table_name) AS target_key
           FROM catalog_tables WHERE table_type <> 'VIEW'),
s AS (SELECT target_key, count(*) AS sources FROM k GROUP BY target_key HAVING count(*) > 1)
SELECT k.table_id, k.table_catalog, k.table_schema, k.table_name, k.target_key, s.sources
FROM k JOIN s ON k.target_key = s.target_key
"""

CATALOG_INVENTORY_SUMMARY_SQL = """
SELECT table_catalog, table_schema, table_type, count(*) AS tables,
       count(DISTINCT data_source_format) AS formats,
       count(*) FILTER (WHERE len(partition_columns) > 0) AS partitioned,
       sum(estimated_rows) AS estimated_rows, max(last_altered) AS newest_change
FROM catalog_tables GROUP BY 1, 2, 3
"""

MANIFEST_VALIDATION_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM copy_manifest),
f AS (
  SELECT e.entry_id, e.manifest_name,
         list_sort(list_filter([
           CASE WHEN e.target_catalog IS NULL THEN 'unmapped' END,
           CASE WHEN e.source_catalog <> regexp_replace(e.source_catalog, '^\s+|\s+$', '', 'g')
                  OR e.source_schema <> regexp_replace(e.source_schema, '^\s+|\s+$', '', 'g')
                  OR e.table_name <> regexp_replace(e.table_name, '^\s+|\s+$', '', 'g')
                THEN 'untrimmed' END,
           CASE WHEN NOT EXISTS (SELECT 1 FROM catalog_tables t
                                 WHERE t.table_catalog = e.source_catalog
                                   AND t.table_schema = e.source_schema
                                   AND t.table_name = e.table_name) THEN 'missing' END,
           CASE WHEN EXISTS (SELECT 1 FROM e e2
                             WHERE e2.manifest_name = e.manifest_name
                               AND e2.entry_id <> e.entry_id
                               AND e2.source_catalog = e.source_catalog
                               AND e2.source_schema = e.source_schema
                               AND e2.table_name = e.table_name) THEN 'duplicate' END,
           CASE WHEN EXISTS (SELECT 1 FROM catalog_tables t
                             WHERE t.table_catalog = e.source_catalog
                               AND t.table_schema = e.source_schema
                               AND t.table_name = e.table_name
                               AND t.table_type = 'VIEW') THEN 'view' END
         ], lambda x: x IS NOT NULL)) AS issues
  FROM e)
SELECT entry_id, manifest_name, issues FROM f WHERE len(issues) > 0
"""

SCHEMA_DRIFT_SQL = r"""
WITH latest AS (SELECT table_id, side, max(captured_at) AS m FROM table_columns GROUP BY 1, 2),
snap AS (SELECT DISTINCT c.table_id, c.side,
                lower(regexp_replace(c.column_name, '^\s+|\s+$', '', 'g')) AS column_name,
                lower(c.data_type) AS data_type
         FROM table_columns c JOIN latest l
           ON c.table_id = l.table_id AND c.side = l.side AND c.captured_at = l.m),
both_sides AS (SELECT table_id FROM snap GROUP BY table_id HAVING count(DISTINCT side) = 2),
s AS (SELECT table_id, column_name, string_agg(data_type, ' | ' ORDER BY data_type) AS source_type FROM snap
      WHERE side = 'source' AND table_id IN (SELECT table_id FROM both_sides) GROUP BY 1, 2),
t AS (SELECT table_id, column_name, string_agg(data_type, ' | ' ORDER BY data_type) AS target_type FROM snap
      WHERE side = 'target' AND table_id IN (SELECT table_id FROM both_sides) GROUP BY 1, 2),
j AS (SELECT coalesce(s.table_id, t.table_id) AS table_id,
             coalesce(s.column_name, t.column_name) AS column_name, source_type, target_type
      FROM s FULL OUTER JOIN t ON s.table_id = t.table_id AND s.column_name = t.column_name)
SELECT table_id, column_name,
       CASE WHEN target_type IS NULL THEN 'added' WHEN source_type IS NULL THEN 'dropped'
            ELSE 'retyped' END AS change,
       source_type, target_type
FROM j
WHERE target_type IS NULL OR source_type IS NULL OR source_type <> target_type
"""

REPLICATION_LAG_BY_CATALOG_SQL = """
WITH c AS (SELECT table_id, max(event_time) AS copied FROM copy_events
           WHERE event_type = 'copied' AND table_id IS NOT NULL GROUP BY table_id),
j AS (SELECT t.table_catalog,
             CASE WHEN t.last_altered > c.copied
                  THEN CAST(epoch_us(t.last_altered) - epoch_us(c.copied) AS DOUBLE) / 3600000000.0
             END AS lag
      FROM catalog_tables t JOIN c ON t.table_id = c.table_id)
SELECT table_catalog, count(*) AS copied_tables, count(lag) AS stale_tables,
       max(lag) AS max_lag_hours, avg(lag) AS mean_lag_hours
FROM j GROUP BY table_catalog
"""

COPY_DURATION_BY_TABLE_SQL = "WITH " + _EVENTS + """
SELECT run_id, table_id, min(job_name) AS job_name,
       min(event_time) FILTER (WHERE event_type = 'started') AS started_at,
       max(event_time) FILTER (WHERE event_type = 'copied') AS copied_at,
       CAST(epoch_us(max(event_time) FILTER (WHERE event_type = 'copied'))
            - epoch_us(min(event_time) FILTER (WHERE event_type = 'started')) AS DOUBLE) / 1000000.0
         AS seconds,
       sum(rows_written) FILTER (WHERE event_type = 'copied') AS rows_written
FROM ev WHERE table_id IS NOT NULL
GROUP BY run_id, table_id
HAVING count(*) FILTER (WHERE event_type = 'started') > 0
   AND count(*) FILTER (WHERE event_type = 'copied') > 0
"""

COPY_THROUGHPUT_BY_TABLE_SIZE_SQL = "WITH " + _EVENTS + """,
c AS (SELECT run_id, table_id,
             CAST(epoch_us(max(event_time) FILTER (WHERE event_type = 'copied'))
                  - epoch_us(min(event_time) FILTER (WHERE event_type = 'started')) AS DOUBLE)
               / 1000000.0 AS seconds,
             sum(rows_written) FILTER (WHERE event_type = 'copied') AS rows_written
      FROM ev WHERE table_id IS NOT NULL
      GROUP BY run_id, table_id
      HAVING count(*) FILTER (WHERE event_type = 'started') > 0
         AND count(*) FILTER (WHERE event_type = 'copied') > 0),
s AS (SELECT c.*,
             CASE WHEN t.estimated_rows = 0 THEN 0
                  WHEN t.estimated_rows > 0
                    THEN CAST(10 ** (length(CAST(t.estimated_rows AS VARCHAR)) - 1) AS BIGINT)
             END AS size_from
      FROM c LEFT JOIN catalog_tables t ON c.table_id = t.table_id)
SELECT size_from, count(*) AS copies, count(DISTINCT table_id) AS tables,
       count(*) FILTER (WHERE NOT seconds > 0) AS untimed_copies,
       sum(rows_written) FILTER (WHERE seconds > 0) AS rows_written,
       sum(seconds) FILTER (WHERE seconds > 0) AS seconds,
       CAST(sum(rows_written) FILTER (WHERE seconds > 0) AS DOUBLE)
         / sum(seconds) FILTER (WHERE seconds > 0) AS rows_per_second
FROM s GROUP BY size_from
"""

COPY_RETRY_OUTCOMES_SQL = "WITH " + _EVENTS + """,
f AS (SELECT job_name, table_id, count(DISTINCT run_id) AS failed_runs,
             min(event_time) AS first_failed_at, max(event_time) AS last_failed_at
      FROM ev WHERE table_id IS NOT NULL AND event_type = 'failed'
      GROUP BY job_name, table_id)
SELECT f.*,
       (SELECT min(e.event_time) FROM ev e
        WHERE e.job_name = f.job_name AND e.table_id = f.table_id AND e.event_type = 'copied'
          AND e.event_time > f.last_failed_at) AS copied_after_at,
       (SELECT count(*) FROM ev e
        WHERE e.job_name = f.job_name AND e.table_id = f.table_id AND e.event_type = 'copied'
          AND e.event_time > f.last_failed_at) > 0 AS recovered
FROM f
"""

UNCOPYABLE_COLUMNS_SQL = r"""
WITH c AS (SELECT DISTINCT table_id, column_name FROM table_columns a
           WHERE side = 'source' AND captured_at = (SELECT max(captured_at) FROM table_columns b
                                                    WHERE b.side = 'source' AND b.table_id = a.table_id)),
p AS (SELECT table_id, column_name,
             list_filter([CASE WHEN regexp_matches(column_name, '[ ,;{}()\n\t=]') THEN 'character' END,
                          CASE WHEN count(*) OVER (PARTITION BY table_id, lower(column_name)) > 1 THEN 'duplicate' END],
                         lambda x: x IS NOT NULL) AS problems
      FROM c)
SELECT table_id, column_name, problems FROM p WHERE len(problems) > 0
"""
