"""Reference SQL (DuckDB dialect) for the interval, model and heavy-hitter
jobs at their default parameters. The interval queries compare records
pairwise and merge intervals in one level, independently of the bucketed
and two-level Spark plans."""

from .breakdowns_sql import PRICED_CTE
from .breakdowns_sql import USAGE_COST_AT_TIME_OF_USE_SQL

_RECS = """
recs AS (SELECT record_id, any_value(usage_metadata.cluster_id) AS cluster_id,
                any_value(sku_name) AS sku_name, any_value(usage_start_time) AS s,
                any_value(usage_end_time) AS e
         FROM usage_records GROUP BY record_id),
iv AS (SELECT * FROM recs WHERE cluster_id IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL
                            AND e > s)
"""

OVERLAPPING_USAGE_RECORDS_SQL = "WITH " + _RECS + """
SELECT a.cluster_id, a.sku_name, a.record_id AS record_id_a, b.record_id AS record_id_b,
       CAST(floor((epoch_us(least(a.e, b.e)) - epoch_us(greatest(a.s, b.s))) / 1000000) AS BIGINT)
         AS overlap_seconds
FROM iv a JOIN iv b
  ON a.cluster_id = b.cluster_id AND a.sku_name = b.sku_name AND a.record_id < b.record_id
 AND a.s < b.e AND b.s < a.e
"""

CLUSTER_UPTIME_SESSIONS_SQL = "WITH " + _RECS + """,
o AS (SELECT *, max(e) OVER (PARTITION BY cluster_id ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
      FROM iv),
f AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
                  OVER (PARTITION BY cluster_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS sid
      FROM o)
SELECT cluster_id, min(s) AS session_start, max(e) AS session_end, count(*) AS records,
       CAST(epoch_us(max(e)) - epoch_us(min(s)) AS DOUBLE) / 3600000000.0 AS hours
FROM f GROUP BY cluster_id, sid
"""

APPROX_HEAVY_HITTER_WORKSPACES_SQL = """
SELECT workspace_id, count(*) AS records FROM usage_records
WHERE workspace_id IS NOT NULL
GROUP BY workspace_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM usage_records)
"""

_DAILY = "WITH " + PRICED_CTE + """,
daily AS (SELECT workspace_id, usage_date, CAST(coalesce(sum(usage_cost), 0) AS DOUBLE) AS cost
          FROM priced
          WHERE currency_code = 'USD' AND workspace_id IS NOT NULL AND usage_date IS NOT NULL
          GROUP BY 1, 2)
"""

DAILY_COST_FORECAST_SQL = _DAILY + """,
days AS (SELECT CAST(d AS DATE) AS usage_date, row_number() OVER (ORDER BY d) - 1 AS t
         FROM generate_series(DATE '2024-02-05', DATE '2024-03-31', INTERVAL 1 DAY) AS g(d)),
ws AS (SELECT workspace_id FROM daily
       WHERE usage_date BETWEEN DATE '2024-02-05' AND DATE '2024-03-31'
       GROUP BY workspace_id HAVING count(*) >= 14),
grid AS (SELECT ws.workspace_id, days.t, coalesce(daily.cost, 0) AS y
         FROM ws CROSS JOIN days
         LEFT JOIN daily ON daily.workspace_id = ws.workspace_id AND daily.usage_date = days.usage_date),
fit AS (SELECT workspace_id, regr_slope(y, t) AS b, regr_intercept(y, t) AS a FROM grid
        GROUP BY workspace_id)
SELECT workspace_id, CAST(DATE '2024-02-05' + CAST(h AS INTEGER) AS DATE) AS forecast_date,
       a + b * h AS predicted_cost
FROM fit, range(56, 63) AS r(h)
"""

COST_ANOMALIES_SQL = _DAILY + """,
span AS (SELECT workspace_id, min(usage_date) AS first_day, max(usage_date) AS last_day
         FROM daily GROUP BY workspace_id),
cal AS (SELECT span.workspace_id, span.first_day, CAST(d AS DATE) AS usage_date
        FROM span, generate_series(span.first_day, span.last_day, INTERVAL 1 DAY) AS g(d)),
filled AS (SELECT cal.*, coalesce(daily.cost, 0) AS cost
           FROM cal LEFT JOIN daily
             ON daily.workspace_id = cal.workspace_id AND daily.usage_date = cal.usage_date),
scored AS (SELECT *,
             avg(cost) OVER w AS baseline_mean, stddev_pop(cost) OVER w AS baseline_std
           FROM filled
           WINDOW w AS (PARTITION BY workspace_id ORDER BY usage_date
                        ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT workspace_id, usage_date, cost, baseline_mean, baseline_std,
       (cost - baseline_mean) / baseline_std AS z
FROM scored
WHERE usage_date >= first_day + 28 AND baseline_std > 0
  AND (cost - baseline_mean) / baseline_std > 3
"""

CLUSTERS_RUNNING_AT_ONCE_SQL = """
WITH r AS (SELECT record_id, any_value(workspace_id) AS w, any_value(usage_metadata.cluster_id) AS c,
                  epoch_us(any_value(usage_start_time)) AS s, epoch_us(any_value(usage_end_time)) AS e
           FROM usage_records GROUP BY record_id),
iv AS (SELECT w, c, s, e FROM r WHERE w IS NOT NULL AND c IS NOT NULL AND e > s),
t AS (SELECT w, m, lead(m) OVER (PARTITION BY w ORDER BY m) AS next
      FROM (SELECT w, s AS m FROM iv UNION SELECT w, e FROM iv)),
n AS (SELECT t.w, t.m, t.next, count(DISTINCT iv.c) AS clusters
      FROM t JOIN iv ON iv.w = t.w AND iv.s <= t.m AND iv.e > t.m GROUP BY ALL)
SELECT w AS workspace_id, CAST(clusters AS INTEGER) AS clusters, CAST(sum(next - m) AS DOUBLE) / 3600000000.0 AS hours
FROM n GROUP BY w, clusters
"""

COMMITMENT_PLAN_SQL = "WITH t AS (" + USAGE_COST_AT_TIME_OF_USE_SQL + """),
u AS (SELECT record_id, any_value(account_id) AS account_id, epoch_us(any_value(usage_end_time)) AS e FROM usage_records GROUP BY record_id),
r AS (SELECT account_id, cost::DOUBLE AS cost, epoch_us(usage_start_time) AS s, e
      FROM t JOIN u USING (record_id) WHERE cost IS NOT NULL AND e > epoch_us(usage_start_time)),
h AS (SELECT epoch_us(TIMESTAMP '2024-01-01') + i * 3600000000 AS h FROM range(2184) x(i)),
p AS (SELECT account_id, h, sum(cost * (least(e, h + 3600000000) - greatest(s, h)) / (e - s)) AS c
      FROM r JOIN h ON s < h + 3600000000 AND e > h GROUP BY ALL),
s AS (SELECT a.account_id, h.h, greatest(coalesce(p.c, 0), 0) AS c
      FROM (SELECT DISTINCT account_id FROM r) a CROSS JOIN h LEFT JOIN p ON p.account_id = a.account_id AND p.h = h.h),
k AS (SELECT DISTINCT account_id, c AS k FROM s UNION SELECT account_id, 0 FROM s),
total AS (SELECT k.account_id, k.k, sum(k.k * 0.7::DOUBLE + greatest(s.c - k.k, 0)) AS cost
          FROM k JOIN s ON s.account_id = k.account_id GROUP BY ALL)
SELECT account_id, arg_min(k, (round(cost, 6), k)) AS hourly_commitment, max(CASE WHEN k = 0 THEN cost END) AS cost_without, min(cost) AS cost_with
FROM total GROUP BY account_id
"""
