"""Reference SQL (DuckDB dialect) for the cost breakdowns and price history.

Written as directly as the definitions allow (correlated subqueries for
ranks and as-of lookups) so that they check the Spark plans independently.
"""

from .cost_sql import LATEST_PRICES_SQL

PRICED_CTE = """
latest AS (""" + LATEST_PRICES_SQL + """),
priced AS (
  SELECT u.*, p.currency_code, p.price,
         CAST(u.usage_quantity AS DECIMAL(38,6)) * p.price AS usage_cost
  FROM usage_records u LEFT JOIN latest p ON u.sku_name = p.sku_name)
"""


def _r2(expr: str) -> str:
    return f"CAST(round({expr}, 2) AS DECIMAL(38,2))"


DAILY_COST_BY_WORKSPACE_SQL = "WITH " + PRICED_CTE + f"""
SELECT usage_date, workspace_id, currency_code, count(*) AS records,
       {_r2('sum(usage_quantity)')} AS quantity, {_r2('sum(usage_cost)')} AS cost
FROM priced WHERE usage_date IS NOT NULL
GROUP BY usage_date, workspace_id, currency_code
"""

COST_BY_PRODUCT_ROLLUP_SQL = "WITH " + PRICED_CTE + f"""
SELECT currency_code,
       CAST(2 - grouping(billing_origin_product) - grouping(workspace_id) AS INTEGER) AS level,
       billing_origin_product, workspace_id,
       {_r2('sum(usage_quantity)')} AS quantity, {_r2('sum(usage_cost)')} AS cost
FROM priced WHERE currency_code IS NOT NULL
GROUP BY GROUPING SETS ((currency_code, billing_origin_product, workspace_id),
                        (currency_code, billing_origin_product), (currency_code))
"""

TOP_SKUS_PER_WORKSPACE_SQL = "WITH " + PRICED_CTE + f""",
c AS (SELECT workspace_id, sku_name, sum(usage_cost) AS c FROM priced
      WHERE currency_code = 'USD' AND workspace_id IS NOT NULL GROUP BY workspace_id, sku_name),
r AS (SELECT a.workspace_id, a.sku_name, a.c,
             CAST(1 + (SELECT count(*) FROM c b WHERE b.workspace_id = a.workspace_id
                       AND (b.c > a.c OR (a.c IS NULL AND b.c IS NOT NULL))) AS INTEGER) AS rank
      FROM c a)
SELECT workspace_id, sku_name, rank, {_r2('c')} AS cost FROM r WHERE rank <= 3
"""

COST_WEEK_OVER_WEEK_SQL = "WITH " + PRICED_CTE + f""",
w AS (SELECT workspace_id, CAST(date_trunc('week', usage_date) AS DATE) AS week_start,
             {_r2('sum(usage_cost)')} AS cost
      FROM priced
      WHERE currency_code = 'USD' AND workspace_id IS NOT NULL AND usage_date IS NOT NULL
      GROUP BY 1, 2)
SELECT a.workspace_id, a.week_start, a.cost, b.cost AS prev_cost,
       CAST(a.cost - b.cost AS DECIMAL(38,2)) AS change
FROM w a LEFT JOIN w b
  ON a.workspace_id = b.workspace_id AND b.week_start = CAST(a.week_start - INTERVAL 7 DAY AS DATE)
"""

COST_SHARE_BY_WORKSPACE_SQL = "WITH " + PRICED_CTE + f""",
c AS (SELECT workspace_id, sum(usage_cost) AS c FROM priced WHERE currency_code = 'USD'
      GROUP BY workspace_id),
t AS (SELECT sum(c) AS t FROM c)
SELECT workspace_id, {_r2('c')} AS cost, CAST(c AS DOUBLE) / CAST(t AS DOUBLE) AS share,
       sum(CAST(c AS DOUBLE) / CAST(t AS DOUBLE)) OVER (
         ORDER BY c DESC NULLS LAST, workspace_id ASC NULLS LAST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM c, t
"""

MONTH_TO_DATE_COST_SQL = "WITH " + PRICED_CTE + f""",
d AS (SELECT workspace_id, usage_date, sum(usage_cost) AS c FROM priced
      WHERE currency_code = 'USD' AND workspace_id IS NOT NULL AND usage_date IS NOT NULL
      GROUP BY 1, 2)
SELECT workspace_id, usage_date, {_r2('c')} AS daily_cost,
       {_r2('sum(c) OVER (PARTITION BY workspace_id, date_trunc(' + "'month'" + ', usage_date) ORDER BY usage_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS month_to_date
FROM d
"""

_CLEAN = "lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"

COST_BY_TAG_SQL = "WITH " + PRICED_CTE + f""",
p AS (SELECT *, row_number() OVER () AS rid FROM priced WHERE currency_code = 'USD'),
tags AS (SELECT rid, unnest(custom_tags) AS t FROM p),
teams AS (
  SELECT DISTINCT rid, {_CLEAN.format(x="substr(t, strpos(t, '=') + 1)")} AS team
  FROM tags
  WHERE t IS NOT NULL AND strpos(t, '=') > 0
    AND {_CLEAN.format(x="substr(t, 1, strpos(t, '=') - 1)")} = 'team')
SELECT teams.team, count(*) AS records, {_r2('sum(usage_quantity)')} AS quantity,
       {_r2('sum(usage_cost)')} AS cost
FROM p LEFT JOIN teams ON p.rid = teams.rid
GROUP BY teams.team
"""

COST_BY_JOB_SQL = "WITH " + PRICED_CTE + f"""
SELECT usage_metadata.job_id AS job_id, currency_code,
       count(DISTINCT usage_metadata.job_run_id) AS runs, count(DISTINCT workspace_id) AS workspaces,
       {_r2('sum(usage_quantity)')} AS quantity, {_r2('sum(usage_cost)')} AS cost,
       min(usage_start_time) AS first_start, max(usage_end_time) AS last_end
FROM priced WHERE usage_metadata.job_id IS NOT NULL
GROUP BY 1, 2
"""

COST_BY_USER_SQL = "WITH " + PRICED_CTE + f"""
SELECT {_CLEAN.format(x='identity_metadata.run_as')} AS run_as, count(*) AS records,
       count(DISTINCT workspace_id) AS workspaces, {_r2('sum(usage_cost)')} AS cost
FROM priced WHERE currency_code = 'USD'
GROUP BY 1
"""

WORKSPACE_COST_WITH_NAMES_SQL = "WITH " + PRICED_CTE + f""",
c AS (SELECT workspace_id, {_r2('sum(usage_cost)')} AS usd FROM priced
      WHERE currency_code = 'USD' AND workspace_id IS NOT NULL GROUP BY workspace_id)
SELECT coalesce(w.workspace_id, c.workspace_id) AS workspace_id, w.workspace_name, w.account_id,
       w.status,
       CASE WHEN c.workspace_id IS NULL THEN CAST(0 AS DECIMAL(38,2)) ELSE c.usd END AS usd_cost,
       w.workspace_id IS NOT NULL AS known
FROM workspaces w FULL OUTER JOIN c ON w.workspace_id = c.workspace_id
"""

WORKSPACE_BUDGET_STATUS_SQL = "WITH " + PRICED_CTE + f""",
b AS (SELECT workspace_id, monthly_budget FROM workspaces
      WHERE monthly_budget IS NOT NULL AND budget_currency = 'USD'),
m AS (SELECT workspace_id, CAST(date_trunc('month', usage_start_time) AS DATE) AS month,
             sum(usage_cost) AS c
      FROM priced WHERE currency_code = 'USD' AND usage_start_time IS NOT NULL GROUP BY 1, 2)
SELECT m.workspace_id, m.month, b.monthly_budget, {_r2('m.c')} AS cost,
       CAST(m.c AS DOUBLE) / CAST(b.monthly_budget AS DOUBLE) AS used,
       CAST(m.c AS DOUBLE) / CAST(b.monthly_budget AS DOUBLE) > 1 AS over_budget
FROM m JOIN b ON m.workspace_id = b.workspace_id
"""

PRODUCT_MIX_BY_WORKSPACE_SQL = """
WITH r AS (SELECT record_id, any_value(workspace_id) AS workspace_id,
                  any_value(billing_origin_product) AS product, any_value(usage_quantity) AS q
           FROM usage_records GROUP BY record_id)
SELECT workspace_id,
""" + ",\n".join(
    f"  CAST(coalesce(sum(CASE WHEN product = '{p.upper()}' THEN q END), 0) AS DECIMAL(28,6)) AS {p}"
    for p in ("jobs", "sql", "interactive", "pipelines", "model_serving", "storage", "networking")
) + """
FROM r WHERE workspace_id IS NOT NULL GROUP BY workspace_id
"""

USAGE_COST_AT_TIME_OF_USE_SQL = """
WITH r AS (SELECT record_id, any_value(sku_name) AS sku_name, any_value(usage_start_time) AS s,
                  any_value(usage_quantity) AS q
           FROM usage_records GROUP BY record_id),
cand AS (SELECT r.record_id, p.price_start_time, p.pricing."default" AS price
         FROM r JOIN list_prices p
           ON p.sku_name = r.sku_name AND p.currency_code = 'USD'
          AND p.price_start_time IS NOT NULL AND p.price_start_time <= r.s),
best AS (SELECT record_id, max(price_start_time) AS ps FROM cand GROUP BY record_id),
bp AS (SELECT c.record_id, c.price_start_time, max(c.price) AS price
       FROM cand c JOIN best b ON c.record_id = b.record_id AND c.price_start_time = b.ps
       GROUP BY 1, 2)
SELECT r.record_id, r.sku_name, r.s AS usage_start_time, r.q AS usage_quantity,
       bp.price_start_time, bp.price,
       CAST(CAST(r.q AS DECIMAL(38,6)) * bp.price AS DECIMAL(38,12)) AS cost
FROM r LEFT JOIN bp ON r.record_id = bp.record_id
WHERE r.s IS NOT NULL
"""

PRICE_VALIDITY_INTERVALS_SQL = """
WITH v AS (SELECT DISTINCT sku_name, currency_code, pricing."default" AS price,
                           price_start_time AS valid_from
           FROM list_prices WHERE price_start_time IS NOT NULL)
SELECT sku_name, currency_code, price, valid_from,
       (SELECT min(b.price_start_time) FROM list_prices b
        WHERE b.sku_name = v.sku_name AND b.currency_code = v.currency_code
          AND b.price_start_time > v.valid_from) AS valid_to
FROM v
"""

PRICE_CHANGES_SQL = """
WITH s AS (SELECT sku_name, currency_code, price_start_time, max(pricing."default") AS p
           FROM list_prices WHERE price_start_time IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.sku_name, a.currency_code, a.price_start_time AS changed_at, b.p AS old_price,
       a.p AS new_price,
       CASE WHEN b.p <> 0 THEN CAST(a.p - b.p AS DOUBLE) / CAST(b.p AS DOUBLE) * 100 END AS pct_change
FROM s a JOIN s b
  ON a.sku_name = b.sku_name AND a.currency_code = b.currency_code
 AND b.price_start_time = (SELECT max(c.price_start_time) FROM s c
                           WHERE c.sku_name = a.sku_name AND c.currency_code = a.currency_code
                             AND c.price_start_time < a.price_start_time)
"""

COST_BY_CLOUD_REGION_SQL = "WITH " + PRICED_CTE + f""",
w AS (SELECT workspace_id, count(*) AS n, sum(usage_cost) AS c FROM priced
      WHERE currency_code = 'USD' GROUP BY workspace_id)
SELECT ws.cloud, ws.region, count(DISTINCT w.workspace_id) AS workspaces, sum(w.n) AS records,
       {_r2('sum(w.c)')} AS cost
FROM w LEFT JOIN workspaces ws ON w.workspace_id = ws.workspace_id
GROUP BY ws.cloud, ws.region
"""

COST_BY_RUN_AS_AND_PRODUCT_SQL = "WITH " + PRICED_CTE + f"""
SELECT {_CLEAN.format(x='identity_metadata.run_as')} AS run_as, billing_origin_product,
       count(*) AS records, count(DISTINCT workspace_id) AS workspaces,
       {_r2('sum(usage_quantity)')} AS quantity, {_r2('sum(usage_cost)')} AS cost
FROM priced WHERE currency_code = 'USD'
GROUP BY 1, 2
"""

# Seen at the end of 2024-03-20 with a seven-day trend (2024-03-14 .. 2024-03-20);
# eleven days of March remain after it.
BUDGET_FORECAST_BREACH_SQL = "WITH " + PRICED_CTE + f""",
b AS (SELECT workspace_id, monthly_budget FROM workspaces
      WHERE monthly_budget IS NOT NULL AND budget_currency = 'USD'),
s AS (SELECT workspace_id,
             sum(usage_cost) FILTER (WHERE usage_date >= DATE '2024-03-01') AS mtd,
             sum(usage_cost) FILTER (WHERE usage_date >= DATE '2024-03-14') AS trend
      FROM priced WHERE currency_code = 'USD' AND workspace_id IS NOT NULL
        AND usage_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-20'
      GROUP BY workspace_id),
p AS (SELECT b.workspace_id, b.monthly_budget, s.mtd,
             coalesce(CAST(s.trend AS DOUBLE), 0) / 7 AS rate,
             coalesce(CAST(s.mtd AS DOUBLE), 0) + coalesce(CAST(s.trend AS DOUBLE), 0) / 7 * 11
               AS projected
      FROM b LEFT JOIN s ON b.workspace_id = s.workspace_id)
SELECT workspace_id, DATE '2024-03-01' AS month, monthly_budget,
       {_r2('coalesce(mtd, 0)')} AS month_to_date_cost, rate AS daily_rate,
       projected AS projected_cost, projected / CAST(monthly_budget AS DOUBLE) AS projected_used
FROM p WHERE projected > CAST(monthly_budget AS DOUBLE)
"""

SKU_COST_WEEK_OVER_WEEK_SQL = "WITH t AS (" + USAGE_COST_AT_TIME_OF_USE_SQL + f"""),
w AS (SELECT sku_name, CAST(date_trunc('week', usage_start_time) AS DATE) AS week_start,
             count(*) AS records, {_r2('sum(usage_quantity)')} AS quantity,
             {_r2('sum(cost)')} AS cost
      FROM t GROUP BY 1, 2)
SELECT a.sku_name, a.week_start, a.records, a.quantity, a.cost, b.quantity AS prev_quantity,
       b.cost AS prev_cost, CAST(a.cost - b.cost AS DECIMAL(38,2)) AS cost_change
FROM w a LEFT JOIN w b
  ON a.sku_name = b.sku_name AND b.week_start = CAST(a.week_start - INTERVAL 7 DAY AS DATE)
"""

COST_REPORT_REPRICING_GAP_SQL = "WITH " + PRICED_CTE + f""",
r AS (SELECT workspace_id, CAST(date_trunc('week', usage_start_time) AS DATE) AS week_start,
             sum(usage_cost) AS c
      FROM priced
      WHERE currency_code = 'USD' AND workspace_id IS NOT NULL AND usage_start_time IS NOT NULL
      GROUP BY 1, 2),
d AS (SELECT record_id, any_value(sku_name) AS sku_name, any_value(workspace_id) AS workspace_id,
             any_value(usage_start_time) AS s, any_value(usage_quantity) AS q
      FROM usage_records GROUP BY record_id),
cand AS (SELECT d.record_id, p.price_start_time, p.pricing."default" AS price
         FROM d JOIN list_prices p
           ON p.sku_name = d.sku_name AND p.currency_code = 'USD'
          AND p.price_start_time IS NOT NULL AND p.price_start_time <= d.s),
best AS (SELECT record_id, max(price_start_time) AS ps FROM cand GROUP BY record_id),
bp AS (SELECT c.record_id, max(c.price) AS price
       FROM cand c JOIN best b ON c.record_id = b.record_id AND c.price_start_time = b.ps
       GROUP BY 1),
t AS (SELECT d.workspace_id, CAST(date_trunc('week', d.s) AS DATE) AS week_start,
             sum(CAST(CAST(d.q AS DECIMAL(38,6)) * bp.price AS DECIMAL(38,12))) AS c
      FROM d JOIN bp ON d.record_id = bp.record_id
      WHERE d.workspace_id IS NOT NULL AND d.q IS NOT NULL
      GROUP BY 1, 2)
SELECT coalesce(r.workspace_id, t.workspace_id) AS workspace_id,
       coalesce(r.week_start, t.week_start) AS week_start,
       {_r2('coalesce(r.c, 0)')} AS report_cost, {_r2('coalesce(t.c, 0)')} AS time_of_use_cost,
       {_r2('coalesce(r.c, 0) - coalesce(t.c, 0)')} AS gap
FROM r FULL OUTER JOIN t ON r.workspace_id = t.workspace_id AND r.week_start = t.week_start
"""

SHARED_COST_ALLOCATION_SQL = "WITH " + PRICED_CTE + f""",
p AS (SELECT row_number() OVER () AS rid, workspace_id, custom_tags, coalesce(usage_cost, 0)::DOUBLE AS c
      FROM priced WHERE currency_code = 'USD'),
tags AS (SELECT rid, unnest(custom_tags) AS t FROM p),
teams AS (
  SELECT DISTINCT rid, {_CLEAN.format(x="substr(t, strpos(t, '=') + 1)")} AS team
  FROM tags
  WHERE t IS NOT NULL AND strpos(t, '=') > 0
    AND {_CLEAN.format(x="substr(t, 1, strpos(t, '=') - 1)")} = 'team'),
n AS (SELECT rid, count(*) AS n FROM teams GROUP BY rid),
d AS (SELECT workspace_id, team, sum(c / n) AS c FROM p JOIN n USING (rid) JOIN teams USING (rid) GROUP BY ALL),
u AS (SELECT workspace_id, sum(c) AS c FROM p WHERE rid NOT IN (SELECT rid FROM n) GROUP BY ALL),
b AS (SELECT workspace_id, sum(c) AS c FROM d WHERE c > 0 GROUP BY ALL),
r AS (SELECT d.workspace_id, d.team, d.c AS direct_cost,
             CASE WHEN d.c > 0 THEN coalesce(u.c, 0) * d.c / b.c ELSE 0 END AS shared_cost
      FROM d LEFT JOIN u ON d.workspace_id IS NOT DISTINCT FROM u.workspace_id
             LEFT JOIN b ON d.workspace_id IS NOT DISTINCT FROM b.workspace_id
      UNION ALL
      SELECT u.workspace_id, NULL, 0, u.c FROM u
      WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.workspace_id IS NOT DISTINCT FROM u.workspace_id))
SELECT workspace_id, team, direct_cost, shared_cost, direct_cost + shared_cost AS total_cost FROM r
"""
