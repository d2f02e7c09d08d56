"""Reference SQL (DuckDB dialect) for the reports in :mod:`shopstream.plans.reports`."""

from shopstream.plans.logs_sql import STARTUP_DECODE, STARTUPS
from shopstream.plans.orders_sql import BASE

# Log records and captured orders side by side.
BOTH = STARTUPS + "," + BASE.strip()[len("WITH"):] + "\n"

REALTIME_TOTAL_REPORT = BOTH + """,
dau AS (SELECT log_date AS d, count(DISTINCT mid) AS v FROM startups GROUP BY ALL),
firsts AS (SELECT mid, min(log_date) AS d FROM startups GROUP BY mid),
new AS (SELECT d, count(*) AS v FROM firsts GROUP BY d),
amount AS (SELECT create_date AS d, sum(total_amount) AS v FROM orders GROUP BY ALL),
days AS (SELECT d FROM dau UNION SELECT d FROM amount)
SELECT d AS report_date, 1 AS ordinal, 'dau' AS id, 'Daily active devices' AS name,
       CAST(coalesce((SELECT v FROM dau WHERE dau.d = days.d), 0) AS DOUBLE) AS value FROM days
UNION ALL
SELECT d, 2, 'new_mid', 'New devices', CAST(coalesce((SELECT v FROM new WHERE new.d = days.d), 0) AS DOUBLE)
FROM days
UNION ALL
SELECT d, 3, 'order_amount', 'Order amount', CAST((SELECT v FROM amount WHERE amount.d = days.d) AS DOUBLE)
FROM days"""

DAY_OVER_DAY = BOTH + """,
m AS (
  SELECT 'dau' AS metric, log_date AS report_date, CAST(count(DISTINCT mid) AS DOUBLE) AS value
  FROM startups GROUP BY ALL
  UNION ALL
  SELECT 'launches', log_date, CAST(count(DISTINCT value) AS DOUBLE) FROM startups GROUP BY ALL
  UNION ALL
  SELECT 'order_amount', create_date, CAST(sum(total_amount) AS DOUBLE) FROM orders GROUP BY ALL
  HAVING sum(total_amount) IS NOT NULL)
SELECT a.metric, a.report_date, a.value, b.value AS previous,
       CASE WHEN b.value <> 0 THEN (a.value - b.value) / b.value * 100 END AS pct
FROM m a LEFT JOIN m b
  ON a.metric = b.metric AND b.report_date = strftime(CAST(a.report_date AS DATE) - 1, '%Y-%m-%d')"""

ORDER_AMOUNT_BY_CHANNEL = BASE + f""",
launches AS (SELECT * FROM ({STARTUP_DECODE})),
last_launch AS (
  SELECT o.id, l.ch, row_number() OVER (PARTITION BY o.id ORDER BY l.ts DESC, l.msg_id DESC) AS rn
  FROM orders o JOIN launches l ON l.uid = o.user_id AND l.ts * 1000 <= epoch_us(o.execute_time))
SELECT create_date, ch AS channel, count(*) AS orders, count(DISTINCT CASE WHEN length(user_id) > 0 THEN user_id END) AS buyers,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS order_amount
FROM orders o LEFT JOIN last_launch l ON l.id = o.id AND l.rn = 1 GROUP BY ALL"""
