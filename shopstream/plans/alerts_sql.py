"""Reference SQL (DuckDB dialect) for jobs that join orders with coupon alerts."""

from shopstream.plans.logs_sql import COUPON_ALERTS
from shopstream.plans.orders_sql import BASE

ALERTED_ORDERS = BASE + f""",
alerts AS (SELECT * FROM ({COUPON_ALERTS})),
named AS (SELECT alert_id, mid, ts, unnest(uids) AS uid FROM alerts),
pairs AS (
  SELECT o.id AS order_id, o.user_id, o.execute_time AS order_time, o.total_amount, a.alert_id, a.mid, a.ts AS alert_ts,
         count(*) OVER (PARTITION BY o.id) AS alerts, row_number() OVER (PARTITION BY o.id ORDER BY a.ts DESC, a.alert_id) AS rn
  FROM orders o JOIN named a ON a.uid = o.user_id AND a.ts * 1000 <= epoch_us(o.execute_time))
SELECT * EXCLUDE (rn) FROM pairs WHERE rn = 1"""
