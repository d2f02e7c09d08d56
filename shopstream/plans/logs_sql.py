"""Reference SQL (DuckDB dialect) for the log jobs in :mod:`shopstream.plans.logs`.

Each constant states in plain SQL what its job returns, over the raw tables registered as views
under their own names. Tests run both and compare; the Spark jobs never use these strings.
"""

# Messages with their JSON object (NULL when the value is not a JSON object), mid and ts.
_MESSAGES = """
msgs AS (
  SELECT msg_id, topic, arrival_time, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
  FROM app_logs),
parsed AS (
  SELECT *,
    CASE WHEN json_type(obj, '$.mid') = 'VARCHAR' AND length(obj->>'$.mid') > 0 THEN obj->>'$.mid' END AS mid,
    CASE WHEN json_type(obj, '$.ts') IN ('BIGINT', 'UBIGINT') THEN CAST(obj->>'$.ts' AS BIGINT) END AS ts,
    CASE WHEN json_type(obj, '$.uid') = 'VARCHAR' AND length(obj->>'$.uid') > 0 THEN obj->>'$.uid'
         WHEN json_type(obj, '$.uid') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN obj->>'$.uid' END AS uid
  FROM msgs)"""

_DIGITS = """CASE WHEN json_type(obj, '$.{k}') IN ('BIGINT', 'UBIGINT') THEN obj->>'$.{k}'
       WHEN json_type(obj, '$.{k}') = 'VARCHAR' AND regexp_full_match(obj->>'$.{k}', '[0-9]+')
         THEN regexp_replace(obj->>'$.{k}', '^0+([0-9])', '\\1') END AS {k}"""

STARTUPS = "WITH " + _MESSAGES + """,
startups AS (
  SELECT msg_id, mid, uid, obj->>'$.appid' AS appid, obj->>'$.area' AS area, obj->>'$.os' AS os,
         obj->>'$.ch' AS ch, obj->>'$.type' AS type, obj->>'$.vs' AS vs, ts,
         strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour,
         arrival_time, value
  FROM parsed
  WHERE topic = 'app_startup' AND obj IS NOT NULL AND mid IS NOT NULL AND ts IS NOT NULL
    AND json_type(obj, '$.type') = 'VARCHAR' AND obj->>'$.type' = 'startup'),
actions AS (
  SELECT msg_id, mid, uid, obj->>'$.appid' AS appid, obj->>'$.area' AS area, obj->>'$.os' AS os,
         obj->>'$.type' AS type, obj->>'$.evid' AS evid,
         """ + ",\n         ".join(_DIGITS.format(k=k) for k in ("pgid", "npgid", "itemid")) + """,
         ts, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, strftime(epoch_ms(ts), '%H') AS log_hour,
         arrival_time, value
  FROM parsed
  WHERE topic = 'app_event' AND obj IS NOT NULL AND mid IS NOT NULL AND ts IS NOT NULL),
first_launch AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, msg_id) AS rn
                 FROM startups) WHERE rn = 1),
distinct_actions AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY msg_id) AS rn FROM actions)
  WHERE rn = 1),
records AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY msg_id) AS rn FROM (
      SELECT 'app_startup' AS topic, mid, uid, NULL AS evid, ts, log_date, msg_id, value FROM startups
      UNION ALL
      SELECT 'app_event', mid, uid, evid, ts, log_date, msg_id, value FROM actions))
  WHERE rn = 1)
"""

STARTUP_DECODE = STARTUPS + """
SELECT msg_id, mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour, arrival_time FROM startups"""

EVENT_DECODE = STARTUPS + """
SELECT msg_id, mid, uid, appid, area, os, type, evid, pgid, npgid, itemid, ts, log_date, log_hour, arrival_time
FROM actions"""

LOG_REJECTS = "WITH " + _MESSAGES + """
SELECT msg_id, topic,
  CASE WHEN obj IS NULL THEN 'bad_json' WHEN mid IS NULL THEN 'no_mid' WHEN ts IS NULL THEN 'no_ts'
       WHEN topic = 'app_startup' AND (json_type(obj, '$.type') IS DISTINCT FROM 'VARCHAR'
                                       OR obj->>'$.type' IS DISTINCT FROM 'startup') THEN 'bad_type' END AS reason,
  arrival_time
FROM parsed WHERE reason IS NOT NULL"""

LATE_LOG_STATS = "WITH " + _MESSAGES + """
SELECT topic, strftime(epoch_ms(ts), '%Y-%m-%d') AS log_date, count(*) AS messages,
       count(*) FILTER (WHERE epoch_ms(arrival_time) - ts > 60000) AS over_1m,
       count(*) FILTER (WHERE epoch_ms(arrival_time) - ts > 3600000) AS over_1h,
       count(*) FILTER (WHERE epoch_ms(arrival_time) - ts > 86400000) AS over_1d,
       max(epoch_ms(arrival_time) - ts) AS max_delay_ms
FROM parsed WHERE obj IS NOT NULL AND ts IS NOT NULL GROUP BY ALL"""

FIRST_STARTUP = STARTUPS + """
SELECT log_date, mid, uid, appid, area, os, ch, type, vs, log_hour, ts, msg_id FROM first_launch"""

DAU_TOTAL = STARTUPS + "SELECT log_date, count(*) AS dau FROM first_launch GROUP BY ALL"

DAU_BY_HOUR = STARTUPS + "SELECT log_date, log_hour, count(*) AS devices FROM first_launch GROUP BY ALL"

HOURLY_ACTIVE = STARTUPS + "SELECT log_date, log_hour, count(DISTINCT mid) AS devices FROM startups GROUP BY ALL"

LAUNCH_COUNT = STARTUPS + """
SELECT log_date, count(DISTINCT value) AS launches, count(DISTINCT mid) AS devices FROM startups GROUP BY ALL"""

NEW_DEVICES = STARTUPS + """,
firsts AS (SELECT mid, min(log_date) AS d FROM startups GROUP BY mid)
SELECT s.log_date, (SELECT count(*) FROM firsts WHERE d = s.log_date) AS new_devices
FROM (SELECT DISTINCT log_date FROM startups) s"""

DAU_CUMULATIVE = STARTUPS + """,
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))
SELECT d.log_date, hours.hour,
       (SELECT count(*) FROM first_launch f WHERE f.log_date = d.log_date AND f.log_hour <= hours.hour) AS cumulative
FROM (SELECT DISTINCT log_date FROM first_launch) d, hours"""

DAU_BY_DIMENSION = STARTUPS + """
SELECT log_date, 'os' AS dimension, os AS value, count(*) AS devices FROM first_launch GROUP BY ALL
UNION ALL SELECT log_date, 'area', area, count(*) FROM first_launch GROUP BY ALL
UNION ALL SELECT log_date, 'ch', ch, count(*) FROM first_launch GROUP BY ALL
UNION ALL SELECT log_date, 'vs', vs, count(*) FROM first_launch GROUP BY ALL
UNION ALL SELECT log_date, 'all', NULL, count(*) FROM first_launch GROUP BY ALL"""

NEW_DEVICE_RETENTION = STARTUPS + """,
active AS (SELECT DISTINCT mid, CAST(log_date AS DATE) AS d FROM startups),
firsts AS (SELECT mid, min(d) AS c FROM active GROUP BY mid),
last_day AS (SELECT max(d) AS m FROM active)
SELECT strftime(c, '%Y-%m-%d') AS cohort_date, count(*) AS cohort_size,
  CASE WHEN c + 1 <= (SELECT m FROM last_day)
       THEN count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active a WHERE a.mid = f.mid AND a.d = f.c + 1)) END
    AS day1_retained,
  CASE WHEN c + 7 <= (SELECT m FROM last_day)
       THEN count(*) FILTER (WHERE EXISTS (SELECT 1 FROM active a WHERE a.mid = f.mid AND a.d = f.c + 7)) END
    AS day7_retained
FROM firsts f GROUP BY c"""

DEVICE_DAILY_ACTIVITY = STARTUPS + """
SELECT log_date, mid, count(*) FILTER (WHERE topic = 'app_startup') AS launches,
       count(*) FILTER (WHERE topic = 'app_event') AS actions,
       count(*) FILTER (WHERE topic = 'app_event' AND evid = 'coupon') AS coupons,
       count(*) FILTER (WHERE topic = 'app_event' AND evid = 'clickItem') AS clicks,
       count(DISTINCT uid) AS accounts, min(ts) AS first_ts, max(ts) AS last_ts
FROM records GROUP BY ALL"""

SHARED_DEVICES_DAILY = STARTUPS + """
SELECT log_date, mid, count(DISTINCT uid) AS accounts, list_sort(list(DISTINCT uid)) AS account_list
FROM records WHERE uid IS NOT NULL GROUP BY ALL HAVING count(DISTINCT uid) >= 3"""

DEVICE_SESSIONS = STARTUPS + """,
ordered AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY mid ORDER BY ts) IS NULL
                   OR ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS new
  FROM records),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY mid ORDER BY ts, new DESC ROWS UNBOUNDED PRECEDING) AS sid
             FROM ordered)
SELECT mid, min(ts) AS session_start, max(ts) AS session_end, count(*) AS records,
       count(*) FILTER (WHERE topic = 'app_startup') AS launches,
       count(*) FILTER (WHERE topic = 'app_event') AS actions, count(DISTINCT uid) AS accounts
FROM numbered GROUP BY mid, sid"""

EVENT_MIX_HOURLY = STARTUPS + """
SELECT log_date, log_hour, evid, count(*) AS actions, count(DISTINCT mid) AS devices
FROM distinct_actions GROUP BY ALL"""

ITEM_ENGAGEMENT = STARTUPS + """
SELECT log_date, itemid, count(*) FILTER (WHERE evid = 'coupon') AS coupon,
       count(*) FILTER (WHERE evid = 'addCart') AS add_cart,
       count(*) FILTER (WHERE evid = 'addComment') AS add_comment,
       count(*) FILTER (WHERE evid = 'addFavor') AS add_favor,
       count(*) FILTER (WHERE evid = 'clickItem') AS click_item,
       count(*) AS actions, count(DISTINCT mid) AS devices
FROM distinct_actions WHERE itemid IS NOT NULL GROUP BY ALL"""

PAGE_FLOW = STARTUPS + """
SELECT log_date, pgid, npgid, count(*) AS actions, count(DISTINCT mid) AS devices
FROM distinct_actions WHERE pgid IS NOT NULL AND npgid IS NOT NULL GROUP BY ALL"""

# Every action in its 30 windows (start every 10 s, 300 s long), then the rule per device window.
_ALERT_WINDOWS = """,
wins AS (SELECT a.*, (a.ts // 10000 - k) * 10000 AS ws FROM distinct_actions a, range(30) t(k)),
per AS (
  SELECT mid, ws,
    list_sort(list(DISTINCT uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL)) AS uids,
    list_sort(list(DISTINCT itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL)) AS item_ids,
    list(evid ORDER BY ts, msg_id) AS events, bool_or(coalesce(evid = 'clickItem', FALSE)) AS clicked
  FROM wins GROUP BY mid, ws),
alerting AS (
  SELECT mid, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 300000) * 1000) AS window_end,
         uids, item_ids, events, mid || '_' || CAST((ws + 300000) // 60000 AS VARCHAR) AS alert_id,
         ws + 300000 AS ts
  FROM per WHERE len(uids) >= 3 AND NOT clicked),
alerts AS (
  SELECT alert_id, mid, uids, item_ids, events, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY alert_id ORDER BY ts DESC) AS rn FROM alerting) WHERE rn = 1)
"""

COUPON_ALERT_WINDOWS = STARTUPS + _ALERT_WINDOWS + """
SELECT mid, window_start, window_end, uids, item_ids, events, alert_id FROM alerting"""

COUPON_ALERTS = STARTUPS + _ALERT_WINDOWS + "SELECT * FROM alerts"

ALERT_DAILY_SUMMARY = STARTUPS + _ALERT_WINDOWS + """
SELECT strftime(epoch_ms(ts), '%Y-%m-%d') AS alert_date, count(*) AS alerts, count(DISTINCT mid) AS devices,
       (SELECT count(DISTINCT u) FROM (SELECT unnest(uids) AS u FROM alerts b
         WHERE strftime(epoch_ms(b.ts), '%Y-%m-%d') = strftime(epoch_ms(a.ts), '%Y-%m-%d'))) AS accounts
FROM alerts a GROUP BY ALL"""

DAU_HOURS_REPORT = STARTUPS + """,
hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h)),
days AS (SELECT DISTINCT log_date AS report_date FROM first_launch)
SELECT report_date, hour,
  (SELECT count(*) FROM first_launch WHERE log_date = report_date AND log_hour = hour) AS today,
  (SELECT count(*) FROM first_launch
   WHERE log_date = strftime(CAST(report_date AS DATE) - 1, '%Y-%m-%d') AND log_hour = hour) AS yesterday
FROM days, hours"""
