"""Reference SQL (DuckDB dialect) for the change-capture jobs in :mod:`shopstream.plans.orders`
and :mod:`shopstream.plans.sales`. Tests compare each job with its statement."""


def _val(image: str, name: str) -> str:
    """Text of one column of a row image; NULL when is_null or absent."""
    hit = f"list_filter({image}, lambda c: c.name = '{name}')[1]"
    return f"(CASE WHEN {hit}.is_null THEN NULL ELSE {hit}.value END)"


ORDER_COLUMNS = ["id", "consignee", "consignee_tel", "total_amount", "order_status", "user_id", "payment_way",
                 "delivery_address", "order_comment", "out_trade_no", "trade_body", "create_time",
                 "operate_time", "expire_time", "tracking_no", "parent_order_id", "img_url", "province_id"]
LINE_COLUMNS = ["id", "order_id", "sku_id", "sku_name", "img_url", "order_price", "sku_num"]
USER_COLUMNS = ["id", "login_name", "nick_name", "name", "phone_num", "email", "user_level", "birthday",
                "gender", "create_time", "operate_time"]

_SHAPE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _user_typed(prefix: str = "") -> str:
    out = []
    for c in USER_COLUMNS:
        v = f"{prefix}{c}"
        if c == "id":
            v = f"TRY_CAST({v} AS BIGINT)"
        elif c == "birthday":
            v = f"CAST(try_strptime({v}, '%Y-%m-%d') AS DATE)"
        elif c in ("create_time", "operate_time"):
            v = f"CAST(try_strptime({v}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)"
        out.append(f"{v} AS {c}")
    return ", ".join(out)


# Distinct shop ROWDATA entries, their row images, and typed orders, lines and users.
BASE = f"""
WITH entries AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY entry_id) AS rn FROM binlog_entries
    WHERE database = 'shop' AND entry_type = 'ROWDATA') WHERE rn = 1),
images AS (
  SELECT entry_id, table_name, event_type, execute_time, unnest(rows) AS r,
         CAST(unnest(range(len(rows))) AS INTEGER) AS row_index
  FROM entries),
order_ins AS (
  SELECT entry_id, row_index, execute_time, {", ".join(f"{_val('r.after', c)} AS {c}" for c in ORDER_COLUMNS)}
  FROM images WHERE table_name = 'order_info' AND event_type = 'INSERT'),
orders AS (
  SELECT * EXCLUDE (rn, total_amount), TRY_CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
         substr(create_time, 1, 10) AS create_date, substr(create_time, 12, 2) AS create_hour
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id, row_index) AS rn FROM order_ins
        WHERE length(id) > 0 AND regexp_full_match(create_time, {_SHAPE}))
  WHERE rn = 1),
line_ins AS (
  SELECT entry_id, row_index, execute_time, {", ".join(f"{_val('r.after', c)} AS {c}" for c in LINE_COLUMNS)}
  FROM images WHERE table_name = 'order_detail' AND event_type = 'INSERT'),
lines AS (
  SELECT * EXCLUDE (rn, order_price, sku_num, execute_time), TRY_CAST(order_price AS DECIMAL(18,2)) AS order_price,
         TRY_CAST(sku_num AS BIGINT) AS sku_num, execute_time AS arrival_time
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id, row_index) AS rn FROM line_ins
        WHERE length(id) > 0 AND length(order_id) > 0)
  WHERE rn = 1),
user_changes AS (
  SELECT entry_id, row_index, event_type,
         TRY_CAST(CASE WHEN event_type = 'DELETE' THEN {_val('r.before', 'id')} ELSE {_val('r.after', 'id')} END
                  AS BIGINT) AS key,
         {", ".join(f"{_val('r.after', c)} AS {c}" for c in USER_COLUMNS)}
  FROM images WHERE table_name = 'user_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')),
user_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY entry_id DESC, row_index DESC) AS rn
                 FROM user_changes WHERE key IS NOT NULL) WHERE rn = 1),
users AS (
  SELECT {", ".join(USER_COLUMNS)}, 'snapshot' AS source FROM user_info
  WHERE id NOT IN (SELECT key FROM user_last)
  UNION ALL
  SELECT key AS id, {_user_typed().split(", ", 1)[1]}, 'binlog' FROM user_last WHERE event_type <> 'DELETE'),
sale_rows AS (
  SELECT l.id AS order_detail_id, l.order_id, o.user_id, l.sku_id, l.sku_name, l.order_price, l.sku_num,
         o.total_amount, o.province_id, o.create_date AS dt, o.create_date, o.create_hour,
         o.execute_time AS order_time, l.arrival_time
  FROM lines l JOIN orders o ON l.order_id = o.id)
"""

CDC_FLATTEN = BASE + """
SELECT entry_id, row_index, table_name, event_type, execute_time,
  map_from_entries(list_transform(CASE WHEN event_type = 'DELETE' THEN r.before ELSE r.after END,
                   lambda c: {'key': c.name, 'value': CASE WHEN c.is_null THEN NULL ELSE c.value END})) AS image,
  CASE WHEN event_type = 'UPDATE'
       THEN list_sort(list_transform(list_filter(r.after, lambda c: c.updated), lambda c: c.name))
       ELSE [] END AS changed
FROM images WHERE event_type IN ('INSERT', 'UPDATE', 'DELETE')"""

CDC_FORWARD = BASE + """
SELECT entry_id, row_index,
  CASE table_name WHEN 'order_info' THEN 'shop_order' WHEN 'order_detail' THEN 'shop_order_detail'
                  ELSE 'shop_user' END AS topic,
  CAST(json_object() AS VARCHAR) AS value, execute_time, r.after AS after_image
FROM images WHERE event_type = 'INSERT' AND table_name IN ('order_info', 'order_detail', 'user_info')"""

ORDER_DECODE = BASE + f"""
SELECT {", ".join(ORDER_COLUMNS)}, create_date, create_hour, entry_id, execute_time FROM orders"""

ORDER_DETAIL_DECODE = BASE + """
SELECT id, order_id, sku_id, sku_name, img_url, order_price, sku_num, entry_id, arrival_time FROM lines"""

USER_DECODE = BASE + f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id, row_index) AS rn FROM (
    SELECT entry_id, row_index, {_user_typed()} FROM (
      SELECT entry_id, row_index, {", ".join(f"{_val('r.after', c)} AS {c}" for c in USER_COLUMNS)}
      FROM images WHERE table_name = 'user_info' AND event_type = 'INSERT'))
  WHERE id IS NOT NULL) WHERE rn = 1"""

_ORDER_CHANGES = """,
order_changes AS (
  SELECT entry_id, row_index, event_type,
         CASE WHEN event_type = 'DELETE' THEN {del_id} ELSE {ins_id} END AS key, r.before AS before, r.after AS after
  FROM images WHERE table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')),
order_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY entry_id DESC, row_index DESC) AS rn,
                        count(*) OVER (PARTITION BY key) AS changes
                 FROM order_changes WHERE key IS NOT NULL) WHERE rn = 1)
""".format(del_id=_val("r.before", "id"), ins_id=_val("r.after", "id"))

ORDER_CDC_MERGE = BASE + _ORDER_CHANGES + f"""
SELECT key AS id, {_val('after', 'order_status')} AS order_status, {_val('after', 'user_id')} AS user_id,
  {_val('after', 'province_id')} AS province_id,
  TRY_CAST({_val('after', 'total_amount')} AS DECIMAL(18,2)) AS total_amount,
  {_val('after', 'payment_way')} AS payment_way, {_val('after', 'create_time')} AS create_time,
  {_val('after', 'operate_time')} AS operate_time, {_val('after', 'tracking_no')} AS tracking_no,
  entry_id AS last_entry_id, changes
FROM order_last WHERE event_type <> 'DELETE'"""

ORDER_STATUS_MIX = BASE + _ORDER_CHANGES + f"""
SELECT substr(CASE WHEN event_type = 'DELETE' THEN {_val('before', 'create_time')}
                   ELSE {_val('after', 'create_time')} END, 1, 10) AS create_date,
       CASE WHEN event_type = 'DELETE' THEN 'deleted' ELSE {_val('after', 'order_status')} END AS order_status,
       count(*) AS orders
FROM order_last GROUP BY ALL"""

USER_DIM_MERGE = BASE + "SELECT * FROM users"

ORDER_AMOUNT_TOTAL = BASE + """
SELECT create_date, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS order_amount
FROM orders GROUP BY ALL"""

ORDER_AMOUNT_BY_HOUR = BASE + """
SELECT create_date, create_hour, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS order_amount
FROM orders GROUP BY ALL"""

ORDER_AMOUNT_BY_PROVINCE = BASE + """
SELECT create_date, province_id, p.name, count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS order_amount
FROM orders LEFT JOIN base_province p ON TRY_CAST(province_id AS BIGINT) = p.id GROUP BY ALL"""

USER_FIRST_ORDER = BASE + """,
buying AS (SELECT * FROM orders WHERE length(user_id) > 0),
firsts AS (SELECT user_id, substr(min(create_time), 1, 10) AS d FROM buying GROUP BY user_id)
SELECT create_date, count(DISTINCT user_id) AS buyers,
       (SELECT count(*) FROM firsts WHERE d = b.create_date) AS first_time_buyers
FROM buying b GROUP BY create_date"""

# ---- sale rows ---------------------------------------------------------------------------------

_WIDE = """,
wide AS (
  SELECT s.order_detail_id, s.order_id, s.user_id, s.sku_id, s.sku_name, s.order_price AS sku_price, s.sku_num,
         k.tm_id AS sku_tm_id, k.category3_id, s.province_id, upper(u.gender) AS user_gender,
         CAST(year(CAST(s.dt AS DATE)) - year(u.birthday)
              - CASE WHEN month(CAST(s.dt AS DATE)) < month(u.birthday)
                       OR (month(CAST(s.dt AS DATE)) = month(u.birthday)
                           AND day(CAST(s.dt AS DATE)) < day(u.birthday)) THEN 1 ELSE 0 END AS INTEGER) AS user_age,
         u.user_level, s.dt
  FROM sale_rows s
  LEFT JOIN users u ON TRY_CAST(s.user_id AS BIGINT) = u.id
  LEFT JOIN sku_info k ON TRY_CAST(s.sku_id AS BIGINT) = k.id)
"""


def _matches(dt: str, keyword: str) -> str:
    terms = keyword.lower().split()
    cond = " AND ".join(f"contains(lower(sku_name), '{t}')" for t in terms) or "TRUE"
    return f",\nmatches AS (SELECT * FROM wide WHERE dt = '{dt}' AND {cond})\n"


ORDER_DETAIL_JOIN = BASE + """
SELECT order_detail_id, order_id, user_id, province_id, sku_id, sku_name, order_price, sku_num, total_amount,
       create_date, create_hour FROM sale_rows"""

SALE_DETAIL_WIDE = BASE + _WIDE + "SELECT * FROM wide"

SALE_DETAIL_SEARCH = BASE + _WIDE + _matches("2026-03-09", "nova PHONE") + "SELECT * FROM matches"

SALE_DETAIL_PAGE = BASE + _WIDE + _matches("2026-03-09", "nova") + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(order_detail_id AS BIGINT), order_detail_id) - 1 AS BIGINT)
           AS position, *, (SELECT count(*) FROM matches) AS total
  FROM matches) WHERE position >= 10 AND position < 20"""

SALE_SEARCH_INDEX = BASE + _WIDE + """,
words AS (SELECT DISTINCT dt, order_detail_id, unnest(regexp_split_to_array(lower(sku_name), '\\s+')) AS word FROM wide)
SELECT dt, word, count(*) AS lines, list(order_detail_id ORDER BY TRY_CAST(order_detail_id AS BIGINT) NULLS LAST, order_detail_id) AS order_detail_ids
FROM words WHERE word <> '' GROUP BY dt, word"""

AGE_BAND_SHARE = BASE + _WIDE + _matches("2026-03-09", "nova") + """
SELECT CASE WHEN user_age IS NULL THEN 'unknown' WHEN user_age < 20 THEN '<20' WHEN user_age < 30 THEN '20-29'
            ELSE '>=30' END AS band, count(*) AS lines, count(*) / (SELECT count(*) FROM matches) AS share
FROM matches GROUP BY ALL"""

GENDER_SHARE = BASE + _WIDE + _matches("2026-03-09", "nova") + """
SELECT coalesce(user_gender, 'unknown') AS gender, count(*) AS lines,
       count(*) / (SELECT count(*) FROM matches) AS share
FROM matches GROUP BY ALL"""

SALES_BY_PROVINCE = BASE + """
SELECT province_id, p.name, sum(sku_num) AS units, count(*) AS lines
FROM sale_rows LEFT JOIN base_province p ON TRY_CAST(province_id AS BIGINT) = p.id GROUP BY ALL"""

USER_SKU_DAILY = BASE + """
SELECT dt, user_id, sku_id, sum(sku_num) AS sku_num, count(DISTINCT order_id) AS order_count,
       CAST(sum(CAST(order_price * sku_num AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS order_amount
FROM sale_rows GROUP BY ALL"""

ORDER_LINE_RECONCILE = BASE + """
SELECT order_id, dt, count(*) AS lines,
       CAST(sum(CAST(order_price * sku_num AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS lines_amount,
       any_value(total_amount) AS total_amount,
       CAST(any_value(total_amount) - sum(CAST(order_price * sku_num AS DECIMAL(18,2))) AS DECIMAL(18,2))
         AS difference
FROM sale_rows GROUP BY order_id, dt"""

SKU_TOPK_DAILY = BASE + """,
per AS (SELECT dt, sku_id, sum(coalesce(sku_num, 0)) AS units,
               CAST(sum(CAST(order_price * sku_num AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
        FROM sale_rows GROUP BY ALL)
SELECT * FROM (
  SELECT dt, CAST(row_number() OVER (PARTITION BY dt ORDER BY units DESC, TRY_CAST(sku_id AS BIGINT), sku_id)
                  AS INTEGER) AS rank, sku_id, units, amount FROM per) WHERE rank <= 10"""

SKU_HEAVY_HITTERS = BASE + """,
per AS (SELECT dt, sku_id, sum(coalesce(sku_num, 0)) AS units FROM sale_rows GROUP BY ALL),
days AS (SELECT dt, sum(units) AS day_units FROM per GROUP BY dt)
SELECT dt, sku_id, CAST(units AS DOUBLE) AS units_estimate, CAST(day_units AS BIGINT) AS day_units
FROM per JOIN days USING (dt) WHERE units >= 0.01 * day_units"""

_HOURS = "hours AS (SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour FROM range(24) t(h))"

ORDER_AMOUNT_HOURS_REPORT = BASE + """,
""" + _HOURS + """,
days AS (SELECT DISTINCT create_date AS report_date FROM orders)
SELECT report_date, hour,
  CAST(coalesce((SELECT sum(total_amount) FROM orders WHERE create_date = report_date AND create_hour = hour), 0)
       AS DECIMAL(18,2)) AS today,
  CAST(coalesce((SELECT sum(total_amount) FROM orders
                 WHERE create_date = strftime(CAST(report_date AS DATE) - 1, '%Y-%m-%d') AND create_hour = hour), 0)
       AS DECIMAL(18,2)) AS yesterday
FROM days, hours"""

ORDER_STREAM = BASE + f"""
SELECT {", ".join("substr(consignee_tel, 1, 3) || '****' || substr(consignee_tel, 8) AS consignee_tel"
                  if c == "consignee_tel" else c for c in ORDER_COLUMNS)}, create_date, create_hour
FROM orders"""

SALE_DETAIL_STREAM = BASE + """
SELECT order_detail_id, order_id, user_id, province_id, sku_id, sku_name, order_price, sku_num, total_amount,
       create_date, create_hour
FROM sale_rows
WHERE arrival_time BETWEEN order_time - INTERVAL 10 MINUTES AND order_time + INTERVAL 10 MINUTES"""

# ---- histories and baskets ---------------------------------------------------------------------

_ORDER_IMAGES = f""",
order_images AS (
  SELECT entry_id, row_index, event_type, execute_time, {_val('i', 'id')} AS id, {_val('i', 'order_status')} AS order_status,
         {_val('i', 'create_time')} AS create_time
  FROM (SELECT *, CASE WHEN event_type = 'DELETE' THEN r.before ELSE r.after END AS i FROM images
        WHERE table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE'))
  WHERE length({_val('i', 'id')}) > 0),
order_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY entry_id DESC, row_index DESC) AS rn FROM order_images) WHERE rn = 1)
"""


def _first(condition: str) -> str:
    """Time of an order's first change that meets a condition."""
    return f"(SELECT execute_time FROM order_images c WHERE c.id = o.id AND {condition} ORDER BY entry_id, row_index LIMIT 1)"


ORDER_LIFECYCLE = BASE + _ORDER_IMAGES + f""",
steps AS (
  SELECT id AS order_id, {_first("event_type = 'INSERT'")} AS created_at, {_first("event_type <> 'DELETE' AND order_status = '1002'")} AS paid_at,
         {_first("event_type <> 'DELETE' AND order_status = '1004'")} AS shipped_at,
         {_first("event_type <> 'DELETE' AND order_status = '1003'")} AS cancelled_at,
         CASE WHEN event_type = 'DELETE' THEN execute_time END AS deleted_at
  FROM order_latest o)
SELECT *, date_diff('microsecond', created_at, paid_at) / 1e6 AS seconds_to_pay, date_diff('microsecond', paid_at, shipped_at) / 1e6 AS seconds_to_ship
FROM steps"""

ORDER_STATUS_HOURLY = BASE + _ORDER_IMAGES + """
SELECT substr(create_time, 1, 10) AS create_date, CASE WHEN length(create_time) >= 13 THEN substr(create_time, 12, 2) END AS create_hour,
       CASE WHEN event_type = 'DELETE' THEN 'deleted' ELSE order_status END AS order_status, count(*) AS orders
FROM order_latest GROUP BY ALL"""

USER_DIM_HISTORY = BASE + f""",
all_changes AS (
  SELECT {", ".join(USER_COLUMNS)}, CAST(NULL AS TIMESTAMP) AS changed_at, -1 AS entry_id, -1 AS row_index, false AS deleted FROM user_info
  UNION ALL
  SELECT c.key AS id, {_user_typed("c.").split(", ", 1)[1]}, i.execute_time, c.entry_id, c.row_index, c.event_type = 'DELETE'
  FROM user_changes c JOIN images i ON i.entry_id = c.entry_id AND i.row_index = c.row_index WHERE c.key IS NOT NULL)
SELECT * EXCLUDE (changed_at, entry_id, row_index, deleted) FROM (
  SELECT *, CAST(sum(CASE WHEN deleted THEN 0 ELSE 1 END) OVER (PARTITION BY id ORDER BY entry_id, row_index) AS INTEGER) AS version,
         changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY id ORDER BY entry_id, row_index) AS valid_to
  FROM all_changes) WHERE NOT deleted"""

SKU_BOUGHT_TOGETHER = BASE + """,
held AS (SELECT DISTINCT order_id, sku_id FROM lines WHERE length(sku_id) > 0),
single AS (SELECT sku_id, count(*) AS n FROM held GROUP BY sku_id),
pairs AS (SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, count(*) AS orders
          FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL)
SELECT sku_a, sku_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders * CAST((SELECT count(DISTINCT order_id) FROM held) AS DOUBLE) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON a.sku_id = sku_a JOIN single b ON b.sku_id = sku_b"""

CDC_REJECTS = BASE + f""",
checked AS (
  SELECT entry_id, row_index, 'order_info' AS table_name, id, execute_time,
         CASE WHEN coalesce(length(id), 0) = 0 THEN 'no_id' WHEN NOT coalesce(regexp_full_match(create_time, {_SHAPE}), false) THEN 'bad_time' END AS reason
  FROM order_ins
  UNION ALL
  SELECT entry_id, row_index, 'order_detail', id, execute_time,
         CASE WHEN coalesce(length(id), 0) = 0 THEN 'no_id' WHEN coalesce(length(order_id), 0) = 0 THEN 'no_order_id' END
  FROM line_ins)
SELECT * FROM checked WHERE reason IS NOT NULL"""
