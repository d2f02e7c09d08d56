"""Coupon-abuse rule: a device where 3+ accounts took coupons within 5 minutes without clicking an
item.

Windows are 300 s long and start every 10 s, so every action lies in 30 windows. Copying each
action into 30 windows multiplies the shuffle by 30 and builds 30 event lists per action. The batch
plan instead works on 10 s panes (a window is exactly 30 consecutive panes):

1. each coupon account of a device, and its clicks, turn into stretches of windows that hold them,
   cut at full hours so that a busy device is spread over many tasks;
2. counting where stretches begin and end gives the windows with 3+ accounts and no click;
3. only for alerting windows are the actions gathered into the account, item and event lists.

The streaming job (:mod:`shopstream.streaming.alerts`) applies the same rule to a watermarked
sliding-window aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.config import materialize
from shopstream.functions.timefmt import utc_date
from shopstream.operators.asof import latest_before

PANE_MS = 10_000
WINDOW_MS = 300_000
PANES_PER_WINDOW = WINDOW_MS // PANE_MS
PANES_PER_MINUTE = 60_000 // PANE_MS
PANES_PER_HOUR = 3_600_000 // PANE_MS
MIN_ACCOUNTS = 3
COUPON = "coupon"
CLICK = "clickItem"


def alert_id(mid, end_ms):
    """Device + "_" + epoch minute of the window end: at most one alert per device and minute."""
    return F.concat(mid, F.lit("_"), F.floor(end_ms / F.lit(60_000)).cast("string"))


def _alerting(acts: DataFrame, min_accounts: int, latest_only: bool) -> DataFrame:
    """``(mid, wpane)``: first panes of the alerting windows; with ``latest_only`` the last one of each minute.

    An account's windows are those from 29 panes before each of its panes on, less those of its pane before. Counting
    up where such a stretch begins and down where it ends gives the accounts of every window.
    """
    last = PANES_PER_WINDOW - 1
    coupon = (F.col("evid") == COUPON) & F.col("uid").isNotNull()
    # an account of null stands for clicks
    panes = acts.where(coupon | (F.col("evid") == CLICK)).select("mid", "pane", F.when(coupon, F.col("uid")).alias("uid"))
    hours = F.array_distinct(F.array(F.floor((F.col("pane") - last) / PANES_PER_HOUR), F.floor(F.col("pane") / PANES_PER_HOUR)))
    panes = panes.select("*", F.explode(hours).alias("hour")).repartition("mid", "hour").distinct()
    before = F.lag("pane").over(Window.partitionBy("mid", "hour", "uid").orderBy("pane"))
    begin = F.greatest(F.col("pane") - last, before + 1, F.col("hour") * PANES_PER_HOUR)
    end = F.least(F.col("pane") + 1, (F.col("hour") + 1) * PANES_PER_HOUR)
    steps = F.inline(F.array(F.struct(F.col("begin").alias("wpane"), F.lit(1).alias("step")), F.struct(F.col("end").alias("wpane"), F.lit(-1).alias("step"))))
    changes = (panes.select("mid", "hour", "uid", begin.alias("begin"), end.alias("end")).where("begin < end").select("mid", "hour", "uid", steps)
               .groupBy("mid", "hour", "wpane").agg(F.sum(F.when(F.col("uid").isNotNull(), F.col("step")).otherwise(0)).alias("accounts"),
                                                    F.sum(F.when(F.col("uid").isNull(), F.col("step")).otherwise(0)).alias("clicks")))
    by_time = Window.partitionBy("mid", "hour").orderBy("wpane")
    upto = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (changes.select("mid", "hour", "wpane", (F.lead("wpane").over(by_time) - 1).alias("to"),
                            F.sum("accounts").over(upto).alias("accounts"), F.sum("clicks").over(upto).alias("clicks"))
             .where((F.col("accounts") >= min_accounts) & (F.col("clicks") == 0) & F.col("to").isNotNull()))
    if not latest_only:
        return found.select("mid", F.explode(F.sequence("wpane", "to")).alias("wpane"))
    # windows that end in one minute begin in one, as they are whole minutes long
    minutes = F.sequence(F.floor(F.col("wpane") / PANES_PER_MINUTE), F.floor(F.col("to") / PANES_PER_MINUTE))
    return (found.select("mid", "hour", "to", F.explode(minutes).alias("minute"))
            .groupBy("mid", "hour", "minute").agg(F.max(F.least("to", F.col("minute") * PANES_PER_MINUTE + (PANES_PER_MINUTE - 1))).alias("wpane"))
            .select("mid", "wpane"))


def alert_windows(actions: DataFrame, min_accounts: int = MIN_ACCOUNTS, checkpoint: bool = True,
                  latest_only: bool = False) -> DataFrame:
    """Every alerting (device, window): mid, window_start, window_end, uids, item_ids, events,
    alert_id, ts (window end in epoch ms).

    ``actions`` holds one row per distinct action with mid, ts, msg_id, uid (account), evid and
    itemid. With ``checkpoint`` the pane-tagged actions are written once to the checkpoint folder
    (lineage cut, one decode) before the three branches read them. With ``latest_only`` just the last
    window of each alert_id is returned, and no other window's lists are built.
    """
    acts = actions.select("mid", "ts", "msg_id", "uid", "evid", "itemid",
                          F.floor(F.col("ts") / PANE_MS).alias("pane"))
    if checkpoint:
        # read by both branches below: decode the log once and keep it in the checkpoint folder
        acts, _ = materialize(acts, "alerts/actions")
    coupon = F.col("evid") == COUPON
    alerting = _alerting(acts, min_accounts, latest_only)

    # a window lies in two blocks of its own length at most
    block = F.floor(F.col("pane") / PANES_PER_WINDOW)
    blocks = F.array_distinct(F.array(F.floor(F.col("wpane") / PANES_PER_WINDOW),
                                      F.floor((F.col("wpane") + (PANES_PER_WINDOW - 1)) / PANES_PER_WINDOW)))
    details = (alerting.select("mid", "wpane", F.explode(blocks).alias("block"))
               .join(acts.withColumn("block", block), ["mid", "block"])
               .where(F.col("pane").between(F.col("wpane"), F.col("wpane") + (PANES_PER_WINDOW - 1)))
               .groupBy("mid", "wpane")
               .agg(F.array_sort(F.collect_set(F.when(coupon, F.col("uid")))).alias("uids"),
                    F.array_sort(F.collect_set(F.when(coupon, F.col("itemid")))).alias("item_ids"),
                    F.sort_array(F.collect_list(F.struct("ts", "msg_id", "evid"))).alias("_events")))
    start_ms = F.col("wpane") * PANE_MS
    end_ms = start_ms + WINDOW_MS
    return details.select(
        "mid", F.timestamp_millis(start_ms).alias("window_start"), F.timestamp_millis(end_ms).alias("window_end"),
        "uids", "item_ids", F.transform("_events", lambda e: e["evid"]).alias("events"),
        alert_id(F.col("mid"), end_ms).alias("alert_id"), end_ms.cast("bigint").alias("ts"))


def coupon_alerts(actions: DataFrame, min_accounts: int = MIN_ACCOUNTS) -> DataFrame:
    """One row per alert_id: the alerting window with the latest end.

    Columns: alert_id, mid, uids, item_ids, events, ts.
    """
    latest = alert_windows(actions, min_accounts, latest_only=True)
    return latest.select("alert_id", "mid", "uids", "item_ids", "events", "ts")


def daily_summary(alerts: DataFrame) -> DataFrame:
    """Per UTC day of the alert ts: alerts, distinct devices, distinct accounts over all uids.

    One pass: alerts are exploded to (day, alert, device, account) rows and all three distinct
    counts come from a single aggregate (every alert holds at least one account).
    """
    rows = alerts.select(utc_date(F.col("ts")).alias("alert_date"), "alert_id", "mid", F.explode("uids").alias("uid"))
    return rows.groupBy("alert_date").agg(F.count_distinct("alert_id").alias("alerts"),
                                          F.count_distinct("mid").alias("devices"),
                                          F.count_distinct("uid").alias("accounts"))


def orders_after_alerts(orders: DataFrame, alerts: DataFrame) -> DataFrame:
    """Decoded orders whose buyer was named in an alert at or before the order's commit time, however long before.

    Columns: order_id, user_id, order_time, total_amount, alerts (their number), and alert_id, mid and alert_ts of the
    latest one; of alerts at one time, that with the least id.
    """
    bought = orders.select(F.col("user_id").alias("key"), F.unix_micros("execute_time").alias("at"), F.col("id").alias("order_id"),
                           F.col("execute_time").alias("order_time"), "total_amount")
    named = alerts.select(F.explode("uids").alias("key"), F.try_multiply("ts", F.lit(1000)).alias("at"), F.struct("alert_id", "mid", "ts").alias("event"))
    return (latest_before(bought, named).where("events > 0")
            .select("order_id", F.col("key").alias("user_id"), "order_time", "total_amount", F.col("events").alias("alerts"), "event.alert_id", "event.mid",
                    F.col("event.ts").alias("alert_ts")))
