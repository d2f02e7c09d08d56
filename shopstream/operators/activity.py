"""Daily-active-device figures and device behaviour built from decoded log records.

Every aggregate here is a ``groupBy`` whose map-side partial aggregate collapses a hot device before
the shuffle, so one device holding a large share of the rows does not become one large task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timefmt import day_shift, hour_labels, utc_hour
from shopstream.operators.logs import EVENT_TOPIC, STARTUP_TOPIC, distinct_payloads

FIRST_STARTUP_COLUMNS = ["log_date", "mid", "uid", "appid", "area", "os", "ch", "type", "vs",
                         "log_hour", "ts", "msg_id"]


def first_startup(startups: DataFrame) -> DataFrame:
    """Each device's first launch per UTC day: the record with the least (ts, msg_id).

    A min over a struct led by (ts, msg_id) is an ordinary aggregate, so every map task keeps one
    row per (day, device) before the shuffle, however many launches a device makes.
    """
    rest = [c for c in FIRST_STARTUP_COLUMNS if c not in ("log_date", "mid", "ts", "msg_id")]
    first = F.min(F.struct("ts", "msg_id", *rest)).alias("_first")
    return (startups.groupBy("log_date", "mid").agg(first)
            .select("log_date", "mid", *[F.col(f"_first.{c}").alias(c) for c in rest],
                    F.col("_first.ts").alias("ts"), F.col("_first.msg_id").alias("msg_id")))


def first_launch_times(startups: DataFrame) -> DataFrame:
    """(log_date, mid, ts, log_hour) of each device's first launch per day: the narrow form of
    :func:`first_startup` used by counts."""
    return (startups.groupBy("log_date", "mid").agg(F.min("ts").alias("ts"))
            .withColumn("log_hour", utc_hour(F.col("ts"))))


def dau_total(startups: DataFrame) -> DataFrame:
    """Distinct devices with a launch per UTC day: (log_date, dau)."""
    return startups.groupBy("log_date").agg(F.count_distinct("mid").alias("dau"))


def dau_by_hour(startups: DataFrame) -> DataFrame:
    """Daily actives by the hour of their first launch: (log_date, log_hour, devices)."""
    return (first_launch_times(startups).groupBy("log_date", "log_hour")
            .agg(F.count(F.lit(1)).alias("devices")))


def hourly_active(startups: DataFrame) -> DataFrame:
    """Distinct devices launching in each hour: (log_date, log_hour, devices)."""
    return startups.groupBy("log_date", "log_hour").agg(F.count_distinct("mid").alias("devices"))


def launch_count(startups_with_key: DataFrame) -> DataFrame:
    """Launches (distinct payloads) and distinct devices per day: (log_date, launches, devices)."""
    launches = distinct_payloads(startups_with_key.select("mid", "ts", "payload_key", "msg_id", "log_date"))
    return launches.groupBy("log_date").agg(F.count(F.lit(1)).alias("launches"),
                                            F.count_distinct("mid").alias("devices"))


def active_days(startups: DataFrame) -> DataFrame:
    """(mid, log_date, first_day): each day a device launches, and its first one over the whole input.

    Launches become one row per device and day before a device's rows meet.
    """
    first = F.min("log_date").over(Window.partitionBy("mid"))
    return startups.select("mid", "log_date").distinct().withColumn("first_day", first)


def devices_by_day(startups: DataFrame) -> DataFrame:
    """Active and new devices of each day with a launch: (log_date, dau, new_devices)."""
    return active_days(startups).groupBy("log_date").agg(
        F.count(F.lit(1)).alias("dau"), F.count_if(F.col("log_date") == F.col("first_day")).alias("new_devices"))


def dau_cumulative(startups: DataFrame) -> DataFrame:
    """Daily actives whose first launch is at or before each hour: (log_date, hour, cumulative)."""
    upto = [F.struct(F.lit(h).alias("hour"), F.sum(F.when(F.col("log_hour") <= h, F.col("devices")).otherwise(0)).alias("cumulative"))
            for h in hour_labels()]
    return (dau_by_hour(startups).groupBy("log_date").agg(F.array(*upto).alias("_hours"))
            .select("log_date", F.inline("_hours")))


DIMENSIONS = ["os", "area", "ch", "vs"]


def dau_by_dimension(first: DataFrame) -> DataFrame:
    """Daily actives per value of os, area, ch and vs of the first launch, plus an ``all`` row.

    One pass: each first-launch row is expanded into one (dimension, value) pair per dimension.
    """
    pairs = [F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS]
    pairs.append(F.struct(F.lit("all").alias("dimension"), F.lit(None).cast("string").alias("value")))
    return (first.select("log_date", F.explode(F.array(*pairs)).alias("_p"))
            .groupBy("log_date", F.col("_p.dimension").alias("dimension"), F.col("_p.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("devices")))


def new_device_retention(startups: DataFrame) -> DataFrame:
    """Cohorts of new devices and how many launch again 1 and 7 days later.

    A retained count is NULL when its day lies after the last day of the input.
    """
    def later(days: int):
        return day_shift(F.col("first_day"), days)

    cohorts = active_days(startups).groupBy("first_day").agg(
        F.count_if(F.col("log_date") == F.col("first_day")).alias("cohort_size"),
        F.count_if(F.col("log_date") == later(1)).alias("d1"), F.count_if(F.col("log_date") == later(7)).alias("d7"),
        F.max("log_date").alias("_last"))
    # one row per day by now
    cohorts = cohorts.withColumn("_last", F.max("_last").over(Window.partitionBy(F.lit(0))))
    return cohorts.select(
        F.col("first_day").alias("cohort_date"), "cohort_size",
        F.when(later(1) <= F.col("_last"), F.col("d1")).alias("day1_retained"),
        F.when(later(7) <= F.col("_last"), F.col("d7")).alias("day7_retained"))


def device_daily_activity(records: DataFrame) -> DataFrame:
    """Per day and device: launches, actions, coupon takes, clicks, accounts, first and last ts."""
    is_start = F.col("topic") == STARTUP_TOPIC
    is_action = F.col("topic") == EVENT_TOPIC
    return records.groupBy("log_date", "mid").agg(
        F.count_if(is_start).alias("launches"),
        F.count_if(is_action).alias("actions"),
        F.count_if(is_action & (F.col("evid") == "coupon")).alias("coupons"),
        F.count_if(is_action & (F.col("evid") == "clickItem")).alias("clicks"),
        F.count_distinct("uid").alias("accounts"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def shared_devices_daily(records: DataFrame, min_accounts: int = 3) -> DataFrame:
    """Devices used by ``min_accounts`` or more accounts in a day, with the sorted account list.

    Distinct (day, device, account) triples are formed first, so the per-device list holds each
    account once whatever the number of records.
    """
    triples = records.where(F.col("uid").isNotNull()).select("log_date", "mid", "uid").distinct()
    return (triples.groupBy("log_date", "mid")
            .agg(F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_list("uid")).alias("account_list"))
            .where(F.col("accounts") >= min_accounts))


def event_mix_hourly(actions: DataFrame) -> DataFrame:
    """Actions and distinct devices per (log_date, log_hour, evid)."""
    return actions.groupBy("log_date", "log_hour", "evid").agg(
        F.count(F.lit(1)).alias("actions"), F.count_distinct("mid").alias("devices"))


ENGAGEMENT_KINDS = [("coupon", "coupon"), ("add_cart", "addCart"), ("add_comment", "addComment"),
                    ("add_favor", "addFavor"), ("click_item", "clickItem")]


def item_engagement(actions: DataFrame) -> DataFrame:
    """Per day and item: counts of each action kind, all actions and distinct devices."""
    counts = [F.count_if(F.col("evid") == evid).alias(name) for name, evid in ENGAGEMENT_KINDS]
    return (actions.where(F.col("itemid").isNotNull())
            .groupBy("log_date", "itemid")
            .agg(*counts, F.count(F.lit(1)).alias("actions"), F.count_distinct("mid").alias("devices")))


def page_flow(actions: DataFrame) -> DataFrame:
    """Page-to-next-page transitions per day: actions and distinct devices."""
    return (actions.where(F.col("pgid").isNotNull() & F.col("npgid").isNotNull())
            .groupBy("log_date", "pgid", "npgid")
            .agg(F.count(F.lit(1)).alias("actions"), F.count_distinct("mid").alias("devices")))
