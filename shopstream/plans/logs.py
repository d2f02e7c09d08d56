"""Jobs over the log topics: decoding, quarantine, daily actives and device behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.timefmt import utc_date, utc_hour
from shopstream.operators import activity as A
from shopstream.operators import logs as L
from shopstream.operators import clusters as C
from shopstream.operators import graph as G
from shopstream.operators import sketches as K
from shopstream.operators.collector import stamp_and_route
from shopstream.operators.sessions import device_sessions as _device_sessions
from shopstream.operators.sessions import session_funnel as _session_funnel
from shopstream.sources import tables as T


def _startups(spark: SparkSession, data_dir: str, keep_payload_key: bool = False) -> DataFrame:
    return L.decode_startups(T.app_logs(spark, data_dir), keep_payload_key)


def _distinct_actions(spark: SparkSession, data_dir: str, fields: list[str]) -> DataFrame:
    """Distinct actions with their device, day, hour and ``fields``.

    All of an action's columns are shuffled to find its copies. So jobs name the fields they need, day and hour are told
    from the time afterwards, and half of the payload's SHA-256, 128 bits, tells payloads apart.
    """
    actions = L.decode_actions(T.app_logs(spark, data_dir), keep_payload_key=True, keys=fields)
    key = F.substring("payload_key", 1, 16).alias("payload_key")
    distinct = L.distinct_payloads(actions.select("mid", "ts", key, "msg_id", *fields))
    return distinct.withColumns({"log_date": utc_date(F.col("ts")), "log_hour": utc_hour(F.col("ts"))})


def startup_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Startup records of the startup topic, one row per message, with UTC date and hour."""
    return _startups(spark, data_dir)


def event_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action records of the event topic, one row per message, ids as decimal text."""
    return L.decode_actions(T.app_logs(spark, data_dir))


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message the decoders cannot use, with the first failing reason."""
    return L.quarantine(T.app_logs(spark, data_dir))


def late_log_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from collector stamp to topic arrival, per topic and day."""
    return L.lateness_profile(T.app_logs(spark, data_dir))


def first_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's first launch per UTC day (the rows behind every daily-active figure)."""
    return A.first_startup(_startups(spark, data_dir))


def dau_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices with a launch per UTC day."""
    return A.dau_total(_startups(spark, data_dir))


def dau_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily actives by hour of their first launch."""
    return A.dau_by_hour(_startups(spark, data_dir))


def hourly_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct devices launching in each UTC hour."""
    return A.hourly_active(_startups(spark, data_dir))


def launch_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launches before device dedup (retries once) and distinct devices per day."""
    return A.launch_count(_startups(spark, data_dir, keep_payload_key=True))


def new_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices whose first-ever launch falls on each day."""
    return A.devices_by_day(_startups(spark, data_dir)).select("log_date", "new_devices")


def dau_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily actives through each hour of each day."""
    return A.dau_cumulative(_startups(spark, data_dir))


def dau_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily actives by os, area, channel and version of the first launch."""
    return A.dau_by_dimension(A.first_startup(_startups(spark, data_dir)))


def new_device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-1 and day-7 retention of each day's new devices."""
    return A.new_device_retention(_startups(spark, data_dir))


def device_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and day: launches, actions, coupons, clicks, accounts, first and last ts."""
    return A.device_daily_activity(L.activity_records(T.app_logs(spark, data_dir)))


def shared_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices used by three or more accounts in one day."""
    return A.shared_devices_daily(L.activity_records(T.app_logs(spark, data_dir)))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per device, split by 30 minutes without activity."""
    return _device_sessions(L.activity_records(T.app_logs(spark, data_dir)))


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per day that reach launch, coupon, cart and item click."""
    return _session_funnel(L.activity_records(T.app_logs(spark, data_dir)))


def event_mix_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions and devices per hour and action kind."""
    return A.event_mix_hourly(_distinct_actions(spark, data_dir, ["evid"]))


def item_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item and day: counts per action kind and devices."""
    return A.item_engagement(_distinct_actions(spark, data_dir, ["evid", "itemid"]))


def page_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page transitions per day."""
    return A.page_flow(_distinct_actions(spark, data_dir, ["pgid", "npgid"]))


def log_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded logs stamped with their receipt time and routed to their topic."""
    return stamp_and_route(T.log_posts(spark, data_dir))


def dau_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily active devices with fixed memory per day."""
    return K.dau_approx(_startups(spark, data_dir))


def hourly_active_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices launching in each hour."""
    return K.hourly_active_approx(_startups(spark, data_dir))


def account_device_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts linked through shared devices, grouped into connected components."""
    return G.account_device_components(L.activity_records(T.app_logs(spark, data_dir)))


def device_behavior_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device-days grouped by behaviour (launches, actions, accounts, coupon and click shares)."""
    return C.behaviour_clusters(A.device_daily_activity(L.activity_records(T.app_logs(spark, data_dir))))
