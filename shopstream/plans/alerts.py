"""Coupon-abuse alert jobs over the whole action history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.operators import alerts as AL
from shopstream.operators import cdc as C
from shopstream.operators import logs as L
from shopstream.sources import tables as T


def _actions(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = L.decode_actions(T.app_logs(spark, data_dir), keep_payload_key=True, keys=["uid", "evid", "itemid"])
    return L.distinct_payloads(decoded.select("mid", "ts", "payload_key", "msg_id", "uid", "evid", "itemid"))


def coupon_alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every alerting device window before the one-per-minute reduction."""
    return AL.alert_windows(_actions(spark, data_dir)).drop("ts")


def coupon_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per device and minute: the alerting window with the latest end."""
    return AL.coupon_alerts(_actions(spark, data_dir))


def alert_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts, devices and accounts per day."""
    return AL.daily_summary(AL.coupon_alerts(_actions(spark, data_dir)))


def alerted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders to review: those whose buyer a coupon alert had named before, with the number of such alerts and the latest one."""
    orders = C.decode_orders(T.binlog_entries(spark, data_dir), ["user_id", "total_amount"])
    return AL.orders_after_alerts(orders, AL.coupon_alerts(_actions(spark, data_dir)))
