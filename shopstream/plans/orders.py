"""Jobs over captured database changes: decoding, current state and order figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import job_dir
from shopstream.operators import cdc as C
from shopstream.operators import forecast as FC
from shopstream.operators import history as H
from shopstream.operators import merges as M
from shopstream.operators import orders as O
from shopstream.sources import tables as T


# order columns the order figures read
FIGURE_COLUMNS = ["id", "total_amount", "user_id", "province_id", "create_time"]


def _orders(spark: SparkSession, data_dir: str, columns: list[str] | None = FIGURE_COLUMNS) -> DataFrame:
    return C.decode_orders(T.binlog_entries(spark, data_dir), columns)


def cdc_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per captured row change of the shop database, image as a map."""
    return C.change_feed(T.binlog_entries(spark, data_dir))


def cdc_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserts of orders, lines and users as JSON messages with their topic."""
    return C.forward_inserts(T.binlog_entries(spark, data_dir))


def order_decode(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed captured orders with creation date and hour.

    Orders that fail validation are written to the new folder ``rejects_path``, if given, with the reason.
    """
    if rejects_path:
        C.order_rejects(T.binlog_entries(spark, data_dir)).write.parquet(rejects_path)
    return _orders(spark, data_dir, None)


def order_detail_decode(spark: SparkSession, data_dir: str, rejects_path: str | None = None) -> DataFrame:
    """Typed captured order lines with price and quantity; rejects as in :func:`order_decode`."""
    if rejects_path:
        C.line_rejects(T.binlog_entries(spark, data_dir)).write.parquet(rejects_path)
    return C.decode_lines(T.binlog_entries(spark, data_dir))


def cdc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured order and order-line inserts that can't be decoded, with the first reason."""
    return C.insert_rejects(T.binlog_entries(spark, data_dir))


def user_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed captured user inserts."""
    return C.decode_users(T.binlog_entries(spark, data_dir))


def order_cdc_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every order after inserts, updates and deletes."""
    return C.current_orders(T.binlog_entries(spark, data_dir))


def user_dim_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user snapshot with captured user changes applied."""
    return C.current_users(T.user_info(spark, data_dir), T.binlog_entries(spark, data_dir))


def user_dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each user with its validity period, from a new history table of the snapshot and all captured changes."""
    table = M.user_history_table(job_dir(spark, "user_dim_history"))
    M.load_history_snapshot(T.user_info(spark, data_dir), table, 0)
    M.merge_user_history(T.binlog_entries(spark, data_dir), table, 1)
    return M.user_history(spark, table)


def order_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each order was created, paid, shipped, cancelled and deleted."""
    return H.order_lifecycle(T.binlog_entries(spark, data_dir))


def order_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per creation day and current status (deleted included)."""
    return C.order_status_mix(T.binlog_entries(spark, data_dir))


def order_amount_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and gross amount per creation day."""
    return O.amount_by_day(_orders(spark, data_dir))


def order_amount_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and gross amount per creation day and hour."""
    return O.amount_by_hour(_orders(spark, data_dir))


def order_amount_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and gross amount per creation day and province, with the province name."""
    return O.amount_by_province(_orders(spark, data_dir), T.base_province(spark, data_dir))


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of order amounts per creation day."""
    return O.amount_quantiles(_orders(spark, data_dir))


def user_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and first-time buyers per day."""
    return O.first_time_buyers(_orders(spark, data_dir))


def order_amount_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly gross amount forecast for every day and the next one, from the preceding week."""
    hourly = O.amount_by_hour(_orders(spark, data_dir)).select(
        "create_date", "create_hour", F.coalesce("order_amount", F.lit(0)).alias("amount"))
    return FC.hourly_forecast(hourly)
