"""Reading the raw tables.

Every table is Parquet under one base folder, ``<base>/<name>.parquet``. Reads are lazy: Catalyst
prunes columns and pushes filters (topic, database, table, event type) into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APP_LOGS = "app_logs"
LOG_POSTS = "log_posts"
BINLOG_ENTRIES = "binlog_entries"
USER_INFO = "user_info"
SKU_INFO = "sku_info"
BASE_PROVINCE = "base_province"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One raw table as a DataFrame."""
    return spark.read.parquet(table_path(base_dir, name))


def app_logs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages of the log topics: msg_id, topic, partition_id, arrival_time, value."""
    return read_table(spark, base_dir, APP_LOGS)


def log_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploads received by the log collector: post_id, received_at, remote_addr, body."""
    return read_table(spark, base_dir, LOG_POSTS)


def binlog_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change entries captured from the shop database."""
    return read_table(spark, base_dir, BINLOG_ENTRIES)


def user_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, USER_INFO)


def sku_info(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SKU_INFO)


def base_province(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BASE_PROVINCE)
