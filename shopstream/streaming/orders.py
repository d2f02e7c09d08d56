"""Streaming order jobs: the masked order table and the live hourly totals.

An id may be inserted again; its image with the least (entry_id, row_index) counts. The order table
resolves that when it is read. The hourly totals keep a few fields per order as stream state (use the
RocksDB state store for many orders) and write only each batch's changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import job_dir
from shopstream.functions.text import phone_mask
from shopstream.functions.timefmt import text_date, text_hour
from shopstream.operators.cdc import MONEY, ORDER_COLUMNS, order_inserts
from shopstream.sources.keyed import KeyedTable
from shopstream.sources.streams import table_stream
from shopstream.sources.tables import BINLOG_ENTRIES
from shopstream.streaming.runner import run_until_done

ORDER_TABLE_COLUMNS = ORDER_COLUMNS + ["create_date", "create_hour"]


def order_table(path: str) -> KeyedTable:
    return KeyedTable(path, keys=["id"], order_by=["entry_id", "row_index"], pick="min",
                      partition_by=["create_date"])


def rejects_table(path: str) -> KeyedTable:
    return KeyedTable(path, keys=["entry_id", "row_index"], order_by=["reason"], pick="min",
                      schema="entry_id bigint, row_index int, reason string")


def masked_orders(inserts: DataFrame) -> DataFrame:
    """Valid order inserts with the phone masked, total_amount typed, creation date and hour."""
    cols = []
    for c in ORDER_COLUMNS:
        if c == "consignee_tel":
            cols.append(phone_mask(F.col(c)).alias(c))
        elif c == "total_amount":
            cols.append(F.col(c).try_cast(MONEY).alias(c))
        else:
            cols.append(F.col(c))
    return (inserts.where(F.col("reason").isNull())
            .select(*cols, text_date(F.col("create_time")).alias("create_date"),
                    text_hour(F.col("create_time")).alias("create_hour"), "entry_id", "row_index"))


def order_batch_writer(orders: KeyedTable, rejects: KeyedTable):
    """foreachBatch function: upsert valid orders and record rejected ones. Nothing is printed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            orders.write_batch(masked_orders(batch), batch_id)
            rejects.write_batch(batch.where(F.col("reason").isNotNull())
                                .select("entry_id", "row_index", "reason"), batch_id)
        finally:
            batch.unpersist()
    return write


def run_order_stream(entries: DataFrame, base: str) -> tuple[KeyedTable, KeyedTable, list]:
    orders, rejects = order_table(f"{base}/orders"), rejects_table(f"{base}/rejects")
    orders.schema = masked_orders(order_inserts(entries)).schema
    progress = run_until_done(order_inserts(entries), order_batch_writer(orders, rejects),
                              f"{base}/checkpoint", "append")
    return orders, rejects, progress


def order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order job over the change table into a fresh keyed table and read it back."""
    entries = table_stream(spark, data_dir, BINLOG_ENTRIES)
    orders, _, _ = run_order_stream(entries, job_dir(spark, "order_stream"))
    return orders.read(spark, ORDER_TABLE_COLUMNS)


def hourly_table(path: str) -> KeyedTable:
    """What each batch added to and took from the hours' totals; ``hourly_totals`` adds them up."""
    return KeyedTable(path, keys=["create_date", "create_hour"], order_by=[], schema=(
        "create_date string, create_hour string, orders bigint, priced bigint, order_amount decimal(28,2)"))


def images_per_order(entries: DataFrame) -> DataFrame:
    """Stream, for update mode, of the ids that a batch inserts: all their valid images so far, each with the
    time of the batch that brought it, and the time of this batch as ``now``. The state holds a few short
    fields per order, so a batch looks up its own ids only, however many orders there are."""
    valid = order_inserts(entries, ["id", "total_amount", "create_time"]).where(F.col("reason").isNull())
    image = F.struct("entry_id", "row_index", text_date(F.col("create_time")).alias("create_date"),
                     text_hour(F.col("create_time")).alias("create_hour"),
                     F.col("total_amount").try_cast(MONEY).alias("amount"), F.current_timestamp().alias("seen_at"))
    return (valid.select("id", image.alias("image")).groupBy("id").agg(F.collect_set("image").alias("images"))
            .select("images", F.current_timestamp().alias("now")))


def hourly_changes(touched: DataFrame) -> DataFrame:
    """Changes of the hours' totals: an id counts with its first image, and where an earlier image
    arrives late, the one counted before is taken back."""
    first = F.array_min("images")
    before = F.array_min(F.filter("images", lambda x: x["seen_at"] != F.col("now")))
    signed = touched.select(first.alias("first"), before.alias("before")).where(
        "before is null or (before.entry_id, before.row_index) != (first.entry_id, first.row_index)")
    each = signed.select(F.inline(F.array(F.struct(F.lit(1).alias("sign"), F.col("first").alias("image")),
                                          F.struct(F.lit(-1).alias("sign"), F.col("before").alias("image")))))
    priced = F.when(F.col("image.amount").isNotNull(), F.col("sign"))
    amount = F.when(F.col("sign") > 0, F.col("image.amount")).otherwise(-F.col("image.amount"))
    return (each.where("image is not null").groupBy("image.create_date", "image.create_hour")
            .agg(F.sum("sign").alias("orders"), F.coalesce(F.sum(priced), F.lit(0)).alias("priced"),
                 F.sum(amount).try_cast("decimal(28,2)").alias("order_amount")))


def run_hourly_stream(entries: DataFrame, base: str) -> KeyedTable:
    """Process what is there. A repeated batch writes its own changes again and counts once."""
    hourly = hourly_table(f"{base}/hourly")
    run_until_done(images_per_order(entries), lambda batch, n: hourly.write_batch(hourly_changes(batch), n),
                   f"{base}/checkpoint", "update")
    return hourly


def hourly_totals(spark: SparkSession, hourly: KeyedTable) -> DataFrame:
    """Orders and gross amount per creation date and hour; the amount is null where no order has one."""
    sums = hourly.raw(spark).groupBy("create_date", "create_hour").agg(
        F.sum("orders").alias("orders"), F.sum("priced").alias("priced"), F.sum("order_amount").alias("amount"))
    return sums.where("orders > 0").select(
        "create_date", "create_hour", "orders", F.when(F.col("priced") > 0, F.col("amount")).try_cast(MONEY).alias("order_amount"))


def order_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live hourly totals job over the change table and read the totals back."""
    entries = table_stream(spark, data_dir, BINLOG_ENTRIES)
    return hourly_totals(spark, run_hourly_stream(entries, job_dir(spark, "order_hourly_stream")))
