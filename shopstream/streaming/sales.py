"""Streaming sale detail: captured orders joined with their lines, whenever either of them is processed.

A line matches an order with its id when their commit times are at most ten minutes apart. Each batch stores its orders
and lines by the hour of their commit, and then joins them with what is stored for the same hours and the ones beside
them. So a batch reads a few hours at most, however long the job has run, and nothing is too late: a line that is processed
days after its order still finds it. Folders of hours that no delivery will reach again can be dropped at any time.

Matches are upserted into a table keyed by order_detail_id (the least line image, then the least order image), which makes
replays idempotent. Only the first image of an id counts, and an id may be inserted again much later. So another table
keeps the place of each id's first image, and ``sale_details`` returns the matches of first images.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.config import job_dir
from shopstream.functions.timefmt import text_date, text_hour
from shopstream.operators.cdc import LINE_TABLE, MONEY, ORDER_TABLE, line_inserts, order_inserts, shop_entries
from shopstream.operators.sales import SALE_COLUMNS
from shopstream.sources.keyed import BATCH_COL, DELETED_COL, KeyedTable
from shopstream.sources.streams import table_stream
from shopstream.sources.tables import BINLOG_ENTRIES
from shopstream.streaming.runner import run_until_done

TOLERANCE_MINUTES = 10
ORDER_IMAGE = ("order_id string, user_id string, province_id string, total_amount decimal(18,2), create_date string, create_hour string, "
               "order_entry_id bigint, order_row_index int, order_time timestamp, hour string")
LINE_IMAGE = ("order_detail_id string, order_id string, sku_id string, sku_name string, order_price decimal(18,2), sku_num bigint, "
              "line_entry_id bigint, line_row_index int, arrival_time timestamp, hour string")
MATCH = f"{ORDER_IMAGE.removesuffix(', hour string')}, {LINE_IMAGE.removesuffix(', hour string').replace('order_id string, ', '')}"


def _hour(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / 3600).cast("string").alias("hour")


def order_images(entries: DataFrame) -> DataFrame:
    """Valid order images with their place and the hour of their commit."""
    good = order_inserts(entries, ["id", "user_id", "province_id", "total_amount", "create_time"]).where(F.col("reason").isNull())
    return good.select(F.col("id").alias("order_id"), "user_id", "province_id", F.col("total_amount").try_cast(MONEY).alias("total_amount"),
                       text_date(F.col("create_time")).alias("create_date"), text_hour(F.col("create_time")).alias("create_hour"),
                       F.col("entry_id").alias("order_entry_id"), F.col("row_index").alias("order_row_index"),
                       F.col("execute_time").alias("order_time"), _hour("execute_time"))


def line_images(entries: DataFrame) -> DataFrame:
    """Valid line images with their place and the hour of their commit."""
    good = line_inserts(entries, ["id", "order_id", "sku_id", "sku_name", "order_price", "sku_num"]).where(F.col("reason").isNull())
    return good.select(F.col("id").alias("order_detail_id"), "order_id", "sku_id", "sku_name", F.col("order_price").try_cast(MONEY).alias("order_price"),
                       F.col("sku_num").try_cast("bigint").alias("sku_num"), F.col("entry_id").alias("line_entry_id"),
                       F.col("row_index").alias("line_row_index"), F.col("execute_time").alias("arrival_time"), _hour("execute_time"))


def image_table(path: str, kind: str) -> KeyedTable:
    """All images of orders or lines by the hour of their commit; read as they are, so an id may have several."""
    schema = ORDER_IMAGE if kind == "order" else LINE_IMAGE
    return KeyedTable(path, keys=[f"{kind}_entry_id", f"{kind}_row_index"], order_by=[], partition_by=["hour"], schema=schema)


def sale_table(path: str) -> KeyedTable:
    return KeyedTable(path, keys=["order_detail_id"], schema=MATCH,
                      order_by=["line_entry_id", "line_row_index", "order_entry_id", "order_row_index"], pick="min")


def first_images_table(path: str) -> KeyedTable:
    return KeyedTable(path, keys=["kind", "id"], order_by=["entry_id", "row_index"], pick="min",
                      schema="kind string, id string, entry_id bigint, row_index int")


def first_places(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(kind, id, entry_id, row_index) of the first image of each order and line among these."""
    def first(images: DataFrame, kind: str, key: str) -> DataFrame:
        place = F.min(F.struct(F.col(f"{kind}_entry_id").alias("entry_id"), F.col(f"{kind}_row_index").alias("row_index")))
        return images.groupBy(F.col(key).alias("id")).agg(place.alias("first")).select(F.lit(kind).alias("kind"), "id", "first.*")

    return first(orders, "order", "order_id").unionByName(first(lines, "line", "order_detail_id"))


def matches(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines and orders of one order id whose commits are within the tolerance, in either direction."""
    tolerance = F.expr(f"INTERVAL {TOLERANCE_MINUTES} MINUTES")
    near = F.col("arrival_time").between(F.col("order_time") - tolerance, F.col("order_time") + tolerance)
    unused = ["hour", BATCH_COL, DELETED_COL]
    return lines.drop(*unused).join(orders.drop(*unused), "order_id").where(near)


def sale_writer(base: str):
    """foreachBatch function over change entries, and the tables of matches and of first images that it keeps below ``base``."""
    orders, lines = image_table(f"{base}/orders", "order"), image_table(f"{base}/lines", "line")
    sales, firsts = sale_table(f"{base}/sales"), first_images_table(f"{base}/first-images")

    def write(entries: DataFrame, batch_id: int) -> None:
        spark, batch = entries.sparkSession, F.col(BATCH_COL)
        # a backlog has many hours; each of them becomes few files
        orders.write_batch(order_images(entries).repartition("hour"), batch_id)
        lines.write_batch(line_images(entries).repartition("hour"), batch_id)
        all_orders, all_lines = orders.raw(spark), lines.raw(spark)
        new_orders, new_lines = all_orders.where(batch == batch_id), all_lines.where(batch == batch_id)
        firsts.write_batch(first_places(new_orders, new_lines), batch_id)
        hours = [int(r.hour) for r in new_orders.select("hour").union(new_lines.select("hour")).distinct().collect()]
        beside = F.col("hour").isin(sorted({str(h + k) for h in hours for k in (-1, 0, 1)}))
        sales.write_batch(matches(new_lines, all_orders.where(beside & (batch <= batch_id)))
                          .unionByName(matches(all_lines.where(beside & (batch < batch_id)), new_orders)), batch_id)

    return write, sales, firsts


def run_sale_stream(entries: DataFrame, base: str) -> tuple[KeyedTable, KeyedTable]:
    """Process what is there; returns the tables of matches and of first images."""
    write, sales, firsts = sale_writer(base)
    run_until_done(shop_entries(entries, [ORDER_TABLE, LINE_TABLE], ["INSERT"]), write, f"{base}/checkpoint", "append")
    return sales, firsts


def sale_details(spark: SparkSession, sales: KeyedTable, firsts: KeyedTable) -> DataFrame:
    """One row per line whose first image matches the first image of its order."""
    matches = sales.read(spark)
    for kind, key in (("order", "order_id"), ("line", "order_detail_id")):
        first = firsts.read(spark).where(F.col("kind") == kind).select(
            F.col("id").alias(key), F.col("entry_id").alias(f"{kind}_entry_id"), F.col("row_index").alias(f"{kind}_row_index"))
        matches = matches.join(first, first.columns, "left_semi")
    return matches.select(*SALE_COLUMNS)


def sale_detail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the join over the change table into fresh tables and read the sale details back."""
    entries = table_stream(spark, data_dir, BINLOG_ENTRIES)
    return sale_details(spark, *run_sale_stream(entries, job_dir(spark, "sale_detail_stream")))
