"""What happened to orders and users over time, from captured changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.images import image_value
from shopstream.operators.cdc import ORDER_TABLE, ROW_EVENTS, USER_COLUMNS, USER_TYPES, row_images, shop_entries

PAID, SHIPPED, CANCELLED = "1002", "1004", "1003"


def order_changes(entries: DataFrame, columns: list[str]) -> DataFrame:
    """(id, entry_id, row_index, event_type, execute_time, columns...) of every change of an order with an id.

    A delete has the image before it. Entries delivered again repeat their rows.
    """
    images = row_images(shop_entries(entries, [ORDER_TABLE], ROW_EVENTS))
    state = F.when(F.col("event_type") == "DELETE", F.col("before")).otherwise(F.col("after"))
    return (images.select(image_value(state, "id").alias("id"), "entry_id", "row_index", "event_type", "execute_time",
                          *[image_value(state, c).alias(c) for c in columns]).where(F.length("id") > 0))


def order_lifecycle(entries: DataFrame) -> DataFrame:
    """One row per order: when it was created, first paid, shipped and cancelled, and deleted, with the seconds to pay and to ship.

    One mergeable aggregate: an order with very many changes is combined where its rows are read, and entries delivered
    again change nothing. Steps that were not captured are null.
    """
    def first(condition: Column) -> Column:
        return F.min(F.when(condition, F.struct("entry_id", "row_index", "execute_time")))["execute_time"]

    written, status = F.col("event_type") != "DELETE", F.col("order_status")
    last = F.max(F.struct("entry_id", "row_index", "event_type", "execute_time"))
    steps = order_changes(entries, ["order_status"]).groupBy(F.col("id").alias("order_id")).agg(
        first(F.col("event_type") == "INSERT").alias("created_at"), first(written & (status == PAID)).alias("paid_at"),
        first(written & (status == SHIPPED)).alias("shipped_at"), first(written & (status == CANCELLED)).alias("cancelled_at"), last.alias("last"))

    def seconds(start: str, end: str) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)

    return steps.select(
        "order_id", "created_at", "paid_at", "shipped_at", "cancelled_at",
        F.when(F.col("last.event_type") == "DELETE", F.col("last.execute_time")).alias("deleted_at"),
        seconds("created_at", "paid_at").alias("seconds_to_pay"), seconds("paid_at", "shipped_at").alias("seconds_to_ship"))


HISTORY_COLUMNS = ["id", "version", *USER_COLUMNS[1:], "valid_from", "valid_to"]


def user_versions(changes: DataFrame) -> DataFrame:
    """Every version of each user with its period, from ``changes`` as the history table keeps them.

    ``changes`` has a row per snapshot row or change: the user columns, entry_id, row_index, changed_at (null in the
    snapshot) and deleted. A deletion ends the version before it and has none of its own.
    """
    order = Window.partitionBy("id").orderBy("entry_id", "row_index")
    version = F.sum((~F.col("deleted")).cast("int")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    return (changes.withColumns({"version": version, "valid_from": F.col("changed_at"), "valid_to": F.lead("changed_at").over(order)})
            .where(~F.col("deleted")).select(*HISTORY_COLUMNS))


def snapshot_rows(users: DataFrame) -> DataFrame:
    """The first version of the users of the snapshot, in the shape of changes."""
    first = F.lit(-1)
    return users.select(*[F.col(c).cast(t) for c, t in zip(USER_COLUMNS, USER_TYPES, strict=True)], first.cast("bigint").alias("entry_id"),
                        first.alias("row_index"), F.lit(None).cast("timestamp").alias("changed_at"), F.lit(False).alias("deleted"))
