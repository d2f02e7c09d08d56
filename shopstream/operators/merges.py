"""Current-state tables kept by merging captured changes into keyed tables.

Each call appends one batch of changes (one row per row change, deletes as tombstones) to a
:class:`shopstream.sources.keyed.KeyedTable` that resolves every id to its last change in
(entry_id, row_index) order. Merging the same entries again, under the same or another batch id,
leaves the resolved table unchanged; a DELETE removes the id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.images import image_value
from shopstream.operators.cdc import (MERGED_ORDER_COLUMNS, MONEY, ORDER_TABLE, ROW_EVENTS, USER_COLUMNS,
                                      USER_TABLE, USER_TYPES, row_images, shop_entries, typed_user)
from shopstream.operators.history import snapshot_rows, user_versions
from shopstream.sources.keyed import DELETED_COL, KeyedTable

SNAPSHOT_POSITION = -1


def order_state_table(path: str) -> KeyedTable:
    return KeyedTable(path, keys=["id"], order_by=["entry_id", "row_index"], pick="max")


def user_state_table(path: str) -> KeyedTable:
    return KeyedTable(path, keys=["id"], order_by=["entry_id", "row_index"], pick="max")


def _changes(entries: DataFrame, table: str) -> DataFrame:
    images = row_images(shop_entries(entries, [table], ROW_EVENTS))
    deleted = F.col("event_type") == "DELETE"
    return images.select("entry_id", "row_index", "execute_time", deleted.alias(DELETED_COL),
                         image_value(F.when(deleted, F.col("before")).otherwise(F.col("after")), "id").alias("_id"),
                         "after")


def order_change_rows(entries: DataFrame) -> DataFrame:
    """One row per order change: id, the after-image columns, entry_id, row_index, _deleted."""
    ch = _changes(entries, ORDER_TABLE).where(F.col("_id").isNotNull())
    cols = [F.col("_id").alias("id")]
    for c in MERGED_ORDER_COLUMNS[1:]:
        v = image_value(F.col("after"), c)
        cols.append((v.try_cast(MONEY) if c == "total_amount" else v).alias(c))
    return ch.select(*cols, "entry_id", "row_index", DELETED_COL)


def merge_orders(entries: DataFrame, table: KeyedTable, batch_id: int) -> None:
    table.write_batch(order_change_rows(entries), batch_id)


def typed_user_changes(entries: DataFrame, *more: Column) -> DataFrame:
    """The user columns of every change with a 64-bit id, and ``more``. A delete has only the id."""
    ch = _changes(entries, USER_TABLE).withColumn("_key", F.col("_id").try_cast("bigint")).where(F.col("_key").isNotNull())
    img = {c: image_value(F.col("after"), c) for c in USER_COLUMNS}
    return ch.select(F.col("_key").alias("id"), *typed_user(img)[1:], "entry_id", "row_index", *more)


def user_change_rows(entries: DataFrame) -> DataFrame:
    return typed_user_changes(entries, F.lit("binlog").alias("source"), F.col(DELETED_COL))


def load_user_snapshot(users: DataFrame, table: KeyedTable, batch_id: int = 0) -> None:
    """Seed the user table with the snapshot; any captured change outranks it."""
    snap = users.select(*[F.col(c).cast(t) for c, t in zip(USER_COLUMNS, USER_TYPES)],
                        F.lit("snapshot").alias("source"), F.lit(SNAPSHOT_POSITION).cast("bigint").alias("entry_id"),
                        F.lit(SNAPSHOT_POSITION).alias("row_index"), F.lit(False).alias(DELETED_COL))
    table.write_batch(snap, batch_id)


def merge_users(entries: DataFrame, table: KeyedTable, batch_id: int) -> None:
    table.write_batch(user_change_rows(entries), batch_id)


def user_history_table(path: str) -> KeyedTable:
    """A row for each version or deletion of a user; :func:`user_history` adds numbers and periods."""
    return KeyedTable(path, keys=["id", "entry_id", "row_index"], order_by=["changed_at"])


def load_history_snapshot(users: DataFrame, table: KeyedTable, batch_id: int = 0) -> None:
    """Start the history with the snapshot."""
    table.write_batch(snapshot_rows(users), batch_id)


def merge_user_history(entries: DataFrame, table: KeyedTable, batch_id: int) -> None:
    """Add the changes of ``entries``. The same entries, under any batch id, leave the history as it is."""
    table.write_batch(typed_user_changes(entries, F.col("execute_time").alias("changed_at"), F.col(DELETED_COL).alias("deleted")), batch_id)


def user_history(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """Every version of each user, with the period in which it was valid."""
    return user_versions(table.read(spark))
