"""Live count of orders by current status for each creation date and hour.

An order counts in one group at a time. The stream keeps, for each order, only its last change and the group that this
put it in. A later change takes the order out of that group and adds it to its new one, so a batch writes what it
changed and never reads the orders again.

Orders whose ids differ in the last two characters only share an entry of the state. Each entry costs a call of Python,
which takes far longer than the few changes in it, and orders numbered in turn mostly change at about the same time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopstream.config import job_dir
from shopstream.operators.history import order_changes
from shopstream.sources.keyed import KeyedTable
from shopstream.sources.streams import table_stream
from shopstream.sources.tables import BINLOG_ENTRIES
from shopstream.streaming.runner import run_until_done

GROUP = ["create_date", "create_hour", "order_status"]
GROUP_TYPES = "create_date string, create_hour string, order_status string"
CHANGE = ["entry_id", "row_index", *GROUP]


def status_table(path: str) -> KeyedTable:
    """What each batch added to and took from the groups; :func:`status_counts` adds it up."""
    return KeyedTable(path, keys=GROUP, order_by=[], schema=f"{GROUP_TYPES}, orders bigint")


def grouped_changes(entries: DataFrame) -> DataFrame:
    """Order changes with the group that each puts its order in."""
    changes = order_changes(entries, ["create_time", "order_status"])
    created = F.col("create_time")
    return changes.select(
        "id", "entry_id", "row_index", F.left(created, F.lit(10)).alias("create_date"),
        F.when(F.length(created) >= 13, F.substring(created, 12, 2)).alias("create_hour"),
        F.when(F.col("event_type") == "DELETE", "deleted").otherwise(F.col("order_status")).alias("order_status"))


def move(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Of each order whose last change is new: -1 for the group it was in, if any, and 1 for its new one, added up by group."""
    before = {order: tuple(change) for order, change in state.get[0].items()} if state.exists else {}
    new = {}
    for frame in frames:
        for order, *change in frame[["id", *CHANGE]].itertuples(index=False, name=None):
            last = new.get(order) or before.get(order)
            if last is None or tuple(change[:2]) > last[:2]:
                new[order] = (*change[:2], *(x if isinstance(x, str) else None for x in change[2:]))
    if new:
        state.update((before | new,))
        moved = Counter(change[2:] for change in new.values())
        moved.subtract(before[order][2:] for order in new if order in before)
        rows = [(*group, orders) for group, orders in moved.items() if orders]
        if rows:
            yield pd.DataFrame(rows, columns=[*GROUP, "orders"])


def run_status_stream(entries: DataFrame, base: str) -> KeyedTable:
    """Process what is there. A repeated batch writes its own changes again, and they count once."""
    counts = status_table(f"{base}/counts")
    neighbours = F.left("id", F.length("id") - 2).alias("neighbours")
    moved = grouped_changes(entries).select(neighbours, "*").groupBy("neighbours").applyInPandasWithState(
        move, f"{GROUP_TYPES}, orders bigint", f"orders map<string, struct<entry_id bigint, row_index int, {GROUP_TYPES}>>", "update",
        GroupStateTimeout.NoTimeout)
    run_until_done(moved, lambda batch, n: counts.write_batch(batch.groupBy(*GROUP).agg(F.sum("orders").alias("orders")).where("orders != 0"), n),
                   f"{base}/checkpoint", "update")
    return counts


def status_counts(spark: SparkSession, counts: KeyedTable) -> DataFrame:
    """Orders of each creation date, hour and current status that has any."""
    return counts.raw(spark).groupBy(*GROUP).agg(F.sum("orders").alias("orders")).where("orders > 0")


def order_status_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the status job over the change table and read the counts back."""
    entries = table_stream(spark, data_dir, BINLOG_ENTRIES)
    return status_counts(spark, run_status_stream(entries, job_dir(spark, "order_status_hourly_stream")))
