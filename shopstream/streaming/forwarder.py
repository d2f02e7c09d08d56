"""Streaming change-capture forwarder: inserts of orders, lines and users as JSON on three topics.

A capture client delivers entries in log order and, after a rollback, repeats them from an earlier
position. So an entry is forwarded when its ``entry_id`` is beyond the last one of earlier batches, however old
its commit time is. That position is kept per batch beside the checkpoint, and the batch-keyed topic sink makes a
replayed batch rewrite its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.cdc import forward_rows, forwarded_images
from shopstream.sources.keyed import BATCH_COL, KeyedTable
from shopstream.sources.streams import write_topics
from shopstream.streaming.runner import run_until_done


def position_table(path: str) -> KeyedTable:
    """Per batch: the greatest entry_id that had been forwarded after it."""
    return KeyedTable(path, keys=["batch"], order_by=["entry_id"], pick="max", schema="batch bigint, entry_id bigint")


def run(entries: DataFrame, out_dir: str, checkpoint: str, topic_format: str = "parquet",
        topic_options: dict | None = None) -> list:
    options = topic_options or {"path": f"{out_dir}/topics"}
    positions = position_table(f"{out_dir}/positions")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = positions.raw(spark).where(F.col(BATCH_COL) < batch_id).agg(F.max("entry_id")).first()[0]
        new = batch if last is None else batch.where(F.col("entry_id") > last)
        write_topics(forward_rows(forwarded_images(new).dropDuplicates(["entry_id", "row_index"])), batch_id,
                     topic_format, **dict(options))
        newest = new.agg(F.max("entry_id")).first()[0]
        if newest is not None:
            positions.write_batch(spark.createDataFrame([(int(batch_id), int(newest))], positions.schema), batch_id)
    return run_until_done(entries, write, checkpoint, "append")
