"""Streaming daily active devices: each device's first launch per UTC day in a keyed table.

Every micro-batch of the startup topic is decoded as in batch and reduced to its least (ts, msg_id) per
(UTC day, device). The rows are upserted into a keyed table partitioned by day, which keeps the least
(ts, msg_id) per key over all batches. A batch only writes: what it costs depends on its own rows, not on the day so far.
No stream state and no watermark are involved, so a launch counts however late it arrives, a device clock that
runs ahead affects only its own row, replays are idempotent, and the result does not depend on how the stream was batched.

``batch_counts`` tells, from the same table, the launches of each batch and the devices that were new that day. A job that
needs new devices at once, to pass them on, takes ``unseen_devices``, which remembers them as stream state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.config import job_dir
from shopstream.operators.logs import decode_startups
from shopstream.sources.keyed import BATCH_COL, KeyedTable
from shopstream.sources.streams import table_stream
from shopstream.sources.tables import APP_LOGS
from shopstream.streaming.runner import run_until_done

DAU_COLUMNS = ["log_date", "mid", "uid", "appid", "area", "os", "ch", "type", "vs", "log_hour", "ts", "msg_id"]


def dau_table(path: str) -> KeyedTable:
    texts = ", ".join(f"{c} string" for c in DAU_COLUMNS[:-2])
    return KeyedTable(path, keys=["log_date", "mid"], order_by=["ts", "msg_id"], pick="min",
                      partition_by=["log_date"], schema=f"{texts}, ts bigint, msg_id bigint, launches bigint")


def first_launches(messages: DataFrame) -> DataFrame:
    """First launch per (day, device) of one micro-batch, with the number of its launches."""
    rest = [c for c in DAU_COLUMNS if c not in ("log_date", "mid", "ts", "msg_id")]
    first = F.min(F.struct("ts", "msg_id", *rest)).alias("_f")
    return (decode_startups(messages).groupBy("log_date", "mid").agg(first, F.count(F.lit(1)).alias("launches"))
            .select("log_date", "mid", "_f.*", "launches"))


def batch_writer(table: KeyedTable):
    """foreachBatch function: upsert the batch's first launches."""
    return lambda messages, batch_id: table.write_batch(first_launches(messages), batch_id)


def batch_counts(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """(batch_id, launches, new_devices): launches of each batch, and what is left of them without devices seen before on that day."""
    first = F.min(BATCH_COL).over(Window.partitionBy("log_date", "mid"))
    return (table.raw(spark).withColumn("first", first).groupBy(BATCH_COL)
            .agg(F.sum("launches").alias("launches"), F.count_if(F.col("first") == F.col(BATCH_COL)).alias("new_devices")))


def unseen_devices(messages: DataFrame, remembered: str = "3 days") -> DataFrame:
    """Stream of the first launch to arrive of each device and UTC day.

    Devices are remembered for as long as messages of their day may come, by the clock of the topic, so the state holds a few days' devices.
    """
    return decode_startups(messages).withWatermark("arrival_time", remembered).dropDuplicatesWithinWatermark(["log_date", "mid"])


def run(messages: DataFrame, table: KeyedTable, checkpoint: str) -> list[dict]:
    """Run the job over what the source holds now; returns the batches' progress."""
    return run_until_done(messages, batch_writer(table), checkpoint, "append")


def dau_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job over the topic table into a fresh keyed table and read it back."""
    base = job_dir(spark, "dau_stream")
    table = dau_table(f"{base}/table")
    run(table_stream(spark, data_dir, APP_LOGS), table, f"{base}/checkpoint")
    return table.read(spark, DAU_COLUMNS)
