"""Streaming log collector: uploads -> stamped messages on two topics, a daily archive and a
quarantine.

Every micro-batch publishes its accepted posts to their topics, appends each value as one JSON line
under ``<archive>/log_date=<day>/batch_id=<n>`` and records rejected posts. All three writes are
keyed by the batch id, so after a stop the job resumes from its checkpoint and a replayed batch
rewrites its own files: no post is lost or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.operators.collector import rejected_posts, stamp_and_route
from shopstream.sources.keyed import KeyedTable
from shopstream.sources.streams import write_topics
from shopstream.streaming.runner import run_until_done


def archive_batch(accepted: DataFrame, batch_id: int, path: str) -> None:
    """One JSON line per value, in a folder per day and batch (replays rewrite the same folder)."""
    (accepted.select("value", "log_date", F.lit(int(batch_id)).alias("batch_id"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_date", "batch_id").text(path))


def collector_writer(out_dir: str, topic_format: str = "parquet", topic_options: dict | None = None):
    quarantine = KeyedTable(f"{out_dir}/quarantine", keys=["post_id"], order_by=["reason"])
    options = topic_options or {"path": f"{out_dir}/topics"}

    def write(posts: DataFrame, batch_id: int) -> None:
        posts.persist()
        try:
            accepted = stamp_and_route(posts).persist()
            write_topics(accepted.select("topic", "value", "post_id"), batch_id, topic_format, **dict(options))
            archive_batch(accepted, batch_id, f"{out_dir}/archive")
            quarantine.write_batch(rejected_posts(posts), batch_id)
            accepted.unpersist()
        finally:
            posts.unpersist()
    return write


def run(posts: DataFrame, out_dir: str, checkpoint: str, topic_format: str = "parquet",
        topic_options: dict | None = None) -> list:
    return run_until_done(posts, collector_writer(out_dir, topic_format, topic_options), checkpoint, "append")
