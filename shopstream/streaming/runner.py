"""Starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "update", trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Run ``batch_fn`` on every micro-batch of ``stream``.

    ``trigger`` defaults to ``{"availableNow": True}`` (process what is there, then stop); a live
    job passes ``{"processingTime": "5 seconds"}``.
    """
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(batch_fn).trigger(**(trigger or {"availableNow": True})))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_until_done(stream: DataFrame, batch_fn: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "update", name: str | None = None) -> list[dict]:
    """Process everything available, wait for the end, and return the batches' progress reports."""
    query = start(stream, batch_fn, checkpoint, output_mode, None, name)
    query.awaitTermination()
    return [p for p in query.recentProgress]
