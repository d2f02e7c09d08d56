"""As-of join: for each row, the latest event of its key at or before its time.

Rows and events of a key are ordered within a time bucket, not over all time, so that a key with very many of
them is spread over its buckets. What earlier buckets hold reaches a later one as a single event and a count.
A row is never paired with more than one event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.config import materialize

DAY_MICROS = 86_400_000_000


def latest_before(rows: DataFrame, events: DataFrame, bucket: int = DAY_MICROS) -> DataFrame:
    """``rows`` (``key``, ``at`` long, other columns) with ``event`` and ``events``.

    ``event`` is the ``event`` value of the row of ``events`` (``key``, ``at``, ``event`` struct) that has the same key and the
    greatest ``at`` not after the row's; of several at that time, the least value. ``events`` counts those not after the row.
    Rows without one, and rows with a null key or time, have null and 0.
    """
    known = F.col("key").isNotNull() & F.col("at").isNotNull()
    each = events.where(known).groupBy("key", "at").agg(F.min("event").alias("event"), F.count(F.lit(1)).alias("n"))
    row = F.struct(*[c for c in rows.columns if c not in ("key", "at")])
    both = (rows.where(known).select("key", "at", row.alias("row"), F.lit(0).cast("bigint").alias("n"))
            .unionByName(each, allowMissingColumns=True).withColumn("bucket", F.floor(F.col("at") / F.lit(bucket))))
    both, _ = materialize(both, "as-of")

    earlier = Window.partitionBy("key").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy("key", "bucket").agg(F.max_by("event", F.when(F.col("event").isNotNull(), F.col("at"))).alias("event"), F.sum("n").alias("n"))
               .select("key", "bucket", F.last("event", ignorenulls=True).over(earlier).alias("carried"),
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("carried_n")))
    # events of a time come before rows of that time
    upto = (Window.partitionBy("key", "bucket").orderBy("at", F.col("row").isNotNull())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = (both.withColumns({"event": F.last("event", ignorenulls=True).over(upto), "n": F.sum("n").over(upto)})
             .where(F.col("row").isNotNull()).join(carried, ["key", "bucket"])
             .select("key", "at", "row.*", F.coalesce("event", "carried").alias("event"), (F.col("n") + F.col("carried_n")).alias("events")))
    return found.unionByName(rows.where(~known).withColumn("events", F.lit(0).cast("bigint")), allowMissingColumns=True)
