"""Usage sessions: a device's records grouped until a gap of more than 30 minutes.

A plain ``Window.partitionBy("mid").orderBy("ts")`` would put all rows of one device in one task,
and a single emulator can hold a tenth of all rows. Instead records are ordered within
(device, time bucket) partitions, and sessions are stitched across buckets from a per-bucket
summary (a handful of rows per device and bucket):

1. within a bucket, a record opens a session when the previous record of the bucket is more than
   ``gap_ms`` older;
2. for each bucket, the summary holds its first and last ts and its last in-bucket session start;
   a window over a device's buckets tells whether the bucket's first record opens a session and
   which session start is carried in from earlier buckets;
3. each record's session start is the latest start at or before it: the in-bucket running maximum,
   else the start carried into the bucket.

The final per-session aggregate uses partial aggregation, so a long session of a hot device is also
combined map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.config import materialize
from shopstream.functions.timefmt import utc_date
from shopstream.operators.logs import EVENT_TOPIC, STARTUP_TOPIC

DEFAULT_GAP_MS = 1_800_000
DEFAULT_BUCKET_MS = 3_600_000


def _apart(ts: Column, before: Column, gap_ms: int) -> Column:
    """Whether a new session starts at ``ts``: nothing came before, or that was too long ago, even by more than 64 bits hold."""
    return F.coalesce(F.try_subtract(ts, before) > gap_ms, F.lit(True))


def assign_sessions(records: DataFrame, gap_ms: int = DEFAULT_GAP_MS,
                    bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``session_start`` (ts of the session's first record) to records with mid and ts."""
    if bucket_ms < gap_ms:
        raise ValueError("bucket_ms must be at least gap_ms")
    rec = records.withColumn("_bucket", F.floor(F.col("ts") / F.lit(bucket_ms)))
    in_bucket = Window.partitionBy("mid", "_bucket").orderBy("ts")
    prev = F.lag("ts").over(in_bucket)
    rec = rec.withColumn("_new_inner", F.coalesce((F.col("ts") - prev) > gap_ms, F.lit(False)))
    rec = rec.withColumn("_inner_start", F.max(F.when(F.col("_new_inner"), F.col("ts"))).over(in_bucket))

    buckets = rec.groupBy("mid", "_bucket").agg(
        F.min("ts").alias("_min_ts"), F.max("ts").alias("_max_ts"),
        F.max(F.when(F.col("_new_inner"), F.col("ts"))).alias("_last_inner_start"))
    by_bucket = Window.partitionBy("mid").orderBy("_bucket")
    prev_max = F.lag("_max_ts").over(by_bucket)
    buckets = buckets.withColumn(
        "_first_new", _apart(F.col("_min_ts"), prev_max, gap_ms))
    buckets = buckets.withColumn(
        "_last_start", F.coalesce("_last_inner_start", F.when(F.col("_first_new"), F.col("_min_ts"))))
    carried = F.last("_last_start", ignorenulls=True).over(by_bucket.rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select("mid", "_bucket",
                             F.when(F.col("_first_new"), F.col("_min_ts")).otherwise(carried).alias("_begin_start"))

    return (rec.join(buckets, ["mid", "_bucket"])
            .withColumn("session_start", F.coalesce("_inner_start", "_begin_start"))
            .drop("_bucket", "_new_inner", "_inner_start", "_begin_start"))


def device_sessions(records: DataFrame, gap_ms: int = DEFAULT_GAP_MS,
                    bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """One row per session: mid, session_start, session_end, records, launches, actions, accounts.

    Records are summed up within their bucket first, for each part of a session and account. These sums
    are written once to the checkpoint folder; only they are stitched to sessions.
    """
    if bucket_ms < gap_ms:
        raise ValueError("bucket_ms must be at least gap_ms")
    in_bucket = Window.partitionBy("mid", "_bucket").orderBy("ts")
    rows = records.select("mid", "ts", "topic", "uid", F.floor(F.col("ts") / F.lit(bucket_ms)).alias("_bucket"))
    rows = rows.withColumn("_before", F.lag("ts").over(in_bucket))
    opens = _apart(F.col("ts"), F.col("_before"), gap_ms)
    rows = rows.withColumn("_part", F.max(F.when(opens, F.col("ts"))).over(in_bucket))
    parts, _ = materialize(rows.groupBy("mid", "_bucket", "_part", "uid").agg(
        F.max("ts").alias("_end"), F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("topic") == STARTUP_TOPIC).alias("launches"),
        F.count_if(F.col("topic") == EVENT_TOPIC).alias("actions")), "sessions/parts")

    by_part = Window.partitionBy("mid").orderBy("_part")
    starts = parts.groupBy("mid", "_part").agg(F.max("_end").alias("_end")).withColumn("_before", F.lag("_end").over(by_part))
    new = _apart(F.col("_part"), F.col("_before"), gap_ms)
    starts = starts.select("mid", "_part", F.max(F.when(new, F.col("_part"))).over(by_part).alias("session_start"))
    return (parts.join(starts, ["mid", "_part"]).groupBy("mid", "session_start")
            .agg(F.max("_end").alias("session_end"), F.sum("records").alias("records"), F.sum("launches").alias("launches"),
                 F.sum("actions").alias("actions"), F.count_distinct("uid").alias("accounts")))


FUNNEL = ("launch", "coupon", "cart", "click")
FUNNEL_ACTIONS = {"coupon": "coupon", "addCart": "cart", "clickItem": "click"}


def session_funnel(records: DataFrame, gap_ms: int = DEFAULT_GAP_MS, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """How many of a day's sessions go from launch to coupon to cart to item click.

    A step is reached by its earliest record that is not older than the step before; other records may lie
    between. Four rows per UTC day with a session: log_date, position, step, sessions, share (of all sessions).

    Records are ordered within their time bucket only. Each bucket's part of a session is summed up by where it
    leads from every number of steps reached before it, and these sums are followed from part to part.
    """
    step = F.when(F.col("topic") == STARTUP_TOPIC, F.lit(1))
    for evid, name in FUNNEL_ACTIONS.items():
        step = step.when(F.col("evid") == evid, F.lit(FUNNEL.index(name) + 1))
    in_bucket = Window.partitionBy("mid", "_bucket").orderBy("ts")
    rows = records.select("mid", "ts", step.alias("step"), F.floor(F.col("ts") / F.lit(bucket_ms)).alias("_bucket"))
    opens = _apart(F.col("ts"), F.col("_before"), gap_ms)
    rows = (rows.withColumn("_before", F.lag("ts").over(in_bucket))
            .withColumn("_part", F.max(F.when(opens, F.col("ts"))).over(in_bucket)))
    # steps at one time count in the funnel's order
    parts = rows.groupBy("mid", "_bucket", "_part").agg(
        F.max("ts").alias("_end"), F.sort_array(F.collect_list(F.when(F.col("step").isNotNull(), F.struct("ts", "step")))).alias("_steps"))
    leads = [F.aggregate("_steps", F.lit(reached), lambda at, x: F.when(x["step"] == at + 1, at + 1).otherwise(at)) for reached in range(len(FUNNEL))]
    parts = parts.select("mid", "_part", "_end", F.array(*leads, F.lit(len(FUNNEL))).alias("_leads"))

    by_part = Window.partitionBy("mid").orderBy("_part")
    new = _apart(F.col("_part"), F.col("_before"), gap_ms)
    parts = (parts.withColumn("_before", F.lag("_end").over(by_part))
             .withColumn("session_start", F.max(F.when(new, F.col("_part"))).over(by_part)))
    ordered = F.sort_array(F.collect_list(F.struct("_part", "_leads")))
    sessions = (parts.groupBy("mid", "session_start").agg(F.aggregate(ordered, F.lit(0), lambda at, x: F.get(x["_leads"], at)).alias("_reached"))
                .select("session_start", *[(F.col("_reached") >= p).cast("int").alias(f"_r{p}") for p in range(1, len(FUNNEL) + 1)]))
    days = sessions.groupBy(utc_date(F.col("session_start")).alias("log_date")).agg(
        F.count(F.lit(1)).alias("_all"), *[F.sum(f"_r{p}").alias(f"_r{p}") for p in range(1, len(FUNNEL) + 1)])
    steps = F.array(*[F.struct(F.lit(p).alias("position"), F.lit(name).alias("step"), F.col(f"_r{p}").alias("sessions"))
                      for p, name in enumerate(FUNNEL, 1)])
    return (days.select("log_date", "_all", F.explode(steps).alias("_s")).select("log_date", "_s.*", "_all")
            .withColumn("share", F.col("sessions") / F.col("_all")).drop("_all"))
