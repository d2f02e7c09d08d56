"""Streaming coupon-abuse alerts.

Each micro-batch of the action topic is handled in three steps inside ``foreachBatch``:

1. its distinct actions are upserted into an action store (a keyed table partitioned by day);
2. the watermark moves to the newest action time seen minus ``delay``, where no action counts as newer
   than its arrival, so a device clock that runs ahead closes no window early; the previous watermark
   comes from a small progress table keyed by batch id;
3. every window whose end passed the watermark in this batch, so it can no longer change, is
   computed with the batch pane plan (:func:`shopstream.operators.alerts.alert_windows`) over the
   stored actions of just that time span (the day partitions prune the read), and its alerts are
   upserted into a table keyed by alert_id that keeps the latest-ending window per id.

No window state lives in the stream, so one action costs one stored row instead of 30 window
copies, and a replayed batch recomputes exactly what it wrote before (all three tables are keyed by
batch id). Actions whose windows had all closed before they arrived are counted as too late and
not stored.

Watermark heartbeats: a finite input (or an idle topic) never moves the watermark past its last
windows. A heartbeat is a control message on the action topic carrying only ``ts``, with the same arrival
time; it moves the watermark but is not an action (the decoder quarantines it for lacking ``mid``).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shopstream.config import job_dir, materialize, remove_path
from shopstream.functions.timefmt import utc_date
from shopstream.operators import alerts as AL
from shopstream.operators import logs as L
from shopstream.sources.keyed import BATCH_COL, KeyedTable
from shopstream.sources.streams import folder_stream, table_stream
from shopstream.sources.tables import APP_LOGS, app_logs
from shopstream.streaming.runner import run_until_done

DEFAULT_DELAY_MS = 31 * 3_600_000
DELAY_MS = DEFAULT_DELAY_MS
STORED_KEYS = ["uid", "evid", "itemid"]
ALERT_COLUMNS = ["alert_id", "mid", "uids", "item_ids", "events", "ts"]
NO_WATERMARK = -(2 ** 62)
# The end of year 9998: actions dated later are stored, but their windows never close.
LAST_MS = 253_370_764_799_999


def alert_table(path: str) -> KeyedTable:
    return KeyedTable(path, keys=["alert_id"], order_by=["ts"], pick="max", schema=(
        "alert_id string, mid string, uids array<string>, item_ids array<string>, events array<string>, ts bigint"))


def action_store(path: str) -> KeyedTable:
    return KeyedTable(path, keys=["mid", "ts", "payload_key"], order_by=["msg_id"], pick="min",
                      partition_by=["log_date"], schema=(
                          "mid string, ts bigint, payload_key binary, msg_id bigint, uid string, evid string, "
                          "itemid string, log_date string"))


class AlertJob:
    """The three tables of one alert job under ``base``: actions, alerts and progress."""

    def __init__(self, base: str, delay_ms: int = DEFAULT_DELAY_MS):
        self.base = base
        self.delay_ms = delay_ms
        self.actions = action_store(f"{base}/actions")
        self.alerts = alert_table(f"{base}/alerts")
        self.progress_path = f"{base}/progress"

    def previous_watermark(self, spark: SparkSession, batch_id: int) -> int:
        try:
            prog = spark.read.parquet(self.progress_path)
        except AnalysisException:
            return NO_WATERMARK
        wm = prog.where(F.col(BATCH_COL) < batch_id).agg(F.max("watermark_ms")).first()[0]
        return NO_WATERMARK if wm is None else int(wm)

    def progress(self, spark: SparkSession) -> DataFrame:
        """Per batch: watermark_ms, actions stored, actions dropped as too late."""
        return spark.read.parquet(self.progress_path)

    def write_batch(self, messages: DataFrame, batch_id: int) -> None:
        spark = messages.sparkSession
        parsed = L.with_parsed(messages.where(F.col("topic") == L.EVENT_TOPIC), STORED_KEYS)
        # decoded once into files: a split of packed messages is many times larger as a cached block
        parsed, written = materialize(parsed.select(
            L.reject_reason(F.col("topic")).isNull().alias("usable"), *L.action_columns(keep_payload_key=True, keys=STORED_KEYS)), "alerts/batch")
        try:
            newest = parsed.agg(F.max(F.least("ts", F.unix_millis("arrival_time")))).first()[0]
            prev_wm = self.previous_watermark(spark, batch_id)
            new_wm = prev_wm if newest is None else max(prev_wm, int(newest) - self.delay_ms)
            actions = (parsed.where("usable")
                       .select("mid", "ts", "payload_key", "msg_id", "uid", "evid", "itemid", "log_date"))
            last_end = F.floor(F.col("ts") / AL.PANE_MS) * AL.PANE_MS + AL.WINDOW_MS
            on_time = actions.where(last_end > F.lit(prev_wm))
            self.actions.write_batch(on_time, batch_id)
            counts = actions.agg(F.count(F.lit(1)).alias("n"), F.count_if(last_end <= F.lit(prev_wm)).alias("late")).first()
            if new_wm > prev_wm:
                self.alerts.write_batch(self.closed_alerts(spark, prev_wm, new_wm), batch_id)
            (spark.createDataFrame([(int(batch_id), int(new_wm), int(counts.n - counts.late), int(counts.late))],
                                   f"{BATCH_COL} bigint, watermark_ms bigint, stored bigint, dropped_too_late bigint")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(BATCH_COL).parquet(self.progress_path))
        finally:
            remove_path(spark, written)

    def closed_alerts(self, spark: SparkSession, prev_wm: int, new_wm: int) -> DataFrame:
        """Alerts of the windows ending in (prev_wm, new_wm]."""
        stored = self.actions.raw(spark)
        span = stored.where((F.col("log_date") <= utc_date(F.lit(new_wm))) & (F.col("ts") < F.lit(new_wm)))
        if prev_wm != NO_WATERMARK:
            low = F.lit(prev_wm - AL.WINDOW_MS)
            span = span.where((F.col("log_date") >= utc_date(low)) & (F.col("ts") >= low))
        acts = self.actions.resolve(span, ["mid", "ts", "msg_id", "uid", "evid", "itemid"])
        windows = AL.alert_windows(acts, checkpoint=False)
        closed = windows.where((F.col("ts") > F.lit(prev_wm)) & (F.col("ts") <= F.lit(new_wm)))
        return closed.select(*ALERT_COLUMNS)


def heartbeat_rows(spark: SparkSession, ts_ms: int) -> DataFrame:
    """One control message that moves event time to ``ts_ms`` (no device, never an action)."""
    return spark.createDataFrame(
        [(-1, L.EVENT_TOPIC, -1, json.dumps({"ts": int(ts_ms)}))],
        "msg_id bigint, topic string, partition_id int, value string").select(
        "msg_id", "topic", "partition_id", F.timestamp_millis(F.lit(int(ts_ms))).alias("arrival_time"), "value")


def write_heartbeat(spark: SparkSession, control_dir: str, ts_ms: int, columns: list[str]) -> None:
    heartbeat_rows(spark, ts_ms).select(*columns).write.mode("append").parquet(control_dir)


def run(messages: DataFrame, job: AlertJob, checkpoint: str) -> list:
    return run_until_done(messages, job.write_batch, checkpoint, "append")


def coupon_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job over the topic table, then close the last windows with a heartbeat one
    watermark delay plus one window after the newest action, and read the alert table back."""
    base = job_dir(spark, "coupon_alert_stream")
    messages = app_logs(spark, data_dir)
    control = f"{base}/control"
    newest = L.with_parsed(messages.where(F.col("topic") == L.EVENT_TOPIC), []).agg(F.max("ts")).first()[0] or 0
    write_heartbeat(spark, control, 0, messages.columns)
    job = AlertJob(base)

    def run_once() -> None:
        controls = folder_stream(spark, control, messages.schema)
        run(table_stream(spark, data_dir, APP_LOGS).unionByName(controls), job, f"{base}/checkpoint")

    run_once()
    write_heartbeat(spark, control, min(newest, LAST_MS) + DEFAULT_DELAY_MS + AL.WINDOW_MS + 1, messages.columns)
    run_once()
    return job.alerts.read(spark, ALERT_COLUMNS)
