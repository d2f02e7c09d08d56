"""Decoding the log topics into startup records and actions.

A message is usable when its value is a JSON object with a non-empty string ``mid`` and an integer
``ts`` (epoch ms). On the startup topic ``type`` must also be exactly ``startup``; the action topic
takes any object (startup-shaped objects with a wrong ``type`` land there and become actions with a
NULL ``evid``). Everything else is quarantined with the first failing reason.

The same functions serve batch reads and streaming reads of the topics: they are row-wise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions import jsonfields as J
from shopstream.functions.timefmt import utc_date, utc_hour

STARTUP_TOPIC = "app_startup"
EVENT_TOPIC = "app_event"

STARTUP_TEXT_FIELDS = ["appid", "area", "os", "ch", "type", "vs"]
ACTION_TEXT_FIELDS = ["appid", "area", "os", "type", "evid"]
ACTION_ID_FIELDS = ["pgid", "npgid", "itemid"]

REASON_BAD_JSON = "bad_json"
REASON_NO_MID = "no_mid"
REASON_NO_TS = "no_ts"
REASON_BAD_TYPE = "bad_type"


MESSAGE_KEYS = ["mid", "ts", "type", "uid", "appid", "area", "os", "ch", "vs", "evid", "pgid", "npgid", "itemid"]
INTEGER_KEYS = ["ts"]
# keys whose JSON type matters (the rest are read as text)
TYPED_KEYS = ["mid", "ts", "type", "uid", "evid", "pgid", "npgid", "itemid"]


def with_parsed(messages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add ``_v`` (VARIANT), ``_obj``, the leaf columns of ``keys`` (see
    :func:`shopstream.functions.jsonfields.leaf_struct`), ``mid`` and ``ts``.

    The value is parsed once per row and every key read once: the VARIANT and then the leaf
    columns come out of one-element ``inline`` generators. Filters and projections above a
    generator reference its output instead of re-parsing the text or re-reading a key for every
    expression (predicate pushdown would otherwise inline those into each reference).
    """
    keys = list(dict.fromkeys(["mid", "ts", "type"] + (keys if keys is not None else MESSAGE_KEYS)))
    parsed = F.inline(F.array(F.struct(J.parse(F.col("value")).alias("_v"))))
    stage = messages.select("*", parsed)
    leaves = F.inline(F.array(F.struct(J.is_object(F.col("value"), F.col("_v")).alias("_obj"),
                                       *J.leaf_struct(F.col("_v"), keys, INTEGER_KEYS, TYPED_KEYS))))
    return (stage.select("*", leaves)
            .withColumn("mid", F.when(F.col("_obj"), J.nonempty_string_of("mid")))
            .withColumn("ts", F.when(F.col("_obj"), J.integer_of("ts"))))


def reject_reason(topic: Column) -> Column:
    """First failing check of a parsed message, or NULL when it decodes."""
    startup_type_ok = F.coalesce(J.string_of("type") == "startup", F.lit(False))
    return (F.when(~F.col("_obj"), F.lit(REASON_BAD_JSON))
            .when(F.col("mid").isNull(), F.lit(REASON_NO_MID))
            .when(F.col("ts").isNull(), F.lit(REASON_NO_TS))
            .when((topic == STARTUP_TOPIC) & ~startup_type_ok, F.lit(REASON_BAD_TYPE)))


def payload_key(value: Column) -> Column:
    """SHA-256 of the message text: equal payloads (producer retries) share it."""
    return F.unhex(F.sha2(value, 256))


def _startup_columns(keys: list[str]) -> list[Column]:
    cols = [F.col("msg_id"), F.col("mid"), J.account_of("uid").alias("uid")]
    cols += [J.text_of(k).alias(k) for k in STARTUP_TEXT_FIELDS if k in keys]
    return cols


STARTUP_KEYS = ["uid"] + STARTUP_TEXT_FIELDS
ACTION_KEYS = ["uid"] + ACTION_TEXT_FIELDS + ACTION_ID_FIELDS


def decode_startups(messages: DataFrame, keep_payload_key: bool = False, keys: list[str] = STARTUP_KEYS) -> DataFrame:
    """Startup records of the startup topic (rows of other topics are ignored).

    Columns: msg_id, mid, uid, appid, area, os, ch, type, vs, ts, log_date, log_hour, arrival_time.
    ``uid`` "" reads as NULL; numbers are given as decimal text.
    """
    parsed = with_parsed(messages.where(F.col("topic") == STARTUP_TOPIC), keys)
    good = parsed.where(reject_reason(F.col("topic")).isNull())
    cols = _startup_columns(keys) + [
        F.col("ts"), utc_date(F.col("ts")).alias("log_date"), utc_hour(F.col("ts")).alias("log_hour"),
        F.col("arrival_time")]
    if keep_payload_key:
        cols.append(payload_key(F.col("value")).alias("payload_key"))
    return good.select(*cols)


def action_columns(keep_payload_key: bool = False, keys: list[str] = ACTION_KEYS) -> list[Column]:
    """Typed action columns of a parsed message (see :func:`with_parsed`); of the message's own fields those in ``keys``."""
    cols = [F.col("msg_id"), F.col("mid")] + ([J.account_of("uid").alias("uid")] if "uid" in keys else [])
    cols += [(J.string_of if k == "evid" else J.text_of)(k).alias(k) for k in ACTION_TEXT_FIELDS if k in keys]
    cols += [J.digits_of(k).alias(k) for k in ACTION_ID_FIELDS if k in keys]
    cols += [F.col("ts"), utc_date(F.col("ts")).alias("log_date"), utc_hour(F.col("ts")).alias("log_hour"),
             F.col("arrival_time")]
    if keep_payload_key:
        cols.append(payload_key(F.col("value")).alias("payload_key"))
    return cols


def decode_actions(messages: DataFrame, keep_payload_key: bool = False, keys: list[str] = ACTION_KEYS) -> DataFrame:
    """Action records of the event topic.

    Columns: msg_id, mid, uid, appid, area, os, type, evid, pgid, npgid, itemid, ts, log_date,
    log_hour, arrival_time. Page and item ids are decimal text (quoted digits accepted). Jobs that need few
    fields name them in ``keys``, as each one read from the message costs time.
    """
    parsed = with_parsed(messages.where(F.col("topic") == EVENT_TOPIC), keys)
    good = parsed.where(reject_reason(F.col("topic")).isNull())
    return good.select(*action_columns(keep_payload_key, keys))


def quarantine(messages: DataFrame, topics: list[str] | None = None) -> DataFrame:
    """Messages that do not decode: msg_id, topic, reason, arrival_time."""
    src = messages if topics is None else messages.where(F.col("topic").isin(topics))
    parsed = with_parsed(src, [])
    return (parsed.select("msg_id", "topic", reject_reason(F.col("topic")).alias("reason"), "arrival_time")
            .where(F.col("reason").isNotNull()))


def activity_records(messages: DataFrame) -> DataFrame:
    """Startup records and actions of both topics, one row per distinct payload of a topic.

    Columns: topic, is_startup, mid, uid (account), evid (NULL for startups), ts, log_date, msg_id.
    A producer retry repeats a payload under a new msg_id; it is one record (the least msg_id).
    """
    startups = decode_startups(messages, keep_payload_key=True, keys=["uid"]).select(
        F.lit(STARTUP_TOPIC).alias("topic"), "mid", "uid", F.lit(None).cast("string").alias("evid"),
        "ts", "log_date", "msg_id", "payload_key")
    actions = decode_actions(messages, keep_payload_key=True, keys=["uid", "evid"]).select(
        F.lit(EVENT_TOPIC).alias("topic"), "mid", "uid", "evid", "ts", "log_date", "msg_id", "payload_key")
    return distinct_payloads(startups.unionByName(actions))


def distinct_payloads(records: DataFrame) -> DataFrame:
    """One row per distinct payload: the copy with the least msg_id.

    Copies of a payload decode to the same fields, so every decoded column joins the grouping key
    and only msg_id is aggregated: a hash aggregate with a fixed-width buffer, combined map-side.
    Equal payloads share mid and ts, so the key also spreads a hot device over many groups.
    ``arrival_time`` differs between copies and is dropped.
    """
    keys = [c for c in records.columns if c not in ("msg_id", "arrival_time")]
    return (records.groupBy(*keys).agg(F.min("msg_id").alias("msg_id"))
            .select(*[c for c in records.columns if c not in ("payload_key", "arrival_time")]))


def lateness_profile(messages: DataFrame) -> DataFrame:
    """Delay from collector stamp (``ts``) to topic arrival, per topic and UTC day of ts.

    Every message with a JSON-object value and an integer ts counts, repeated payloads included.
    Columns: topic, log_date, messages, over_1m, over_1h, over_1d, max_delay_ms.
    """
    parsed = with_parsed(messages.select("topic", "arrival_time", "value"), [])
    delays = (parsed.where(F.col("ts").isNotNull())
              .select("topic", utc_date(F.col("ts")).alias("log_date"),
                      F.try_subtract(F.unix_millis(F.col("arrival_time")), F.col("ts")).alias("delay")))
    return delays.groupBy("topic", "log_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("delay") > 60_000).alias("over_1m"),
        F.count_if(F.col("delay") > 3_600_000).alias("over_1h"),
        F.count_if(F.col("delay") > 86_400_000).alias("over_1d"),
        F.max("delay").alias("max_delay_ms"))
