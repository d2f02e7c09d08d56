"""The log collector's data work: stamp each uploaded log with its receipt time and route it.

The body must be a JSON object. Its ``ts`` is replaced by the receipt time in epoch milliseconds
(a client clock is never trusted). Everything else stays as it was sent, letter by letter, so numbers of
any length and repeated keys survive. ``type`` exactly ``startup`` routes to the startup topic, anything else
(other case, spaces, missing, null) to the event topic; of a repeated ``type`` the last one counts.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

from shopstream.functions import jsonfields as J
from shopstream.functions.timefmt import utc_date
from shopstream.operators.logs import EVENT_TOPIC, STARTUP_TOPIC

SPACE = re.compile(r"[ \t\r\n]*")


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


DECODER = json.JSONDecoder(parse_constant=_no_constant, parse_int=str, parse_float=str)


def without_time(body: str | None) -> tuple[str | None, str | None]:
    """An object's members without ``ts``, as text, and its ``type`` if that is a string. None, None if it is not a JSON object."""
    def after_space(at: int) -> int:
        return SPACE.match(body, at).end()

    try:
        if body is None or not isinstance(DECODER.decode(body), dict):
            return None, None
    except (ValueError, RecursionError):
        return None, None
    members, kind, at = [], None, after_space(body.index("{") + 1)
    while body[at] != "}":
        start = at
        key, at = DECODER.raw_decode(body, at)
        value, at = DECODER.raw_decode(body, after_space(after_space(at) + 1))
        if key != "ts":
            members.append(body[start:at])
        if key == "type":
            # a number was read as text, too
            kind = value if isinstance(value, str) and body[at - 1] == '"' else None
        at = after_space(at)
        if body[at] == ",":
            at = after_space(at + 1)
    return ",".join(members), kind


@pandas_udf(StructType([StructField("members", StringType()), StructField("type", StringType())]))
def timeless(bodies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([without_time(x) for x in bodies], columns=["members", "type"])


def _members(posts: DataFrame) -> DataFrame:
    """Adds ``_v`` (the body as VARIANT), and ``_members`` (the object's text between its braces without ``ts``; null if
    the body is not an object) and ``_type``.

    Only bodies that may have a ``ts``, or that VARIANT does not take, are taken apart in Python.
    """
    body = F.col("body")
    parsed = posts.select("*", F.inline(F.array(F.struct(J.parse(body).alias("_v")))))
    plain = J.is_object(body, F.col("_v")) & ~body.contains('"ts"') & ~body.contains("\\u")
    parsed = parsed.withColumn("_plain", plain).withColumn("_apart", timeless(F.when(~F.col("_plain"), body)))
    inner = F.regexp_replace(body, r"\A[ \t\r\n]*\{[ \t\r\n]*|[ \t\r\n]*\}[ \t\r\n]*\z", "")
    return (parsed.withColumn("_members", F.when(F.col("_plain"), inner).otherwise(F.col("_apart.members")))
            .withColumn("_type", F.when(F.col("_plain"), J.string_field(F.col("_v"), "type")).otherwise(F.col("_apart.type"))))


def stamped_value(members: Column, received_ms: Column) -> Column:
    """One line of JSON: an object with ``ts`` and the given members. Line ends can only be space between them."""
    return F.translate(F.concat(F.lit('{"ts":'), received_ms.cast("string"), F.when(members != "", ",").otherwise(""), members, F.lit("}")), "\r\n", "  ")


def stamp_and_route(posts: DataFrame) -> DataFrame:
    """Accepted posts: (post_id, topic, value, log_date); log_date is the UTC day of receipt."""
    ms = F.unix_millis(F.col("received_at"))
    topic = F.when(F.col("_type") == "startup", STARTUP_TOPIC).otherwise(EVENT_TOPIC)
    return (_members(posts).where(F.col("_members").isNotNull())
            .select("post_id", topic.alias("topic"), stamped_value(F.col("_members"), ms).alias("value"), utc_date(ms).alias("log_date")))


def rejected_posts(posts: DataFrame) -> DataFrame:
    """Posts whose body is not a JSON object: (post_id, reason, received_at)."""
    reason = F.when(F.col("_v").isNull(), F.lit("bad_json")).otherwise(F.lit("not_object"))
    return _members(posts).where(F.col("_members").isNull()).select("post_id", reason.alias("reason"), "received_at")
