"""Dates and hours as the dashboards show them.

Log times are epoch milliseconds and are bucketed by UTC day and hour with integer arithmetic, so
results do not depend on the session time zone. Order times are wall-clock strings that are split,
never shifted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000

# create_time shape required of orders: yyyy-MM-dd HH:mm:ss
DATETIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def utc_date(ms: Column) -> Column:
    """yyyy-MM-dd of epoch milliseconds in UTC."""
    day = F.floor(ms / F.lit(MS_PER_DAY)).try_cast("int")
    return F.date_from_unix_date(day).cast("string")


def utc_hour(ms: Column) -> Column:
    """HH (00-23) of epoch milliseconds in UTC."""
    return F.lpad(F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("string"), 2, "0")


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(ts.cast("timestamp"))


def is_datetime_text(s: Column) -> Column:
    """True for text shaped yyyy-MM-dd HH:mm:ss."""
    return F.coalesce(s.rlike(DATETIME_SHAPE), F.lit(False))


def text_date(s: Column) -> Column:
    """Characters 1-10 of a yyyy-MM-dd HH:mm:ss string (no zone shift)."""
    return F.substring(s, 1, 10)


def text_hour(s: Column) -> Column:
    """Characters 12-13 of a yyyy-MM-dd HH:mm:ss string (no zone shift)."""
    return F.substring(s, 12, 2)


def day_shift(date_text: Column, days: int) -> Column:
    """yyyy-MM-dd moved by whole calendar days (month ends and leap years included); NULL for a date
    that does not exist."""
    return F.date_add(F.try_to_date(date_text, "yyyy-MM-dd"), days).cast("string")


def hour_labels() -> list[str]:
    """The 24 hour labels 00..23."""
    return [f"{h:02d}" for h in range(24)]
