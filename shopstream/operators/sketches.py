"""Approximate distinct counts with fixed memory per group.

Uses Spark's DataSketches HLL aggregate (``hll_sketch_agg``): a group's sketch never grows beyond
2^lgK registers, partial sketches merge across partitions, and small groups are counted from a
list of hash coupons, so they come out exact rather than suffering register collisions.

lgK is chosen well inside the tolerated error (relative standard error about 1.04 / sqrt(2^lgK)):
lgK 16 (0.4%, about 32 KB per day) for the 2% daily bound and lgK 14 (0.8%, about 8 KB per hour)
for the 5% hourly bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAILY_LG_K = 16
HOURLY_LG_K = 14


def distinct_estimate(col: str, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)).cast("double")


def dau_approx(startups: DataFrame, lg_k: int = DAILY_LG_K) -> DataFrame:
    """(log_date, devices_estimate): approximate distinct devices per day."""
    return startups.groupBy("log_date").agg(distinct_estimate("mid", lg_k).alias("devices_estimate"))


def hourly_active_approx(startups: DataFrame, lg_k: int = HOURLY_LG_K) -> DataFrame:
    """(log_date, log_hour, devices_estimate): approximate distinct devices per hour."""
    return startups.groupBy("log_date", "log_hour").agg(distinct_estimate("mid", lg_k).alias("devices_estimate"))
