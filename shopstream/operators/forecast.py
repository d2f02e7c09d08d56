"""Hourly order-amount forecast for the dashboard's today-against-yesterday chart.

For every day from the second day of history to the day after the last one, and for every hour,
the forecast is the mean gross amount of that hour over the ``history_days`` days before it (days
without orders in that hour count as 0), the usual same-hour seasonal baseline. Past days carry
their actual amount too, so the forecast error can be tracked.

The series has one row per (day, hour); a range window per hour over day numbers computes every
day's forecast in one pass (24 window partitions of one row per day each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.timefmt import hour_labels

DEFAULT_HISTORY_DAYS = 7


def hourly_forecast(hourly: DataFrame, history_days: int = DEFAULT_HISTORY_DAYS) -> DataFrame:
    """(forecast_date, hour, forecast, actual, history_days) from (create_date, create_hour, amount).

    ``actual`` is NULL for the day after the last day of history.
    """
    by_day = hourly.select(F.try_to_date("create_date", "yyyy-MM-dd").alias("d"), F.col("create_hour").alias("hour"),
                           F.col("amount").cast("double").alias("amount")).where(F.col("d").isNotNull())
    bounds = by_day.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", F.date_add("hi", 1))).alias("d"))
    hours = F.array(*[F.lit(h) for h in hour_labels()])
    spine = days.select("d", F.explode(hours).alias("hour"))
    last = bounds.select("hi").scalar()
    series = (spine.join(by_day.groupBy("d", "hour").agg(F.sum("amount").alias("amount")), ["d", "hour"], "left")
              .select("d", "hour", F.unix_date("d").alias("n"),
                      F.when(F.col("d") <= last, F.coalesce("amount", F.lit(0.0))).alias("actual")))
    w = Window.partitionBy("hour").orderBy("n").rangeBetween(-history_days, -1)
    return (series.select(F.col("d").cast("string").alias("forecast_date"), "hour",
                          F.avg("actual").over(w).alias("forecast"), "actual",
                          F.count("actual").over(w).alias("history_days"))
            .where(F.col("history_days") > 0))
