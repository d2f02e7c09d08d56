"""Forecast and clustering: checked against brute force and on data with a known answer."""

import datetime as dt

from pyspark.sql import functions as F
from shopstream.operators.forecast import hourly_forecast
from shopstream.plans import logs as PL
from shopstream.plans import orders as PO


def test_periodic_history_is_forecast_exactly(spark):
    rows = [(f"2026-03-{d:02d}", f"{h:02d}", float(h * 10)) for d in range(2, 12) for h in range(24) if h % 3]
    got = hourly_forecast(spark.createDataFrame(rows, "create_date string, create_hour string, amount double"))
    by = {(r.forecast_date, r.hour): r for r in got.collect()}
    assert ("2026-03-12", "05") in by and by[("2026-03-12", "05")].actual is None
    for (d, h), r in by.items():
        expected = 0.0 if int(h) % 3 == 0 else int(h) * 10.0
        assert abs(r.forecast - expected) < 1e-9
    assert by[("2026-03-12", "05")].history_days == 7


def test_forecast_matches_brute_force(spark, small_dir):
    hourly = {(r.create_date, r.create_hour): float(r.order_amount or 0)
              for r in PO.order_amount_by_hour(spark, small_dir).collect()}
    days = sorted({dt.date.fromisoformat(d) for d, _ in hourly})
    got = {(r.forecast_date, r.hour): r.forecast for r in PO.order_amount_forecast(spark, small_dir).collect()}
    span = [days[0] + dt.timedelta(i) for i in range((days[-1] - days[0]).days + 2)]
    for day in span[1:]:
        for h in range(24):
            prev = [p for p in span if day - dt.timedelta(7) <= p < day]
            want = sum(hourly.get((p.isoformat(), f"{h:02d}"), 0.0) for p in prev) / len(prev)
            assert abs(got[(day.isoformat(), f"{h:02d}")] - want) < 1e-6


def test_every_device_day_gets_one_cluster(spark, small_dir):
    got = PL.device_behavior_clusters(spark, small_dir)
    daily = PL.device_daily_activity(spark, small_dir)
    assert got.count() == daily.count()
    assert got.select("log_date", "mid").distinct().count() == daily.count()
    assert got.agg(F.min("cluster"), F.max("cluster")).first() == (0, 3)
