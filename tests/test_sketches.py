"""Approximate counts stay within their stated relative error of the exact counts."""

import pytest

from shopstream.plans import logs as P


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_dau_approx_within_two_percent(spark, request, where):
    d = request.getfixturevalue(where)
    exact = {r.log_date: r.dau for r in P.dau_total(spark, d).collect()}
    approx = {r.log_date: r.devices_estimate for r in P.dau_approx(spark, d).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.02 * v


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_hourly_approx_within_five_percent(spark, request, where):
    d = request.getfixturevalue(where)
    exact = {(r.log_date, r.log_hour): r.devices for r in P.hourly_active(spark, d).collect()}
    approx = {(r.log_date, r.log_hour): r.devices_estimate for r in P.hourly_active_approx(spark, d).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_dau_approx_on_many_devices(spark):
    from pyspark.sql import functions as F
    from shopstream.operators.sketches import dau_approx
    n = 200_000
    df = spark.range(n).select(F.lit("2026-03-02").alias("log_date"), F.concat(F.lit("mid_"), F.col("id")).alias("mid"))
    est = dau_approx(df).first().devices_estimate
    assert abs(est - n) <= 0.02 * n
