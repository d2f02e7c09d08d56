"""Plan shape: jobs stay in the JVM, filters reach the scans, day filters prune partitions."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shopstream.plans import alerts, logs, orders, sales
from shopstream.sources.keyed import KeyedTable


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


@pytest.mark.parametrize("job", [logs.first_startup, logs.dau_by_hour, logs.device_daily_activity,
                                 orders.order_amount_by_hour, sales.sale_detail_wide,
                                 alerts.coupon_alert_windows])
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_only_search_uses_the_case_folding_udf(spark, small_dir):
    assert "ArrowEvalPython" in _plan(sales.sale_detail_search(spark, small_dir))


def test_binlog_filters_reach_the_scan(spark, small_dir):
    plan = _plan(orders.order_decode(spark, small_dir))
    for f in ["EqualTo(database,shop)", "EqualTo(entry_type,ROWDATA)", "EqualTo(table_name,order_info)",
              "EqualTo(event_type,INSERT)"]:
        assert f in plan


def test_topic_filter_reaches_the_scan(spark, small_dir):
    assert "EqualTo(topic,app_startup)" in _plan(logs.dau_total(spark, small_dir))


@pytest.mark.parametrize("job, scans", [
    (logs.new_devices, 1), (logs.dau_cumulative, 1), (logs.new_device_retention, 1)
    ])
def test_each_table_is_scanned_once(spark, small_dir, job, scans):
    assert _plan(job(spark, small_dir)).count("FileScan parquet") == scans


def test_action_counts_shuffle_only_the_fields_they_need(spark, small_dir):
    assert "evid" in (plan := _plan(logs.event_mix_hourly(spark, small_dir)))
    assert not [f for f in ("itemid", "pgid", "npgid", "appid") if f in plan]


def test_day_filter_prunes_keyed_table_partitions(spark):
    # the day is part of the key, as in the daily-active table: the filter passes the resolution
    table = KeyedTable(tempfile.mkdtemp(prefix="plan-") + "/t", keys=["log_date", "k"], order_by=["v"],
                       partition_by=["log_date"])
    rows = spark.createDataFrame([("a", 1, "2026-03-02"), ("b", 2, "2026-03-03")], "k string, v int, log_date string")
    table.write_batch(rows, 0)
    df = table.read(spark).where(F.col("log_date") == "2026-03-03")
    assert [r.k for r in df.collect()] == ["b"]
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "2026-03-03" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
