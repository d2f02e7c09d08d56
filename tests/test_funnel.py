"""Session funnel on sessions made up for the test."""

from shopstream.operators.sessions import session_funnel


def test_steps_count_only_in_order(spark):
    base, late = 1_772_409_600_000, 3_600_000
    steps = {"a": ["", "coupon", "addCart", "clickItem"], "b": ["", "addCart", "coupon"], "c": ["coupon", ""], "d": ["clickItem"]}
    rows = [("app_event" if s else "app_startup", mid, s or None, base + i * 1000) for mid, found in steps.items() for i, s in enumerate(found)]
    rows.append(("app_event", "b", "addCart", base + late))  # another session of the same device
    records = spark.createDataFrame(rows, "topic string, mid string, evid string, ts bigint")
    got = [(r.log_date, r.position, r.step, r.sessions, r.share) for r in session_funnel(records).orderBy("position").collect()]
    assert got == [("2026-03-02", 1, "launch", 3, 0.6), ("2026-03-02", 2, "coupon", 2, 0.4), ("2026-03-02", 3, "cart", 1, 0.2),
                   ("2026-03-02", 4, "click", 1, 0.2)]


def test_records_are_read_once(spark, tmp_path):
    spark.range(9).selectExpr("'app_event' topic", "'m' mid", "'coupon' evid", "id ts").write.parquet(f"{tmp_path}/records")
    plan = session_funnel(spark.read.parquet(f"{tmp_path}/records"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1


def test_a_funnel_goes_on_over_full_hours(spark):
    hour, minute = 3_600_000, 60_000
    steps = [("app_startup", None, 40), ("app_event", "addCart", 50), ("app_event", "coupon", 59), ("app_event", "clickItem", 61),
             ("app_event", "addCart", 90), ("app_event", "clickItem", 120)]
    records = spark.createDataFrame([(topic, "a", evid, 500_000 * hour + at * minute) for topic, evid, at in steps],
                                    "topic string, mid string, evid string, ts bigint")
    late = records.where("evid = 'clickItem'").selectExpr("topic", "mid", "evid", f"ts + {3 * hour} as ts")
    got = session_funnel(records.unionByName(late)).groupBy("step").sum("sessions").collect()
    assert dict(map(tuple, got)) == {"launch": 1, "coupon": 1, "cart": 1, "click": 1}
