"""Coupon-abuse rule against its reference SQL, and hand-made cases of the rule."""

import random

import pytest

from shopstream.operators import alerts as AL
from shopstream.plans import alerts as P
from shopstream.plans import logs_sql as S
from tests.compare import assert_same

CASES = [("coupon_alert_windows", S.COUPON_ALERT_WINDOWS), ("coupon_alerts", S.COUPON_ALERTS),
         ("alert_daily_summary", S.ALERT_DAILY_SUMMARY)]


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference(spark, request, where, name, sql):
    data_dir = request.getfixturevalue(where)
    assert_same(getattr(P, name)(spark, data_dir), sql, data_dir)


def _actions(spark, rows):
    return spark.createDataFrame(
        [(f"m{i}", mid, ts, i, uid, evid, item) for i, (mid, ts, uid, evid, item) in enumerate(rows)],
        "key string, mid string, ts bigint, msg_id bigint, uid string, evid string, itemid string").drop("key")


BASE = 1_700_000_000_000  # a multiple of 10 s


def test_three_accounts_alert_in_thirty_windows(spark):
    rows = [("d", BASE + 1000, "1", "coupon", "5"), ("d", BASE + 1001, "2", "coupon", "6"),
            ("d", BASE + 1002, "3", "coupon", "5")]
    windows = AL.alert_windows(_actions(spark, rows)).collect()
    assert len(windows) == 30
    assert {tuple(w.uids) for w in windows} == {("1", "2", "3")}
    assert {tuple(w.item_ids) for w in windows} == {("5", "6")}
    latest = {w.alert_id: w for w in sorted(windows, key=lambda w: w.ts)}
    alerts = AL.coupon_alerts(_actions(spark, rows)).collect()
    assert len(alerts) == len(latest)
    assert {a.alert_id: (a.ts, a.uids, a.events) for a in alerts} == {i: (w.ts, w.uids, w.events) for i, w in latest.items()}


def test_click_in_window_cancels_it(spark):
    coupons = [("d", BASE + 1000, "1", "coupon", "5"), ("d", BASE + 1001, "2", "coupon", "6"),
               ("d", BASE + 1002, "3", "coupon", "5")]
    # a click just after the coupons lies in every window that holds all three
    assert AL.alert_windows(_actions(spark, coupons + [("d", BASE + 1003, "1", "clickItem", "5")])).count() == 0
    # a click 200 s later cancels only the windows reaching it: those starting after BASE - 100 s
    got = AL.alert_windows(_actions(spark, coupons + [("d", BASE + 200_000, "1", "clickItem", "5")])).collect()
    starts = sorted(int(w.window_start.timestamp() * 1000) - BASE for w in got)
    assert starts == list(range(-290_000, -90_000, 10_000))


def test_two_accounts_and_null_do_not_alert(spark):
    rows = [("d", BASE + 1000, "1", "coupon", "5"), ("d", BASE + 1001, "2", "coupon", "6"),
            ("d", BASE + 1002, None, "coupon", "5"), ("d", BASE + 1003, "2", "coupon", "7")]
    assert AL.alert_windows(_actions(spark, rows)).count() == 0


def test_event_at_window_end_is_outside(spark):
    rows = [("d", BASE, "1", "coupon", "5"), ("d", BASE + 1, "2", "coupon", "6"),
            ("d", BASE + 300_000, "3", "coupon", "5")]
    assert AL.alert_windows(_actions(spark, rows)).count() == 0


def test_windows_over_full_hours_match_a_plain_count(spark, tmp_path):
    rng, hour = random.Random(5), 3_600_000
    rows = [("d", 500_000 * hour + rng.randrange(-900, 900) * 1000, str(rng.randrange(6)), rng.choice(["coupon"] * 40 + ["clickItem"]), "1") for _ in range(70)]
    actions = _actions(spark, rows)
    got = {r.ts for r in AL.alert_windows(actions).collect()}
    expected = set()
    for end in range(500_000 * hour - 1_200_000, 500_000 * hour + 1_300_000, 10_000):
        inside = [r for r in rows if end - 300_000 <= r[1] < end]
        if len({r[2] for r in inside if r[3] == "coupon"}) >= 3 and all(r[3] != "clickItem" for r in inside):
            expected.add(end)
    assert expected and got == expected
    actions.write.parquet(f"{tmp_path}/actions")
    plan = AL.alert_windows(spark.read.parquet(f"{tmp_path}/actions"), checkpoint=False)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2
