"""The as-of join against a search through all pairs, and orders after coupon alerts against their reference SQL."""

import random

import pytest

from shopstream.operators.asof import latest_before
from shopstream.plans import alerts as P
from shopstream.plans.alerts_sql import ALERTED_ORDERS
from tests.compare import assert_same


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_alerted_orders(spark, request, where):
    data_dir = request.getfixturevalue(where)
    assert_same(P.alerted_orders(spark, data_dir), ALERTED_ORDERS, data_dir)


@pytest.mark.parametrize("bucket", [1, 7, 1000])
def test_latest_event_equals_a_search_through_all_pairs(spark, bucket):
    rng = random.Random(bucket)
    # made up: key "a" holds most rows and events, times collide, and some keys and times are null
    rows = [(i, rng.choice("aaaabc") if i % 11 else None, rng.randint(-50, 50) if i % 13 else None) for i in range(200)]
    events = [(rng.choice(["a", "a", "b", "d", None]), rng.choice([None, *range(-50, 50)]), f"e{i}") for i in range(150)]
    left = spark.createDataFrame(rows, "row_id bigint, key string, at bigint")
    right = spark.createDataFrame([(k, t, (e,)) for k, t, e in events], "key string, at bigint, event struct<name: string>")
    got = {r.row_id: (r.event and r.event.name, r.events) for r in latest_before(left, right, bucket).collect()}
    want = {}
    for i, key, at in rows:
        before = [(-t, e) for k, t, e in events if key is not None and at is not None and k == key and t is not None and t <= at]
        want[i] = (min(before)[1] if before else None, len(before))
    assert got == want


def test_rows_without_any_events(spark):
    left = spark.createDataFrame([(1, "a", 5)], "row_id bigint, key string, at bigint")
    none = spark.createDataFrame([], "key string, at bigint, event struct<name: string>")
    assert [(r.row_id, r.event, r.events) for r in latest_before(left, none).collect()] == [(1, None, 0)]
    assert latest_before(left.where("false"), none).collect() == []
