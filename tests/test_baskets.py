"""Products bought together and recommendations, on the small tables and on made-up baskets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from shopstream.operators import baskets as B
from shopstream.plans import sales as P
from shopstream.plans.orders_sql import SKU_BOUGHT_TOGETHER
from tests.compare import assert_same


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_bought_together(spark, request, where):
    data_dir = request.getfixturevalue(where)
    assert_same(P.sku_bought_together(spark, data_dir), SKU_BOUGHT_TOGETHER, data_dir)


@pytest.mark.parametrize("part", [256, 3])
def test_pairs_of_small_and_cut_baskets(spark, part):
    rng = random.Random(1)
    baskets = {f"b{i}": rng.sample([f"s{k}" for k in range(40)], rng.choice([1, 2, 3, 30])) for i in range(50)}
    rows = [(b, i) for b, items in baskets.items() for i in items]
    got = {(r.item_a, r.item_b): r.together for r in B.item_pairs(spark.createDataFrame(rows, "basket string, item string"), part).collect()}
    assert got == Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))


def test_one_order_with_thousands_of_products(spark):
    rows = [(f"l{i}", "big", f"s{i:05d}") for i in range(3000)]
    lines = spark.createDataFrame(rows, "id string, order_id string, sku_id string")
    assert B.bought_together(lines).count() == 3000 * 2999 // 2


def purchases_with_tastes():
    """Made up: each buyer takes most products from one of four shelves, and everybody may take the best-sellers."""
    rng, bought, later = random.Random(3), [], {}
    for u in range(400):
        shelf = [f"s{u % 4}{k:02d}" for k in range(25)]
        wanted = rng.sample(shelf, 9) + rng.sample([f"best{k}" for k in range(6)], 2)
        rng.shuffle(wanted)
        later[f"u{u}"] = set(wanted[:3])
        bought += [(f"u{u}", x) for x in wanted[3:]]
    return bought, later


def test_recommendations_beat_best_sellers(spark):
    bought, later = purchases_with_tastes()
    rows = bought + bought[:50] + [(None, "s001"), ("", "s001"), ("u1", None), ("u2", "")]
    got = B.recommendations(spark.createDataFrame(rows, "user_id string, sku_id string"), 10).collect()
    owned = {u: {s for v, s in bought if v == u} for u in later}
    offered = {u: [r.sku_id for r in sorted(got, key=lambda r: r.rank) if r.user_id == u] for u in later}
    assert all(len(set(x)) == 10 and not owned[u] & set(x) for u, x in offered.items()) and set(offered) == {r.user_id for r in got}
    best = [s for s, _ in Counter(s for _, s in bought).most_common()]
    hits = sum(len(later[u] & set(x)) for u, x in offered.items())
    by_sales = sum(len(later[u] & set([s for s in best if s not in owned[u]][:10])) for u in later)
    assert hits > 1.5 * by_sales


def test_recommendations_on_the_small_tables(spark, small_dir):
    got = P.sku_recommendations(spark, small_dir)
    sold = P.order_detail_join(spark, small_dir).select("user_id", "sku_id")
    assert got.count() > 0 and got.join(sold, ["user_id", "sku_id"], "left_semi").count() == 0


def test_no_purchases(spark):
    none = spark.createDataFrame([], "user_id string, sku_id string, order_id string")
    assert B.recommendations(none).collect() == B.bought_together(none).collect() == []


def test_buyers_are_dealt_out_by_the_rows_to_come(spark, monkeypatch):
    bought = spark.createDataFrame(purchases_with_tastes()[0], "user_id string, sku_id string")
    whole = {tuple(r)[:3] for r in B.recommendations(bought).collect()}
    monkeypatch.setattr(B, "TASK_ROWS", 20_000)
    cut = B.recommendations(bought)
    tasks = 1 + 3200 * 106 // 20_000
    assert f", {tasks}), REPARTITION_BY_NUM" in cut._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r)[:3] for r in cut.collect()} == whole
