"""Sale-row jobs against their reference SQL, plus laws of keyword search."""

import pytest

from shopstream.operators import sales as SO
from shopstream.plans import orders_sql as S
from shopstream.plans import sales as P
from tests.compare import assert_same

CASES = [
    ("order_detail_join", S.ORDER_DETAIL_JOIN), ("sale_detail_wide", S.SALE_DETAIL_WIDE),
    ("sale_detail_search", S.SALE_DETAIL_SEARCH), ("sale_detail_page", S.SALE_DETAIL_PAGE),
    ("age_band_share", S.AGE_BAND_SHARE), ("gender_share", S.GENDER_SHARE),
    ("sales_by_province", S.SALES_BY_PROVINCE), ("user_sku_daily", S.USER_SKU_DAILY),
    ("order_line_reconcile", S.ORDER_LINE_RECONCILE), ("sku_topk_daily", S.SKU_TOPK_DAILY),
    ("sku_heavy_hitters_approx", S.SKU_HEAVY_HITTERS),
]
DIRS = ["small_dir", "odd_dir"]


@pytest.mark.parametrize("where", DIRS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference(spark, request, where, name, sql):
    data_dir = request.getfixturevalue(where)
    assert_same(getattr(P, name)(spark, data_dir), sql, data_dir)


def _wide(spark, names):
    rows = [(str(i), "1", "2026-03-09", n) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "order_detail_id string, order_id string, dt string, sku_name string")


def test_search_folds_case_fully(spark):
    wide = _wide(spark, ["Straße Lamp", "STRASSE lamp", "Café  Ñandu", "other"])
    ids = lambda kw: sorted(r.order_detail_id for r in SO.search(wide, "2026-03-09", kw).collect())
    assert ids("strasse") == ["0", "1"]
    assert ids("CAFÉ ñandu") == ["2"]
    assert ids("  ") == ["0", "1", "2", "3"]
    assert ids("lamp other") == []


def test_search_laws(spark, small_dir):
    wide = P.wide_table(spark, small_dir).cache()
    base = {r.order_detail_id for r in SO.search(wide, "2026-03-09", "nova").collect()}
    upper = {r.order_detail_id for r in SO.search(wide, "2026-03-09", "NOVA").collect()}
    more = {r.order_detail_id for r in SO.search(wide, "2026-03-09", "nova phone").collect()}
    assert base == upper and more <= base
    wide.unpersist()


def test_search_of_the_stored_table(spark, small_dir, tmp_path):
    path = str(tmp_path / "sale-detail")
    P.store_sale_detail(spark, small_dir, path)
    found = P.sale_detail_search(spark, small_dir, stored=path)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2026-03-09" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert found.count() > 0
    for job, sql in ((P.sale_detail_search, S.SALE_DETAIL_SEARCH), (P.sale_detail_page, S.SALE_DETAIL_PAGE),
                     (P.age_band_share, S.AGE_BAND_SHARE), (P.gender_share, S.GENDER_SHARE)):
        assert_same(job(spark, small_dir, stored=path), sql, small_dir)


def test_page_positions_and_total(spark):
    wide = _wide(spark, [f"item {i}" for i in range(25)])
    got = SO.page(SO.search(wide, "2026-03-09", "item"), 20, 10).collect()
    assert [r.position for r in got] == [20, 21, 22, 23, 24]
    assert {r.total for r in got} == {25}
    assert [int(r.order_detail_id) for r in got] == [20, 21, 22, 23, 24]
    assert SO.page(SO.search(wide, "2026-03-09", "item"), 30, 10).count() == 0
