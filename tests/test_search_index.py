"""Searches and pages from the keyword index equal those that scan all product names."""

import pytest

from shopstream.operators import sales as S
from shopstream.operators import search_index as X
from shopstream.plans import orders_sql, sales
from tests.compare import assert_same

WIDE = "order_detail_id string, sku_name string, dt string"


def test_index_against_reference(spark, small_dir):
    assert assert_same(sales.sale_search_index(spark, small_dir), orders_sql.SALE_SEARCH_INDEX, small_dir) > 0


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    # made up: names with accents, odd spaces and repeated words; ids in several parts, and some that are no integers
    names = ["Straße  Phone", "PHONE phone case", " Ñandu\tNOVA\nPhone ", "", None, "novaphone", "Café Nova", "İstanbul lamp"]
    rows = [(str(i * 9000), names[i % 8], "2026-03-09") for i in range(60)] + [("x7", "nova phone", "2026-03-09"), ("99999999999999999999", "nova phone", "2026-03-09"),
            ("-5", "nova phone", "2026-03-09"), ("1", "nova phone", "2026-03-10")]
    wide, path = spark.createDataFrame(rows, WIDE), str(tmp_path_factory.mktemp("index") / "sales")
    X.write_index(wide, path)
    return wide, path


@pytest.mark.parametrize("keyword", ["nova", "NOVA phone", "hon", "strasse", "phone phone", "café", "i̇stanbul", "nothing", "", None, "a　e"])
def test_search_and_pages_equal_a_scan(spark, stored, keyword):
    wide, path = stored
    want = sorted(map(str, S.search(wide, "2026-03-09", keyword).select("order_detail_id", "sku_name", "dt").collect()))
    found = X.search(spark, path, "2026-03-09", keyword).select("order_detail_id", "sku_name", "dt").collect()
    assert sorted(map(str, found)) == want
    key = lambda r: (not r.lstrip("-").isdigit() or len(r) > 19, int(r) if r.lstrip("-").isdigit() and len(r) < 20 else 0, r)
    ids = sorted((r.order_detail_id for r in found), key=key)
    for start, size in ((0, 5), (3, 7), (len(ids) - 1, 5), (len(ids) + 3, 5), (0, 100)):
        if start >= 0:
            page = sorted(X.page(spark, path, "2026-03-09", keyword, start, size).collect(), key=lambda r: r.position)
            assert [(r.position, r.order_detail_id, r.total) for r in page] == [(start + i, x, len(ids)) for i, x in enumerate(ids[start:start + size])]


def test_a_late_page_reads_its_own_part(spark, stored):
    _, path = stored
    plan = X.page(spark, path, "2026-03-09", "nova", 20, 2)._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "2026-03-09" in filters and "part" in filters
