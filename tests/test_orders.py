"""Change-capture jobs against their reference SQL, on the small tables and on the odd ones."""

import json
import math

import pytest

from shopstream.operators import cdc as C
from shopstream.plans import orders as P
from shopstream.plans import orders_sql as S
from shopstream.sources import tables as T
from tests.compare import _norm, assert_same, duck

CASES = [
    ("cdc_flatten", S.CDC_FLATTEN), ("order_decode", S.ORDER_DECODE),
    ("order_detail_decode", S.ORDER_DETAIL_DECODE), ("user_decode", S.USER_DECODE),
    ("order_cdc_merge", S.ORDER_CDC_MERGE), ("user_dim_merge", S.USER_DIM_MERGE),
    ("order_status_mix", S.ORDER_STATUS_MIX), ("order_amount_total", S.ORDER_AMOUNT_TOTAL),
    ("order_amount_by_hour", S.ORDER_AMOUNT_BY_HOUR), ("order_amount_by_province", S.ORDER_AMOUNT_BY_PROVINCE),
    ("user_first_order", S.USER_FIRST_ORDER), ("order_lifecycle", S.ORDER_LIFECYCLE),
    ("user_dim_history", S.USER_DIM_HISTORY), ("cdc_rejects", S.CDC_REJECTS),
]
DIRS = ["small_dir", "odd_dir"]


@pytest.mark.parametrize("where", DIRS)
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference(spark, request, where, name, sql):
    data_dir = request.getfixturevalue(where)
    assert_same(getattr(P, name)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("where", DIRS)
def test_cdc_forward_values_are_after_images(spark, request, where):
    data_dir = request.getfixturevalue(where)
    got = sorted((r.entry_id, r.row_index, r.topic, json.loads(r.value), _norm(r.execute_time))
                 for r in P.cdc_forward(spark, data_dir).collect())
    rows = duck(data_dir).sql(S.CDC_FORWARD).fetchall()
    want = sorted((e, i, t, {c["name"]: (None if c["is_null"] else c["value"]) for c in img}, _norm(x))
                  for e, i, t, _, x, img in rows)
    assert got == want


@pytest.mark.parametrize("where", DIRS)
def test_quantiles_within_rank_bound(spark, request, where):
    data_dir = request.getfixturevalue(where)
    got = {r.create_date: r for r in P.order_amount_quantiles(spark, data_dir).collect()}
    amounts = {}
    for d, a in duck(data_dir).sql(S.BASE + " SELECT create_date, total_amount FROM orders "
                                             "WHERE total_amount IS NOT NULL").fetchall():
        amounts.setdefault(d, []).append(float(a))
    assert set(got) == set(amounts)
    for d, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[d].orders == n
        slack = max(1, math.floor(0.01 * n))
        for q, est in ((0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)):
            target = math.ceil(q * n)
            ok = [values[k - 1] for k in range(max(1, target - slack), min(n, target + slack) + 1)]
            assert est in ok, (d, q, est)


def test_rejects_are_written(spark, odd_dir, tmp_path):
    for job, decode in ((P.order_decode, C.order_inserts), (P.order_detail_decode, C.line_inserts)):
        path = str(tmp_path / job.__name__)
        job(spark, odd_dir, rejects_path=path)
        bad = decode(T.binlog_entries(spark, odd_dir)).where("reason is not null")
        want = {(r.entry_id, r.row_index, r.reason) for r in bad.collect()}
        assert {tuple(r) for r in spark.read.parquet(path).collect()} == want
