"""Connected components against a brute-force union-find, on hand-made edges and on the tables."""

import pytest

from shopstream.operators.graph import account_device_components
from shopstream.plans import logs as P
from tests.compare import duck
from shopstream.plans import logs_sql as S


def _brute(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_dev = {}
    for a, m in pairs:
        find(a)
        by_dev.setdefault(m, []).append(a)
    for accs in by_dev.values():
        for a in accs[1:]:
            ra, rb = find(accs[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for a in parent:
        comps.setdefault(find(a), set()).add(a)
    out = {}
    for members in comps.values():
        devs = {m for a, m in pairs if a in members}
        for a in members:
            out[a] = (min(members), len(members), len(devs))
    return out


def test_chain_and_singletons(spark):
    # a chain of accounts linked device to device, a hot device shared by many, and a loner
    pairs = [("9", "d1"), ("8", "d1"), ("8", "d2"), ("7", "d2"), ("7", "d3"), ("10", "d3"),
             ("5", "hot"), ("6", "hot"), ("50", "hot"), ("4", "d9")]
    recs = spark.createDataFrame(pairs, "uid string, mid string")
    got = {r.account: (r.component, r.component_size, r.devices)
           for r in account_device_components(recs).collect()}
    assert got == _brute(pairs)
    assert got["9"] == ("10", 4, 3)


def test_long_chain(spark):
    # accounts in shuffled order along a chain of devices
    names = [str(i * 37 % 101) for i in range(101)]
    pairs = [(names[i + j], f"d{i}") for i in range(100) for j in (0, 1)]
    got = {r.component for r in account_device_components(spark.createDataFrame(pairs, "uid string, mid string")).collect()}
    assert got == {"0"}


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_tables_match_union_find(spark, request, where):
    d = request.getfixturevalue(where)
    pairs = duck(d).sql(S.STARTUPS + "SELECT DISTINCT uid, mid FROM records WHERE uid IS NOT NULL").fetchall()
    got = {r.account: (r.component, r.component_size, r.devices)
           for r in P.account_device_components(spark, d).collect()}
    assert got == _brute(pairs)
