"""Shards by longest processing time."""

from collections import defaultdict

import pytest

from shopstream.llm import sharding

SCHEMA = "doc_id bigint, text string, size string, shard string"


def texts():
    # made up: a third of the rows are one text, and some texts occur a few times
    return ["copy " * 9] * 200 + ["word " * (i % 97) for i in range(300)] + ["é" * i for i in range(99)] + [None, "", None]


@pytest.mark.parametrize("bundles", [4096, 8])
def test_equal_texts_stay_together_and_shards_are_near_equal(spark, monkeypatch, bundles):
    monkeypatch.setattr(sharding, "NUMBERED_ROWS", 50)
    rows = [(i, x, "own", "column") for i, x in enumerate(texts())]
    got = sharding.shard_documents(spark.createDataFrame(rows, SCHEMA), 4, bundles).collect()
    text, loads, slots, places = dict((r[0], r[1] or "") for r in rows), defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        assert r.size == len(text[r.doc_id].encode()) + 1
        loads[r.shard] += r.size
        slots[r.shard].append(r.slot)
        places[text[r.doc_id]].add(r.shard)
    assert len(got) == len(rows) and all(len(x) == 1 for x in places.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert max(loads.values()) - min(loads.values()) <= max(20, sum(loads.values()) / (2 * bundles))


def test_largest_go_first_to_the_least_loaded():
    assert sharding.schedule([3, 7, 5, 5, 3], 2) == [0, 0, 1, 1, 0]
    assert sharding.schedule([], 3) == []


def test_written_shards_have_all_rows(spark, tmp_path):
    docs = spark.createDataFrame([(i, x, "own", "column") for i, x in enumerate(texts())], SCHEMA)
    sharding.write_shards(docs, str(tmp_path / "shards"), 4)
    got = spark.read.parquet(str(tmp_path / "shards"))
    assert {r.shard for r in got.select("shard").distinct().collect()} == {0, 1, 2, 3}
    assert sorted(map(str, got.drop("shard").collect())) == sorted(map(str, docs.drop("shard").collect()))


def test_no_rows_and_fewer_groups_than_shards(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b")], "doc_id bigint, text string")
    assert sharding.shard_documents(docs.where("false")).collect() == []
    assert sorted((r.shard, r.slot) for r in sharding.shard_documents(docs, 5).collect()) == [(0, 0), (0, 1), (1, 0)]
