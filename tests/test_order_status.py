"""The live status counts equal the batch result for any order and size of batches, after restarts, and when batches run again."""

import os
import random

import pyarrow.parquet as pq
import pytest

from shopstream.plans import orders as PO
from shopstream.plans.orders_sql import ORDER_STATUS_HOURLY
from shopstream.operators import merges as M
from shopstream.sources import tables as T
from shopstream.sources.streams import folder_stream
from shopstream.streaming import order_status as OS
from tests.compare import assert_same


def shuffled_parts(src, out, parts, seed, first=0, last=None):
    """Deals a table's rows to files at random, so that changes also come too late and entries twice."""
    table = pq.read_table(src)
    places = list(range(table.num_rows)) + list(range(0, table.num_rows, 9))
    random.Random(seed).shuffle(places)
    os.makedirs(out, exist_ok=True)
    for i in range(first, parts if last is None else last):
        path = f"{out}/part-{i:04d}.parquet"
        pq.write_table(table.take(places[i::parts]), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


@pytest.mark.parametrize("where", ["small_dir", "odd_dir"])
def test_counts_in_shuffled_batches_with_a_restart(spark, request, tmp_path, where):
    data_dir, src = request.getfixturevalue(where), str(tmp_path / "src")
    schema = spark.read.parquet(f"{data_dir}/binlog_entries.parquet").schema
    for first, last in ((0, 3), (3, 5)):
        shuffled_parts(f"{data_dir}/binlog_entries.parquet", src, 5, 4, first, last)
        counts = OS.run_status_stream(folder_stream(spark, src, schema, 1), str(tmp_path / "job"))
    assert_same(OS.status_counts(spark, counts), ORDER_STATUS_HOURLY, data_dir)
    # a batch that runs again replaces what it wrote
    again = counts.raw(spark).where("batch_id = 2").drop("batch_id", "_deleted").toPandas()
    counts.write_batch(spark.createDataFrame(again, f"{OS.GROUP_TYPES}, orders bigint"), 2)
    assert_same(OS.status_counts(spark, counts), ORDER_STATUS_HOURLY, data_dir)


def test_neighbouring_orders_share_state_and_move_one_by_one(spark, small_dir, tmp_path):
    schema = spark.read.parquet(f"{small_dir}/binlog_entries.parquet").schema
    src, day = str(tmp_path / "src"), "2026-03-02 10:00:00"

    def deliver(changes):
        """Made-up changes: (entry_id, event type, order id, status, creation time)."""
        rows = []
        for entry, event, order, status, created in changes:
            image = [{"name": n, "value": v, "is_null": v is None} for n, v in (("id", order), ("order_status", status), ("create_time", created))]
            rows.append({"entry_id": entry, "database": "shop", "entry_type": "ROWDATA", "table_name": "order_info", "event_type": event,
                         "rows": [{"before": image, "after": image}]})
        full = [{f: r.get(f) for f in schema.fieldNames()} for r in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.mode("append").parquet(src)
        counts = OS.run_status_stream(folder_stream(spark, src, schema), str(tmp_path / "job"))
        return {tuple(r) for r in OS.status_counts(spark, counts).collect()}

    first = [(i, "INSERT", str(1000 + i), "1001", day) for i in range(50)] + [(60, "INSERT", "7", None, None), (61, "INSERT", "", "1001", day), (62, "INSERT", None, "1001", day)]
    assert deliver(first) == {("2026-03-02", "10", "1001", 50), (None, None, None, 1)}
    # a later change, a deletion, one that comes too late, one delivered again, and a first short creation time
    later = [(70, "UPDATE", "1001", "1002", day), (71, "DELETE", "1002", "1001", day), (72, "UPDATE", "7", "1004", "2026"), first[3],
             (2, "UPDATE", "1049", "1003", day)]
    expected = {("2026-03-02", "10", "1001", 48), ("2026-03-02", "10", "1002", 1), ("2026-03-02", "10", "deleted", 1), ("2026", None, "1004", 1)}
    assert deliver(later) == expected
    assert deliver(later) == expected
    assert spark.read.format("statestore").load(str(tmp_path / "job" / "checkpoint")).count() == 2


def test_user_history_stays_when_changes_are_merged_again(spark, small_dir, tmp_path):
    entries, table = T.binlog_entries(spark, small_dir), M.user_history_table(str(tmp_path / "history"))
    M.load_history_snapshot(T.user_info(spark, small_dir), table, 0)
    half = entries.agg({"entry_id": "avg"}).first()[0]
    M.merge_user_history(entries.where(f"entry_id > {half}"), table, 1)
    M.merge_user_history(entries.where(f"entry_id <= {half}"), table, 2)
    first = sorted(map(repr, M.user_history(spark, table).collect()))
    M.merge_user_history(entries, table, 3)
    M.merge_user_history(entries, table, 3)
    assert sorted(map(repr, M.user_history(spark, table).collect())) == first == sorted(map(repr, PO.user_dim_history(spark, small_dir).collect()))
    open_now = M.user_history(spark, table).where("valid_to is null").drop("version", "valid_from", "valid_to")
    assert sorted(map(repr, open_now.collect())) == sorted(map(repr, PO.user_dim_merge(spark, small_dir).select(*open_now.columns).collect()))
