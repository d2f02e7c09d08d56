"""Keyed current-state tables: merging changes in several batches equals the one-shot result,
deletes remove rows, and merging the same entries again changes nothing."""

import tempfile

from pyspark.sql import functions as F

from shopstream.operators import merges as M
from shopstream.plans import orders as P


def _rows(df, cols):
    return sorted(map(repr, df.select(*cols).collect()))


def test_order_merge_in_batches(spark, odd_dir):
    entries = spark.read.parquet(f"{odd_dir}/binlog_entries.parquet")
    table = M.order_state_table(tempfile.mkdtemp(prefix="merge-") + "/orders")
    cuts = [0, 2000, 4000, 1 << 62]
    for i in range(3):
        M.merge_orders(entries.where((F.col("entry_id") >= cuts[i]) & (F.col("entry_id") < cuts[i + 1])), table, i)
    cols = [c for c in P.order_cdc_merge(spark, odd_dir).columns if c not in ("changes", "last_entry_id")]
    want = _rows(P.order_cdc_merge(spark, odd_dir), cols)
    assert _rows(table.read(spark), cols) == want
    M.merge_orders(entries.where(F.col("entry_id") < cuts[1]), table, 0)
    M.merge_orders(entries.where(F.col("entry_id") < cuts[1]), table, 9)
    assert _rows(table.read(spark), cols) == want


def test_user_merge_in_batches(spark, odd_dir):
    entries = spark.read.parquet(f"{odd_dir}/binlog_entries.parquet")
    users = spark.read.parquet(f"{odd_dir}/user_info.parquet")
    table = M.user_state_table(tempfile.mkdtemp(prefix="merge-") + "/users")
    M.load_user_snapshot(users, table, 0)
    M.merge_users(entries.where(F.col("entry_id") < 3000), table, 1)
    M.merge_users(entries.where(F.col("entry_id") >= 3000), table, 2)
    want_df = P.user_dim_merge(spark, odd_dir)
    want = _rows(want_df, want_df.columns)
    assert _rows(table.read(spark), want_df.columns) == want
    M.merge_users(entries, table, 5)
    assert _rows(table.read(spark), want_df.columns) == want
