"""Streaming jobs: results equal the batch jobs however the input is batched, restarts resume
from the checkpoint, replays leave tables unchanged, and late rows are counted."""

import json
import os
import tempfile
from datetime import datetime

import pytest

from pyspark.sql import functions as F

from shopstream.functions.text import phone_mask
from shopstream.operators import alerts as AL
from shopstream.plans import alerts as PA
from shopstream.plans import logs as PL
from shopstream.plans import orders as PO
from shopstream.plans import sales as PS
from shopstream.operators.sales import SALE_COLUMNS
from shopstream.sources.keyed import KeyedTable
from shopstream.sources.streams import folder_stream
from shopstream.streaming import alerts as SA
from shopstream.streaming import collector as SC
from shopstream.streaming import dau as SD
from shopstream.streaming import forwarder as SF
from shopstream.streaming import orders as SO
from shopstream.streaming import sales as SS
from shopstream.streaming.runner import run_until_done
from tests.streams import split_into_files


def _same(a, b):
    left = sorted(map(repr, a.collect()))
    right = sorted(map(repr, b.select(*a.columns).collect()))
    assert left == right


def _scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_dau_stream_in_batches_equals_batch(spark, small_dir):
    work = _scratch()
    src = f"{work}/src"
    split_into_files(f"{small_dir}/app_logs.parquet", src, "arrival_time", 6)
    schema = spark.read.parquet(src).schema
    table = SD.dau_table(f"{work}/table")
    progress = SD.run(folder_stream(spark, src, schema, 1), table, f"{work}/ck")
    assert len([p for p in progress if p["numInputRows"] > 0]) == 6
    first = PL.first_startup(spark, small_dir)
    _same(table.read(spark, SD.DAU_COLUMNS), first)
    counts = SD.batch_counts(spark, table)
    assert counts.count() == 6
    assert tuple(counts.agg(F.sum("launches"), F.sum("new_devices")).first()) == (PL.startup_decode(spark, small_dir).count(), first.count())


def test_unseen_devices_are_passed_on_once_a_day(spark, small_dir):
    work = _scratch()
    src = f"{work}/src"
    schema = spark.read.parquet(f"{small_dir}/app_logs.parquet").schema
    for first, last in ((0, 2), (2, 4)):
        split_into_files(f"{small_dir}/app_logs.parquet", src, "arrival_time", 4, first, last)
        unseen = SD.unseen_devices(folder_stream(spark, src, schema, 1))
        run_until_done(unseen, lambda batch, n: batch.write.mode("overwrite").parquet(f"{work}/out/batch={n}"), f"{work}/ck", "append")
    _same(spark.read.parquet(f"{work}/out").select("log_date", "mid"), PL.first_startup(spark, small_dir).select("log_date", "mid"))


def test_dau_stream_restart_resumes_without_loss_or_duplicates(spark, small_dir):
    work = _scratch()
    src = f"{work}/src"
    split_into_files(f"{small_dir}/app_logs.parquet", src, "arrival_time", 4, 0, 2)
    schema = spark.read.parquet(src).schema
    table = SD.dau_table(f"{work}/table")
    SD.run(folder_stream(spark, src, schema, 1), table, f"{work}/ck")
    split_into_files(f"{small_dir}/app_logs.parquet", src, "arrival_time", 4, 2, 4)
    progress = SD.run(folder_stream(spark, src, schema, 1), table, f"{work}/ck")
    assert len([p for p in progress if p["numInputRows"] > 0]) == 2
    _same(table.read(spark, SD.DAU_COLUMNS), PL.first_startup(spark, small_dir))


def _write_messages(spark, folder, rows):
    df = spark.createDataFrame(rows, "msg_id bigint, topic string, partition_id int, value string")
    df.selectExpr("*", "current_timestamp() AS arrival_time").coalesce(1).write.mode("append").parquet(folder)


def test_clocks_that_run_ahead_and_late_launches_lose_nothing(spark):
    work = _scratch()
    src = f"{work}/src"
    day, base = 86_400_000, 1_772_409_600_000
    # made-up launches: one dated 400 days ahead and one at the 64-bit limit, then normal and late ones
    def launch(mid, ts):
        return json.dumps({"type": "startup", "mid": mid, "ts": ts})
    _write_messages(spark, src, [(1, "app_startup", 0, launch("a", base + 400 * day)),
                                 (2, "app_startup", 0, launch("b", 2 ** 63 - 1)), (3, "app_startup", 0, launch("m", base + 5_000))])
    schema = spark.read.parquet(src).schema
    table = SD.dau_table(f"{work}/table")
    SD.run(folder_stream(spark, src, schema, 1), table, f"{work}/ck")
    _write_messages(spark, src, [(4, "app_startup", 0, launch("m", base + 1_000)), (5, "app_startup", 0, launch("n", base))])
    SD.run(folder_stream(spark, src, schema, 1), table, f"{work}/ck")
    rows = {(r.mid, r.ts, r.msg_id) for r in table.read(spark).collect()}
    assert rows == {("a", base + 400 * day, 1), ("b", 2 ** 63 - 1, 2), ("m", base + 1_000, 4), ("n", base, 5)}


def test_an_alert_stream_keeps_actions_after_one_dated_ahead(spark):
    job = SA.AlertJob(f"{_scratch()}/job", delay_ms=60_000)
    base = 1_772_409_600_000
    # made-up actions; the first is dated 400 days after its arrival
    def messages(rows):
        frame = spark.createDataFrame([(i, "app_event", 0, json.dumps(v), at) for i, v, at in rows],
                                      "msg_id bigint, topic string, partition_id int, value string, at bigint")
        return frame.withColumn("arrival_time", F.timestamp_millis("at")).drop("at")
    job.write_batch(messages([(1, {"mid": "x", "ts": base + 400 * 86_400_000}, base)]), 0)
    job.write_batch(messages([(i, {"mid": "d", "uid": str(i), "evid": "coupon", "ts": base + i}, base + i) for i in (2, 3, 4)]), 1)
    job.write_batch(SA.heartbeat_rows(spark, base + 3_600_000), 2)
    assert {tuple(a.uids) for a in job.alerts.read(spark).collect()} == {("2", "3", "4")}


def test_an_alert_batch_is_kept_in_files_and_not_cached(spark, monkeypatch):
    job, root = SA.AlertJob(f"{_scratch()}/job"), spark.conf.get("spark.checkpoint.dir")
    monkeypatch.setattr(type(spark.range(1)), "persist", None)
    job.write_batch(SA.heartbeat_rows(spark, 1_772_409_600_000), 0)
    assert job.progress(spark).count() == 1 and not os.listdir(f"{root}/alerts/batch")


def test_streams_without_input_rows_return_empty_tables(spark, small_dir):
    folder = _scratch()
    for name in ("app_logs", "binlog_entries"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    for job in (SD.dau_stream, SO.order_stream, SO.order_hourly_stream, SA.coupon_alert_stream, SS.sale_detail_stream):
        assert job(spark, folder).collect() == [], job


def test_replaying_a_batch_leaves_the_table_unchanged(spark):
    work = _scratch()
    table = KeyedTable(f"{work}/t", keys=["k"], order_by=["v"], pick="min", partition_by=["p"])
    batch = spark.createDataFrame([("a", 2, "x"), ("a", 1, "x"), ("b", 5, "y")], "k string, v int, p string")
    table.write_batch(batch, 3)
    first = sorted(table.raw(spark).collect())
    table.write_batch(batch, 3)
    assert sorted(table.raw(spark).collect()) == first
    assert sorted((r.k, r.v) for r in table.read(spark).collect()) == [("a", 1), ("b", 5)]


def test_phone_mask_cases(spark):
    df = spark.createDataFrame([("13812345678",), ("+8613812345678",), ("12345",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(phone_mask(F.col("t"))).collect()] == [
        "138****5678", "+86****2345678", "123****", "****", None]


def test_order_stream_in_batches_matches_decoded_orders(spark, small_dir):
    work = _scratch()
    src = f"{work}/src"
    split_into_files(f"{small_dir}/binlog_entries.parquet", src, "entry_id", 5)
    schema = spark.read.parquet(src).schema
    orders, rejects, _ = SO.run_order_stream(folder_stream(spark, src, schema, 1), f"{work}/out")
    got = orders.read(spark, SO.ORDER_TABLE_COLUMNS)
    want = PO.order_decode(spark, small_dir).drop("entry_id", "execute_time")
    _same(got.drop("consignee_tel"), want.drop("consignee_tel"))
    masked = {r.id: r.consignee_tel for r in got.collect()}
    raw = {r.id: r.consignee_tel for r in want.collect()}
    for k, tel in raw.items():
        assert masked[k] == (None if tel is None else tel[:3] + "****" + tel[7:])


def test_hourly_stream_in_batches_equals_batch(spark, small_dir):
    work = _scratch()
    src = f"{work}/src"
    split_into_files(f"{small_dir}/binlog_entries.parquet", src, "entry_id", 4)
    schema = spark.read.parquet(src).schema
    hourly = SO.run_hourly_stream(folder_stream(spark, src, schema, 1), f"{work}/job")
    _same(SO.hourly_totals(spark, hourly), PO.order_amount_by_hour(spark, small_dir))


def _inserts(spark, folder, schema, rows):
    """Write made-up captured inserts ``(entry_id, table, execute_time, columns)`` as one more file."""
    def image(cols):
        return [{"before": [], "after": [{"name": k, "value": v, "is_null": v is None, "updated": True} for k, v in cols.items()]}]

    entries = [{"entry_id": i, "database": "shop", "table_name": table, "entry_type": "ROWDATA", "event_type": "INSERT",
                "execute_time": datetime.fromisoformat(at), "rows": image(cols)} for i, table, at, cols in rows]
    spark.createDataFrame([tuple(e.get(f.name) for f in schema) for e in entries], schema).coalesce(1).write.mode("append").parquet(folder)


def test_hourly_stream_counts_the_first_image_of_an_id_inserted_again(spark, small_dir):
    work = _scratch()
    schema = spark.read.parquet(f"{small_dir}/binlog_entries.parquet").schema

    def order(entry, key, created, amount):
        return entry, "order_info", created, {"id": key, "create_time": created, "total_amount": amount}

    batches = [[order(5, "a", "2026-03-02 09:00:00", "10"), order(6, "b", "2026-03-02 09:10:00", "x")],
               [order(7, "a", "2026-03-03 12:00:00", "99"), order(5, "a", "2026-03-02 09:00:00", "10")],  # again, and delivered twice
               [order(2, "a", "2026-03-01 08:00:00", "7"), order(8, "c", "2026-03-02 09:20:00", "1.50")]]  # an earlier image arrives late
    totals = [{("2026-03-02", "09", 2, "10.00")}, {("2026-03-02", "09", 2, "10.00")},
              {("2026-03-01", "08", 1, "7.00"), ("2026-03-02", "09", 2, "1.50")}]
    for rows, want in zip(batches, totals):
        _inserts(spark, f"{work}/src", schema, rows)
        hourly = SO.run_hourly_stream(folder_stream(spark, f"{work}/src", schema, 1), f"{work}/job")
        assert {(*r[:3], str(r[3])) for r in SO.hourly_totals(spark, hourly).collect()} == want


@pytest.mark.parametrize("restarts", [False, True])
def test_sale_stream_matches_only_first_images(spark, small_dir, restarts):
    work = _scratch()
    schema = spark.read.parquet(f"{small_dir}/binlog_entries.parquet").schema

    def order(entry, key, at):
        return entry, "order_info", at, {"id": key, "create_time": at}

    def line(entry, key, order_id, at):
        return entry, "order_detail", at, {"id": key, "order_id": order_id}

    rows = [order(1, "a", "2026-03-02 09:00:00"), order(2, "b", "2026-03-02 09:01:00"), line(3, "l1", "b", "2026-03-02 09:02:00"),
            line(4, "l2", "none", "2026-03-02 09:03:00"), order(5, "a", "2026-03-02 12:00:00"), order(6, "c", "2026-03-02 12:01:00"),
            line(7, "l3", "a", "2026-03-02 12:05:00"), line(8, "l2", "c", "2026-03-02 12:05:00")]
    for part in ([rows[:4], rows[4:]] if restarts else [rows]):
        _inserts(spark, f"{work}/src", schema, part)
        tables = SS.run_sale_stream(folder_stream(spark, f"{work}/src", schema, 1), f"{work}/job")
    assert [r.order_detail_id for r in SS.sale_details(spark, *tables).collect()] == ["l1"]


def test_lines_and_orders_processed_days_late_are_matched(spark, small_dir):
    work = _scratch()
    schema = spark.read.parquet(f"{small_dir}/binlog_entries.parquet").schema

    def order(entry, key, at):
        return entry, "order_info", at, {"id": key, "create_time": at}

    def line(entry, key, order_id, at):
        return entry, "order_detail", at, {"id": key, "order_id": order_id}

    # made up: l1 and the order b are delivered after changes of later days; l3 was committed too late for its order
    parts = [[order(1, "a", "2026-03-02 09:59:00"), line(2, "l2", "b", "2026-03-02 10:01:00")], [order(9, "z", "2026-03-05 09:00:00")],
             [line(3, "l1", "a", "2026-03-02 10:09:00"), line(4, "l3", "a", "2026-03-02 10:09:01"), order(5, "b", "2026-03-02 09:51:00")]]
    for part in parts:
        _inserts(spark, f"{work}/src", schema, part)
        tables = SS.run_sale_stream(folder_stream(spark, f"{work}/src", schema, 1), f"{work}/job")
    assert sorted(r.order_detail_id for r in SS.sale_details(spark, *tables).collect()) == ["l1", "l2"]


def test_alert_stream_in_batches_equals_batch(spark, small_dir):
    work = _scratch()
    src = f"{work}/src"
    split_into_files(f"{small_dir}/app_logs.parquet", src, "arrival_time", 4)
    schema = spark.read.parquet(src).schema
    job = SA.AlertJob(f"{work}/job")
    control = f"{work}/control"

    def stream():
        return folder_stream(spark, src, schema, 1).unionByName(folder_stream(spark, control, schema))

    SA.write_heartbeat(spark, control, 0, schema.fieldNames())
    SA.run(stream(), job, f"{work}/ck")
    assert job.progress(spark).count() >= 4
    newest = spark.read.parquet(src).agg(F.max(F.get_json_object("value", "$.ts").cast("bigint"))).first()[0]
    SA.write_heartbeat(spark, control, newest + SA.DELAY_MS + AL.WINDOW_MS + 1, schema.fieldNames())
    SA.run(stream(), job, f"{work}/ck")
    _same(job.alerts.read(spark, SA.ALERT_COLUMNS), PA.coupon_alerts(spark, small_dir))
    # replaying the last batch rewrites the same files
    before = sorted(map(repr, job.alerts.raw(spark).collect()))
    last = job.progress(spark).agg(F.max("batch_id")).first()[0]
    heartbeat = SA.heartbeat_rows(spark, newest + SA.DELAY_MS + AL.WINDOW_MS + 1).select(*schema.fieldNames())
    job.write_batch(heartbeat, last)
    assert sorted(map(repr, job.alerts.raw(spark).collect())) == before


def test_alert_stream_counts_too_late_actions(spark):
    work = _scratch()
    job = SA.AlertJob(f"{work}/job", delay_ms=60_000)
    base = 1_772_409_600_000
    # made-up actions: coupons from three accounts, then one arriving long after its windows closed
    first = [(i, "app_event", 0, json.dumps({"mid": "d", "uid": str(i), "evid": "coupon", "ts": base + i}))
             for i in range(1, 4)]
    first.append((9, "app_event", 0, json.dumps({"mid": "e", "ts": base + 3_600_000})))
    late = [(10, "app_event", 0, json.dumps({"mid": "d", "uid": "7", "evid": "coupon", "ts": base + 5}))]
    cols = "msg_id bigint, topic string, partition_id int, value string"
    mk = lambda rows: spark.createDataFrame(rows, cols).selectExpr("*", "current_timestamp() AS arrival_time")
    job.write_batch(mk(first), 0)
    job.write_batch(mk(late), 1)
    prog = {r.batch_id: r for r in job.progress(spark).collect()}
    assert prog[1].dropped_too_late == 1
    alerts = job.alerts.read(spark, SA.ALERT_COLUMNS).collect()
    assert alerts and all(a.uids == ["1", "2", "3"] for a in alerts)


def test_sale_detail_stream_in_batches_matches_lines_within_ten_minutes(spark, small_dir):
    work = _scratch()
    src = f"{work}/src"
    split_into_files(f"{small_dir}/binlog_entries.parquet", src, "entry_id", 5)
    schema = spark.read.parquet(src).schema
    tables = SS.run_sale_stream(folder_stream(spark, src, schema, 1), f"{work}/job")
    within = PS._rows(spark, small_dir).where(
        "arrival_time BETWEEN order_time - INTERVAL 10 MINUTES AND order_time + INTERVAL 10 MINUTES")
    _same(SS.sale_details(spark, *tables), within.select(*SALE_COLUMNS))


def test_collector_stamps_routes_archives_and_resumes(spark, odd_dir):
    work = _scratch()
    src = f"{work}/src"
    split_into_files(f"{odd_dir}/log_posts.parquet", src, "post_id", 3)
    schema = spark.read.parquet(src).schema
    SC.run(folder_stream(spark, src, schema, 1), f"{work}/out", f"{work}/ck")
    again = SC.run(folder_stream(spark, src, schema, 1), f"{work}/out", f"{work}/ck")
    assert all(p["numInputRows"] == 0 for p in again)
    topics = spark.read.parquet(f"{work}/out/topics")
    expected = PL.log_collect(spark, odd_dir)
    assert topics.count() == expected.count()
    archived = spark.read.text(f"{work}/out/archive")
    assert archived.count() == expected.count()
    posts = {r.post_id: r for r in spark.read.parquet(src).collect()}
    for r in expected.limit(200).collect():
        body = json.loads(posts[r.post_id].body)
        body["ts"] = int(posts[r.post_id].received_at.timestamp() * 1000 + 0.5)
        assert json.loads(r.value) == body
        assert r.topic == ("app_startup" if body.get("type") == "startup" else "app_event")


def test_stamping_keeps_big_numbers_and_nesting(spark):
    from shopstream.operators.collector import rejected_posts, stamp_and_route
    # made-up uploads for the test
    posts = spark.createDataFrame([
        (1, "2026-03-02 00:00:01", '{"type":"startup","ts":"soon","big":123456789012345678901234567890,"x":{"y":[1,2]}}'),
        (2, "2026-03-02 00:00:02", '{"type":" startup"}'),
        (3, "2026-03-02 00:00:03", '[{"type":"startup"}]'),
        (4, "2026-03-02 00:00:04", '{"type":"startup"'),
    ], "post_id bigint, received_at string, body string").withColumn("received_at", F.to_timestamp("received_at"))
    got = {r.post_id: r for r in stamp_and_route(posts).collect()}
    assert sorted(got) == [1, 2]
    assert json.loads(got[1].value) == {"type": "startup", "ts": 1772409601000,
                                        "big": 123456789012345678901234567890, "x": {"y": [1, 2]}}
    assert got[1].topic == "app_startup" and got[2].topic == "app_event"
    assert {r.post_id: r.reason for r in rejected_posts(posts).collect()} == {3: "not_object", 4: "bad_json"}


def test_forwarder_sends_redelivered_entries_once(spark, odd_dir):
    work = _scratch()
    src = f"{work}/src"
    split_into_files(f"{odd_dir}/binlog_entries.parquet", src, "entry_id", 3)
    schema = spark.read.parquet(src).schema
    SF.run(folder_stream(spark, src, schema, 1), f"{work}/out", f"{work}/ck")
    sent = spark.read.parquet(f"{work}/out/topics").drop("batch_id")
    want = PO.cdc_forward(spark, odd_dir).select(*sent.columns)
    _same(sent, want)
