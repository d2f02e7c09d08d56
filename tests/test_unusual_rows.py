"""Rows that are rare but possible: text after a JSON value, and numbers at the ends of their range. All made up."""

import json

import pytest
from pyspark.sql import functions as F

from shopstream.operators import collector, logs, sessions

GOOD = '{"mid":"mid_1","ts":1772409601000,"type":"startup"}'
LEAST = -(2**63)


@pytest.mark.parametrize("value", [GOOD + "]", GOOD + "] junk", f"{GOOD}, {GOOD}", GOOD + ",7", GOOD + ' "x"', GOOD + "}", GOOD[:-1], f"[{GOOD}]", "",
                                   GOOD + ',"x"]', GOOD + "],[", GOOD + "," + "]"])
def test_text_around_an_object_is_rejected(spark, value):
    rows = [(1, "app_startup", value), (2, "app_startup", f" {GOOD}\n")]
    messages = spark.createDataFrame(rows, "msg_id bigint, topic string, value string").withColumn("arrival_time", F.current_timestamp())
    assert [(r.msg_id, r.reason) for r in logs.quarantine(messages).collect()] == [(1, "bad_json")]
    assert [r.msg_id for r in logs.decode_startups(messages).collect()] == [2]


def test_uploads_keep_what_was_sent(spark):
    sent = ['{"type":"startup","n":1234567890123456789012345678901234567890123,"e":1e400,"f":1.10}', '{"a":1,"a":2,"type":1,"type":"startup"}',
            ' { "ts" : [1,{"ts":2}] , "x":{"ts":"in"},\n"ty\\u0070e":"startup" } ', '{"\\u0074s":5}', "{}", '{ "ts":1 }', '{"a":"}\\"ts\\" {","type":7}',
            '{"a":1}]', '{"a":NaN,"ts":1}', '{"ts":1} {"ts":2}', "[1]", '"ts"', '{"ts"', "7"]
    posts = spark.createDataFrame(list(enumerate(sent)), "post_id bigint, body string").withColumn("received_at", F.timestamp_millis(F.lit(5000)))
    got = {r.post_id: r for r in collector.stamp_and_route(posts).collect()}
    assert [got[i].value for i in range(7)] == [
        '{"ts":5000,' + sent[0][1:], '{"ts":5000,' + sent[1][1:], '{"ts":5000,"x":{"ts":"in"},"ty\\u0070e":"startup"}', '{"ts":5000}', '{"ts":5000}', '{"ts":5000}',
        '{"ts":5000,"a":"}\\"ts\\" {","type":7}']
    assert [got[i].topic for i in range(7)] == ["app_startup"] * 3 + ["app_event"] * 4
    assert all(json.loads(r.value)["ts"] == 5000 for r in got.values()) and len(got) == 7
    rejected = {r.post_id: r.reason for r in collector.rejected_posts(posts).collect()}
    assert rejected == {7: "bad_json", 8: "bad_json", 9: "bad_json", 10: "not_object", 11: "not_object", 12: "bad_json", 13: "not_object"}


def test_times_at_the_ends_of_their_range(spark):
    values = [json.dumps({"mid": "mid_1", "ts": ts, "type": "startup"}) for ts in (LEAST, 0, 2**63 - 1)]
    messages = spark.createDataFrame([(i, "app_startup", x) for i, x in enumerate(values)], "msg_id bigint, topic string, value string")
    messages = messages.withColumn("arrival_time", F.timestamp_millis(F.lit(5000)))
    assert sum(r.messages for r in logs.lateness_profile(messages).collect()) == 3
    records = logs.activity_records(messages)
    assert sorted(r.session_start for r in sessions.device_sessions(records).collect()) == [LEAST, 0, 2**63 - 1]
    assert sum(r.sessions for r in sessions.session_funnel(records).where("position = 1").collect()) == 3
