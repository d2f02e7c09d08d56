"""Log jobs against their reference SQL, on the small tables and on the odd ones."""

import pytest

from shopstream.plans import logs as P
from shopstream.plans import logs_sql as S
from tests.compare import assert_same

CASES = [
    ("startup_decode", S.STARTUP_DECODE), ("event_decode", S.EVENT_DECODE),
    ("log_rejects", S.LOG_REJECTS), ("late_log_stats", S.LATE_LOG_STATS),
    ("first_startup", S.FIRST_STARTUP), ("dau_total", S.DAU_TOTAL), ("dau_by_hour", S.DAU_BY_HOUR),
    ("hourly_active", S.HOURLY_ACTIVE), ("launch_count", S.LAUNCH_COUNT), ("new_devices", S.NEW_DEVICES),
    ("dau_cumulative", S.DAU_CUMULATIVE), ("dau_by_dimension", S.DAU_BY_DIMENSION),
    ("new_device_retention", S.NEW_DEVICE_RETENTION), ("device_daily_activity", S.DEVICE_DAILY_ACTIVITY),
    ("shared_devices_daily", S.SHARED_DEVICES_DAILY), ("device_sessions", S.DEVICE_SESSIONS),
    ("event_mix_hourly", S.EVENT_MIX_HOURLY), ("item_engagement", S.ITEM_ENGAGEMENT),
    ("page_flow", S.PAGE_FLOW),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_small(spark, small_dir, name, sql):
    assert_same(getattr(P, name)(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd(spark, odd_dir, name, sql):
    assert_same(getattr(P, name)(spark, odd_dir), sql, odd_dir)
