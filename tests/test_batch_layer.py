"""Join, hourly metric and quota semantics on hand-built rows."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from meterline import schemas
from meterline.operators.checks import metric_conservation, registered_usage_gap, unregistered_devices
from meterline.operators.hourly import hourly_device_bytes, hourly_metric, hourly_metrics
from meterline.sources.lake import lake_rows

UTC = timezone.utc
T0 = datetime(2026, 3, 2, 10, 5, tzinfo=UTC)
HOUR = datetime(2026, 3, 2, 10, tzinfo=UTC)

# Devices, addresses and quotas invented for the test.
USERS = [
    ("d1", "Ann", "a@example.com", 100),
    ("d2", "Bo", "b@example.com", 100),
    ("d3", "Cy", "c@example.com", 50),
    ("d4", "Di", "c@example.com", 80),
    ("d5", "Ed", "e@example.com", None),
    ("d6", "Fa", "f@example.com", 10),
]
EVENTS = [(60, "d1"), (41, "d1"), (100, "d2"), (40, "d3"), (30, "d4"), (500, "d5"), (900, "d7")]


def _events(spark, rows=EVENTS):
    df = spark.createDataFrame(
        [(b, T0, "APP", dev, "ant-1") for b, dev in rows], schemas.USAGE_EVENT)
    return lake_rows(df)


def _users(spark, rows=USERS):
    return spark.createDataFrame(rows, schemas.USER)


def _metric(df, metric):
    return {r.id: r.value for r in df.where(F.col("type") == metric).collect()}


def test_hourly_metrics_count_registered_devices_only(spark):
    m = hourly_metrics(_events(spark), _users(spark))
    assert _metric(m, schemas.ANTENNA_BYTES) == {"ant-1": 771}
    assert _metric(m, schemas.APP_BYTES) == {"APP": 771}
    assert _metric(m, schemas.MAIL_BYTES) == {"a@example.com": 101, "b@example.com": 100,
                                              "c@example.com": 70, "e@example.com": 500}
    hours = {r.t for r in m.select(F.unix_micros("timestamp").alias("t")).collect()}
    assert hours == {int(HOUR.timestamp()) * 1_000_000}


def test_single_metric_equals_combined(spark):
    e, u = _events(spark), _users(spark)
    both = hourly_metrics(e, u)
    for metric in schemas.BATCH_METRICS:
        assert sorted(hourly_metric(e, u, metric).collect()) == \
            sorted(both.where(F.col("type") == metric).collect())


def test_null_bytes_and_null_keys(spark):
    rows = [(None, "d1"), (None, "d1")]
    df = spark.createDataFrame([(b, T0, None, d, None) for b, d in rows], schemas.USAGE_EVENT)
    m = hourly_metrics(lake_rows(df), _users(spark))
    assert _metric(m, schemas.APP_BYTES) == {None: None}
    assert _metric(m, schemas.ANTENNA_BYTES) == {None: None}
    c = metric_conservation(m).collect()
    assert len(c) == 1 and c[0].balanced


def test_usage_gap_and_unregistered(spark):
    e, u = _events(spark), _users(spark)
    gap = registered_usage_gap(e, u).collect()[0]
    assert (gap.all_bytes, gap.joined_bytes, gap.unregistered_bytes) == (1671, 771, 900)
    un = unregistered_devices(e, u).collect()
    assert [(r.id, r.events, r.total_bytes) for r in un] == [("d7", 1, 900)]


def test_device_bytes_count_each_event_once(spark):
    users = _users(spark, [("d1", "Ann", "a@x", 1), ("d1", "Ann", "b@x", 2), ("d2", None, None, None)])
    events = _events(spark, [(5, "d1"), (6, "d1"), (7, "d3"), (8, None)])
    assert [(r.id, r.value) for r in hourly_device_bytes(events, users).collect()] == [("d1", 11)]
