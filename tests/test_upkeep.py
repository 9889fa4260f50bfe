"""Upkeep of stored tables, the user store's change feed, and forecasts, on hand-built rows."""

from datetime import datetime, timedelta, timezone

from meterline import schemas
from meterline.operators.customers import forecast_loads
from meterline.plans.upkeep import clean_metrics, erase_users, metrics_with_conflicts
from meterline.sources.lake import lake_table, read_lake, write_lake
from meterline.sources.store import FileStore
from meterline.streaming.user_sync import change_feed, start_user_sync

UTC = timezone.utc
HOUR = datetime(2026, 2, 26, 19, tzinfo=UTC)


def _store(spark, scratch):
    store = FileStore(spark, f"{scratch}/store")
    store.create_tables()
    return store


def _metrics(spark, *rows):
    return spark.createDataFrame([(HOUR + timedelta(minutes=m), i, v, t) for m, i, v, t in rows], schemas.METRIC)


def test_copies_go_and_conflicts_stay_and_are_listed(spark, scratch):
    store = _store(spark, scratch)
    for _ in range(2):  # a replay without a tag stores its rows again
        store.append(schemas.MINUTE_TABLE, _metrics(spark, (0, "a", 1, "app_bytes_total"), (1, None, 2, "app_bytes_total"), (90, "b", 3, "app_bytes_total")))
    store.append(schemas.MINUTE_TABLE, _metrics(spark, (1, None, None, "app_bytes_total")))
    for _ in range(2):
        assert clean_metrics(store) == []
        rows = sorted(((r.id, r.value, r.conflict) for r in metrics_with_conflicts(store).collect()), key=str)
        assert rows == sorted([("a", 1, False), ("b", 3, False), (None, 2, True), (None, None, True)], key=str)
        assert {r.value for r in store.read(schemas.CONFLICT_TABLE).collect()} == {2, None}
    cleaned = store.table(schemas.MINUTE_TABLE).snapshot()
    assert len(store.read(schemas.MINUTE_TABLE, hours=[HOUR]).inputFiles()) == 1
    clean_metrics(store)
    assert store.table(schemas.MINUTE_TABLE).snapshot().number == cleaned.number


def test_erased_users_leave_no_file_and_others_keep_theirs(spark, scratch):
    store = _store(spark, scratch)
    events = [(h, HOUR + timedelta(hours=h), "APP", device, "ant") for h, device in ((0, "d1"), (0, "d2"), (1, "d2"), (2, None), (3, "D1"))]
    for path in ("lake", "archive"):
        write_lake(spark.createDataFrame(events + [(9, None, "APP", "d1", None)], schemas.USAGE_EVENT), f"{scratch}/{path}")
    store.append(schemas.MINUTE_TABLE, _metrics(spark, (0, "d1", 5, schemas.DEVICE_BYTES), (0, "d1", 5, schemas.APP_BYTES)))
    before = lake_table(spark, f"{scratch}/lake").snapshot().parts
    gone = spark.createDataFrame([("d1",)], "id string")
    assert erase_users(gone, f"{scratch}/lake", f"{scratch}/archive", store) == []
    after = lake_table(spark, f"{scratch}/lake").snapshot().parts
    assert sum(after.get(part) != entry for part, entry in before.items()) == 2
    for path in ("lake", "archive"):
        assert sorted(r.bytes for r in read_lake(spark, f"{scratch}/{path}").collect()) == [0, 1, 2, 3]
        every_file = spark.read.option("recursiveFileLookup", "true").schema(schemas.USAGE_EVENT).parquet(f"{scratch}/{path}/data")
        assert every_file.where("id = 'd1'").isEmpty()
    assert [r.type for r in store.read(schemas.MINUTE_TABLE).collect()] == [schemas.APP_BYTES]


def test_late_and_repeated_changes_alter_nothing(spark, scratch):
    store = _store(spark, scratch)
    # Users and changes invented for the test; u2 is deleted before an older change to it comes in.
    users = [("u1", "A", "a@x", 1), ("u1", "A", "a@x", 2), ("u2", "B", "b@x", 3), ("U1", "C", "c@x", 4), (None, "N", None, 5)]
    store.append(schemas.USER_TABLE, spark.createDataFrame(users, schemas.USER))
    batches = [[(7, HOUR, "u2", None, None, None, True), (5, HOUR, "u1", "A5", None, 50, False), (9, HOUR, None, "X", "x", 1, False)],
               [(6, HOUR, "u2", "B6", "b@x", 60, False), (5, HOUR, "u1", "A5", None, 50, False), (4, HOUR, "u1", "A4", "a@x", 40, False)],
               [(8, HOUR, "u3", "D", "d@x", 80, False)]]
    for batch in batches:
        spark.createDataFrame(batch, schemas.USER_CHANGE).write.mode("append").parquet(f"{scratch}/feed")
        start_user_sync(change_feed(spark, f"{scratch}/feed"), store, f"{scratch}/checkpoint", {"availableNow": True}).awaitTermination()
    expected = sorted([("u1", "A5", None, 50), ("U1", "C", "c@x", 4), (None, "N", None, 5), ("u3", "D", "d@x", 80)], key=str)
    assert sorted(map(tuple, store.read(schemas.USER_TABLE).collect()), key=str) == expected
    # The whole feed again, from a new checkpoint.
    start_user_sync(change_feed(spark, f"{scratch}/feed"), store, f"{scratch}/other", {"availableNow": True}).awaitTermination()
    assert sorted(map(tuple, store.read(schemas.USER_TABLE).collect()), key=str) == expected


def test_forecast_follows_the_daily_curve_and_ignores_the_day_itself(spark):
    day = datetime(2026, 3, 1, tzinfo=UTC)
    loads = [(100 * (1 + h) * a, day - timedelta(days=d) + timedelta(hours=h), "APP", "d", f"ant{a}")
             for a in (1, 2) for d in range(1, 6) for h in range(24)]
    later = [(10**9, day + timedelta(hours=1), "APP", "d", "ant1"), (10**9, day, "APP", "d", "ant3"), (5, None, "APP", "d", "ant4"),
             (None, day - timedelta(hours=2), "APP", "d", "ant5")]
    forecast, errors = forecast_loads(spark.createDataFrame(loads + later, schemas.USAGE_EVENT), day)
    rows = {(r.id, r.timestamp.hour): r.value for r in forecast.selectExpr("id", "timestamp", "round(value, 6) as value").collect()}
    assert rows == {(f"ant{a}", h): 100.0 * (1 + h) * a for a in (1, 2) for h in range(24)} | {("ant5", h): 0.0 for h in range(24)}
    assert min(errors.values()) < 1e-6
    empty, _ = forecast_loads(spark.createDataFrame([], schemas.USAGE_EVENT), day)
    assert empty.count() == 0
