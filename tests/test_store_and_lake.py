"""The serving store's commits, the lake's hour scan, archive and compaction,
and user loading."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from meterline import schemas
from meterline.sources.lake import archive_hours, compact_lake, lake_hour_scan, lake_rows, read_lake, write_lake
from meterline.sources.store import FileStore

UTC = timezone.utc
H1 = datetime(2026, 2, 26, 19, tzinfo=UTC)
H2 = datetime(2026, 2, 26, 20, tzinfo=UTC)


def _metrics(spark, rows):
    return spark.createDataFrame(rows, schemas.METRIC)


def _rows(df):
    return sorted((r.t, r.id, r.value, r.type) for r in
                  df.select(F.unix_micros("timestamp").alias("t"), "id", "value", "type").collect())


def test_replace_hours_swaps_one_hour_and_reruns_change_nothing(spark, scratch):
    store = FileStore(spark, os.path.join(scratch, "store"))
    assert sorted(store.create_tables()) == sorted(schemas.STORE_TABLES)
    assert store.create_tables() == []
    stored = _metrics(spark, [(H1, "a", 1, "app_bytes_total"), (H1, "a", 1, "app_bytes_total"),
                              (H2, "b", 2, "app_bytes_total")])
    store.replace_hours(schemas.HOURLY_TABLE, stored, [H1, H2])
    before = _rows(store.read(schemas.HOURLY_TABLE))
    assert len(before) == 3
    fresh = _metrics(spark, [(H1, "c", 5, "mail_bytes_total")])
    for _ in range(2):
        store.replace_hours(schemas.HOURLY_TABLE, fresh, [H1])
        after = _rows(store.read(schemas.HOURLY_TABLE))
        assert after == sorted([r for r in before if r[1] == "b"] + _rows(fresh))
    store.replace_hours(schemas.HOURLY_TABLE, _metrics(spark, []), [H1])
    assert [r[1] for r in _rows(store.read(schemas.HOURLY_TABLE))] == ["b"]
    assert _rows(store.read(schemas.HOURLY_TABLE, hours=[H2])) == [r for r in before if r[1] == "b"]


def test_rows_between_hours_stay_when_their_hour_is_replaced(spark, scratch):
    store = FileStore(spark, os.path.join(scratch, "store"))
    store.create_tables()
    half_past = H1.replace(minute=30)
    stored = _metrics(spark, [(H1, "a", 1, "app_bytes_total"), (half_past, "b", 2, "app_bytes_total")])
    store.replace_hours(schemas.HOURLY_TABLE, stored, stored)
    store.replace_hours(schemas.HOURLY_TABLE, _metrics(spark, [(H1, "c", 3, "app_bytes_total")]), [H1])
    assert [r[1] for r in _rows(store.read(schemas.HOURLY_TABLE))] == ["c", "b"]
    with pytest.raises(ValueError):
        store.replace_hours(schemas.HOURLY_TABLE, stored, [H1])


def test_append_with_a_committed_tag_adds_nothing(spark, scratch):
    store = FileStore(spark, os.path.join(scratch, "store"))
    store.create_tables()
    batch = _metrics(spark, [(H1, "x", 3, "id_bytes_total")])
    assert store.append(schemas.MINUTE_TABLE, batch, tag="q-0")
    assert not store.append(schemas.MINUTE_TABLE, batch, tag="q-0")
    assert store.append(schemas.MINUTE_TABLE, batch, tag="q-1")
    assert len(_rows(store.read(schemas.MINUTE_TABLE))) == 2


def _lake_events(spark):
    # Usage events invented for the test, two hours plus one without a time.
    rows = [(10, datetime(2026, 2, 26, 19, 5, tzinfo=UTC), "APP", "d1", "a1"),
            (10, datetime(2026, 2, 26, 19, 5, tzinfo=UTC), "APP", "d1", "a1"),
            (20, datetime(2026, 2, 26, 20, 1, tzinfo=UTC), "APP", "d2", "a1"),
            (30, datetime(2026, 2, 26, 21, 0, tzinfo=UTC), "APP", "d2", "a2"),
            (40, None, "APP", "d3", None)]
    return spark.createDataFrame(rows, schemas.USAGE_EVENT)


def test_hour_scan_prunes_partitions(spark, scratch):
    lake = os.path.join(scratch, "lake")
    write_lake(_lake_events(spark), lake)
    scan = lake_hour_scan(read_lake(spark, lake), "2026-02-26T20:00:00+01:00")
    assert sorted(r.bytes for r in scan.collect()) == [10, 10]
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(hour#" in plan


def test_archive_replaces_only_its_hours(spark, scratch):
    lake_df = lake_rows(_lake_events(spark))
    archive = os.path.join(scratch, "archive")
    archive_hours(lake_df, archive, [H1])
    archive_hours(lake_df, archive, [H2])
    archive_hours(lake_df, archive, [H1])
    assert sorted(r.bytes for r in read_lake(spark, archive).collect()) == [10, 10, 20]


def test_compaction_keeps_every_row_beside_running_readers_and_writers(spark, scratch):
    lake = os.path.join(scratch, "lake")
    for _ in range(3):
        write_lake(_lake_events(spark), lake)
    reader = read_lake(spark, lake)
    before = sorted(map(tuple, reader.collect()), key=str)
    assert compact_lake(spark, lake) == 3
    assert compact_lake(spark, lake) == 0
    assert sorted(map(tuple, reader.collect()), key=str) == before
    compacted = read_lake(spark, lake)
    assert sorted(map(tuple, compacted.collect()), key=str) == before
    assert len(compacted.inputFiles()) == 4  # three hours and the rows without a time
    write_lake(_lake_events(spark), lake)
    assert read_lake(spark, lake).count() == len(before) + 5
    assert compact_lake(spark, lake) == 1
    assert read_lake(spark, lake).count() == len(before) + 5


def test_rename_refuses_an_existing_target(spark, scratch):
    from meterline.sources.fs import FileSystem
    fs = FileSystem(spark, scratch)
    for d in ("a/x", "b"):
        os.makedirs(os.path.join(scratch, d))
    assert not fs.rename(os.path.join(scratch, "a"), os.path.join(scratch, "b"))
    assert os.listdir(os.path.join(scratch, "b")) == []
    assert fs.rename(os.path.join(scratch, "a"), os.path.join(scratch, "c"))
    assert os.listdir(os.path.join(scratch, "c")) == ["x"]
