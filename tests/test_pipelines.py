"""The batch layer's writes, stream/batch agreement and the command line."""

import json
import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from meterline import schemas
from meterline.__main__ import main
from meterline.sources.lake import lake_hour_scan
from meterline.sources.store import FileStore
from meterline.streaming import replay
from tests.conftest import data_dir
from tests.stream_model import emitted_totals

HOUR = "2026-02-26T19:00:00+00:00"


def _rows(df):
    cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_in_order_stream_equals_batch_windows(spark):
    # Invented in-order traffic: event time equals broker time, so nothing is late.
    base = 1772409600
    rows = []
    for i in range(300):
        t = base + 7 * i
        msg = {"timestamp": t, "id": f"dev-{i % 5}", "antenna_id": f"ant-{i % 3}",
               "app": "APP" if i % 4 else None, "bytes": i}
        rows.append((None, json.dumps(msg).encode(), "antenna-usage", 0, i,
                     datetime.fromtimestamp(t, tz=timezone.utc), 0))
    decoded = replay.decoded_with_broker_time(spark.createDataFrame(rows, schemas.BROKER_RECORD))
    final_mark = (base + 7 * 299 - 15) * 1_000_000
    closed = replay.window_totals(decoded, 60).where(
        F.unix_micros("timestamp") + F.lit(60_000_000) <= F.lit(final_mark))
    assert _rows(emitted_totals(decoded, 60)) == _rows(closed)
    assert replay.late_records(decoded, replay.batch_watermarks(decoded)).count() == 0


def test_command_line_provisions_and_runs_an_hour(spark, scratch):
    root = data_dir("sf0.001")
    store_path = os.path.join(scratch, "store")
    assert main(["--store", store_path, "provision", "--users", f"{root}/user_metadata.parquet"]) == 0
    assert main(["--store", store_path, "batch-hour", "--lake", f"{root}/usage_lake.parquet",
                 "--archive", os.path.join(scratch, "archive"),
                 "--hour", "2026-03-01T01:00:00+01:00"]) == 0
    store = FileStore(spark, store_path)
    assert store.read(schemas.USER_TABLE).count() > 0
    hours = {r.t for r in store.read(schemas.HOURLY_TABLE)
             .select(F.unix_micros("timestamp").alias("t")).collect()}
    assert hours == {int(datetime(2026, 3, 1, 0, tzinfo=timezone.utc).timestamp()) * 1_000_000}


def test_command_line_rebuilds_minutes_once(spark, scratch):
    # One message of invented traffic each minute; the last window stays open.
    rows = [(None, json.dumps({"timestamp": 1772409600 + 60 * i, "app": "APP", "bytes": 1}).encode(), "antenna-usage", 0, i,
             datetime.fromtimestamp(1772409600 + 60 * i, tz=timezone.utc), 0) for i in range(5)]
    spark.createDataFrame(rows, schemas.BROKER_RECORD).write.parquet(f"{scratch}/records")
    rebuild = ["--store", f"{scratch}/store", "rebuild-minutes", "--records", f"{scratch}/records", "--checkpoints"]
    for _ in range(2):
        assert main([*rebuild, f"{scratch}/checkpoints"]) == 0
        minutes = FileStore(spark, f"{scratch}/store").read(schemas.MINUTE_TABLE)
        assert minutes.where(F.col("type") == schemas.APP_BYTES).count() == 3
    with pytest.raises(SystemExit):
        main([*rebuild, f"{scratch}/other"])
