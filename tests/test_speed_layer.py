"""The Structured Streaming speed layer against its batch replay.

Records are staged one file per micro-batch (one broker minute each). The
trace: one antenna, device and app; 1-minute windows; 15 s delay."""

import json
import os
import time
from datetime import datetime, timezone

from pyspark.sql import functions as F

from meterline import schemas
from meterline.sources.lake import read_lake
from meterline.sources.store import FileStore
from meterline.streaming import replay
from meterline.streaming.speed_layer import OBSERVED, file_source, kafka_source, start_speed_layer
from tests.stream_model import emitted_totals

BASE = 1772409600  # 2026-03-02 00:00:00 UTC

# (event second after BASE or None, bytes) per micro-batch; invented traffic.
BATCHES = [
    [(0, 1), (59, 2), (60, 4), (None, 1000)],
    [(74, 8)],
    [(30, 16)],
    [(75, 32)],
    [(76, 64)],
    [(10, 128)],
    [(200, 256)],
]


def _batch_rows(i, batch):
    broker = datetime.fromtimestamp(BASE + 60 * i + 30, tz=timezone.utc)
    rows = []
    for j, (sec, b) in enumerate(batch):
        msg = {"id": "dev-1", "antenna_id": "ant-1", "app": "APP", "bytes": b}
        if sec is not None:
            msg["timestamp"] = BASE + sec
        rows.append((b"dev-1", json.dumps(msg).encode(), "antenna-usage", 0, 100 * i + j, broker, 0))
    return rows


def _stage(spark, folder, indices):
    for i in indices:
        path = os.path.join(folder, f"batch-{i:03d}")
        spark.createDataFrame(_batch_rows(i, BATCHES[i]), schemas.BROKER_RECORD) \
            .coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.rename(os.path.join(path, f), os.path.join(folder, f"batch-{i:03d}.parquet"))
        stamp = time.time() - 1000 + i
        os.utime(os.path.join(folder, f"batch-{i:03d}.parquet"), (stamp, stamp))


def _run(spark, topic, store, checkpoint, lake):
    layer = start_speed_layer(file_source(spark, topic, glob="batch-*.parquet", max_files_per_trigger=1),
                              store, checkpoint, lake_path=lake, trigger={"availableNow": True})
    for q in layer.queries():
        q.awaitTermination()


def _as_set(df):
    return sorted(((r.t, r.id, r.value, r.type) for r in
                   df.select(F.unix_micros("timestamp").alias("t"), "id", "value", "type").collect()),
                  key=repr)


def test_stream_emits_closed_windows_and_survives_restart(spark, scratch):
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    store = FileStore(spark, os.path.join(scratch, "store"))
    checkpoint, lake = os.path.join(scratch, "checkpoint"), os.path.join(scratch, "lake")

    _stage(spark, topic, range(0, 4))
    _run(spark, topic, store, checkpoint, lake)
    _stage(spark, topic, range(4, len(BATCHES)))
    _run(spark, topic, store, checkpoint, lake)
    _run(spark, topic, store, checkpoint, lake)

    streamed = _as_set(store.read(schemas.MINUTE_TABLE))
    start = BASE * 1_000_000
    expected = sorted(((start + w * 60_000_000, key, value, metric)
                       for w, value in ((0, 19), (1, 108))
                       for metric, key in ((schemas.ANTENNA_BYTES, "ant-1"),
                                           (schemas.DEVICE_BYTES, "dev-1"), (schemas.APP_BYTES, "APP"))),
                      key=repr)
    assert streamed == expected

    records = spark.read.parquet(topic)
    decoded = replay.decoded_with_broker_time(records)
    assert _as_set(emitted_totals(decoded, 60)) == expected
    late = replay.late_records(decoded, replay.batch_watermarks(decoded)).collect()
    assert [(r.bytes, r.offset) for r in late] == [(128, 500)]

    landed = read_lake(spark, lake)
    assert landed.count() == sum(len(b) for b in BATCHES)
    assert landed.where(F.col("timestamp").isNull() & F.col("year").isNull()).count() == 1


def test_replay_matches_stream_for_five_minute_windows(spark):
    rows = [r for i, b in enumerate(BATCHES) for r in _batch_rows(i, b)]
    decoded = replay.decoded_with_broker_time(spark.createDataFrame(rows, schemas.BROKER_RECORD))
    totals = _as_set(emitted_totals(decoded, 300))
    assert totals == []
    rebuilt = _as_set(replay.window_totals(decoded, 60).where(F.col("type") == schemas.APP_BYTES))
    start = BASE * 1_000_000
    assert rebuilt == sorted([(start, "APP", 147, schemas.APP_BYTES),
                              (start + 60_000_000, "APP", 108, schemas.APP_BYTES),
                              (start + 180_000_000, "APP", 256, schemas.APP_BYTES)], key=repr)


def _random_batches(seed=7, batches=25):
    """Invented traffic: per broker minute, events up to ~3 minutes late,
    some without time, some with clocks far ahead, null keys, broken JSON
    and resent copies."""
    import random
    rnd = random.Random(seed)
    out = []
    for i in range(batches):
        broker = BASE + 60 * i + rnd.randint(0, 59)
        rows = []
        for j in range(rnd.randint(3, 12)):
            kind = rnd.random()
            msg = {"id": rnd.choice(["dev-1", "dev-2", "DEV-1", None]),
                   "antenna_id": rnd.choice(["ant-1", "ant-2", None]),
                   "app": rnd.choice(["APP", "app", " APP", None]),
                   "bytes": rnd.choice([rnd.randint(0, 1000), None])}
            if kind < 0.08:
                value = b'{"timestamp": 1772409600, "bytes": 5'
            else:
                if kind < 0.16:
                    pass
                elif kind < 0.22:
                    msg["timestamp"] = broker + 2 * 86_400
                elif kind < 0.3:
                    msg["timestmap"] = broker - rnd.randint(0, 200)
                else:
                    msg["timestamp"] = broker - rnd.randint(0, 200)
                value = json.dumps(msg).encode()
            rows.append(value)
            if rnd.random() < 0.1:
                rows.append(value)
        out.append((broker, rows))
    return out


def test_random_trace_stream_with_restart_equals_replay(spark, scratch):
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    trace = _random_batches()
    store = FileStore(spark, os.path.join(scratch, "store"))
    checkpoint, lake = os.path.join(scratch, "checkpoint"), os.path.join(scratch, "lake")
    for i, (broker, values) in enumerate(trace):
        if i == len(trace) // 2:
            _run(spark, topic, store, checkpoint, lake)
        ts = datetime.fromtimestamp(broker, tz=timezone.utc)
        rows = [(None, v, "antenna-usage", 0, 1000 * i + j, ts, 0) for j, v in enumerate(values)]
        path = os.path.join(topic, f"tmp-{i:03d}")
        spark.createDataFrame(rows, schemas.BROKER_RECORD).coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        final = os.path.join(topic, f"batch-{i:03d}.parquet")
        os.rename(os.path.join(path, part), final)
        os.utime(final, (time.time() - 1000 + i, time.time() - 1000 + i))
    _run(spark, topic, store, checkpoint, lake)

    records = spark.read.parquet(os.path.join(topic, "batch-*.parquet"))
    decoded = replay.decoded_with_broker_time(records)
    replayed = _as_set(emitted_totals(decoded, 60))
    assert replayed and _as_set(store.read(schemas.MINUTE_TABLE)) == replayed
    assert replay.late_records(decoded, replay.batch_watermarks(decoded)).count() > 0
    assert read_lake(spark, lake).count() == records.count()


def test_late_event_is_dropped_by_the_current_watermark(spark, scratch):
    """Batch 1 moves the watermark to 85 s; in batch 2 an event at 50 s
    belongs to the window [0, 60), already closed, and must not count."""
    topic = os.path.join(scratch, "topic")
    os.makedirs(topic)
    for i, sec in enumerate([0, 100, 50]):
        msg = {"timestamp": BASE + sec, "id": "x", "antenna_id": "a", "app": "P", "bytes": 1 + 3 * i}
        ts = datetime.fromtimestamp(BASE + 60 * i + 200, tz=timezone.utc)
        path = os.path.join(topic, f"tmp-{i}")
        spark.createDataFrame([(None, json.dumps(msg).encode(), "t", 0, i, ts, 0)],
                              schemas.BROKER_RECORD).coalesce(1).write.parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        final = os.path.join(topic, f"batch-{i:03d}.parquet")
        os.rename(os.path.join(path, part), final)
        os.utime(final, (time.time() - 100 + i, time.time() - 100 + i))
    store = FileStore(spark, os.path.join(scratch, "store"))
    _run(spark, topic, store, os.path.join(scratch, "checkpoint"), None)
    apps = store.read(schemas.MINUTE_TABLE).where(F.col("type") == schemas.APP_BYTES).collect()
    assert [r.value for r in apps] == [1]


def test_batch_progress_follows_the_trace(spark):
    rows = [r for i, b in enumerate(BATCHES) for r in _batch_rows(i, b)]
    decoded = replay.decoded_with_broker_time(spark.createDataFrame(rows, schemas.BROKER_RECORD))
    progress = (replay.batch_counts(decoded, replay.batch_watermarks(decoded))
                .select(F.unix_micros("batch_start").alias("b"), F.unix_micros("watermark").alias("w"),
                        "records", "counted", "ignored", "late").orderBy("b").collect())
    marks = [None if r.w is None else r.w // 1_000_000 - BASE for r in progress]
    assert marks == [None, 45, 59, 59, 60, 61, 61]
    assert [r.records for r in progress] == [4, 1, 1, 1, 1, 1, 1]
    assert [r.ignored for r in progress] == [1, 0, 0, 0, 0, 0, 0]
    assert [r.late for r in progress] == [0, 0, 0, 0, 0, 1, 0]


def test_progress_reports_carry_the_counts(spark, scratch):
    topic, store = os.path.join(scratch, "topic"), FileStore(spark, os.path.join(scratch, "store"))
    os.makedirs(topic)
    _stage(spark, topic, [0, 1])
    layer = start_speed_layer(file_source(spark, topic, glob="batch-*.parquet", max_files_per_trigger=1), store,
                              os.path.join(scratch, "checkpoint"), trigger={"availableNow": True})
    layer.metrics.awaitTermination()
    seen = [p.observedMetrics[OBSERVED] for p in layer.metrics.recentProgress if p.numInputRows]
    assert [(r["records"], r["ignored"]) for r in seen] == [(4, 1), (1, 0)]


def test_a_batch_committed_but_not_checkpointed_adds_nothing_again(spark, scratch):
    topic, checkpoint = os.path.join(scratch, "topic"), os.path.join(scratch, "checkpoint")
    os.makedirs(topic)
    _stage(spark, topic, range(len(BATCHES)))
    store, lake = FileStore(spark, os.path.join(scratch, "store")), os.path.join(scratch, "lake")
    _run(spark, topic, store, checkpoint, lake)
    before = _as_set(store.read(schemas.MINUTE_TABLE)), read_lake(spark, lake).count()
    for query in ("metrics", "lake"):
        log = os.path.join(checkpoint, query, "commits")
        last = max(int(f) for f in os.listdir(log) if f.isdigit())
        for name in (str(last), f".{last}.crc"):
            os.rename(os.path.join(log, name), os.path.join(scratch, f"{query}-{name}"))
    _run(spark, topic, store, checkpoint, lake)
    assert (_as_set(store.read(schemas.MINUTE_TABLE)), read_lake(spark, lake).count()) == before


class _Reader:
    """Records what a stream reader is asked for."""

    def __init__(self):
        self.asked = {}

    def format(self, name):
        self.asked["format"] = name
        return self

    def option(self, key, value):
        self.asked[key] = value
        return self

    def load(self):
        return self.asked


def test_kafka_source_subscribes_from_the_earliest_offsets():
    spark = type("Session", (), {"readStream": _Reader()})()
    assert kafka_source(spark, "broker:9092", "usage", minPartitions="64") == {
        "format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "usage",
        "startingOffsets": "earliest", "minPartitions": "64"}


def test_a_new_checkpoint_at_an_old_path_loses_nothing(spark, scratch):
    store, checkpoint = FileStore(spark, os.path.join(scratch, "store")), os.path.join(scratch, "checkpoint")
    counts = []
    for topic in ("first", "second"):
        folder = os.path.join(scratch, topic)
        os.makedirs(folder)
        _stage(spark, folder, range(len(BATCHES)))
        _run(spark, folder, store, checkpoint, None)
        counts.append(store.read(schemas.MINUTE_TABLE).count())
        os.rename(checkpoint, f"{checkpoint}-of-{topic}")
    assert counts[0] > 0 and counts[1] == 2 * counts[0]
