"""The speed layer as Structured Streaming queries.

``raw`` is a streaming DataFrame with the broker record schema: the Kafka
source in production (:func:`kafka_source`) or a file stream of records
(:func:`file_source`) for replays and tests. Two queries share it:

- metrics: decode, drop events without a time or with a clock more than a
  day ahead of the broker, watermark the event time, and sum bytes per
  one-minute window for antennas, devices and apps in a single stateful
  aggregation (one ``(type, id)`` row per metric and event). Append mode
  emits each window once, after the watermark passes its end; every
  micro-batch is committed to the store's minute table under a tag made of
  the query's id and the batch id, so a replayed batch adds nothing.
- lake: every decoded record, late or not, landed in the hour-partitioned
  Parquet lake, one commit per micro-batch with such a tag.

A stored topic need not be replayed minute by minute: given the watermark of
each broker minute (:func:`meterline.streaming.replay.batch_watermarks`), the
metric query drops exactly the events that were late in their own minute and
reads the topic in as few micro-batches as the source gives it.

Each query has its own checkpoint; a restart resumes from the stored offsets
and restores open windows from the state store.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from meterline import schemas
from meterline.operators.messages import decode_messages
from meterline.operators.alerts import new_alerts
from meterline.operators.metrics import metric_keys
from meterline.functions.timecols import with_calendar
from meterline.sources.lake import land_rows
from meterline.sources.partitioned import PartitionedTable
from meterline.sources.store import FileStore
from meterline.streaming.replay import batch_counts, flag_late, is_counted, late_records


# Name of the metric query's counts in its progress reports.
OBSERVED = "usage_records"


def kafka_source(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to the usage topic from ``starting_offsets``; further Kafka
    options (security, ``maxOffsetsPerTrigger``, ``minPartitions`` to split a
    topic partition over several tasks) pass through. Needs the Spark Kafka
    connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def file_source(spark: SparkSession, folder: str, glob: str | None = None,
                max_files_per_trigger: int | None = None,
                min_partitions: int | None = None) -> DataFrame:
    """Broker records stored as Parquet files in ``folder``, read as a stream
    (files in modification order; one file per trigger if asked). With
    ``min_partitions`` each micro-batch is dealt over that many tasks before
    decoding, as Kafka's ``minPartitions`` option splits offset ranges."""
    reader = spark.readStream.schema(schemas.BROKER_RECORD)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    records = reader.parquet(folder).select(*schemas.BROKER_RECORD.fieldNames())
    return records.repartition(min_partitions) if min_partitions else records


def decoded_stream(raw: DataFrame) -> DataFrame:
    """Decoded events with their record's partition, offset and broker time."""
    return decode_messages(raw, keep=("partition", "offset", "timestamp"))


def window_totals_stream(decoded: DataFrame, window_seconds: int = 60, delay_seconds: int = 15,
                         max_ahead_seconds: int = 86_400,
                         metrics: dict[str, str] | None = None,
                         watermarks: DataFrame | None = None) -> DataFrame:
    """Watermarked per-window byte totals for every metric in ``metrics``.
    With ``watermarks``, events late in their own broker minute are dropped
    first (see the module's text on stored topics).

    Each micro-batch's progress report carries, under ``usage_records`` of its
    observed metrics, the records received and those ignored, and the latest
    event time; it also names the rows dropped by the watermark."""
    metrics = metrics or schemas.SPEED_METRICS
    usable = is_counted(max_ahead_seconds)
    observed = decoded.observe(OBSERVED, F.count(F.lit(1)).alias("records"), F.count_if(~usable).alias("ignored"),
                               F.max(F.when(usable, F.col("timestamp"))).alias("latest_event"))
    counted = observed.where(usable)
    if watermarks is not None:
        counted = flag_late(counted, watermarks, window_seconds).where(~F.col("late"))
    exploded = counted.select("timestamp", "bytes", F.explode(metric_keys(metrics)).alias("k"))
    return (exploded.withWatermark("timestamp", f"{delay_seconds} seconds")
                    .groupBy(F.window("timestamp", f"{window_seconds} seconds"), "k.type", "k.id")
                    .agg(F.sum("bytes").alias("value"))
                    .select(F.col("window.start").alias("timestamp"), "id", "value", "type"))


@contextmanager
def single_watermark(spark: SparkSession) -> Iterator[None]:
    """Queries started inside drop late events with the current batch's watermark.

    Since Spark 3.4, a query that may chain stateful operators filters late
    events with the previous batch's watermark while it evicts windows with
    the current one, so an event can still be counted for a window that the
    current watermark has already closed. The speed layer has a single
    stateful operator; in single-watermark mode one watermark (the latest
    event time of all earlier batches minus the delay) both drops late
    events and closes windows. A query keeps the setting it starts with; the
    session gets its own back."""
    key = "spark.sql.streaming.statefulOperator.allowMultiple"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


@dataclass
class SpeedLayer:
    """Handles of the running speed-layer queries."""
    metrics: StreamingQuery
    lake: StreamingQuery | None

    def queries(self) -> list[StreamingQuery]:
        return [q for q in (self.metrics, self.lake) if q is not None]

    def process_all_available(self) -> None:
        for q in self.queries():
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries():
            q.stop()


def _batch_tags(spark: SparkSession, checkpoint: str) -> Callable[[int], str]:
    """Names micro-batches by the query's id, kept in its checkpoint, and the
    batch id: a replayed batch has its old tag, while a new checkpoint, even
    at an old path, gives new ones."""
    @cache
    def query_id() -> str:
        return json.loads(spark.read.text(f"{checkpoint}/metadata").first().value)["id"]

    return lambda batch_id: f"{query_id()}-{batch_id}"


def start_speed_layer(raw: DataFrame, store: FileStore, checkpoint_dir: str,
                      lake_path: str | None = None, window_seconds: int = 60,
                      delay_seconds: int = 15, name: str = "speed",
                      trigger: dict | None = None,
                      lake_writers_per_hour: int | None = None,
                      metrics: dict[str, str] | None = None,
                      watermarks: DataFrame | None = None,
                      alert_users: DataFrame | None = None) -> SpeedLayer:
    """Start the metric query (and the lake query when ``lake_path`` is
    given). ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g.
    ``{"processingTime": "1 minute"}`` or ``{"availableNow": True}``. Each
    micro-batch's emitted rows are written by the tasks that hold their
    state; ``lake_writers_per_hour`` bounds the lake
    files each micro-batch adds to an hour (see :func:`start_lake_sink`).
    ``watermarks`` are those of a stored topic. With ``alert_users`` each
    micro-batch also commits the quota alerts that its minutes raise."""
    store.create_tables()
    decoded = decoded_stream(raw)
    totals = window_totals_stream(decoded, window_seconds, delay_seconds, metrics=metrics,
                                  watermarks=watermarks)

    tag_of = _batch_tags(raw.sparkSession, f"{checkpoint_dir}/metrics")

    def commit(batch: DataFrame, batch_id: int) -> None:
        tag = tag_of(batch_id)
        if alert_users is not None:
            batch.persist()
        if not store.append(schemas.MINUTE_TABLE, batch, tag=tag):
            # A replayed batch adds no row, but has to run: its tasks save the open windows.
            batch.write.format("noop").mode("overwrite").save()
        if alert_users is not None:
            minutes = store.read(schemas.MINUTE_TABLE, hours=batch)
            store.append(schemas.ALERT_TABLE, new_alerts(batch, minutes, alert_users), tag=tag)
            batch.unpersist()

    writer = (totals.writeStream.outputMode("append").queryName(f"{name}_metrics")
              .option("checkpointLocation", f"{checkpoint_dir}/metrics")
              .foreachBatch(commit))
    if trigger:
        writer = writer.trigger(**trigger)
    with single_watermark(raw.sparkSession):
        metrics_q = writer.start()
    lake_q = None
    if lake_path:
        lake_q = start_lake_sink(decoded, lake_path, f"{checkpoint_dir}/lake", name, trigger,
                                 writers_per_hour=lake_writers_per_hour)
    return SpeedLayer(metrics_q, lake_q)


def start_lake_sink(decoded: DataFrame, lake_path: str, checkpoint: str,
                    name: str = "speed", trigger: dict | None = None,
                    writers_per_hour: int | None = None) -> StreamingQuery:
    """Append every decoded record to the lake, partitioned by UTC hour;
    records without a time go to the null partition.

    By default every task writes its own file into each hour it holds. With
    ``writers_per_hour`` each micro-batch's rows are dealt by hour and by a
    hash of their broker position (stable on replay) over that many tasks,
    so an hour gains at most that many files per micro-batch and even a hot
    hour is still written in parallel."""
    rows = with_calendar(decoded.select("partition", "offset", *schemas.USAGE_EVENT.fieldNames()))
    if writers_per_hour:
        rows = rows.withColumn("_writer", F.pmod(F.xxhash64("partition", "offset"),
                                                 F.lit(writers_per_hour)))
        rows = rows.repartition(*schemas.CALENDAR_COLUMNS, "_writer")
    tag_of = _batch_tags(decoded.sparkSession, checkpoint)

    def land(batch: DataFrame, batch_id: int) -> None:
        land_rows(batch, lake_path, tag_of(batch_id))

    writer = (rows.select(*schemas.LAKE_ROW.fieldNames())
              .writeStream.outputMode("append").queryName(f"{name}_lake")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(land))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_late_sink(decoded: DataFrame, watermarks: DataFrame, path: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Append the records of a stored topic that the speed layer drops as
    late to a side table (Parquet at ``path``)."""
    writer = (late_records(decoded, watermarks).writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_progress_sink(decoded: DataFrame, watermarks: DataFrame, path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Count the records of a stored topic by broker minute, as the speed layer
    treats them, into a table under ``path`` (read it with :func:`read_progress`)."""
    tag_of = _batch_tags(decoded.sparkSession, checkpoint)

    def add(batch: DataFrame, batch_id: int) -> None:
        progress_table(batch.sparkSession, path).append(batch_counts(batch, watermarks), tag_of(batch_id))

    writer = (decoded.select("broker_timestamp", "timestamp").writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).foreachBatch(add))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def progress_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(spark, path, schemas.PROGRESS, [])


def read_progress(spark: SparkSession, path: str) -> DataFrame:
    """One row per broker minute: the watermark in force, the records received,
    those counted, those ignored (no usable time, or a clock too far ahead) and
    those dropped as late."""
    counts = [F.sum(name).alias(name) for name in schemas.PROGRESS.fieldNames()[2:]]
    return progress_table(spark, path).read().groupBy("batch_start", "watermark").agg(*counts)


def start_topic_copy(raw: DataFrame, path: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Deliver every broker record once, unchanged, into Parquet at ``path``."""
    writer = (raw.select(*schemas.BROKER_RECORD.fieldNames())
              .writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
