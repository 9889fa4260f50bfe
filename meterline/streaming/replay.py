"""The speed layer's micro-batch schedule over a stored topic.

The speed layer reads the topic in broker-time order, one micro-batch per
broker-time minute. Its watermark in a batch is the latest counted event
time of all earlier batches minus the delay (none in the first batch); an
event whose window ends at or before that watermark is dropped, and a window
is emitted once the watermark reaches its end. Events without a time, or
more than ``max_ahead`` after their broker time (bad device clocks), are not
counted and do not move the watermark.

Given the records, this is deterministic. The watermark of every broker minute is
computed first, and the streams then treat each event as in its own minute, however
few micro-batches the stored topic is read in. The only serial
step is a running maximum over the per-batch maxima: one row per broker
minute, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from meterline import schemas
from meterline.functions.timecols import bucket_start
from meterline.operators.messages import decode_messages
from meterline.operators.metrics import metric_keys
from meterline.session import checkpoint_root

_MICROS = 1_000_000


def _minus_seconds(col, seconds: int):
    return F.timestamp_micros(F.unix_micros(col) - F.lit(seconds * _MICROS))


def is_counted(max_ahead_seconds: int = 86_400) -> Column:
    """Whether the speed layer counts an event: it has a time that is not
    absurdly ahead of the broker time."""
    ahead = F.timestamp_micros(F.unix_micros("broker_timestamp") + F.lit(max_ahead_seconds * _MICROS))
    return F.coalesce(F.col("timestamp") <= ahead, F.lit(False))


def counted_events(decoded: DataFrame, max_ahead_seconds: int = 86_400) -> DataFrame:
    """The events that the speed layer counts."""
    return decoded.where(is_counted(max_ahead_seconds))


def _batch_marks(per_batch: DataFrame, delay_seconds: int) -> DataFrame:
    """Watermark in force per micro-batch, and the final watermark, from the
    latest counted event time of each batch (one row per broker minute)."""
    earlier = Window.orderBy("_batch").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    return per_batch.select(
        "_batch",
        _minus_seconds(F.max("_batch_max").over(earlier), delay_seconds).alias("watermark"),
        _minus_seconds(F.max("_batch_max").over(everything), delay_seconds).alias("_final"))


def _window_end(start, window_seconds: int):
    return F.timestamp_micros(F.unix_micros(start) + F.lit(window_seconds * _MICROS))


def batch_watermarks(decoded: DataFrame, delay_seconds: int = 15, trigger_seconds: int = 60,
                     max_ahead_seconds: int = 86_400) -> DataFrame:
    """The watermark in force in each micro-batch (``_batch``, its broker
    minute) of a stored topic. One small row per minute, checkpointed."""
    checkpoint_root(decoded.sparkSession)
    per_batch = (decoded.groupBy(bucket_start("broker_timestamp", trigger_seconds).alias("_batch"))
                 .agg(F.max(F.when(is_counted(max_ahead_seconds), F.col("timestamp"))).alias("_batch_max")))
    return _batch_marks(per_batch, delay_seconds).drop("_final").checkpoint()


def flag_late(counted: DataFrame, watermarks: DataFrame, window_seconds: int = 60,
              trigger_seconds: int = 60) -> DataFrame:
    """``counted`` events with ``late``: whether their window had closed by
    the watermark of their own micro-batch. Works on streams too."""
    end = _window_end(bucket_start("timestamp", window_seconds), window_seconds)
    return (counted.withColumn("_batch", bucket_start("broker_timestamp", trigger_seconds))
                   .join(watermarks, on="_batch")
                   .withColumn("late", F.coalesce(end <= F.col("watermark"), F.lit(False)))
                   .drop("_batch", "watermark"))


def late_records(decoded: DataFrame, watermarks: DataFrame, window_seconds: int = 60) -> DataFrame:
    """Records the speed layer drops because their window had closed, given
    the topic's :func:`batch_watermarks`. ``decoded`` may be a stream."""
    return (flag_late(counted_events(decoded), watermarks, window_seconds)
            .where(F.col("late"))
            .select("partition", "offset", F.col("timestamp").alias("event_time"),
                    F.col("broker_timestamp").alias("broker_time"), "id", "bytes"))


def batch_counts(decoded: DataFrame, watermarks: DataFrame, window_seconds: int = 60,
                 trigger_seconds: int = 60) -> DataFrame:
    """Records received, counted, ignored and dropped as late, by broker minute
    (``batch_start``), given the topic's :func:`batch_watermarks`."""
    end = _window_end(bucket_start("timestamp", window_seconds), window_seconds)
    minutes = watermarks.select(F.col("_batch").alias("batch_start"), "watermark")
    flagged = (decoded.select(bucket_start("broker_timestamp", trigger_seconds).alias("batch_start"), is_counted().alias("_counted"), end.alias("_end"))
               .join(minutes, on="batch_start", how="left"))
    return flagged.groupBy("batch_start", "watermark").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("_counted").alias("counted"), F.count_if(~F.col("_counted")).alias("ignored"),
        F.count_if(F.col("_counted") & (F.col("_end") <= F.col("watermark"))).alias("late"))


def decoded_with_broker_time(messages: DataFrame) -> DataFrame:
    return decode_messages(messages, keep=("partition", "offset", "timestamp"))


def window_totals(decoded: DataFrame, window_seconds: int = 60,
                  metrics: dict[str, str] | None = None) -> DataFrame:
    """Per-window totals of every event with a time, however late or far
    ahead: no watermark applies (the rebuild of the minute table)."""
    metrics = metrics or schemas.SPEED_METRICS
    exploded = (decoded.where(F.col("timestamp").isNotNull())
                .select(bucket_start("timestamp", window_seconds).alias("timestamp"), "bytes",
                        F.explode(metric_keys(metrics)).alias("k")))
    return (exploded.groupBy("timestamp", "k.type", "k.id")
                    .agg(F.sum("bytes").alias("value"))
                    .select("timestamp", "id", "value", "type"))
