"""What the speed layer emits for a topic, computed by a batch plan of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meterline import schemas
from meterline.functions.timecols import bucket_start
from meterline.operators.metrics import metric_keys
from meterline.streaming.replay import _batch_marks, _window_end, counted_events


def emitted_totals(decoded: DataFrame, window_seconds: int = 60, delay_seconds: int = 15,
                   metrics: dict[str, str] | None = None, trigger_seconds: int = 60,
                   max_ahead_seconds: int = 86_400) -> DataFrame:
    """The metric rows the speed layer emits for windows of ``window_seconds``.

    Whether an event is dropped depends only on its micro-batch and its
    window, so events are first summed per ``(batch, window, type, id)``
    together with the batch's latest event time. Both the watermark table
    and the final totals are computed from those partial sums, and only
    partial sums meet the watermark join. The partial sums are checkpointed (a reliable copy in
    the checkpoint folder), so the topic is decoded once and a lost executor
    does not replay the decode.
    """
    metrics = metrics or schemas.SPEED_METRICS
    events = counted_events(decoded, max_ahead_seconds)
    partial = (events.select(
                   bucket_start("broker_timestamp", trigger_seconds).alias("_batch"),
                   bucket_start("timestamp", window_seconds).alias("_start"),
                   "timestamp", "bytes", F.explode(metric_keys(metrics)).alias("k"))
               .groupBy("_batch", "_start", "k.type", "k.id")
               .agg(F.sum("bytes").alias("bytes"), F.max("timestamp").alias("_latest")))
    partial = partial.checkpoint(eager=True)
    per_batch = partial.groupBy("_batch").agg(F.max("_latest").alias("_batch_max"))
    window_end = _window_end(F.col("_start"), window_seconds)
    kept = (partial.join(_batch_marks(per_batch, delay_seconds), on="_batch", how="inner")
                   .where(~F.coalesce(window_end <= F.col("watermark"), F.lit(False))
                          & (window_end <= F.col("_final"))))
    return (kept.groupBy(F.col("_start").alias("timestamp"), "type", "id")
                .agg(F.sum("bytes").alias("value"))
                .select("timestamp", "id", "value", "type"))
