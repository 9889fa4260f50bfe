"""Hourly totals per antenna, email and app over events joined to users.

The batch layer counts only registered devices: each event contributes once
per user row with its exact device id. Instead of joining every event, the
events are first summed per ``(hour, id, antenna_id, app)``: a device that
sends a large share of the traffic collapses into a few rows per hour before
anything is shuffled on ``id``, and the join then moves partial sums, not
events. Summing those partial sums per key gives the same totals as summing
the joined events (a user row stored twice still doubles the device).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, functions as F

from meterline import schemas
from meterline.functions.timecols import bucket_start
from meterline.operators.metrics import metric_keys

HOUR = 3600


def _hourly_partials(events: DataFrame, keys: list[str], hour: datetime | None = None) -> DataFrame:
    """Bytes per device, hour and ``keys``. With ``hour`` every event belongs
    to that hour (a batch run over one hour's lake partitions); otherwise each
    event's own UTC hour is used and events without a time are skipped."""
    if hour is None:
        events = events.where(F.col("timestamp").isNotNull())
        slot = bucket_start("timestamp", HOUR)
    else:
        slot = F.lit(hour).cast("timestamp")
    return (events.where(F.col("id").isNotNull())
                  .groupBy(slot.alias("timestamp"), "id", *keys)
                  .agg(F.sum("bytes").alias("bytes")))


def _user_keys(users: DataFrame, cols: list[str]) -> DataFrame:
    return users.where(F.col("id").isNotNull()).select("id", *cols)


def hourly_metric(events: DataFrame, users: DataFrame, metric: str) -> DataFrame:
    """One batch metric (``antenna_bytes_total``, ``mail_bytes_total`` or
    ``app_bytes_total``) per UTC hour over the joined events."""
    key = schemas.BATCH_METRICS[metric]
    event_keys = [] if key == "email" else [key]
    user_cols = ["email"] if key == "email" else []
    joined = _hourly_partials(events, event_keys).join(
        _user_keys(users, user_cols), on="id", how="inner")
    return (joined.groupBy("timestamp", F.col(key).alias("id"))
                  .agg(F.sum("bytes").alias("value"))
                  .select("timestamp", "id", "value", F.lit(metric).alias("type")))


def hourly_metrics(events: DataFrame, users: DataFrame,
                   metrics: dict[str, str] | None = None, hour: datetime | None = None) -> DataFrame:
    """All batch metrics per UTC hour in one pass: one partial sum, one join,
    one grouped sum over the ``(type, id)`` expansion. With ``hour``, all
    ``events`` are counted in that hour (see :func:`_hourly_partials`)."""
    metrics = metrics or schemas.BATCH_METRICS
    event_keys = sorted({c for c in metrics.values() if c != "email"})
    joined = _hourly_partials(events, event_keys, hour).join(
        _user_keys(users, ["email"]), on="id", how="inner")
    exploded = joined.select("timestamp", "bytes", F.explode(metric_keys(metrics)).alias("k"))
    return (exploded.groupBy("timestamp", "k.type", "k.id")
                    .agg(F.sum("bytes").alias("value"))
                    .select("timestamp", "id", "value", "type"))


def hourly_device_bytes(events: DataFrame, users: DataFrame) -> DataFrame:
    """Hourly bytes per registered device (``id_bytes_total``), the batch
    counterpart of the speed layer's per-device metric. Each event counts once,
    however many user rows the device has."""
    partial = _hourly_partials(events, [])
    return (partial.join(users, on="id", how="left_semi")
                   .select("timestamp", "id", F.col("bytes").alias("value"),
                           F.lit(schemas.DEVICE_BYTES).alias("type")))
