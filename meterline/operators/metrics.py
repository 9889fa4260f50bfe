"""Windowed byte totals, the metric rows both layers store.

A metric row is ``(timestamp, id, value, type)``: the window start, the value
of the grouping column, the sum of ``bytes`` and the metric name. Windows are
epoch-aligned and half-open; a null key keeps its own row and a group whose
bytes are all null sums to null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from meterline.functions.timecols import bucket_start


def metric_rows(df: DataFrame, key: str, metric: str, seconds: int,
                ts: str = "timestamp") -> DataFrame:
    """One metric: total bytes per ``key`` per ``seconds``-long window."""
    return (df.where(F.col(ts).isNotNull())
              .groupBy(bucket_start(ts, seconds).alias("timestamp"), F.col(key).alias("id"))
              .agg(F.sum("bytes").alias("value"))
              .select("timestamp", "id", "value", F.lit(metric).alias("type")))


def metric_keys(metrics: dict[str, str]) -> Column:
    """Array of ``(type, id)`` pairs, one per metric, for :func:`multi_metric_rows`."""
    return F.array(*[
        F.struct(F.lit(name).alias("type"), F.col(col).cast("string").alias("id"))
        for name, col in metrics.items()
    ])


def multi_metric_rows(df: DataFrame, metrics: dict[str, str], seconds: int,
                      ts: str = "timestamp") -> DataFrame:
    """Several metrics over the same windows in one aggregation.

    Each event is expanded into one ``(type, id)`` row per metric and a single
    grouped sum produces every metric: one shuffle instead of one per metric,
    with map-side partial sums absorbing hot keys.
    """
    exploded = (df.where(F.col(ts).isNotNull())
                  .select(bucket_start(ts, seconds).alias("timestamp"), "bytes",
                          F.explode(metric_keys(metrics)).alias("k")))
    return (exploded.groupBy("timestamp", "k.type", "k.id")
                    .agg(F.sum("bytes").alias("value"))
                    .select("timestamp", "id", "value", "type"))
