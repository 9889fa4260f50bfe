"""Quota alerts while an hour is still running."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from meterline import schemas
from meterline.functions.timecols import bucket_start
from meterline.operators.hourly import HOUR


def quota_crossings(minutes: DataFrame, users: DataFrame) -> DataFrame:
    """The first minute of each hour in which an email's usage since the start
    of the hour is over a quota.

    ``minutes`` are metric rows; those per device are used. A device's bytes
    count once for each of its user rows, and each user row with an email and
    a quota gives its own alert. Columns: ``email, usage, quota, timestamp,
    crossed_at`` (the hour's start and the minute's)."""
    emails = users.where(F.col("id").isNotNull() & F.col("email").isNotNull()).select("id", "email")
    per_minute = (minutes.where(F.col("type") == schemas.DEVICE_BYTES)
                  .join(emails, on="id")
                  .groupBy(bucket_start("timestamp", HOUR).alias("hour"), "email", "timestamp")
                  .agg(F.sum("value").alias("bytes")))
    # At most one row per minute of the hour and email.
    so_far = Window.partitionBy("hour", "email").orderBy("timestamp")
    running = per_minute.withColumn("usage", F.sum("bytes").over(so_far))
    quotas = (users.where(F.col("email").isNotNull() & F.col("quota").isNotNull())
                   .groupBy("email", "quota").agg(F.count(F.lit(1)).cast("int").alias("copies")))
    first = (running.join(quotas, on="email").where(F.col("usage") > F.col("quota"))
                    .groupBy("hour", "email", "quota", "copies")
                    .agg(F.min(F.struct("timestamp", "usage")).alias("first")))
    return (first.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
                 .select("email", "first.usage", "quota", F.col("hour").alias("timestamp"),
                         F.col("first.timestamp").alias("crossed_at")))


def new_alerts(emitted: DataFrame, minutes: DataFrame, users: DataFrame) -> DataFrame:
    """The alerts that the newly ``emitted`` minutes raise, given the stored
    ``minutes`` of their hours (theirs included). A minute is emitted once and complete, so
    no alert comes twice."""
    hours = emitted.select(bucket_start("timestamp", HOUR).alias("hour")).distinct()
    running = minutes.join(hours, on=bucket_start(minutes["timestamp"], HOUR) == hours["hour"], how="left_semi")
    fresh = emitted.select(F.col("timestamp").alias("crossed_at")).distinct()
    return (quota_crossings(running, users).join(fresh, on="crossed_at", how="left_semi")
            .select(*schemas.QUOTA_ALERT.fieldNames()))
