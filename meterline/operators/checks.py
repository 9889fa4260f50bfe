"""Data-quality checks over the lake, the user store and the stored metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meterline import schemas
from meterline.functions.timecols import bucket_start
from meterline.operators.hourly import HOUR, hourly_metric
from meterline.operators.messages import decode_messages
from meterline.operators.quota import quota_violations


def metric_conservation(hourly: DataFrame) -> DataFrame:
    """Per hour, the antenna, email and app totals of the hourly metrics and
    whether they agree (two nulls count as equal). Every event joined to a
    user adds its bytes once to each metric, so a false row marks an error."""
    def total(metric: str):
        return F.sum(F.when(F.col("type") == metric, F.col("value")))

    t = hourly.groupBy("timestamp").agg(
        total(schemas.ANTENNA_BYTES).alias("antenna_total"),
        total(schemas.MAIL_BYTES).alias("mail_total"),
        total(schemas.APP_BYTES).alias("app_total"))
    balanced = (F.col("antenna_total").eqNullSafe(F.col("mail_total"))
                & F.col("mail_total").eqNullSafe(F.col("app_total")))
    return t.select("timestamp", "antenna_total", "mail_total", "app_total",
                    balanced.alias("balanced"))


def _user_multiplicity(users: DataFrame) -> DataFrame:
    return (users.where(F.col("id").isNotNull())
                 .groupBy("id").agg(F.count(F.lit(1)).alias("_user_rows")))


def registered_usage_gap(lake: DataFrame, users: DataFrame) -> DataFrame:
    """Per UTC hour: every byte in the lake, the bytes the batch layer counts
    (once per matching user row) and the bytes of devices without a user row.

    Lake rows are first summed per ``(hour, id)``, so the join to the user
    store moves one row per device-hour, however hot the device."""
    per_device = (lake.where(F.col("timestamp").isNotNull())
                      .groupBy(bucket_start("timestamp", HOUR).alias("timestamp"), "id")
                      .agg(F.sum("bytes").alias("bytes")))
    matched = per_device.join(_user_multiplicity(users), on="id", how="left")
    zero = F.lit(0).cast("bigint")
    return (matched.groupBy("timestamp").agg(
                F.coalesce(F.sum("bytes"), zero).alias("all_bytes"),
                F.coalesce(F.sum(F.col("bytes") * F.col("_user_rows")), zero).alias("joined_bytes"),
                F.coalesce(F.sum(F.when(F.col("_user_rows").isNull(), F.col("bytes"))), zero)
                 .alias("unregistered_bytes")))


def unregistered_devices(lake: DataFrame, users: DataFrame) -> DataFrame:
    """Devices seen in the lake whose id matches no user row exactly, with
    their event count, bytes (0 if none) and first and last event time."""
    per_device = (lake.where(F.col("id").isNotNull())
                      .groupBy("id").agg(
                          F.count(F.lit(1)).alias("events"),
                          F.coalesce(F.sum("bytes"), F.lit(0).cast("bigint")).alias("total_bytes"),
                          F.min("timestamp").alias("first_seen"),
                          F.max("timestamp").alias("last_seen")))
    known = users.where(F.col("id").isNotNull()).select("id")
    return per_device.join(known, on="id", how="left_anti").select(
        "id", "events", "total_bytes", "first_seen", "last_seen")


def stored_duplicates(tables: dict[str, DataFrame]) -> DataFrame:
    """Metric keys ``(timestamp, id, type)`` held by more than one row of a
    stored table (null ids are equal), with the number of copies and of
    distinct non-null values among them."""
    out = None
    for name, df in tables.items():
        d = (df.groupBy("timestamp", "id", "type")
               .agg(F.count(F.lit(1)).alias("copies"),
                    F.countDistinct("value").alias("distinct_values"))
               .where(F.col("copies") > 1)
               .select(F.lit(name).alias("table_name"), "timestamp", "id", "type",
                       "copies", "distinct_values"))
        out = d if out is None else out.unionByName(d)
    return out


def _distinct_rows(df: DataFrame, types: list[str]) -> DataFrame:
    return df.where(F.col("type").isin(*types)).select(*schemas.METRIC.fieldNames()).distinct()


def layer_reconciliation(hourly: DataFrame, minutes: DataFrame) -> DataFrame:
    """Batch hourly totals against speed-layer minutes summed to the hour,
    per antenna and app, where both layers have rows. Identical stored rows
    count once within a table; ``difference`` is speed minus batch."""
    types = [schemas.ANTENNA_BYTES, schemas.APP_BYTES]
    batch = (_distinct_rows(hourly, types).where(F.col("id").isNotNull())
             .where(F.col("timestamp") == bucket_start("timestamp", HOUR))
             .groupBy("timestamp", "type", "id").agg(F.sum("value").alias("batch_value")))
    speed = (_distinct_rows(minutes, types).where(F.col("id").isNotNull())
             .groupBy(bucket_start("timestamp", HOUR).alias("timestamp"), "type", "id")
             .agg(F.sum("value").alias("speed_value")))
    return (batch.join(speed, on=["timestamp", "type", "id"], how="inner")
                 .select("timestamp", "id", "type", "batch_value", "speed_value",
                         (F.col("speed_value") - F.col("batch_value")).alias("difference")))


def resent_usage(messages: DataFrame, users: DataFrame) -> DataFrame:
    """Every over-quota report of broker records, with ``usage_once``, the usage
    when records of equal key and value count once, and ``still_over``, whether
    that is over the quota too. Only emails over a quota are looked at again."""
    def mail_totals(records: DataFrame) -> DataFrame:
        return hourly_metric(decode_messages(records), users, schemas.MAIL_BYTES)

    report = quota_violations(mail_totals(messages), users)
    once = (mail_totals(messages.where(F.col("value").isNotNull()).dropDuplicates(["key", "value"]))
            .select("timestamp", F.col("id").alias("email"), F.col("value").alias("usage_once")))
    return (report.join(once, on=["timestamp", "email"])
            .select("email", "usage", "quota", "timestamp", "usage_once", (F.col("usage_once") > F.col("quota")).alias("still_over")))
