"""Serving-side queries over the stored metric tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meterline import schemas
from meterline.functions.timecols import bucket_start

HOUR = 3600


def app_usage(minutes: DataFrame) -> DataFrame:
    """Total bytes per app over the stored one-minute windows, and the number
    of windows with a row for it. Identical rows (replays) count once; app
    names are compared exactly and a null app is its own row."""
    rows = (minutes.where(F.col("type") == schemas.APP_BYTES)
                   .select("timestamp", "id", "value").distinct())
    return rows.groupBy(F.col("id").alias("app")).agg(
        F.sum("value").alias("total_bytes"),
        F.countDistinct("timestamp").alias("windows"))


def lambda_view(hourly: DataFrame, minutes: DataFrame,
                types: tuple[str, ...] = (schemas.ANTENNA_BYTES, schemas.APP_BYTES)) -> DataFrame:
    """Hourly totals that prefer the batch layer and fall back to the speed
    layer. For each hour and type, the batch rows are used when the hourly
    table holds that type at the hour's start (source ``batch``); otherwise
    the speed layer's minutes of that hour are summed (source ``speed``).
    Identical rows count once within a table."""
    batch = (hourly.where(F.col("type").isin(*types))
                   .select(*schemas.METRIC.fieldNames()).distinct()
                   .where(F.col("timestamp") == bucket_start("timestamp", HOUR)))
    batch_totals = batch.groupBy("timestamp", "type", "id").agg(F.sum("value").alias("value"))
    covered = batch.select("timestamp", "type").distinct()
    speed = (minutes.where(F.col("type").isin(*types))
                    .select(*schemas.METRIC.fieldNames()).distinct()
                    .groupBy(bucket_start("timestamp", HOUR).alias("timestamp"), "type", "id")
                    .agg(F.sum("value").alias("value"))
                    .join(covered, on=["timestamp", "type"], how="left_anti"))
    cols = ["timestamp", "id", "value", "type"]
    return (batch_totals.select(*cols, F.lit("batch").alias("source"))
            .unionByName(speed.select(*cols, F.lit("speed").alias("source"))))


def serving_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored metric row of each table, tagged with its table name."""
    out = None
    for name, df in tables.items():
        d = df.select(F.lit(name).alias("table_name"), *schemas.METRIC.fieldNames())
        out = d if out is None else out.unionByName(d)
    return out
