"""Readers for the Parquet tables of a data folder (one ``<name>.parquet`` each)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_lake_table(spark: SparkSession, root: str) -> DataFrame:
    """The landed lake events (``usage_lake``) with the lake's column order."""
    return read_table(spark, root, "usage_lake").select(*schemas.LAKE_ROW.fieldNames())


def read_users(spark: SparkSession, root: str, name: str = "user_metadata") -> DataFrame:
    """User records (``user_metadata`` or ``user_arrivals``)."""
    return read_table(spark, root, name).select(*schemas.USER.fieldNames())


def read_metric_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored metric table (``bytes_hourly`` or ``bytes_stream``)."""
    return read_table(spark, root, name).select(*schemas.METRIC.fieldNames())


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """The usage topic's broker records (``antenna_messages``) as a batch.

    Spark splits the files into tasks by size, but never a row group. Where a
    topic is stored as few large row groups, set ``meterline.topic.tasks`` in
    the session: the records are then dealt over that many tasks before
    decoding, at the price of a shuffle."""
    records = read_table(spark, root, "antenna_messages").select(*schemas.BROKER_RECORD.fieldNames())
    tasks = spark.conf.get("meterline.topic.tasks", None)
    return records.repartition(int(tasks)) if tasks else records
