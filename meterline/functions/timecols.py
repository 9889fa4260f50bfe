"""UTC time arithmetic that does not depend on the session time zone.

Buckets and calendar parts are computed from epoch microseconds, so a job
gives the same hours whatever ``spark.sql.session.timeZone`` a caller set,
and far-future times (epoch milliseconds read as seconds) keep their own
calendar values instead of failing.
"""

from __future__ import annotations

from datetime import datetime, timezone
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from meterline.schemas import CALENDAR_COLUMNS

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned, half-open bucket of ``seconds`` holding ``ts``.

    The very first bucket starts before the earliest time that Spark can hold;
    it is given that earliest time instead."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    size = F.lit(seconds * _MICROS_PER_SECOND)
    start = F.coalesce(F.try_subtract(micros, F.pmod(micros, size)), F.lit(-2**63))
    return F.timestamp_micros(F.when(micros.isNotNull(), start))


def calendar_parts(ts: Column | str) -> list[Column]:
    """UTC year, month, day of month and hour of ``ts``; all null for a null time."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    day = F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))
    hour = F.floor(F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(3600 * _MICROS_PER_SECOND))
    return [
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        hour.cast("int").alias("hour"),
    ]


def with_calendar(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """``df`` plus (or with replaced) lake partition columns derived from ``ts``."""
    parts = calendar_parts(ts)
    return df.withColumns(dict(zip(CALENDAR_COLUMNS, parts)))


def parse_hour(hour: str | datetime) -> datetime:
    """The UTC hour named by an ISO-8601 string or datetime.

    Any UTC offset is converted (``2026-02-26T20:00:00+01:00`` is 19:00 UTC);
    a value without an offset is taken as UTC. Minutes and seconds must be 0.
    """
    if isinstance(hour, str):
        hour = datetime.fromisoformat(hour.replace("Z", "+00:00"))
    if hour.tzinfo is None:
        hour = hour.replace(tzinfo=timezone.utc)
    hour = hour.astimezone(timezone.utc)
    if (hour.minute, hour.second, hour.microsecond) != (0, 0, 0):
        raise ValueError(f"not the start of an hour: {hour.isoformat()}")
    return hour


def hour_parts(hour: str | datetime) -> dict[str, int]:
    """The lake partition values of one UTC hour."""
    h = parse_hour(hour)
    return {"year": h.year, "month": h.month, "day": h.day, "hour": h.hour}


def _epoch_seconds(ts: datetime) -> int:
    return int((ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)).timestamp())


def hours_frame(spark: SparkSession, hours: DataFrame | Iterable[datetime]) -> DataFrame:
    """``hours`` as a DataFrame with one ``timestamp`` column."""
    if isinstance(hours, DataFrame):
        return hours.select("timestamp")
    seconds = spark.createDataFrame([(_epoch_seconds(h),) for h in hours], "s bigint")
    return seconds.select(F.timestamp_seconds("s").alias("timestamp"))


def at_hours(df: DataFrame, hours: DataFrame | Iterable[datetime]) -> DataFrame:
    """The rows of ``df`` whose ``timestamp`` is exactly one of ``hours``."""
    if isinstance(hours, DataFrame):
        return df.join(hours.select("timestamp"), on="timestamp", how="left_semi").select(*df.columns)
    return df.where(F.col("timestamp").isin([F.timestamp_seconds(F.lit(_epoch_seconds(h))) for h in hours]))
