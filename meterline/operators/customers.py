"""Customer and capacity analytics over the lake: sessions, daily history, forecasts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window, functions as F

from meterline.functions.timecols import bucket_start, parse_hour
from meterline.operators.hourly import HOUR

DAY = 86_400

# Columns that each level of the daily history groups by, besides the day.
LEVELS = {"antenna_app": ["antenna_id", "app"], "antenna": ["antenna_id"], "app": ["app"], "day": []}


def device_sessions(events: DataFrame, pause_seconds: int = 1_800) -> DataFrame:
    """How long each device uses the network at a stretch. Events of one device
    less than ``pause_seconds`` apart belong to one session.

    Two events in one slot of that length always do, so events are summed by slot
    first: only one row per device and slot is put in order, however busy a
    device is. Columns: ``id, started_at, ended_at, events, bytes, antennas``."""
    parts = (events.where(F.col("id").isNotNull() & F.col("timestamp").isNotNull())
             .groupBy("id", bucket_start("timestamp", pause_seconds).alias("slot"), "antenna_id")
             .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
                  F.count(F.lit(1)).alias("events"), F.sum("bytes").alias("bytes")))
    order = Window.partitionBy("id").orderBy("slot")
    slots = parts.groupBy("id", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    paused = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order)) >= pause_seconds * 1_000_000
    opened = slots.withColumn("opened", F.when(F.coalesce(paused, F.lit(True)), F.col("first")))
    sessions = opened.select("id", "slot", F.max("opened").over(order).alias("started_at"))
    return (parts.join(sessions, on=["id", "slot"]).groupBy("id", "started_at")
            .agg(F.max("last").alias("ended_at"), F.sum("events").alias("events"), F.sum("bytes").alias("bytes"),
                 F.count_distinct("antenna_id").alias("antennas")))


def daily_history(events: DataFrame, users: DataFrame) -> DataFrame:
    """Traffic, events and active devices of registered users by UTC day, at the
    levels of :data:`LEVELS`. An event counts once for each of its user rows; a
    null antenna or app is a group of its own. Columns: ``timestamp, level,
    antenna_id, app, bytes, events, devices``."""
    rows = users.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("rows"))
    daily = (events.where(F.col("timestamp").isNotNull() & F.col("id").isNotNull())
             .groupBy(bucket_start("timestamp", DAY).alias("timestamp"), "antenna_id", "app", "id")
             .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("events"))
             .join(rows.hint("shuffle_hash"), on="id"))
    # A device counts in the first of its rows in each group, so that no level has to hold all devices.
    device = ["id", "timestamp"]
    first = {"antenna_app": F.lit(True)} | {
        name: F.row_number().over(Window.partitionBy(*device, *keys).orderBy(*[c for c in ("antenna_id", "app") if c not in keys])) == 1
        for name, keys in LEVELS.items() if name != "antenna_app"}
    marked = daily.select("timestamp", "antenna_id", "app", (F.col("bytes") * F.col("rows")).alias("bytes"),
                          (F.col("events") * F.col("rows")).alias("events"), *[c.alias(f"first_{name}") for name, c in first.items()])
    level = F.explode(F.array(*[
        F.struct(F.lit(name).alias("level"), *[(F.col(c) if c in keys else F.lit(None).cast("string")).alias(c)
                                               for c in ("antenna_id", "app")], F.col(f"first_{name}").alias("first"))
        for name, keys in LEVELS.items()]))
    return (marked.select("timestamp", "bytes", "events", level.alias("k")).select("timestamp", "bytes", "events", "k.*")
            .groupBy("timestamp", "level", "antenna_id", "app")
            .agg(F.sum("bytes").alias("bytes"), F.sum("events").alias("events"), F.count_if("first").alias("devices")))


def _expected_loads(loads: DataFrame, antennas: DataFrame, day: datetime, history_days: int) -> DataFrame:
    """Two forecasts for each antenna and hour of ``day``: ``own``, the mean load
    of the antenna at that hour, and ``shared``, its mean daily load spread over
    the day as that of all antennas is."""
    recent = loads.where((F.col("hour") < F.lit(day)) & (F.col("hour") >= F.lit(day - timedelta(days=history_days))))
    recent = recent.withColumn("of_day", (F.unix_seconds("hour") % DAY / HOUR).cast("int"))
    days = recent.agg(F.greatest(F.count_distinct(F.to_date(F.timestamp_seconds(F.unix_seconds("hour")))), F.lit(1)).alias("days"))
    by_hour = recent.groupBy("of_day").agg(F.sum("load").alias("all_at"))
    total = by_hour.agg(F.sum("all_at").alias("all"))
    own = recent.groupBy("antenna_id", "of_day").agg(F.sum("load").alias("at"))
    level = recent.groupBy("antenna_id").agg(F.sum("load").alias("level"))
    grid = antennas.select("antenna_id", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("of_day"))
    return (grid.join(own, ["antenna_id", "of_day"], "left").join(level, "antenna_id", "left").join(by_hour, "of_day", "left")
            .join(F.broadcast(days.join(total)))  # one row each
            .select("antenna_id", "of_day", F.coalesce(F.col("at") / F.col("days"), F.lit(0.0)).alias("own"),
                    F.coalesce(F.col("level") / F.col("days") * F.col("all_at") / F.nullif("all", F.lit(0)), F.lit(0.0)).alias("shared")))


def forecast_loads(events: DataFrame, day: str | datetime, history_days: int = 28) -> tuple[DataFrame, dict[float, float]]:
    """Forecast each antenna's bytes for the 24 hours of ``day`` from what came
    before, and the error measured for it.

    The forecast mixes an antenna's own hours, which are noisy, with the daily
    curve that all antennas share. Each mix is first tried on the day before
    ``day`` with only earlier history; the one with the smallest mean absolute
    error is used. Returns rows ``timestamp, id, value`` for every antenna seen
    before ``day``, and the mean absolute error of each mix on the trial day."""
    day = parse_hour(day)
    loads = (events.where(F.col("antenna_id").isNotNull() & (F.col("timestamp") < F.lit(day)))
             .groupBy("antenna_id", bucket_start("timestamp", HOUR).alias("hour"))
             .agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("load"))).checkpoint()
    antennas, trial_day = loads.select("antenna_id").distinct(), day - timedelta(days=1)
    real = loads.where(F.col("hour") >= F.lit(trial_day)).select(
        "antenna_id", (F.unix_seconds("hour") % DAY / HOUR).cast("int").alias("of_day"), "load")
    trial = _expected_loads(loads, antennas, trial_day, history_days).join(real, ["antenna_id", "of_day"], "left")
    mixes = [0.0, 0.25, 0.5, 0.75, 1.0]
    missed = trial.agg(*[F.avg(F.abs(F.col("own") * m + F.col("shared") * (1 - m) - F.coalesce("load", F.lit(0)))).alias(str(i))
                         for i, m in enumerate(mixes)]).first()
    errors = {m: e if e is not None else 0.0 for m, e in zip(mixes, missed)}
    best = min(errors, key=errors.get)
    value = F.greatest(F.col("own") * best + F.col("shared") * (1 - best), F.lit(0.0))
    forecast = _expected_loads(loads, antennas, day, history_days).select(
        F.timestamp_seconds(F.lit(int(day.timestamp())) + F.col("of_day") * HOUR).alias("timestamp"),
        F.col("antenna_id").alias("id"), value.alias("value"))
    return forecast, errors
