"""Enrichment of events with the user store (inner join on the device id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

USER_COLUMNS = ["name", "email", "quota"]


def enrich_events(events: DataFrame, users: DataFrame) -> DataFrame:
    """Events joined to the user rows whose ``id`` equals the event ``id``.

    The match is exact (case-sensitive, no trimming). Events with a null or
    unknown id drop out; a user id stored twice repeats its events, and
    repeated events stay repeated. Output columns: the event's columns
    without ``id``, then ``id``, ``name``, ``email`` and ``quota``.

    Spark plans the join: the user side is broadcast when its measured size is
    under the broadcast threshold, otherwise both sides are shuffled on ``id``
    and adaptive execution splits skewed partitions.
    """
    u = users.select("id", *USER_COLUMNS).where(F.col("id").isNotNull())
    e = events.where(F.col("id").isNotNull())
    event_cols = [c for c in events.columns if c != "id"]
    return e.join(u, on="id", how="inner").select(*event_cols, "id", *USER_COLUMNS)
