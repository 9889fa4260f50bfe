"""Decoding and quarantine of raw broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from meterline.functions.decode import decode_frame, is_json_object


def decode_messages(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """One typed event per broker record (copies included), next to the
    record columns in ``keep``. A ``broker_timestamp`` may be kept by naming
    ``timestamp`` in ``keep``; it is renamed to avoid the event time."""
    cols = [F.col(c).alias("broker_timestamp" if c == "timestamp" else c) for c in keep]
    return decode_frame(messages, "value", cols)


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Records whose value is null, empty or not one whole JSON object, kept
    raw for inspection. Valid objects with wrong fields are not listed."""
    return (messages.where(~F.coalesce(is_json_object("value"), F.lit(False)))
                    .select("partition", "offset", "timestamp", "value"))
