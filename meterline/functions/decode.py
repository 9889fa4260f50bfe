"""Decoding of raw usage messages.

A message is one UTF-8 JSON object with the fields ``timestamp`` (documented
as ``timestmap``), ``bytes``, ``app``, ``id`` and ``antenna_id``. Messages
arrive dirty, so each field is read by the JSON type it was sent with:

- time: a JSON integer is that many epoch seconds, however absurd; an
  ISO-8601 string with a UTC offset is that instant; anything else (quoted
  digits, fractions, null, missing) is null. ``timestamp`` wins over
  ``timestmap`` when it gives a time.
- bytes: a JSON integer, else null.
- id, antenna_id, app: a JSON string exactly as sent; a JSON number gives its
  digits; anything else is null.
- a value that is not one whole JSON object gives all five fields null.

The value is parsed once into a VARIANT, which keeps the JSON type of every
field, so everything stays inside Spark's generated code (no Python UDF).
:func:`decode_frame` parses in one projection and types the fields in a
generator above it: a later filter on a decoded field (say, the time) then
applies to the generator's output instead of being pushed down and parsing
the JSON a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Largest whole number of seconds whose microseconds still fit in a long.
_MAX_EPOCH_SECONDS = 9_223_372_036_854

# ISO-8601 date-time with a mandatory offset (Z, +hh:mm, +hhmm or +hh).
_ISO_WITH_OFFSET = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
)

_FIELDS = "struct<timestamp variant, timestmap variant, bytes variant, " \
          "id variant, app variant, antenna_id variant>"
_NUMERIC = ("BIGINT", "DOUBLE", "FLOAT")

# Standard JSON, for Spark's JSON reader.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END = "end-of-value"


def _json_type(field: Column) -> Column:
    return F.schema_of_variant(field)


def _as_time(field: Column) -> Column:
    kind = _json_type(field)
    seconds = F.try_variant_get(field, "$", "bigint")
    text = F.try_variant_get(field, "$", "string")
    from_int = F.when(seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS),
                      F.timestamp_seconds(seconds))
    from_text = F.when(text.rlike(_ISO_WITH_OFFSET), F.try_to_timestamp(text))
    return (F.when(kind == "BIGINT", from_int)
             .when(kind == "STRING", from_text))


def _as_text(message: Column, name: str, text: Column) -> Column:
    """Field ``name`` as text. A variant rounds integers of more than 38 digits
    to a double; their digits are read from the message's text."""
    field = message[name]
    kind = _json_type(field)
    is_number = kind.isin(*_NUMERIC) | kind.startswith("DECIMAL")
    return (F.when(kind == "DOUBLE", F.from_json(text, f"{name} string", _STRICT)[name])
             .when((kind == "STRING") | is_number, F.try_variant_get(field, "$", "string")))


def _as_integer(field: Column) -> Column:
    return F.when(_json_type(field) == "BIGINT", F.try_variant_get(field, "$", "bigint"))


def parsed_fields(value: Column | str) -> Column:
    """The message's fields as variants; null unless the value is a JSON object."""
    raw = F.col(value) if isinstance(value, str) else value
    text = raw.cast("string")
    # In an array with an end marker, trailing text or a second object shows.
    closed = F.concat(F.lit("["), text, F.lit(f',"{_END}"]'))
    parsed = F.try_parse_json(closed)
    is_whole = (F.try_variant_get(parsed, "$[1]", "string") == _END) & F.try_variant_get(parsed, "$[2]", "string").isNull()
    fields = F.when(is_whole, F.try_variant_get(parsed, "$[0]", _FIELDS))
    # The variant parser refuses an object that repeats a key. The JSON reader
    # takes the last one; it is asked only where the first parse gave nothing.
    parts = F.from_json(closed, "array<string>", _STRICT)
    is_object = F.startswith(F.ltrim(text, F.lit(" \t\r\n")), F.lit("{"))
    repeats = F.when(is_object & (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == _END), F.from_json(text, _FIELDS, _STRICT))
    return F.coalesce(fields, repeats)


def is_json_object(value: Column | str) -> Column:
    """True when the binary or text value is one whole JSON object
    (surrounding white space allowed)."""
    return parsed_fields(value).isNotNull()


def _typed(m: Column, text: Column) -> Column:
    return F.struct(
        _as_integer(m["bytes"]).alias("bytes"),
        F.coalesce(_as_time(m["timestamp"]), _as_time(m["timestmap"])).alias("timestamp"),
        _as_text(m, "app", text).alias("app"),
        _as_text(m, "id", text).alias("id"),
        _as_text(m, "antenna_id", text).alias("antenna_id"),
    )


def decode_value(value: Column | str) -> Column:
    """Struct ``<bytes, timestamp, app, id, antenna_id>`` of a raw message."""
    raw = F.col(value) if isinstance(value, str) else value
    return _typed(parsed_fields(value), raw.cast("string"))


def decode_frame(df: DataFrame, value: str, keep: list[Column | str]) -> DataFrame:
    """``keep`` columns of ``df`` plus the five decoded fields of ``value``
    (each JSON value parsed exactly once per row)."""
    parsed = df.select(*keep, F.col(value).cast("string").alias("_text"), parsed_fields(value).alias("_message"))
    kept = [c for c in parsed.columns if c not in ("_text", "_message")]
    return parsed.select(*kept, F.inline(F.array(_typed(F.col("_message"), F.col("_text")))))
