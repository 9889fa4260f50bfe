"""Decoding of raw usage messages, case by case."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from meterline.functions.decode import decode_value, is_json_object
from meterline.functions.timecols import bucket_start, calendar_parts
from meterline.operators.messages import decode_messages, undecodable_messages
from meterline.schemas import BROKER_RECORD

UTC = timezone.utc


def _records(spark, values):
    rows = [(None, v.encode() if v is not None else None, "antenna-usage", 0, i,
             datetime(2026, 3, 2, tzinfo=UTC), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, BROKER_RECORD)


def _decode(spark, values):
    out = decode_messages(_records(spark, values)).orderBy("offset")
    out = out.withColumn("t", F.unix_micros("timestamp")).drop("timestamp")
    return [r.asDict() for r in out.collect()]


def test_time_field_forms(spark):
    # Message bodies invented for the test, one per time encoding.
    rows = _decode(spark, [
        '{"timestamp": 1600528288, "bytes": 5}',
        '{"timestamp": "2020-09-19T17:11:28+02:00"}',
        '{"timestamp": "2020-09-19T15:11:28Z"}',
        '{"timestmap": 1600528288}',
        '{"timestmap": 1600528200, "timestamp": 1600528288}',
        '{"timestamp": "1600528288", "timestmap": 1600528288}',
        '{"timestamp": 1600528288.5, "id": "a"}',
        '{"timestamp": "1600528288", "id": "a"}',
        '{"timestamp": null, "id": "a"}',
        '{"id": "a"}',
        '{"timestamp": "2020-09-19T15:11:28", "id": "a"}',
    ])
    want = 1600528288 * 1_000_000
    assert [r["t"] for r in rows[:6]] == [want] * 6
    assert [r["t"] for r in rows[6:]] == [None] * 5
    assert all(r["id"] == "a" for r in rows[6:])


def test_epoch_milliseconds_land_far_ahead(spark):
    rows = _decode(spark, ['{"timestamp": 1600528288000}'])
    assert rows[0]["t"] == 1600528288000 * 1_000_000


def test_bytes_must_be_an_integer(spark):
    rows = _decode(spark, ['{"bytes": 12, "app": "X"}', '{"bytes": "12", "app": "X"}',
                           '{"bytes": 1.5, "app": "X"}', '{"bytes": 8173.0, "app": "X"}',
                           '{"bytes": null, "app": "X"}', '{"bytes": 99999999999999999999, "app": "X"}'])
    assert [r["bytes"] for r in rows] == [12, None, None, None, None, None]
    assert all(r["app"] == "X" for r in rows)


def test_text_fields_kept_exactly(spark):
    rows = _decode(spark, ['{"id": 7, "app": " vidstream", "antenna_id": "A-1"}',
                           '{"id": true, "app": {"x": 1}, "antenna_id": null}'])
    assert (rows[0]["id"], rows[0]["app"], rows[0]["antenna_id"]) == ("7", " vidstream", "A-1")
    assert (rows[1]["id"], rows[1]["app"], rows[1]["antenna_id"]) == (None, None, None)


def test_not_one_json_object_gives_all_null(spark):
    values = ['{"timestamp": 1600528288, "bytes": 1', '', None, 'PING keepalive', '[1, 2]', '42']
    rows = _decode(spark, values)
    fields = ["bytes", "t", "app", "id", "antenna_id"]
    assert all(r[f] is None for r in rows for f in fields)
    assert len(rows) == len(values)


def test_quarantine_lists_only_non_objects(spark):
    values = ['  {"bytes": 1}  ', '{"timestmap": "x", "bytes": "1"}', '{"bytes": 1',
              '', None, 'PING keepalive', '[1]']
    out = undecodable_messages(_records(spark, values))
    assert sorted(r.offset for r in out.collect()) == [2, 3, 4, 5, 6]
    assert out.columns == ["partition", "offset", "timestamp", "value"]


def test_one_whole_object_only(spark):
    # Made-up messages that are nearly, or oddly, one JSON object.
    whole = ['{"bytes":1,"id":"a"}', ' {"bytes":1, "id":"a"}\n', '{"cell":1,"bytes":1,"cell":2,"id":"a"}', '{"bytes":7,"bytes":1,"id":"a"}']
    broken = ['{"bytes":1,"id":"a"} trailing', '{"bytes":1}{"bytes":1}', '{"bytes":1},{"bytes":1}', '{"bytes":1},"end-of-value"', '[{"bytes":1}]',
              '"{}"', '{"bytes":1', "", "1", "null", "{'bytes':1}", '{"cell":1,"cell":2} x', '{"a":1,"a":2},{"b":1}']
    df = spark.createDataFrame([(v, v in whole) for v in whole + broken], "value string, whole boolean")
    for r in df.select("*", is_json_object("value").alias("found"), decode_value("value").alias("m")).collect():
        assert r.found == r.whole, r.value
        assert (r.m.bytes, r.m.id) == ((1, "a") if r.whole else (None, None)), r.value


def test_extreme_times_do_not_fail(spark):
    for seconds in (-2**63, 2**63 - 1, -9223372036854, 9223372036854):
        df = spark.createDataFrame([('{"timestamp":%d}' % seconds,)], "value string").select(decode_value("value").timestamp.alias("t"))
        r = df.select(F.unix_micros("t").alias("t"), F.unix_micros(bucket_start("t", 60)).alias("start"), *calendar_parts("t")).first()
        assert r.t == (seconds * 1_000_000 if abs(seconds) < 10**13 else None)
        assert (r.start is None) == (r.t is None)


def test_numbers_give_their_digits(spark):
    # Ids invented for the test; the first has more digits than a decimal holds.
    digits = ["12345678901234567890123456789012345678901", "-" + "9" * 60, "42", "12.25"]
    rows = _decode(spark, ['{"id": %s, "app": %s, "antenna_id": "x"}' % (d, d) for d in digits])
    assert [(r["id"], r["app"], r["antenna_id"]) for r in rows] == [(d, d, "x") for d in digits]
