"""Spark's decoding against a plain-Python decoder of the same rules, on
generated messages (valid, misspelt, mistyped and broken)."""

import json
import re
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from meterline.operators.messages import decode_messages
from meterline.schemas import BROKER_RECORD

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
                 r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")


def _time(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v * 1_000_000 if abs(v) <= 9_223_372_036_854 else None
    if isinstance(v, str) and ISO.match(v):
        return int(datetime.fromisoformat(v.replace("Z", "+00:00")).timestamp() * 1_000_000)
    return None


def _text(v):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    return v if isinstance(v, str) else None


def expected(raw):
    """Reference decoding in plain Python (numbers as ids are left out of
    the generator, since their text form is engine-specific)."""
    try:
        obj = json.loads(raw)
    except (ValueError, TypeError):
        obj = None
    if not isinstance(obj, dict):
        return (None, None, None, None, None)
    t = _time(obj.get("timestamp"))
    if t is None:
        t = _time(obj.get("timestmap"))
    b = obj.get("bytes")
    b = b if isinstance(b, int) and not isinstance(b, bool) and -2**63 <= b < 2**63 else None
    return (b, t, _text(obj.get("app")), _text(obj.get("id")), _text(obj.get("antenna_id")))


iso_times = st.datetimes(min_value=datetime(2000, 1, 1), max_value=datetime(2100, 1, 1),
                         timezones=st.just(timezone.utc)).map(lambda d: d.replace(microsecond=0).isoformat())
times = st.one_of(st.integers(-10**13, 10**13), iso_times, st.floats(allow_nan=False, allow_infinity=False),
                  st.text(max_size=12), st.none(), st.booleans())
texts = st.one_of(st.text(max_size=10), st.none(), st.booleans(), st.lists(st.integers(), max_size=2))
field_values = {"timestamp": times, "timestmap": times,
                "bytes": st.one_of(st.integers(-10**20, 10**20), st.floats(allow_nan=False, allow_infinity=False),
                                   st.text(max_size=6), st.none()),
                "app": texts, "id": texts, "antenna_id": texts, "cell": st.text(max_size=30)}
objects = st.dictionaries(st.sampled_from(sorted(field_values)), st.none(), max_size=7).flatmap(
    lambda keys: st.fixed_dictionaries({k: field_values[k] for k in keys}))
messages = st.one_of(objects.map(json.dumps),
                     objects.map(lambda o: json.dumps(o)[:-1]),
                     st.text(max_size=20))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(messages, min_size=50, max_size=80))
def test_decoding_matches_plain_python(spark, batch):
    rows = [(None, m.encode(), "antenna-usage", 0, i, datetime(2026, 3, 2, tzinfo=timezone.utc), 0)
            for i, m in enumerate(batch)]
    out = (decode_messages(spark.createDataFrame(rows, BROKER_RECORD))
           .select("offset", "bytes", F.unix_micros("timestamp").alias("t"), "app", "id", "antenna_id")
           .orderBy("offset").collect())
    for r in out:
        assert (r.bytes, r.t, r.app, r.id, r.antenna_id) == expected(batch[r.offset]), batch[r.offset]
