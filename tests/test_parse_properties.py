"""Property test: the strict raw parse agrees with Python's json module on generated values."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlake.feeds import VEHICLE, WEATHER
from fleetlake.functions.json_codec import read_raw_records
from tests.test_tables import normalise, python_raw

scalars = st.one_of(
    st.none(), st.booleans(), st.integers(-3_000_000_000, 3_000_000_000),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(max_size=8),
    st.sampled_from(["2025-11-18T10:00:00", "2025-11-18T10:00:00.5", "2025-11-18T10:00:00.123456",
                     "nope", "1970-01-01T00:00:00", "2025-13-40T99:00:00"]),
)
values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=3), max_leaves=4)
keys = st.sampled_from(["id", "deviceId", "timestamp", "location", "speed", "year", "Year", "make",
                        "temperature", "humidity", "windSpeed", "other"])
objects = st.dictionaries(keys, values, max_size=8)


@st.composite
def message(draw):
    doc = json.dumps(draw(objects), separators=draw(st.sampled_from([(",", ":"), (", ", ": ")])),
                     ensure_ascii=draw(st.booleans()))
    mangle = draw(st.sampled_from(["none"] * 6 + ["trailing", "array", "truncate", "bytes", "empty"]))
    if mangle == "trailing":
        doc += draw(st.sampled_from([" x", "{}", "]", " "]))
    elif mangle == "array":
        doc = f"[{doc}]"
    elif mangle == "truncate":
        doc = doc[: max(0, len(doc) - 1)]
    elif mangle == "empty":
        doc = ""
    raw = doc.encode("utf-8")
    if mangle == "bytes":
        raw = raw[:1] + b"\xff" + raw[1:]
    return raw


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(message(), min_size=150, max_size=150))
def test_raw_parse_matches_python(spark, batch):
    df = spark.createDataFrame([(bytearray(b),) for b in batch], "value binary")
    for feed in (VEHICLE, WEATHER):
        got = [normalise(tuple(r), feed) for r in read_raw_records(df, feed.raw).collect()]
        want = [normalise(python_raw(b, feed), feed) for b in batch]
        assert sorted(got) == sorted(want)


feed_keys = st.sampled_from(["id", "deviceId", "timestamp", "location", "speed", "incidentId", "type", "status",
                             "temperature", "humidity", "weatherCondition", "precipitation", "windSpeed",
                             "airQualityIndex", "cameraId"])
feed_values = st.one_of(
    values,
    st.sampled_from([" Police", "None", "Fire", "Active", "Resolved", "Rain", "Hail", "2025-11-18T10:00:00"]),
    st.lists(st.floats(-200, 200, allow_nan=False), min_size=0, max_size=3),
    st.integers(-10, 600), st.floats(-10, 600, allow_nan=False),
)
feed_objects = st.dictionaries(feed_keys, feed_values, max_size=10)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(feed_objects, min_size=150, max_size=150))
def test_validation_reasons_match_python(spark, docs):
    from fleetlake.feeds import EMERGENCY, GPS
    from fleetlake.operators.curate import validate_feed
    from tests.helpers import envelope
    from tests.test_tables import python_reasons
    raw = [json.dumps(d).encode("utf-8") for d in docs]
    for feed in (VEHICLE, WEATHER, EMERGENCY, GPS):
        df = envelope(spark, [(feed.topic, b) for b in raw])
        got = [list(r["reasons"]) for r in validate_feed(df, feed).orderBy("offset").collect()]
        want = [python_reasons(b, feed) for b in raw]
        assert got == want, feed.name
