"""Strict JSON parsing of message values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.feeds import VEHICLE, WEATHER
from fleetlake.functions.json_codec import encode_json, parse_object, read_raw_records

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("speed", T.DoubleType()),
                       T.StructField("ts", T.TimestampType())])


def parse(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r["p"] for r in df.select(parse_object(F.col("v"), SCHEMA).alias("p")).collect()]


def test_non_objects_are_null(spark):
    bad = ['[{"id":"a"}]', '{"id":"a"} x', '{"id":"a"}{"id":"b"}', '{"id":"a"', "", None, '"text"',
           "{'id':'a'}", '{"id":"a",}', 'null', '{"id":"a"}]  , [']
    assert parse(spark, bad) == [None] * len(bad)


def test_objects_parse_and_mistyped_field_is_null_alone(spark):
    rows = parse(spark, ['  {"id":"a","speed":"fast","ts":"2025-11-18T00:00:00"}  ', '{}',
                         '{"id": 3.10, "speed": 12, "ts": "nope", "extra": [1]}'])
    assert rows[0] == (("a", None, dt.datetime(2025, 11, 18)))
    assert rows[1] == (None, None, None)
    # A string column takes any JSON value as its text.
    assert rows[2]["id"] == "3.1" and rows[2]["speed"] == 12.0 and rows[2]["ts"] is None


def test_only_text_is_a_time(spark):
    texts = ['5', '1763424000', '1.5e9', 'true', '"5"', '"2025-11-18"', '"2025-11-18 01:02:03"', '"2025-11-18T01:02:03.5"',
             '"2025-11-18T01:02:03+01:00"', '"2025-13-18T01:02:03"']
    day = dt.datetime(2025, 11, 18)
    got = [r["ts"] for r in parse(spark, ['{"id":"a","ts":%s}' % t for t in texts])]
    assert got == [None] * 5 + [day, day.replace(hour=1, minute=2, second=3), day.replace(
        hour=1, minute=2, second=3, microsecond=500_000), day.replace(hour=0, minute=2, second=3), None]


def test_times_are_local_to_the_given_zone(spark):
    for text in ("2025-07-01T12:00:00", "2025-07-01 12:00:00"):
        row = spark.range(1).select(parse_object(F.lit('{"ts":"%s"}' % text), SCHEMA, "Europe/London").alias("r")).first()["r"]
        assert row["ts"] == dt.datetime(2025, 7, 1, 11)


def test_invalid_utf8_gives_row_of_nulls(spark):
    df = spark.createDataFrame([(bytearray(b'{"id": "\xff\xfe"}'),), (bytearray(b'{"id": "ok"}'),)],
                               "value binary")
    rows = read_raw_records(df, VEHICLE.raw).collect()
    assert rows[0]["id"] is None and rows[1]["id"] == "ok"


def test_raw_vehicle_loses_capital_year_and_keeps_location_text(spark):
    # Base vehicle message, made up for the test.
    msg = ('{"id": "v-1", "deviceId": "dev-1", "timestamp": "2024-01-18T09:00:30.123456", '
           '"location": [51.5172, -0.1454], "speed": 20.5, "Year": 2024, "fuelType": "Hybrid"}')
    df = spark.createDataFrame([(bytearray(msg.encode()),)], "value binary")
    row = read_raw_records(df, VEHICLE.raw).first()
    assert row["year"] is None
    assert row["location"] == "[51.5172,-0.1454]"
    assert row["timestamp"] == dt.datetime(2024, 1, 18, 9, 0, 30, 123456)


def test_weather_humidity_as_text_or_fraction_is_null(spark):
    vals = ['{"id":"w","humidity":1.5}', '{"id":"w","humidity":"7"}', '{"id":"w","humidity":7}']
    df = spark.createDataFrame([(bytearray(v.encode()),) for v in vals], "value binary")
    assert [r["humidity"] for r in read_raw_records(df, WEATHER.raw).collect()] == [None, None, 7]


def test_encode_then_parse_round_trips(spark):
    rows = [("v-1", "dev-1", dt.datetime(2025, 11, 18, 0, 0, 0, 1), "[51.5,-0.1]", 33.49, None, "Acme",
             None, 2021, "LPG"),
            (None, None, None, None, None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, VEHICLE.raw)
    back = read_raw_records(df.select(encode_json(df)), VEHICLE.raw)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
