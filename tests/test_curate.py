"""Curation repairs and validation reasons, on made-up messages."""

from __future__ import annotations

from fleetlake.feeds import EMERGENCY, VEHICLE, WEATHER
from fleetlake.operators.curate import curated_rows, quarantined_rows, validate_feed, validation_summary
from tests.helpers import envelope

BASE = ('{"id": "v-1", "deviceId": "dev-1", "timestamp": "2024-01-18T09:00:30.123456", '
        '"location": [51.5172, -0.1454], "speed": 20.5, "direction": "North-East", "make": "Acme", '
        '"model": "A1", "Year": 2024, "fuelType": "Hybrid"}')


def reasons_of(spark, feed, values):
    v = validate_feed(envelope(spark, [(feed.topic, x) for x in values]), feed)
    return [r["reasons"] for r in v.orderBy("offset").collect()], v


def test_vehicle_repairs_and_reasons(spark):
    values = [
        BASE,
        BASE.replace('"Year"', '"year"'),
        BASE.replace(".123456", ""),
        BASE.replace('"speed": 20.5', '"speed": 20.5, "unknown": 1'),
        "{bad", "{}", "", None,
        BASE.replace("2024-01-18T09:00:30.123456", "nope"),
        BASE.replace("[51.5172, -0.1454]", "[51.5]"),
        BASE.replace('"speed": 20.5', '"speed": 50'),
        BASE.replace('"speed": 20.5', '"speed": "20.5"'),
    ]
    reasons, v = reasons_of(spark, VEHICLE, values)
    assert reasons[:4] == [[], [], [], []]
    assert reasons[4] == ["unparseable"]
    assert reasons[5] == ["bad_location", "bad_speed", "bad_timestamp", "missing_device", "missing_id"]
    assert reasons[6] == ["unparseable"] and reasons[7] == ["unparseable"]
    assert reasons[8] == ["bad_timestamp"]
    assert reasons[9] == ["bad_location"]
    assert reasons[10] == ["bad_speed"] and reasons[11] == ["bad_speed"]
    kept = curated_rows(v, VEHICLE).collect()
    assert [r["year"] for r in kept] == [2024] * 4
    assert kept[0]["latitude"] == 51.5172 and kept[0]["longitude"] == -0.1454
    # Law: curated plus quarantined rows equal the input.
    assert curated_rows(v, VEHICLE).count() + quarantined_rows(v).count() == len(values)


def test_weather_and_emergency_rules(spark):
    w = ('{"id": "w", "deviceId": "d", "timestamp": "2024-01-18T09:00:00", "location": [51.5, -0.1], '
         '"temperature": 3.10, "weatherCondition": "Rain", "precipitation": 1, "windSpeed": 2, '
         '"humidity": 7, "airQualityIndex": 10}')
    reasons, v = reasons_of(spark, WEATHER, [w, w.replace('"humidity": 7', '"humidity": 1.5'),
                                             w.replace('"Rain"', '"Hail"')])
    assert reasons == [[], ["bad_humidity"], ["bad_weatherCondition"]]
    assert curated_rows(v, WEATHER).first()["temperature"] == 3.1
    e = ('{"id": "e", "deviceId": "d", "incidentId": "i", "type": " Police", "timestamp": "2024-01-18T09:00:00", '
         '"location": [51.5, -0.1], "status": "Active", "description": "x"}')
    reasons, v = reasons_of(spark, EMERGENCY, [e, e.replace('" Police"', '"None"'),
                                               e.replace('"Active"', '"Open"')])
    assert reasons == [[], [], ["bad_status"]]
    assert [r["type"] for r in curated_rows(v, EMERGENCY).orderBy("id").collect()] == ["Police", None]


def test_validation_summary_counts_each_reason(spark):
    _, v = reasons_of(spark, VEHICLE, ["{}", "{}", BASE.replace('"speed": 20.5', '"speed": 99')])
    got = {(r["reason"], r["messages"]) for r in validation_summary(quarantined_rows(v)).collect()}
    assert ("missing_id", 2) in got and ("bad_speed", 3) in got
