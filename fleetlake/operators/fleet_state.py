"""The newest state of every vehicle, merged from any order of messages.

Per device and feed the state keeps the row with the greatest (timestamp, id). Taking the greatest is
the same in any order and any grouping, so late rows, repeats and replayed batches do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import EMERGENCY, VEHICLE, WEATHER, Feed

STATE_FEEDS = (VEHICLE, WEATHER, EMERGENCY)
_KEPT = ("vehicle", "weather", "emergency")


def _row_of(feed: Feed, *fields: str) -> Column:
    return F.when(F.col("topic") == feed.topic, F.struct("timestamp", "id", *fields))


def newest_rows(validated: DataFrame) -> DataFrame:
    """State of the devices in validated rows: ``deviceId`` and the newest row of each feed."""
    rows = validated.where("accepted").select(
        "deviceId", _row_of(VEHICLE, "latitude", "longitude", "speed").alias("vehicle"),
        _row_of(WEATHER, "weatherCondition", "temperature").alias("weather"),
        F.when(F.col("type").isNotNull(), _row_of(EMERGENCY, "incidentId", "type", "status")).alias("emergency"))
    return merged_state(rows)


def merged_state(states: DataFrame) -> DataFrame:
    """One state per device from several."""
    return states.groupBy("deviceId").agg(*[F.max(c).alias(c) for c in _KEPT])


def fleet_map(state: DataFrame) -> DataFrame:
    """What a fleet map shows: one row per device that has sent its position."""
    return state.where(F.col("vehicle").isNotNull()).select(
        "deviceId", F.col("vehicle.timestamp").alias("last_seen"), "vehicle.latitude", "vehicle.longitude",
        "vehicle.speed", "weather.weatherCondition", "weather.temperature", "emergency.incidentId",
        F.col("emergency.type").alias("incident_type"), F.col("emergency.status").alias("incident_status"))
