"""Warnings for vehicles near an active emergency.

Fixes meet reports by place and time, which no equality join expresses. Space is cut into cubes
around the Earth's centre, so poles and the date line need no special case, and time into slots. A
report lies in one cube and slot, and a fix is copied into the few whose reports it can meet, so each
pair meets once and the join runs on equal keys.

In a fleet that grows on the same roads, warnings grow with its square. Those of one report come
together in its cube, so only incidents with reports in several cubes or slots need another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import EARTH_RADIUS_KM
from fleetlake.functions.geo import haversine_km

REACH_KM = 1.0
WARN_SECONDS = 1800
_CELL = ["_x", "_y", "_z", "_slot"]


def _axes(latitude: Column, longitude: Column) -> dict[str, Column]:
    """The position in kilometres from the Earth's centre."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return {"_x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM, "_y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM,
            "_z": F.sin(lat) * EARTH_RADIUS_KM}


def proximity_alerts(reports: DataFrame, fixes: DataFrame, reach_km: float = REACH_KM,
                     seconds: int = WARN_SECONDS) -> DataFrame:
    """``incidentId, deviceId, warned_at, nearest_km`` for every vehicle that came within
    ``reach_km`` of another vehicle's report of the incident, at most ``seconds`` after it."""
    edge, slot, wait = 4 * reach_km, 2 * seconds * 1_000_000, seconds * 1_000_000
    # A straight line is never longer than the way along the surface; the rest is for rounding.
    reach = reach_km * 1.000001
    near = reports.select("incidentId", F.col("deviceId").alias("_reporter"), F.col("timestamp").alias("_reported"),
                          F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
                          F.floor(F.unix_micros("timestamp") / slot).alias("_slot"),
                          *[F.floor(at / edge).alias(name)
                            for name, at in _axes(F.col("latitude"), F.col("longitude")).items()])
    home = F.struct(*_CELL)
    near = near.join(near.groupBy("incidentId").agg((F.min(home) != F.max(home)).alias("_spread")), "incidentId")
    placed = fixes.select("deviceId", "timestamp", "latitude", "longitude")
    for name, at in _axes(F.col("latitude"), F.col("longitude")).items():
        placed = placed.withColumn(name, F.explode(F.sequence(F.floor((at - reach) / edge), F.floor((at + reach) / edge))))
    at = F.unix_micros("timestamp")
    placed = placed.withColumn("_slot", F.explode(F.sequence(F.floor((at - wait) / slot), F.floor(at / slot))))
    km = haversine_km(F.col("_lat"), F.col("_lon"), F.col("latitude"), F.col("longitude"))

    def warned(some: DataFrame) -> DataFrame:
        # A merge join keeps each cube in one partition, so that this grouping moves no rows.
        return (placed.join(some.hint("merge"), _CELL)
                .where((F.col("deviceId") != F.col("_reporter")) & (at - F.unix_micros("_reported")).between(0, wait))
                .withColumn("_km", km).where(F.col("_km") <= reach_km)
                .groupBy(*_CELL, "incidentId", "deviceId")
                .agg(F.min("timestamp").alias("warned_at"), F.min("_km").alias("nearest_km")).drop(*_CELL))

    spread = warned(near.where("_spread")).groupBy("incidentId", "deviceId").agg(
        F.min("warned_at").alias("warned_at"), F.min("nearest_km").alias("nearest_km"))
    return warned(near.where("not _spread")).unionByName(spread)
