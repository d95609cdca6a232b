"""Tracks reduced to the points that a map needs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.geo import has_arrived
from fleetlake.operators.movement import with_previous

#: Kilometres per degree of latitude and of longitude along the routes, and how far the line may move.
KM_NORTH, KM_EAST, TOLERANCE_KM = 111.2, 68.5, 0.1


def kept_points(north: np.ndarray, east: np.ndarray, tolerance: float) -> np.ndarray:
    """Which points of a line stay so that no other one is farther than ``tolerance`` from it.

    Between two kept points the farthest one is kept too, if it is beyond the tolerance, and both stretches are treated alike.
    """
    kept = np.zeros(len(north), bool)
    kept[[0, -1]] = True
    stretches = [(0, len(north) - 1)]
    while stretches:
        a, b = stretches.pop()
        if b - a < 2:
            continue
        dn, de = north[b] - north[a], east[b] - east[a]
        n, e = north[a + 1:b] - north[a], east[a + 1:b] - east[a]
        length = dn * dn + de * de
        along = np.clip((n * dn + e * de) / length, 0, 1) if length else np.zeros(len(n))
        distance = np.hypot(n - along * dn, e - along * de)
        farthest = int(distance.argmax())
        if distance[farthest] > tolerance:
            middle = a + 1 + farthest
            kept[middle] = True
            stretches += [(a, middle), (middle, b)]
    return kept


def simplified_tracks(fixes: DataFrame, tolerance_km: float = TOLERANCE_KM) -> DataFrame:
    """``deviceId, trip, point, id, timestamp, latitude, longitude`` for the fixes that each trip needs.

    Trips end at an arrival. One trip is handled at a time, so a task holds as much as one vehicle sends on its way.
    """
    rows = fixes.select("deviceId", "id", "timestamp", "latitude", "longitude").withColumn("arrived", has_arrived(F.col("latitude"), F.col("longitude")))
    trips = with_previous(rows, ["latitude"], flags=["arrived"]).select(
        "deviceId", (F.col("arrived_before") + 1).alias("trip"), F.lit(0).cast("bigint").alias("point"), "id", "timestamp", "latitude", "longitude")

    def simplified(trip: pa.Table) -> pa.Table:
        trip = trip.sort_by([("timestamp", "ascending"), ("id", "ascending")])
        kept = kept_points(trip["latitude"].to_numpy() * KM_NORTH, trip["longitude"].to_numpy() * KM_EAST, tolerance_km)
        trip = trip.filter(pa.array(kept))
        return trip.set_column(2, "point", pa.array(np.arange(1, len(trip) + 1)))

    return trips.groupBy("deviceId", "trip").applyInArrow(simplified, trips.schema)
