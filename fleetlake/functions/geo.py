"""Geometry on columns: positions from arrays or text, great-circle distance, grid cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.feeds import DESTINATION, EARTH_RADIUS_KM


def location_part(location: Column, index: int) -> Column:
    """Element ``index`` of an ``[lat, lon]`` array; NULL unless it holds exactly two numbers."""
    ok = (F.size(location) == 2) & F.get(location, 0).isNotNull() & F.get(location, 1).isNotNull()
    return F.when(F.coalesce(ok, F.lit(False)), F.get(location, index))


def parse_location(df: DataFrame, column: str = "location") -> DataFrame:
    """Replace stored ``[lat,lon]`` text by ``latitude`` and ``longitude`` doubles."""
    arr = F.from_json(F.col(column), T.ArrayType(T.DoubleType()))
    return df.withColumns({"latitude": location_part(arr, 0),
                           "longitude": location_part(arr, 1)}).drop(column)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in kilometres between two positions given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def has_arrived(lat: Column, lon: Column, destination: tuple[float, float] = DESTINATION) -> Column:
    """A fix has arrived when it reaches or passes the destination on both axes."""
    return F.coalesce((lat >= F.lit(destination[0])) & (lon <= F.lit(destination[1])), F.lit(False))


def grid_cell(value: Column, cells_per_degree: int) -> Column:
    """South-west corner of the grid cell holding ``value`` (degrees)."""
    return F.floor(value * cells_per_degree) / cells_per_degree
