"""The five telemetry feeds, described as data.

Each feed has a topic, the fixed all-nullable *raw* schema the lake stores, the
*wire* schema producers actually send (used for curation), the validation rules a
curated row must pass, and the curated column list. Adding a sixth feed takes a new
``Feed`` entry and no new code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

_TYPES = {
    "string": T.StringType(),
    "double": T.DoubleType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "timestamp": T.TimestampType(),
    "array<double>": T.ArrayType(T.DoubleType()),
}


def schema(spec: str) -> T.StructType:
    """Build an all-nullable StructType from ``"name type, name type, ..."``."""
    fields = []
    for part in spec.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


@dataclass(frozen=True)
class Rule:
    """One quality rule on a wire field; a failing row gets the reason ``bad_<field>``.

    ``kind`` is ``present`` (non-null), ``range`` (inclusive ``low``..``high``) or
    ``one_of`` (exact membership in ``values``). ``trim`` compares the trimmed text.
    """

    field: str
    kind: str
    low: float | None = None
    high: float | None = None
    values: tuple[str, ...] = ()
    trim: bool = False


@dataclass(frozen=True)
class Feed:
    name: str
    raw: T.StructType
    wire: T.StructType
    curated: tuple[str, ...]
    rules: tuple[Rule, ...] = ()
    has_location: bool = True
    short: str = ""
    extra: dict = field(default_factory=dict)

    @property
    def topic(self) -> str:
        return self.name


# Raw schemas: the columns the lake stores, in stored order.
VEHICLE = Feed(
    name="vehicle_data",
    short="vehicle",
    raw=schema(
        "id string, deviceId string, timestamp timestamp, location string, speed double, "
        "direction string, make string, model string, year int, fuelType string"
    ),
    wire=schema(
        "id string, deviceId string, timestamp timestamp, location array<double>, speed double, "
        "direction string, make string, model string, year int, Year int, fuelType string"
    ),
    curated=(
        "id", "deviceId", "timestamp", "latitude", "longitude", "speed", "direction",
        "make", "model", "year", "fuelType",
    ),
    rules=(Rule("speed", "range", 10, 40),),
)

GPS = Feed(
    name="gps_data",
    short="gps",
    raw=schema(
        "id string, deviceId string, timestamp timestamp, speed double, direction string, "
        "vehicleType string"
    ),
    wire=schema(
        "id string, deviceId string, timestamp timestamp, speed double, direction string, "
        "vehicleType string"
    ),
    curated=("id", "deviceId", "timestamp", "speed", "direction", "vehicleType"),
    rules=(Rule("speed", "range", 0, 40),),
    has_location=False,
)

TRAFFIC = Feed(
    name="traffic_data",
    short="traffic",
    raw=schema(
        "id string, deviceId string, cameraId string, location string, timestamp timestamp, "
        "vehicleType string"
    ),
    wire=schema(
        "id string, deviceId string, cameraId string, location array<double>, "
        "timestamp timestamp, snapshot string"
    ),
    curated=("id", "deviceId", "cameraId", "timestamp", "latitude", "longitude", "snapshot"),
    rules=(Rule("cameraId", "present"),),
)

# The weather conditions the simulator draws from.
WEATHER_CONDITIONS = ("Sunny", "Cloudy", "Rain", "Snow")

WEATHER = Feed(
    name="weather_data",
    short="weather",
    raw=schema(
        "id string, deviceId string, location string, timestamp timestamp, temperature string, "
        "weatherCondition string, precipitation double, windSpeed double, humidity int, "
        "airQualityIndex double"
    ),
    wire=schema(
        "id string, deviceId string, location array<double>, timestamp timestamp, "
        "temperature double, weatherCondition string, precipitation double, windSpeed double, "
        "humidity int, airQualityIndex double"
    ),
    curated=(
        "id", "deviceId", "timestamp", "latitude", "longitude", "temperature",
        "weatherCondition", "precipitation", "windSpeed", "humidity", "airQualityIndex",
    ),
    rules=(
        Rule("temperature", "range", -5, 28),
        Rule("weatherCondition", "one_of", values=WEATHER_CONDITIONS),
        Rule("precipitation", "range", 0, 25),
        Rule("windSpeed", "range", 0, 100),
        Rule("humidity", "range", 0, 100),
        Rule("airQualityIndex", "range", 0, 500),
    ),
)

# Incident types as sent, after trimming; the text "None" is a valid type meaning none.
INCIDENT_TYPES = ("Accident", "Fire", "Medical", "Police", "None")
INCIDENT_STATUSES = ("Active", "Resolved")

EMERGENCY = Feed(
    name="emergency_data",
    short="emergency",
    raw=schema(
        "id string, deviceId string, incidentId string, type string, location string, "
        "timestamp timestamp, description string, status string"
    ),
    wire=schema(
        "id string, deviceId string, incidentId string, type string, location array<double>, "
        "timestamp timestamp, description string, status string"
    ),
    curated=(
        "id", "deviceId", "incidentId", "type", "timestamp", "latitude", "longitude",
        "description", "status",
    ),
    rules=(
        Rule("incidentId", "present"),
        Rule("type", "one_of", values=INCIDENT_TYPES, trim=True),
        Rule("status", "one_of", values=INCIDENT_STATUSES),
    ),
)

FEEDS: tuple[Feed, ...] = (VEHICLE, GPS, TRAFFIC, WEATHER, EMERGENCY)
BY_NAME = {f.name: f for f in FEEDS}


def feed(name: str) -> Feed:
    """Look a feed up by topic name (``vehicle_data``) or short name (``vehicle``)."""
    if name in BY_NAME:
        return BY_NAME[name]
    for f in FEEDS:
        if f.short == name:
            return f
    raise KeyError(f"unknown feed {name!r}")


# Route geometry: trips start at the origin and have arrived once a fix reaches or
# passes the destination on both axes (latitude at least, longitude at most).
ORIGIN = (51.5074, -0.1278)
DESTINATION = (52.4862, -1.8904)

# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088

# Watermark delay declared on every ingested feed.
WATERMARK_DELAY = "2 minutes"
