"""Reports over the curated feeds (repeated deliveries removed, one row per id)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import EMERGENCY, GPS, TRAFFIC, VEHICLE, WEATHER
from fleetlake.operators import alerts, align, analytics, drift, eta, hotspots, images, movement, roads, routes, speed_profile, tracks
from fleetlake.plans.common import curated, lake_for, read_table
from fleetlake.session import new_work_dir
from fleetlake.sinks import export


def weather_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily weather per condition along the routes."""
    return analytics.weather_daily_summary(curated(spark, tables_dir, WEATHER, unique=True))


def incident_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emergency reports and distinct incidents per type and status."""
    return analytics.incident_counts_by_type(curated(spark, tables_dir, EMERGENCY, unique=True))


def air_quality_hourly_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly air quality on a 0.1-degree grid."""
    return analytics.air_quality_hourly_grid(curated(spark, tables_dir, WEATHER, unique=True))


def camera_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sightings and distinct vehicles per traffic camera and hour."""
    return analytics.camera_hourly_counts(curated(spark, tables_dir, TRAFFIC, unique=True))


def incident_hotspot_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct incidents per 0.01-degree cell and incident type."""
    return analytics.incident_hotspot_grid(curated(spark, tables_dir, EMERGENCY, unique=True))


def speed_percentiles_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile vehicle speed per device."""
    return analytics.speed_percentiles_by_device(curated(spark, tables_dir, VEHICLE, unique=True))


def unregistered_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices sending vehicle telemetry that have no registry entry."""
    return analytics.unregistered_devices(curated(spark, tables_dir, VEHICLE, unique=True),
                                          read_table(spark, tables_dir, "devices"))


def _others(spark: SparkSession, tables_dir: str) -> dict:
    return {
        "gps": (curated(spark, tables_dir, GPS, unique=True), ["id", "speed", "vehicleType"]),
        "traffic": (curated(spark, tables_dir, TRAFFIC, unique=True), ["id", "cameraId"]),
        "weather": (curated(spark, tables_dir, WEATHER, unique=True),
                    ["id", "temperature", "weatherCondition", "precipitation", "windSpeed",
                     "humidity", "airQualityIndex"]),
        "emergency": (curated(spark, tables_dir, EMERGENCY, unique=True),
                      ["id", "incidentId", "type", "status"]),
    }


def align_feed_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per tick, joining the five curated feeds on device and event time."""
    vehicle = curated(spark, tables_dir, VEHICLE, unique=True).select(
        "deviceId", "timestamp", "id", "latitude", "longitude", "speed")
    return align.align_feeds(vehicle, _others(spark, tables_dir))


def speed_by_weather_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vehicle and GPS speed per weather condition, from aligned ticks."""
    return align.speed_by_weather_condition(align_feed_ticks(spark, tables_dir))


def vehicle_gps_speed_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, how far vehicle and GPS speeds disagree on the same tick."""
    return align.vehicle_gps_speed_gap(align_feed_ticks(spark, tables_dir))


def tick_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, vehicle ticks covered by every other feed and misses per feed."""
    vehicle = curated(spark, tables_dir, VEHICLE, unique=True)
    others = {n: df for n, (df, _) in _others(spark, tables_dir).items()}
    return align.tick_completeness(vehicle, others)


def track_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, numbered fixes with time and position change since the previous one."""
    return movement.track_movement(curated(spark, tables_dir, VEHICLE, unique=True))


def trip_until_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's fixes strictly before its first arrival, with the arrival time."""
    return movement.trip_until_arrival(curated(spark, tables_dir, VEHICLE, unique=True))


def trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips ending at arrival, with time, distance and speed."""
    return movement.trip_summary(curated(spark, tables_dir, VEHICLE, unique=True))


def daily_distance_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kilometres per vehicle and UTC day over short hops."""
    return movement.daily_distance(curated(spark, tables_dir, VEHICLE, unique=True))


EXPORT_COLUMNS = ["id", "deviceId", "timestamp", "latitude", "longitude", "speed"]
EXPORT_MAX_RECORDS = 10_000


def export_feed_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated vehicle rows exported as JSON into date and hour folders, read back."""
    rows = curated(spark, tables_dir, VEHICLE)
    path = lake_for(spark, tables_dir).area(f"exports/{new_work_dir(spark, VEHICLE.name).rsplit('/', 1)[-1]}")
    export.export_partitioned(rows, path, "json", max_records=EXPORT_MAX_RECORDS)
    schema = rows.schema
    return export.read_export(spark, path, schema).select(*EXPORT_COLUMNS, "dt", "hour")


def convoy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles passing the same camera in the same minute, grouped transitively."""
    return hotspots.convoy_groups(curated(spark, tables_dir, TRAFFIC, unique=True))


def incident_hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incident positions clustered into hotspots with k-means: centre and size of each."""
    reports = curated(spark, tables_dir, EMERGENCY, unique=True, with_envelope=True)
    first = (reports.groupBy("incidentId")
             .agg(F.min_by(F.struct("latitude", "longitude"), F.struct("timestamp", "partition", "offset")).alias("p"))
             .select("incidentId", "p.latitude", "p.longitude"))
    return hotspots.incident_hotspot_clusters(first)


def eta_to_destination_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remaining time to destination learned from arrived trips; predictions for every fix."""
    rows = eta.training_rows(curated(spark, tables_dir, VEHICLE, unique=True),
                             curated(spark, tables_dir, WEATHER, unique=True))
    return eta.fit_and_predict(eta.held_out(rows).checkpoint())


def incident_resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per emergency incident, how long it took from first report to first resolved report."""
    return analytics.incident_resolution_times(curated(spark, tables_dir, EMERGENCY, unique=True))


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silences of more than 10 minutes between consecutive vehicle fixes of a device."""
    return movement.reporting_gaps(curated(spark, tables_dir, VEHICLE, unique=True))


def hourly_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean vehicle speed by hour of day and weather condition, from aligned ticks."""
    return analytics.hourly_speed_profile(align_feed_ticks(spark, tables_dir))


def weather_exposure_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes and kilometres each vehicle drove under each weather condition."""
    return movement.weather_exposure(curated(spark, tables_dir, VEHICLE, unique=True),
                                     curated(spark, tables_dir, WEATHER, unique=True))


def incident_response_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 0.01-degree cell: incidents, resolved incidents and median minutes to resolution."""
    return analytics.incident_response_by_area(curated(spark, tables_dir, EMERGENCY, unique=True))


def road_segment_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast vehicles get from one camera to the next, by hour of day."""
    return roads.road_segment_speeds(curated(spark, tables_dir, TRAFFIC, unique=True))


def incident_proximity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that came near an active emergency that another vehicle reported."""
    reports = curated(spark, tables_dir, EMERGENCY, unique=True).where("status = 'Active' AND type IS NOT NULL")
    return alerts.proximity_alerts(reports, curated(spark, tables_dir, VEHICLE, unique=True))


def extract_camera_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots of the traffic cameras as image files named by their digest, and the index of them."""
    found = images.camera_images(curated(spark, tables_dir, TRAFFIC, unique=True))
    images.save_images(found, new_work_dir(spark, "snapshots"))
    return found


def speed_profile_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and speed percentiles of every span of days, from the stored daily summaries alone."""
    rows, path = curated(spark, tables_dir, VEHICLE, unique=True), new_work_dir(spark, "speed-summaries")
    speed_profile.add_to_summaries(spark, path, rows, new_work_dir(spark, "merged-summaries"))
    return speed_profile.span_profiles(spark.read.schema(speed_profile.SUMMARY).parquet(path))


WEATHER_MEASURES = ("temperature", "precipitation", "windSpeed", "humidity", "airQualityIndex")


def detect_sensor_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather sensors whose readings shifted to another level, with the moment of the shift."""
    return drift.sensor_drift(curated(spark, tables_dir, WEATHER, unique=True), WEATHER_MEASURES)


def simplify_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trip reduced to the fixes that a map needs; the line moves by 100 metres at most."""
    return tracks.simplified_tracks(curated(spark, tables_dir, VEHICLE, unique=True))


def fastest_camera_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The least travel time between any two traffic cameras, by hour of day."""
    return routes.fastest_routes(road_segment_speeds(spark, tables_dir))


def common_camera_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Camera sequences that at least two trips and 5% of all trips share."""
    return routes.common_routes(routes.camera_sequences(curated(spark, tables_dir, TRAFFIC, unique=True)))
