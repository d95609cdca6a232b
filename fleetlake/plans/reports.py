"""Reports over the raw lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import FEEDS, VEHICLE
from fleetlake.operators import activity, speed
from fleetlake.operators.dedup import keep_first
from fleetlake.plans.common import all_raw_rows, raw_rows


def avg_speed_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship: average vehicle speed per device since 2025-11-18, over the raw vehicle lake."""
    return speed.avg_speed_by_device(raw_rows(spark, tables_dir, VEHICLE))


def _stacked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.stack_feeds(all_raw_rows(spark, tables_dir))


def device_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC day: messages per feed and first and last event time."""
    return activity.device_daily_activity(_stacked(spark, tables_dir), {f.topic: f.short for f in FEEDS})


def approx_distinct_devices_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting devices per UTC day across all feeds."""
    return activity.approx_distinct_devices_daily(_stacked(spark, tables_dir))


def top_devices_by_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten devices that sent the most distinct messages."""
    return activity.top_devices_by_messages(_stacked(spark, tables_dir))


def speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicle readings more than three standard deviations from their device's mean speed."""
    rows = (raw_rows(spark, tables_dir, VEHICLE)
            .where(F.col("deviceId").isNotNull() & F.col("speed").isNotNull())
            .select("id", "deviceId", "timestamp", "speed"))
    once = keep_first(rows, ["id"], ["timestamp", "deviceId", "speed"], keep_null_keys=True)
    return activity.speed_outliers(once)
