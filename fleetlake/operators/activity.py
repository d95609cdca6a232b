"""Device activity reports over the raw lake tables of all feeds.

The feeds are stacked into one frame of ``(topic, id, deviceId, timestamp)`` and
aggregated. A device may send a large share of all messages, so every report first
aggregates on a fine key (the message id) or pre-aggregates per task before grouping
by device: no single task ever holds all rows of a hot device.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def stack_feeds(frames: dict[str, DataFrame]) -> DataFrame:
    """``(topic, id, deviceId, timestamp)`` rows of every feed, tagged by topic."""
    parts = [df.select(F.lit(topic).alias("topic"), "id", "deviceId", "timestamp")
             for topic, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def device_daily_activity(stacked: DataFrame, feed_columns: dict[str, str]) -> DataFrame:
    """Per (deviceId, UTC day): messages per feed (repeats of an id once, null ids each)
    and first and last event time.

    Stage one groups by the message identity, so repeats collapse on an evenly spread
    key; stage two pre-aggregates per task before grouping by (device, day).
    """
    rows = (stacked.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
            .withColumn("day", F.to_date("timestamp")))
    per_message = rows.groupBy("deviceId", "day", "topic", "id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"))
    counted = F.when(F.col("id").isNull(), F.col("copies")).otherwise(F.lit(1))
    per_feed = [F.coalesce(F.sum(F.when(F.col("topic") == topic, counted)), F.lit(0)).cast("bigint").alias(name)
                for topic, name in feed_columns.items()]
    return per_message.groupBy("deviceId", "day").agg(
        *per_feed, F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


def approx_distinct_devices_daily(stacked: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, an estimate of the distinct deviceIds (HyperLogLog++, relative error ``rsd``)."""
    return (stacked.where(F.col("deviceId").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.approx_count_distinct("deviceId", rsd).alias("devices")))


def top_devices_by_messages(stacked: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` devices with the most distinct (topic, id) messages; ties by deviceId."""
    distinct = (stacked.where(F.col("deviceId").isNotNull() & F.col("id").isNotNull())
                .select("deviceId", "topic", "id").distinct())
    counts = distinct.groupBy("deviceId").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.col("messages").desc(), F.col("deviceId").asc()).limit(n)
    # At most n rows remain, so the global ordering window is trivially small.
    rank = F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("deviceId").asc()))
    return top.select(rank.cast("int").alias("rank"), "deviceId", "messages")


def speed_outliers(readings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from their device's mean.

    Device statistics come from a partial aggregate (one small row per device); they
    are joined back on deviceId, which adaptive execution broadcasts when the device
    table is small and splits when one device's readings are skewed.
    """
    stats = readings.groupBy("deviceId").agg(F.avg("speed").alias("_mean"),
                                             F.stddev_pop("speed").alias("_std"))
    return (readings.join(stats, "deviceId")
            .where((F.col("_std") > 0) & (F.abs(F.col("speed") - F.col("_mean")) > threshold * F.col("_std")))
            .select("deviceId", "id", "timestamp", "speed",
                    ((F.col("speed") - F.col("_mean")) / F.col("_std")).alias("z")))
