"""The daily close: a summary per event day, brought up to date by one run per arrival date.

A run adds its date's new messages to a ledger, in a folder of its own under the run's date and the event
day. It then sums up the event days that it touched from the ledger and carries the other days over
into a new version of the summary. A run that was interrupted writes its ledger folder again; one that has
published does nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.feeds import VEHICLE
from fleetlake.operators.curate import validate_feed
from fleetlake.operators.dedup import keep_first
from fleetlake.sinks.snapshots import SnapshotTable

SUMMARY = "day date, messages bigint, devices bigint, avg_speed double, first_run date, last_run date, runs bigint"
_LEDGER = "id string, deviceId string, speed double, run date, day date"


def arrivals(messages: DataFrame, date: dt.date) -> DataFrame:
    """The vehicle messages that arrived on the UTC ``date``: valid ones, each id's first delivery."""
    start = dt.datetime(date.year, date.month, date.day, tzinfo=dt.timezone.utc)
    rows = messages.where((F.col("topic") == VEHICLE.topic) & (F.col("timestamp") >= F.lit(start))
                          & (F.col("timestamp") < F.lit(start + dt.timedelta(days=1))))
    # Curation keeps the broker's offset but not its time; together they give the order of delivery.
    rows = rows.withColumn("offset", F.struct("timestamp", "partition", "offset"))
    valid = validate_feed(rows, VEHICLE).where("accepted")
    return keep_first(valid.select("id", "deviceId", "speed", F.to_date("timestamp").alias("day"), "offset"),
                      ["id"], ["offset"]).drop("offset")


def close_day(spark: SparkSession, messages: DataFrame, date: dt.date, ledger: str, summary: SnapshotTable) -> None:
    """Bring ``summary`` up to date with the messages of one arrival date; dates go in order."""
    version = date.toordinal()
    current = summary.current_version()
    if current is not None and version <= current:
        return
    new = arrivals(messages, date)
    if current is not None:
        earlier = spark.read.schema(_LEDGER).parquet(ledger).where(F.col("run") < F.lit(date))
        new = new.join(earlier.select("id"), "id", "left_anti")
    new.write.mode("overwrite").partitionBy("day").parquet(f"{ledger}/run={date}")
    rows = spark.read.schema(_LEDGER).parquet(ledger).where(F.col("run") <= F.lit(date))
    # One value per calendar day, so that only the folders of these days are read.
    touched = [r.day for r in rows.where(F.col("run") == F.lit(date)).select("day").distinct().collect()]
    days = rows.where(F.col("day").isin(touched)).groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"), F.countDistinct("deviceId").alias("devices"),
        F.avg("speed").alias("avg_speed"), F.min("run").alias("first_run"), F.max("run").alias("last_run"),
        F.countDistinct("run").alias("runs"))
    if current is not None:
        days = summary.read().where(~F.col("day").isin(touched)).unionByName(days)
    summary.publish(days, version)


def arrival_dates(messages: DataFrame) -> list[dt.date]:
    """The UTC dates on which vehicle messages arrived, in order."""
    dates = messages.where(F.col("topic") == VEHICLE.topic).select(F.to_date("timestamp").alias("d")).distinct()
    return sorted(r.d for r in dates.collect())
