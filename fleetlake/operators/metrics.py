"""Monitoring reports over delivered messages: sizes, lateness, freshness, delays, drift.

All of them are aggregations keyed by topic (a handful of keys), computed with
partial aggregation, so each task sends one small row per topic to the final stage
whatever the volume. Only columns the report needs are read from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.feeds import FEEDS
from fleetlake.functions.json_codec import parse_object
from fleetlake.functions.times import event_time, seconds_between

# Payloads above this size exceed the broker's default message size cap.
MAX_MESSAGE_BYTES = 1_000_000
# The ingest watermark delay, in seconds.
WATERMARK_SECONDS = 120.0


def message_size_by_topic(messages: DataFrame, limit_bytes: int = MAX_MESSAGE_BYTES) -> DataFrame:
    """Per topic: messages, null values, total and largest value bytes, values over the cap."""
    size = F.octet_length("value")
    return messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.sum(F.coalesce(size, F.lit(0))).cast("bigint").alias("value_bytes"),
        F.max(size).cast("bigint").alias("max_value_bytes"),
        F.count_if(size > limit_bytes).alias("over_1mb"),
    )


def with_lag(messages: DataFrame) -> DataFrame:
    """Adds ``event_time`` (from the value) and ``lag`` (broker time minus event time, seconds)."""
    return (messages.select("topic", "partition", "offset", "timestamp",
                            event_time(F.col("value")).alias("event_time"))
            .withColumn("lag", seconds_between(F.col("timestamp"), F.col("event_time"))))


def late_arrivals_by_feed(messages: DataFrame, delay_seconds: float = WATERMARK_SECONDS) -> DataFrame:
    """Per topic: rows with an event time, those later than the watermark delay, greatest lag."""
    return (with_lag(messages).where(F.col("event_time").isNotNull())
            .groupBy("topic").agg(
                F.count(F.lit(1)).alias("timed"),
                F.count_if(F.col("lag") > delay_seconds).alias("late"),
                F.max("lag").alias("max_lag_seconds")))


def ingest_delay_percentiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic: timed rows and approximate median and 99th percentile of arrival delay.

    ``percentile_approx`` keeps a mergeable quantile sketch per task; with ``accuracy``
    10,000 its rank error is at most 0.0001 of the rows.
    """
    return (with_lag(messages).where(F.col("event_time").isNotNull())
            .groupBy("topic").agg(
                F.count(F.lit(1)).alias("timed"),
                F.percentile_approx("lag", [0.5, 0.99], accuracy).alias("_p"))
            .select("topic", "timed", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p99")))


def feed_freshness(messages: DataFrame) -> DataFrame:
    """Per topic: messages, latest arrival, latest event time not after it, and the gap.

    Two passes: the latest arrival per topic first (a tiny result, one row per topic,
    joined back by broadcast), then the latest event no later than it.
    """
    arrivals = messages.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("latest_arrival"))
    events = (messages.select("topic", event_time(F.col("value")).alias("ev"))
              .join(F.broadcast(arrivals.select("topic", "latest_arrival")), "topic")
              .where(F.col("ev") <= F.col("latest_arrival"))
              .groupBy("topic").agg(F.max("ev").alias("latest_event")))
    return (arrivals.join(events, "topic", "left")
            .select("topic", "messages", "latest_arrival", "latest_event",
                    seconds_between(F.col("latest_arrival"), F.col("latest_event"))
                    .alias("staleness_seconds")))


def schema_drift_report(messages: DataFrame, known: dict[str, list[str]] | None = None) -> DataFrame:
    """Per (topic, top-level field name): messages whose JSON object has it, and whether the
    topic's raw schema knows the name (names compared exactly)."""
    known = known or {f.topic: f.raw.fieldNames() for f in FEEDS}
    text = F.col("value").cast("string")
    probe = T.StructType([T.StructField("id", T.StringType())])
    is_object = parse_object(text, probe).isNotNull()
    known_map = F.create_map(*[x for t, names in known.items() for x in (F.lit(t), F.array(*map(F.lit, names)))])
    return (messages.select("topic", F.when(is_object, F.array_distinct(F.json_object_keys(text))).alias("keys"))
            .where(F.col("keys").isNotNull())
            .select("topic", F.explode("keys").alias("field"))
            .groupBy("topic", "field").agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("known", F.coalesce(
                F.array_contains(F.try_element_at(known_map, F.col("topic")), F.col("field")),
                F.lit(False))))
