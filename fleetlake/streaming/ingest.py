"""Raw ingest: every feed topic, parsed with its fixed raw schema, appended to the lake.

One independent streaming query per feed reads its topic from the earliest offset,
keeps the value as text, parses it with the feed's raw schema, declares the 2-minute
event-time watermark and appends to ``data/<feed>`` with checkpoint
``checkpoints/<feed>``. No step after the watermark is stateful, so it drops nothing:
late rows still reach the lake. The plan is narrow (scan, project, write): no shuffle.

Restarting with the same checkpoints resumes exactly where the last committed batch
ended: the file sink's log and the offset log make every batch land once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import StreamingQueryException

from fleetlake.feeds import FEEDS, WATERMARK_DELAY, Feed
from fleetlake.functions.json_codec import read_raw_records, variant_object
from fleetlake.sinks.lake import LakeLayout, write_lake
from fleetlake.sources.messages import MessageSource, read_topic


def with_event_time(df: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Declare the event-time watermark on ``timestamp``; alone it filters nothing."""
    return df.withWatermark("timestamp", delay)


def raw_feed(spark: SparkSession, source: MessageSource, feed: Feed, streaming: bool = True,
             delay: str = WATERMARK_DELAY) -> DataFrame:
    """The feed's topic parsed with its fixed raw schema (a stream unless ``streaming`` is False)."""
    rows = read_raw_records(read_topic(spark, source, feed.topic, streaming), feed.raw)
    return with_event_time(rows, delay) if streaming else rows


def start_ingest(spark: SparkSession, source: MessageSource, lake: LakeLayout, feed: Feed,
                 trigger: dict | None = None, delay: str = WATERMARK_DELAY) -> StreamingQuery:
    """Start the raw ingest query of one feed."""
    return write_lake(raw_feed(spark, source, feed, True, delay), lake.data(feed.name),
                      lake.checkpoint(feed.name), trigger)


def start_payload_ingest(spark: SparkSession, source: MessageSource, path: str, checkpoint: str, feeds=FEEDS,
                         trigger: dict | None = None) -> StreamingQuery:
    """Land the messages of all feeds in one table that keeps every field: ``topic, partition, offset, timestamp, payload``.

    ``payload`` is a VARIANT, so fields that producers add need no new schema, and any path reads with its type.
    """
    rows = read_topic(spark, source, None, True).where(F.col("topic").isin([f.topic for f in feeds]))
    landed = rows.select("topic", "partition", "offset", "timestamp", variant_object(F.col("value").cast("string")).alias("payload"))
    return write_lake(landed, path, checkpoint, trigger)


def await_all(spark: SparkSession, queries: list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait until every query has stopped; fail fast when any one fails.

    A failing query stops the others and its error is raised, so a feed can never die
    silently while the job keeps running. With ``timeout`` (seconds), the queries are
    stopped once it passes.
    """
    import time

    deadline = None if timeout is None else time.monotonic() + timeout
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                err = q.exception()
                if err is not None:
                    raise err
            wait = 1.0 if deadline is None else max(0.0, min(1.0, deadline - time.monotonic()))
            if deadline is not None and wait == 0.0:
                break
            try:
                spark.streams.awaitAnyTermination(wait)
            except StreamingQueryException:
                pass
            spark.streams.resetTerminated()
        for q in queries:
            err = q.exception()
            if err is not None:
                raise err
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def feed_row_counts(spark: SparkSession, lake: LakeLayout, feeds=FEEDS) -> DataFrame:
    """One row per feed: the number of rows its lake folder holds (0 when empty)."""
    parts = [
        spark.read.schema(f.raw).parquet(lake.data(f.name)).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(f.name).alias("feed"), F.col("rows").cast("bigint"))
        for f in feeds
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_all(spark: SparkSession, source: MessageSource, lake: LakeLayout, feeds=FEEDS,
               trigger: dict | None = None, timeout: float | None = None) -> DataFrame:
    """Run the raw ingest of every feed as concurrent queries until they stop.

    The default trigger processes everything available and stops; pass e.g.
    ``{"processingTime": "30 seconds"}`` to run until stopped (or ``timeout``).
    Returns the per-feed row counts of the lake.
    """
    trigger = trigger or {"availableNow": True}
    queries: list[StreamingQuery] = []
    try:
        for f in feeds:
            queries.append(start_ingest(spark, source, lake, f, trigger))
    except Exception:
        for q in queries:
            q.stop()
        raise
    await_all(spark, queries, timeout)
    return feed_row_counts(spark, lake, feeds)
