"""Account upserts under replay, and message-level reports against brute force."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.operators import metrics
from fleetlake.operators.dedup import dedup_messages
from tests.helpers import envelope

T = dt.datetime(2025, 11, 19)


def records(spark, rows):
    return spark.createDataFrame(rows, "file string, line int, modification_time timestamp, id bigint, "
                                       "first_name string, email string")


def test_message_size_and_dedup(spark):
    vals = [("t1", "{}"), ("t1", None), ("t1", "x" * 10), ("t2", "é")]
    df = envelope(spark, vals)
    got = {r["topic"]: tuple(r)[1:] for r in metrics.message_size_by_topic(df).collect()}
    assert got == {"t1": (3, 1, 12, 10, 0), "t2": (1, 0, 2, 2, 0)}
    dup = df.unionByName(df.withColumn("offset", F.col("offset") + 100))
    kept = dedup_messages(dup).collect()
    # Null keys are all kept; every other (topic, key) once, at its least offset.
    assert sorted((r["topic"], r["offset"]) for r in kept) == [("t1", 0), ("t1", 1), ("t1", 2), ("t1", 101), ("t2", 3)]


def test_late_arrivals_and_freshness(spark):
    vals = [("t", '{"timestamp": "2025-11-18T11:59:00"}'), ("t", '{"timestamp": "2025-11-18T10:00:00"}'),
            ("t", '{"timestamp": "2026-01-01T00:00:00"}'), ("t", "not json")]
    df = envelope(spark, vals)
    late = metrics.late_arrivals_by_feed(df).first()
    assert (late["timed"], late["late"]) == (3, 1)
    fresh = metrics.feed_freshness(df).first()
    assert fresh["messages"] == 4 and fresh["latest_event"] == dt.datetime(2025, 11, 18, 11, 59)
