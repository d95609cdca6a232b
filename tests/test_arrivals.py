"""Reports over a growing folder of messages."""

from __future__ import annotations

from pyspark.sql import functions as F

import pytest

from fleetlake.feeds import FEEDS, VEHICLE
from fleetlake.plans import common, reports
from fleetlake.plans.common import curated, raw_rows
from tests.helpers import envelope


def test_later_messages_show_in_the_next_call(spark, tables_root, scratch):
    msgs = spark.read.parquet(f"{tables_root}/sf0.001/feed_messages.parquet").where(F.col("topic") == VEHICLE.topic)
    halves = [msgs.where(F.col("offset") % 2 == k) for k in (0, 1)]
    seen = []
    for half in halves:
        half.write.mode("append").parquet(f"{scratch}/feed_messages.parquet")
        seen.append((raw_rows(spark, scratch, VEHICLE).count(), curated(spark, scratch, VEHICLE, unique=True).count()))
    assert 0 < seen[0][0] < seen[1][0] == msgs.count()
    assert 0 < seen[0][1] < seen[1][1]
    assert seen[1][1] == curated(spark, f"{tables_root}/sf0.001", VEHICLE, unique=True).count()


@pytest.mark.parametrize("job, rows", [
                                       (reports.device_daily_activity, 1)])
def test_jobs_over_all_feeds_land_them_at_the_same_time(spark, scratch, monkeypatch, job, rows):
    # One message for each feed, made up for this test.
    text = '{"id": "m", "deviceId": "d", "timestamp": "2025-11-18T10:00:00"}'
    envelope(spark, [(f.topic, text) for f in FEEDS]).write.parquet(f"{scratch}/feed_messages.parquet")
    ingest_all, landed = common.ingest_all, []

    def watched(session, source, layout, feeds):
        landed.append(feeds)
        return ingest_all(session, source, layout, feeds)

    monkeypatch.setattr(common, "ingest_all", watched)
    assert job(spark, scratch).count() == rows
    assert landed == [FEEDS]
