"""Streaming raw ingest: landing, restart, resume, refusing a mismatched checkpoint, failures."""

from __future__ import annotations

import os

import pytest
from fleetlake.feeds import FEEDS, GPS, VEHICLE
from fleetlake.sinks.lake import LakeLayout
from fleetlake.sources.messages import MessageSource
from fleetlake.streaming.ingest import ingest_all
from tests.helpers import envelope

V = '{"id": "%s", "deviceId": "d", "timestamp": "2025-11-18T%s", "speed": 20}'


def test_restart_and_resume_land_each_message_once(spark, scratch):
    landing = f"{scratch}/landing"
    envelope(spark, [("vehicle_data", V % ("a", "10:00:00")), ("vehicle_data", V % ("b", "11:00:00")),
                     ("gps_data", V % ("g", "11:01:00")), ("vehicle_data", V % ("c", "09:00:00"))]
             ).write.parquet(landing)
    lake = LakeLayout(f"{scratch}/lake")
    src = MessageSource(folder=landing)
    counts = {r["feed"]: r["rows"] for r in ingest_all(spark, src, lake).collect()}
    # The late 09:00 row still lands: the watermark alone filters nothing.
    assert counts["vehicle_data"] == 3 and counts["gps_data"] == 1 and set(counts) == {f.name for f in FEEDS}
    counts = {r["feed"]: r["rows"] for r in ingest_all(spark, src, lake).collect()}
    assert counts["vehicle_data"] == 3
    envelope(spark, [("vehicle_data", V % ("d", "12:00:00"))], start_offset=10).write.mode("append").parquet(landing)
    counts = {r["feed"]: r["rows"] for r in ingest_all(spark, src, lake).collect()}
    assert counts["vehicle_data"] == 4 and counts["gps_data"] == 1
    ids = sorted(r["id"] for r in spark.read.parquet(lake.data("vehicle_data")).collect())
    assert ids == ["a", "b", "c", "d"]


def test_fresh_checkpoint_on_used_sink_is_refused(spark, scratch):
    landing = f"{scratch}/landing"
    envelope(spark, [("vehicle_data", V % ("a", "10:00:00"))]).write.parquet(landing)
    ingest_all(spark, MessageSource(folder=landing), LakeLayout(f"{scratch}/lake"), (VEHICLE,))
    moved = LakeLayout(f"{scratch}/lake")
    with pytest.raises(RuntimeError, match="already holds output"):
        # Same data folder, but checkpoints under a different name: a fresh checkpoint.
        from fleetlake.sinks.lake import write_lake
        from fleetlake.streaming.ingest import raw_feed
        write_lake(raw_feed(spark, MessageSource(folder=landing), VEHICLE), moved.data("vehicle_data"),
                   f"{scratch}/other-checkpoint", {"availableNow": True})


def test_a_failing_feed_fails_the_job(spark, scratch):
    landing = f"{scratch}/landing"
    envelope(spark, [("gps_data", V % ("g", "10:00:00"))]).write.parquet(landing)
    lake = LakeLayout(f"{scratch}/lake")
    # Make the GPS sink path an existing plain file, so that query dies on start-up.
    os.makedirs(f"{scratch}/lake/data", exist_ok=True)
    with open(f"{scratch}/lake/data/gps_data", "w") as fh:
        fh.write("not a folder")
    with pytest.raises(Exception):
        ingest_all(spark, MessageSource(folder=landing), lake, (VEHICLE, GPS))
    assert not [q for q in spark.streams.active]


def test_streaming_curation_equals_batch(spark, scratch):
    from fleetlake.feeds import EMERGENCY
    from fleetlake.operators.curate import validate_all
    from fleetlake.streaming.curate import start_curation
    rows = [("vehicle_data", V % ("a", "10:00:00")), ("gps_data", V % ("g", "10:00:00")), ("gps_data", "{bad"),
            ("emergency_data", '{"id": "e", "deviceId": "d", "incidentId": "i", "type": " Police", '
                               '"timestamp": "2025-11-18T10:00:00", "location": [51.5, -0.1], "status": "Active"}'),
            ("other_topic", "{}")]
    envelope(spark, rows).write.parquet(f"{scratch}/landing")
    lake = LakeLayout(f"{scratch}/lake")
    start_curation(spark, MessageSource(folder=f"{scratch}/landing"), lake).awaitTermination()
    got = spark.read.parquet(lake.area("validated"))
    want = validate_all(spark.read.parquet(f"{scratch}/landing"), FEEDS)
    cols = ["topic", "partition", "offset", "id", "type", "reasons"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())
    assert got.where("topic = 'emergency_data'").first()["type"] == "Police"
    assert EMERGENCY.topic in {r["topic"] for r in got.select("topic").distinct().collect()}
