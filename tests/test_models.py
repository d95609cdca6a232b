"""Learned jobs: held-out accuracy of the ETA model, k-means hotspots on built clusters."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetlake.operators.hotspots import incident_hotspot_clusters
from fleetlake.plans import curated


def test_eta_beats_the_mean_on_held_out_trips(spark, tables_root):
    preds = curated.eta_to_destination_model(spark, f"{tables_root}/sf0.1").cache()
    mean = preds.where(F.col("split") == "train").agg(F.avg("seconds_left")).first()[0]
    test = preds.where(F.col("split") == "test")
    model_mae, base_mae, n = test.agg(
        F.avg(F.abs(F.col("predicted_seconds") - F.col("seconds_left"))),
        F.avg(F.abs(F.lit(mean) - F.col("seconds_left"))), F.count(F.lit(1))).first()
    assert n > 100
    assert model_mae < 0.6 * base_mae
    # Vehicles still on the road get a prediction too.
    still_driving = preds.where(F.col("split") == "open")
    assert not still_driving.isEmpty() and preds.where(F.col("predicted_seconds").isNull()).isEmpty()
    # Labels are times still to drive: never negative, never beyond a day-long drive.
    assert preds.where((F.col("seconds_left") < 0) | (F.col("seconds_left") > 86400)).isEmpty()


def test_kmeans_finds_built_hotspots(spark):
    rnd = random.Random(4)
    centres = [(51.5, -0.1), (52.0, -1.0), (52.4, -1.8)]
    rows = [(f"i{i}", c[0] + rnd.gauss(0, 0.01), c[1] + rnd.gauss(0, 0.01))
            for i, c in enumerate(centres[j % 3] for j in range(300))]
    df = spark.createDataFrame(rows, "incidentId string, latitude double, longitude double")
    got = incident_hotspot_clusters(df, k=3).collect()
    assert sum(r["incidents"] for r in got) == 300
    for lat, lon in centres:
        best = min(got, key=lambda r: (r["center_lat"] - lat) ** 2 + (r["center_lon"] - lon) ** 2)
        assert abs(best["center_lat"] - lat) < 0.01 and abs(best["center_lon"] - lon) < 0.01
        assert best["incidents"] == 100
