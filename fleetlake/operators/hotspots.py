"""Where things happen together: convoy groups at cameras and incident hotspots."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.graph import connected_components


def convoy_groups(sightings: DataFrame) -> DataFrame:
    """Vehicles linked by passing one camera in the same UTC minute, grouped transitively.

    One row per linked vehicle: ``group_id`` is the least deviceId of its group and
    ``group_size`` the number of vehicles in it. Meetings seen by a single vehicle link
    nothing and are dropped before the propagation.
    """
    edges = (sightings.select("deviceId", F.struct("cameraId", F.date_trunc("minute", "timestamp").alias("m"))
                              .alias("meeting")).distinct())
    shared = edges.groupBy("meeting").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("meeting")
    linked = edges.join(shared, "meeting")
    comps = connected_components(linked, node="deviceId", group="meeting")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select("deviceId", F.col("component").alias("group_id"), "group_size")


def incident_hotspot_clusters(incidents: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """k-means (k-means|| start, Lloyd iterations) over incident positions.

    ``incidents`` has one row per incident with ``latitude`` and ``longitude``. Returns
    one row per hotspot: ``hotspot``, centre ``center_lat``/``center_lon`` and
    ``incidents`` assigned to it.
    """
    if incidents.isEmpty():
        return incidents.sparkSession.createDataFrame(
            [], "hotspot int, center_lat double, center_lon double, incidents bigint")
    points = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(incidents)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="hotspot").fit(points)
    centers = model.clusterCenters()
    sizes = model.transform(points).groupBy("hotspot").agg(F.count(F.lit(1)).alias("incidents"))
    center_rows = [(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)]
    spark = incidents.sparkSession
    return (spark.createDataFrame(center_rows, "hotspot int, center_lat double, center_lon double")
            .join(sizes, "hotspot", "left")
            .select("hotspot", "center_lat", "center_lon", F.coalesce("incidents", F.lit(0)).alias("incidents")))
