"""Remaining time to destination: a tree model learned from arrived trips, for every fix.

Every fix of a drive that reached the destination is labelled with the seconds left
until its arrival fix; a drive ends at an arrival or at a pause of over ten minutes. Features are the position, the straight-line distance still to
go, the reported speed and the weather reported on the same tick. A gradient-boosted
tree regressor (Spark ML, trained in parallel over partitions) learns the label; trips
are split into training and held-out sets by a hash of the trip, so every fix of a
trip stays on one side and the held-out error is honest.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.feeds import DESTINATION
from fleetlake.functions.geo import has_arrived, haversine_km
from fleetlake.functions.times import seconds_between
from fleetlake.operators.movement import with_previous

FEATURES = ["latitude", "longitude", "km_to_go", "speed", "temperature", "precipitation", "windSpeed"]


# A pause longer than this ends a drive: fixes before it do not lead to the next arrival.
MAX_GAP_SECONDS = 600.0


def training_rows(fixes: DataFrame, weather: DataFrame, max_gap_seconds: float = MAX_GAP_SECONDS) -> DataFrame:
    """All fixes with the features and ``seconds_left``, which is NULL where no arrival followed.

    A drive is a run of a device's fixes with no pause over ``max_gap_seconds`` and no
    arrival before its last fix; only drives ending with an arrival are labelled.
    """
    rows = fixes.select("deviceId", "id", "timestamp", "latitude", "longitude", "speed").withColumn(
        "arrived", has_arrived(F.col("latitude"), F.col("longitude")))
    gaps = with_previous(rows, ["timestamp", "arrived"]).withColumn(
        "starts", F.col("prev_timestamp").isNull() | F.coalesce(F.col("prev_arrived"), F.lit(False))
        | (seconds_between(F.col("timestamp"), F.col("prev_timestamp")) > max_gap_seconds))
    seq = with_previous(gaps.drop("step", "prev_timestamp", "prev_arrived"), [], flags=["starts"])
    seq = seq.withColumn("trip", F.col("starts_before") + F.col("starts").cast("long"))
    arrivals = seq.groupBy("deviceId", "trip").agg(F.max(F.when(F.col("arrived"), F.col("timestamp"))).alias("arrival"))
    labelled = (seq.join(arrivals, ["deviceId", "trip"])
                .withColumn("seconds_left", seconds_between(F.col("arrival"), F.col("timestamp")))
                .withColumn("km_to_go", haversine_km(F.col("latitude"), F.col("longitude"),
                                                     F.lit(DESTINATION[0]), F.lit(DESTINATION[1]))))
    wx = weather.select("deviceId", "timestamp", "temperature", "precipitation", "windSpeed")
    return labelled.join(wx, ["deviceId", "timestamp"], "left").select(
        "deviceId", "trip", "id", "timestamp", *FEATURES, "seconds_left")


def held_out(rows: DataFrame, buckets: int = 5) -> DataFrame:
    """Adds ``split``: ``test`` for one hash bucket of trips out of ``buckets``, else ``train``;
    ``open`` for fixes without a label, which are only predicted."""
    bucket = F.pmod(F.xxhash64("deviceId", "trip"), F.lit(buckets))
    return rows.withColumn("split", F.when(F.col("seconds_left").isNull(), F.lit("open"))
                           .when(bucket == 0, F.lit("test")).otherwise(F.lit("train")))


def fit_and_predict(rows: DataFrame, max_iter: int = 20, max_depth: int = 5, seed: int = 11) -> DataFrame:
    """Train on the ``train`` split and predict every row: ``predicted_seconds`` beside the label."""
    filled = [f"_{c}" for c in FEATURES]
    # Ticks without a weather report get the training median of each measure.
    imputer = Imputer(inputCols=FEATURES, outputCols=filled, strategy="median")
    assembler = VectorAssembler(inputCols=filled, outputCol="features")
    gbt = GBTRegressor(featuresCol="features", labelCol="seconds_left", predictionCol="predicted_seconds",
                       maxIter=max_iter, maxDepth=max_depth, seed=seed)
    train = rows.where(F.col("split") == "train")
    if train.isEmpty():
        # No trip has arrived yet: there is nothing to learn from.
        return rows.withColumn("predicted_seconds", F.lit(None).cast("double"))
    model = Pipeline(stages=[imputer, assembler, gbt]).fit(train)
    return model.transform(rows).drop("features", *filled)
