"""Sensors whose readings shift to another level while each one stays in range.

The running sum of a series' differences from its mean wanders little while the level holds, and far when it shifts; it is
farthest from zero where the shift happened. Sums are taken per day and put together, so no task holds a sensor's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: The score that a series without a shift exceeds in about 5% of cases, and the readings that a series needs.
CRITICAL, MIN_READINGS = 1.36, 30


def sensor_drift(readings: DataFrame, measures: tuple[str, ...], key: str = "deviceId",
                 critical: float = CRITICAL, min_readings: int = MIN_READINGS) -> DataFrame:
    """``<key>, measure, readings, score, shifted_at, mean_before, mean_after`` for each series that shifted.

    ``readings`` has ``id, timestamp`` and a column per measure; null values don't count.
    """
    values = readings.select(key, "id", "timestamp", F.explode(F.array(*(
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))).alias("m")).select(
        key, "id", "timestamp", "m.*").where("value is not null").withColumn("day", F.to_date("timestamp"))
    series = [key, "measure"]
    totals = values.groupBy(*series).agg(F.count(F.lit(1)).alias("readings"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"))
    totals = totals.where((F.col("readings") >= min_readings) & (F.col("deviation") > 0))
    # Sums of differences from the series' mean stay small, so they lose no digits.
    apart = values.join(totals, series).withColumn("apart", F.col("value") - F.col("mean"))
    days = apart.groupBy(*series, "day").agg(F.count(F.lit(1)).alias("n"), F.sum("apart").alias("sum"))
    earlier = Window.partitionBy(*series).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*series, "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                       F.coalesce(F.sum("sum").over(earlier), F.lit(0.0)).alias("sum_before"))
    above = Window.partitionBy(*series, "day").orderBy("timestamp", "id").rowsBetween(Window.unboundedPreceding, -1)
    # For each reading but the first: how many came before it, and their sum.
    steps = apart.withColumns({"k": F.count(F.lit(1)).over(above), "upto": F.coalesce(F.sum("apart").over(above), F.lit(0.0))}).join(
        days, [*series, "day"]).select(*series, "timestamp", "readings", "mean", "deviation", (F.col("k") + F.col("n_before")).alias("k"),
                                       (F.col("upto") + F.col("sum_before")).alias("sum")).where("k > 0")
    shift = F.max_by(F.struct("timestamp", "k", "sum"), F.struct(F.abs("sum"), -F.col("k")))
    found = steps.groupBy(*series, "readings", "mean", "deviation").agg(shift.alias("s"))
    score = F.abs("s.sum") / (F.col("deviation") * F.sqrt("readings"))
    return found.withColumn("score", score).where(F.col("score") > critical).select(
        *series, "readings", "score", F.col("s.timestamp").alias("shifted_at"),
        (F.col("mean") + F.col("s.sum") / F.col("s.k")).alias("mean_before"),
        (F.col("mean") - F.col("s.sum") / (F.col("readings") - F.col("s.k"))).alias("mean_after"))
