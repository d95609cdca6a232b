"""Speed percentiles for any span of days, from one small summary per day.

A summary is a KLL sketch of the day's speeds. Sketches merge without losing their error bound, so a span is answered from
its days' summaries, and a late message changes only its own day's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.sinks.lake import path_exists

#: The sketch's size: ranks are within about 0.4% of the readings.
SKETCH_SIZE = 800
FRACTIONS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
SUMMARY = "readings bigint, sketch binary, day date"


def daily_summaries(rows: DataFrame) -> DataFrame:
    """``readings, sketch, day`` for each UTC day of ``rows`` (``timestamp, speed``); rows without a speed don't count."""
    return (rows.where("speed is not null and timestamp is not null").groupBy(F.to_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double(F.col("speed").cast("double"), SKETCH_SIZE).alias("sketch"))
            .select("readings", "sketch", "day"))


def add_to_summaries(spark: SparkSession, path: str, rows: DataFrame, work: str) -> None:
    """Merge new rows into the summaries stored under ``path``, one folder per day. Days without new rows stay untouched.

    The merged summaries are written to the new folder ``work`` first, since a folder can't be read while it is replaced.
    """
    new = daily_summaries(rows)
    if path_exists(spark, path):
        days = [r["day"] for r in new.select("day").collect()]  # one value per calendar day
        stored = spark.read.schema(SUMMARY).parquet(path).where(F.col("day").isin(days))
        new = new.unionByName(stored).groupBy("day").agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch").alias("sketch"))
    new.write.parquet(work)
    merged = spark.read.schema(SUMMARY).parquet(work)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def span_profiles(summaries: DataFrame) -> DataFrame:
    """``first_day, last_day, readings, p50, p90, p99`` for every span between two days that have a summary."""
    days = sorted(r["day"] for r in summaries.select("day").collect())
    if not days:
        return summaries.selectExpr("day as first_day", "day as last_day", "readings", *(f"cast(null as double) as {p}" for p in FRACTIONS))
    starts = summaries.withColumn("first_day", F.explode(F.filter(F.array(*map(F.lit, days)), lambda d: d <= F.col("day"))))
    upto = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    merged = starts.select("first_day", F.col("day").alias("last_day"), F.sum("readings").over(upto).alias("readings"),
                           F.kll_merge_agg_double("sketch").over(upto).alias("sketch"))
    return merged.select("first_day", "last_day", "readings",
                         *(F.kll_sketch_get_quantile_double("sketch", F.lit(f)).alias(p) for p, f in FRACTIONS.items()))
