"""The flagship aggregate: boundaries, null groups and the SQL form."""

from __future__ import annotations

import datetime as dt

from fleetlake.operators.speed import avg_speed_by_device, avg_speed_by_device_sql


def test_boundaries_and_nulls(spark):
    midnight = dt.datetime(2025, 11, 18)
    rows = [("a", midnight, 10.0), ("a", midnight, 20.0), ("a", midnight, None),
            ("a", midnight - dt.timedelta(microseconds=1), 1000.0),
            (None, midnight, 5.0), ("b", None, 7.0), ("c", midnight, None), ("A ", midnight, -3.0)]
    df = spark.createDataFrame(rows, "deviceId string, timestamp timestamp, speed double")
    got = {r["deviceId"]: r["avg_speed"] for r in avg_speed_by_device(df).collect()}
    assert got == {"a": 15.0, None: 5.0, "c": None, "A ": -3.0}
    df.createOrReplaceTempView("vehicle_speeds")
    sql = {r["deviceId"]: r["avg_speed"] for r in avg_speed_by_device_sql(spark, "vehicle_speeds").collect()}
    assert sql == got


def test_filter_reaches_parquet_scan(spark, scratch):
    df = spark.createDataFrame([("a", dt.datetime(2025, 11, 19), 1.0)],
                               "deviceId string, timestamp timestamp, speed double")
    df.write.parquet(f"{scratch}/v")
    plan = avg_speed_by_device(spark.read.parquet(f"{scratch}/v"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan
