"""Physical plan checks: what must be pushed down, what must not shuffle, where Python may run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.feeds import VEHICLE
from fleetlake.functions.json_codec import read_raw_records
from fleetlake.operators.curate import validate_all
from fleetlake.feeds import FEEDS
from tests.helpers import envelope


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_raw_parse_is_narrow_and_jvm_only(spark, scratch):
    envelope(spark, [("vehicle_data", '{"id": "a"}')]).write.parquet(f"{scratch}/m")
    msgs = spark.read.parquet(f"{scratch}/m").where(F.col("topic") == "vehicle_data")
    p = plan(read_raw_records(msgs, VEHICLE.raw))
    assert "Exchange" not in p and "EvalPython" not in p
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,vehicle_data)]" in p
    assert "ReadSchema: struct<value:binary,topic:string>" in p


def test_validation_is_one_scan_without_shuffle(spark, scratch):
    envelope(spark, [("vehicle_data", '{"id": "a"}')]).write.parquet(f"{scratch}/m")
    p = plan(validate_all(spark.read.parquet(f"{scratch}/m"), FEEDS))
    assert p.count("FileScan parquet") == 1 and "Exchange" not in p and "EvalPython" not in p


def test_tick_join_shuffles_each_feed_once(spark, tables_root):
    from fleetlake.plans import curated
    df = curated.align_feed_ticks(spark, f"{tables_root}/sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        p = plan(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [line for line in p.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 5 and all("hashpartitioning(deviceId#" in e and ", timestamp#" in e for e in exchanges)
