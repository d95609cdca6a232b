"""Inputs at the edges of what the readers, sinks and filters accept."""

from __future__ import annotations

import csv
import datetime as dt
import os
import time

import pytest
from pyspark.sql import functions as F

from fleetlake.functions.json_codec import parse_object
from fleetlake.operators.hotspots import incident_hotspot_clusters
from fleetlake.operators.speed import filter_since
from fleetlake.sinks.catalog import ForeignTable, crawl_catalog
from fleetlake.sinks.lake import read_text_file, write_text_file
from fleetlake.sources.files import csv_records, ingest_access_logs
from pyspark.sql import types as T


def files(spark, *contents, name="f.csv"):
    return spark.createDataFrame([(f"/{k}-{name}", dt.datetime(2025, 11, 18), c.encode()) for k, c in enumerate(contents)],
                                 "path string, modification_time timestamp, content binary")


@pytest.mark.parametrize("text", ['{"id":"a"}]}', '{"id":"a"}][{"id":"b"}', '{"id":"a"},{"id":"b"}', '{"speed":NaN}', "[{}]", "{"])
def test_text_that_is_not_one_object(spark, text):
    struct = T.StructType.fromDDL("id string, speed double")
    assert spark.range(1).select(parse_object(F.lit(text), struct).alias("r")).first()["r"] is None


def test_words_for_numbers_are_no_speeds(spark):
    struct = T.StructType.fromDDL("id string, speed double")
    for word in ("NaN", "Infinity"):
        row = spark.range(1).select(parse_object(F.lit('{"id":"a","speed":"%s"}' % word), struct).alias("r")).first()["r"]
        assert (row["id"], row["speed"]) == ("a", None)


def test_csv_fields_equal_those_of_a_csv_reader(spark):
    lines = ["a,b,c", '1,Ann "Bee" Doe,x', '2,"say ""hi"", Ann",', '3,"' + "long " * 40_000 + '",y', "4,,é"]
    csv.field_size_limit(10**6)
    got = csv_records(files(spark, "\n".join(lines)), ["a", "b", "c"]).orderBy("line").collect()
    assert [[r["a"] or "", r["b"] or "", r["c"] or ""] for r in got] == list(csv.reader(lines))[1:]


def test_access_logs_take_time_in_proportion_to_their_lines(spark):
    log = "#Fields: date time sc-status\n" + "2025-11-18 10:00:00 200\n" * 200_000 + "#Fields: sc-status\n404\n"
    start = time.time()
    got = ingest_access_logs(files(spark, log, name="gw.log")).groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in got} == {200: 200_000, 404: 1} and time.time() - start < 60


def test_the_cutoff_is_utc_wherever_the_driver_runs(spark):
    midnight = dt.datetime(2025, 11, 18, tzinfo=dt.timezone.utc)
    rows = spark.createDataFrame([(midnight,), (midnight - dt.timedelta(microseconds=1),)], "timestamp timestamp")
    before = os.environ.get("TZ")
    try:
        os.environ["TZ"] = "America/New_York"
        time.tzset()
        assert filter_since(rows, "2025-11-18").count() == 1
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_a_crawl_leaves_managed_tables_alone(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS crawl_test")
    spark.range(3).write.mode("overwrite").saveAsTable("crawl_test.feed")
    spark.range(5).write.parquet(f"{scratch}/data/feed")
    with pytest.raises(ForeignTable):
        crawl_catalog(spark, f"{scratch}/data", "crawl_test")
    assert spark.table("crawl_test.feed").count() == 3
    spark.range(7).write.parquet(f"{scratch}/one/moved")
    spark.range(8).write.parquet(f"{scratch}/two/moved")
    for folder, rows in (("one", 7), ("two", 8)):
        crawl_catalog(spark, f"{scratch}/{folder}", "crawl_test")
        assert spark.table("crawl_test.moved").count() == rows


def test_a_saved_mark_is_replaced(spark, scratch):
    for text in ("one", "two"):
        write_text_file(spark, f"{scratch}/mark", text)
        assert read_text_file(spark, f"{scratch}/mark") == text
    assert [f for f in os.listdir(scratch) if not f.startswith(".")] == ["mark"]


def test_no_incidents_have_no_hotspots(spark):
    assert incident_hotspot_clusters(spark.createDataFrame([], "latitude double, longitude double")).count() == 0
