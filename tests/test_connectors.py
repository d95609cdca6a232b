"""Connector settings and streaming file pickup."""

from __future__ import annotations

import datetime as dt

import pytest
from fleetlake.sinks.lake import ObjectStore, lake_location
from fleetlake.sources.files import MissingDataSource, ingest_avro
from fleetlake.sources.messages import MessageSource, kafka_options


def test_kafka_options_subscribe_from_earliest():
    opts = kafka_options(MessageSource(bootstrap_servers="broker:29092", max_per_trigger=5000,
                                       options={"kafka.security.protocol": "SSL"}), "vehicle_data")
    assert opts["subscribe"] == "vehicle_data" and opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "5000" and opts["kafka.security.protocol"] == "SSL"
    assert opts["includeHeaders"] == "true"


def test_object_store_settings_reach_hadoop(spark):
    lake = lake_location(spark, "s3a://bucket/lake/", ObjectStore(endpoint="minio:9000", path_style=True, tls=False))
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert conf.get("fs.s3a.endpoint") == "minio:9000" and conf.get("fs.s3a.path.style.access") == "true"
    assert conf.get("fs.s3a.connection.ssl.enabled") == "false"
    assert lake.data("gps_data") == "s3a://bucket/lake/data/gps_data"
    assert lake.checkpoint("gps_data") == "s3a://bucket/lake/checkpoints/gps_data"
    for k in ("fs.s3a.endpoint", "fs.s3a.path.style.access", "fs.s3a.connection.ssl.enabled", "fs.s3a.endpoint.region"):
        conf.unset(k)


def test_avro_without_its_data_source_says_so(spark, scratch):
    with pytest.raises(MissingDataSource):
        ingest_avro(spark, scratch)


def test_range_predicates_cover_the_interval_once():
    from fleetlake.sources.jdbc import merge_statement, range_predicates
    after, high = dt.datetime(2025, 10, 1), dt.datetime(2025, 10, 5)
    preds = range_predicates("updated_at", after, high, 4)
    assert preds[0] == ("updated_at > TIMESTAMP '2025-10-01 00:00:00.000000' AND "
                        "updated_at <= TIMESTAMP '2025-10-02 00:00:00.000000'")
    assert preds[-1].endswith("updated_at <= TIMESTAMP '2025-10-05 00:00:00.000000'")
    assert range_predicates("u", None, high, 2)[0] == "u <= TIMESTAMP '2025-10-04 12:00:00.000000'"
    sql = merge_statement("accounts", "accounts_staging", ["id"], ["id", "email"])
    assert sql == ("MERGE INTO accounts t USING accounts_staging s ON (t.id = s.id) WHEN MATCHED THEN UPDATE "
                   "SET email = s.email WHEN NOT MATCHED THEN INSERT (id, email) VALUES (s.id, s.email)")


def test_a_first_copy_splits_the_whole_history(spark):
    from types import SimpleNamespace
    from fleetlake.sources.jdbc import read_jdbc_incremental
    calls = []

    def jdbc(url, table, predicates=None, properties=None):
        """Stands in for a database whose oldest row is of 2021."""
        calls.append(predicates)
        return spark.createDataFrame([(dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc),)], "low timestamp")

    session = SimpleNamespace(read=SimpleNamespace(jdbc=jdbc))
    for high in (dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)):
        read_jdbc_incremental(session, "jdbc:x", "devices", "u", None, high, parts=4)
        assert [p[-28:-17] for p in calls[-1]] == ["'2022-01-01", "'2023-01-01", "'2024-01-01", "'2025-01-01"]


def test_generic_file_readers_and_dedup(spark):
    from pyspark.sql import types as T
    from fleetlake.operators.dedup import dedup_events, keep_last
    from fleetlake.sources.files import ingest_csv, ingest_json, ingest_lines
    when = dt.datetime(2025, 11, 19)
    # File contents made up for the test.
    files = spark.createDataFrame(
        [("/in/a.csv", when, 1, bytearray(b"n,x\n1,2.5\nbad,\n")),
         ("/in/b.json", when, 1, bytearray(b'{"n": 1, "x": "t"}\nnot json\n'))],
        "path string, modification_time timestamp, length bigint, content binary")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("x", T.DoubleType())])
    csv_rows = sorted(tuple(r) for r in ingest_csv(files.where("path like '%.csv'"), schema).collect())
    assert csv_rows == [("/in/a.csv", 1, 1, 2.5), ("/in/a.csv", 2, None, None)]
    js = ingest_json(files.where("path like '%.json'"), T.StructType([T.StructField("n", T.LongType())]))
    assert [tuple(r) for r in js.collect()] == [("/in/b.json", 1, 1)]
    assert ingest_lines(files.where("path like '%.json'")).count() == 2
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "id string, v int")
    assert sorted(tuple(r) for r in keep_last(df, ["id"], ["v"]).collect()) == [("a", 2), ("b", 3)]
    assert dedup_events(df).count() == 2
