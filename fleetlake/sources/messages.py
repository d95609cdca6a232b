"""Reading feed messages from a broker or from envelope files.

Every message source yields the columns of Spark's Kafka source (the *envelope*):
``key, value, topic, partition, offset, timestamp, timestampType, headers``. A
``MessageSource`` names either a Kafka cluster or a folder of envelope Parquet files,
so the same jobs run against a live broker or against an exported topic dump.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("headers", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]))),
])


@dataclass(frozen=True)
class MessageSource:
    """Where messages come from.

    ``bootstrap_servers`` selects a Kafka cluster (extra ``kafka.*`` settings go in
    ``options``); otherwise ``folder`` holds envelope Parquet files matching
    ``file_glob``. ``max_per_trigger`` caps a micro-batch (offsets or files).
    """

    folder: str | None = None
    file_glob: str = "*.parquet"
    bootstrap_servers: str | None = None
    options: dict = field(default_factory=dict)
    max_per_trigger: int | None = None

    @property
    def is_kafka(self) -> bool:
        return self.bootstrap_servers is not None


def kafka_options(source: MessageSource, topic: str) -> dict:
    """Options for Spark's Kafka source subscribing to one topic from the earliest offset."""
    opts = {
        "kafka.bootstrap.servers": source.bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "failOnDataLoss": "true",
    }
    if source.max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(source.max_per_trigger)
    opts.update(source.options)
    return opts


def read_topic(spark: SparkSession, source: MessageSource, topic: str | None,
               streaming: bool = True) -> DataFrame:
    """Messages of one topic (all topics when ``topic`` is None), as a stream or a batch.

    From files, the topic filter is pushed into the Parquet scan.
    """
    if source.is_kafka:
        reader = spark.readStream if streaming else spark.read
        opts = kafka_options(source, topic or ".*")
        if topic is None and "subscribe" not in source.options:
            opts.pop("subscribe")
            opts["subscribePattern"] = ".*"
        if not streaming:
            opts.pop("maxOffsetsPerTrigger", None)
        return reader.format("kafka").options(**opts).load()
    reader = (spark.readStream if streaming else spark.read).schema(ENVELOPE)
    reader = reader.option("pathGlobFilter", source.file_glob)
    if streaming and source.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_per_trigger)
    df = reader.options(**source.options).parquet(source.folder)
    return df if topic is None else df.where(F.col("topic") == topic)


def table_source(tables_dir: str, table: str = "feed_messages", spark: SparkSession | None = None) -> MessageSource:
    """A file source reading one exported envelope table of ``tables_dir``.

    The table is ``<table>.parquet``: a single file, or (checked when ``spark`` is given)
    a folder of part files as Spark writes it.
    """
    path = f"{tables_dir.rstrip('/')}/{table}.parquet"
    if spark is not None:
        jvm = spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory():
            return MessageSource(folder=path, file_glob="*.parquet", options={"recursiveFileLookup": "true"})
    return MessageSource(folder=tables_dir, file_glob=f"{table}.parquet")


def stream_table(spark: SparkSession, tables_dir: str, table: str, schema: T.StructType) -> DataFrame:
    """Any exported table of ``tables_dir`` read as a file stream (new files are new rows)."""
    src = table_source(tables_dir, table, spark)
    return (spark.readStream.schema(schema).option("pathGlobFilter", src.file_glob)
            .options(**src.options).parquet(src.folder))
