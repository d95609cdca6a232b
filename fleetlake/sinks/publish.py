"""Publishing rows as keyed JSON messages, the producer side of the feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.json_codec import encode_json, encode_json_with_schema
from fleetlake.sources.messages import MessageSource


def encode_messages(df: DataFrame, topic: str, key: str = "id", with_schema: bool = False) -> DataFrame:
    """``(key, value, topic)``: the key column as UTF-8 bytes, the row as one JSON document, with its schema if asked for."""
    value = encode_json_with_schema(df) if with_schema else encode_json(df)
    return df.select(F.encode(F.col(key), "UTF-8").alias("key"), value, F.lit(topic).alias("topic"))


def fan_out_feeds(frames: dict[str, DataFrame], key: str = "id", with_schema: bool = False) -> DataFrame:
    """Several record shapes routed to their topics as one stream of messages."""
    return reduce(DataFrame.unionByName, [encode_messages(df, topic, key, with_schema) for topic, df in frames.items()])


def publish_topic(messages: DataFrame, sink: MessageSource) -> None:
    """Write ``(key, value, topic)`` messages to Kafka, or to an envelope folder."""
    if sink.is_kafka:
        (messages.write.format("kafka")
         .option("kafka.bootstrap.servers", sink.bootstrap_servers).options(**sink.options).save())
    else:
        messages.write.mode("append").parquet(sink.folder)
