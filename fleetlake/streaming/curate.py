"""Continuous curation: the validated table kept up to date as messages arrive.

One streaming query reads every feed topic, validates each message once with the union
wire schema (see ``operators.curate.validate_all``) and appends to the lake's validated
table, partitioned by ``topic`` and ``accepted`` like the batch build, so readers of the
curated or the quarantined side of one feed prune every other folder. The query has no
state, so it never shuffles; its checkpoint makes every message land exactly once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetlake.feeds import FEEDS
from fleetlake.operators.curate import validate_all
from fleetlake.sinks.lake import LakeLayout, check_sink_pairing
from fleetlake.sources.messages import MessageSource, read_topic


def start_curation(spark: SparkSession, source: MessageSource, lake: LakeLayout, feeds=FEEDS,
                   trigger: dict | None = None, zone: str = "UTC") -> StreamingQuery:
    """Start the streaming curation of ``feeds`` into ``lake.area("validated")``."""
    path, checkpoint = lake.area("validated"), lake.checkpoint("validated")
    check_sink_pairing(spark, path, checkpoint)
    if source.is_kafka:
        source = MessageSource(bootstrap_servers=source.bootstrap_servers, max_per_trigger=source.max_per_trigger,
                               options=dict(source.options, subscribe=",".join(f.topic for f in feeds)))
    messages = read_topic(spark, source, None, True)
    return (validate_all(messages, tuple(feeds), zone).writeStream.format("parquet").outputMode("append")
            .partitionBy("topic", "accepted").option("path", path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())
