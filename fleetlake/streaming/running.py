"""Continuously maintained results: a running per-device average, and stream dedup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.feeds import WATERMARK_DELAY
from fleetlake.functions.json_codec import parse_object
from fleetlake.operators.speed import avg_speed_by_device
from fleetlake.sinks.snapshots import SnapshotTable


def maintain_avg_speed(rows: DataFrame, since: str, table: SnapshotTable, checkpoint: str,
                       trigger: dict | None = None):
    """Keep ``(deviceId, avg_speed)`` since ``since`` up to date as rows stream in.

    The aggregate runs in complete mode (its state is one row per device, kept in the
    checkpoint), and every micro-batch publishes the whole result as a new version of
    ``table``. A restart resumes from the checkpoint, so nothing is counted twice, and a
    replayed batch finds its version already published.
    """
    result = avg_speed_by_device(rows, since)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.publish(batch, batch_id + 1)

    return (result.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


_IDENTITY = T.StructType([T.StructField("id", T.StringType()), T.StructField("timestamp", T.TimestampType())])


def dedup_within_watermark(messages: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Messages with their ``id`` and event ``timestamp``; a (topic, id) seen again within the
    watermark delay is dropped, and so is a row behind the watermark. A message without an
    id is identified by its topic, partition and offset, so it is never dropped as a repeat."""
    ident = parse_object(F.col("value").cast("string"), _IDENTITY)
    rows = messages.select("topic", "partition", "offset", ident.getField("id").alias("id"),
                           ident.getField("timestamp").alias("timestamp"))
    rows = rows.withColumn("_mid", F.coalesce(F.col("id"), F.format_string("@%d:%d", "partition", "offset")))
    return (rows.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["topic", "_mid"])
            .drop("_mid"))
