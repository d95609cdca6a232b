"""Removing repeated deliveries.

A broker redelivers a message as an identical copy at a later offset. Dedup keeps,
for each key, the copy with the least ordering value. Ids are unique except for their copies,
so no key is hot and hardly any row goes: rows are shuffled once and sorted once behind the
shuffle, which an aggregation of whole rows would do before it as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[str], keep_null_keys: bool = False) -> DataFrame:
    """One row per ``keys``: the one with the least ``order`` (compared as a tuple).

    With ``keep_null_keys``, rows where any key is NULL are all kept instead of forming
    one group.
    """
    if keep_null_keys:
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        nulls = df.where(null_key)
        df = df.where(~null_key)
    before = F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(*order))
    firsts = df.withColumn("_before", before).where(F.col("_before").isNull()).drop("_before")
    return firsts.unionByName(nulls) if keep_null_keys else firsts


def keep_last(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the one with the greatest ``order`` (compared as a tuple)."""
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_last"))
            .select(*keys, *[F.col("_last").getField(c).alias(c) for c in rest])
            .select(*df.columns))


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One delivery per (topic, non-null key): the least (partition, offset); null keys all kept."""
    cols = ["topic", "partition", "offset", "key", "value", "timestamp"]
    return keep_first(messages.select(*cols), ["topic", "key"], ["partition", "offset"],
                      keep_null_keys=True)


def dedup_events(df: DataFrame, key: str = "id", delay: str | None = None, time: str = "timestamp") -> DataFrame:
    """Drop repeats of ``key``. On a stream, pass ``delay``: a key seen again within the
    watermark delay is dropped, and so are rows behind the watermark, keeping state
    bounded. In batch, one row per key is kept."""
    if df.isStreaming:
        if delay is None:
            raise ValueError("a stream needs a watermark delay to bound its dedup state")
        return df.withWatermark(time, delay).dropDuplicatesWithinWatermark([key])
    return df.dropDuplicates([key])
