"""The message history, stored so that single messages can be traced.

Message keys are random, so no order of the rows and no range of keys helps to find one. The history's files carry a Bloom
filter of the keys in each row group; a scan for given keys skips the groups that can't hold them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_history(messages: DataFrame, path: str, column: str = "key", row_group_bytes: int = 128 * 1024 * 1024) -> None:
    """Append messages to the history with Bloom filters on ``column``: one of 1 MB for each row group, which passes about
    2% of the groups in vain at a million keys."""
    (messages.write.mode("append").option(f"parquet.bloom.filter.enabled#{column}", "true")
     .option("parquet.block.size", row_group_bytes).parquet(path))


def trace_keys(spark: SparkSession, path: str, schema, keys: list[bytes], column: str = "key") -> DataFrame:
    """All rows of the history whose key is one of ``keys``, byte for byte."""
    wanted = sorted({bytes(k) for k in keys if k is not None})
    rows = spark.read.schema(schema).parquet(path)
    if not wanted:
        return rows.limit(0)
    # Equal signs reach the Bloom filters; a long IN list would only give a range of keys.
    return rows.where(reduce(Column.__or__, (F.col(column) == F.lit(k) for k in wanted)))
