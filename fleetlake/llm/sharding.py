"""A reproducible shuffle into shards, computed instead of sorted.

Every row has a global number (its rank by id). A Feistel network permutes the numbers: it is a
bijection on a range of a power of two, and numbers that fall outside the table go through it again
until they are inside (cycle walking). The permuted number gives the shard and the slot in it, so
both can be computed for any row, and ``row_at`` finds the row of a slot, without a table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm import textblocks as tb
from fleetlake.llm.tables import ready, small, written

ROUNDS = 6


def _network(x: np.ndarray, bits: int, seed: int, back: bool = False) -> np.ndarray:
    """One pass of the network over numbers of ``bits`` bits. Two halves take turns: each round
    changes one by a keyed hash of the other."""
    low = bits // 2
    lower, upper = np.uint64((1 << low) - 1), np.uint64((1 << (bits - low)) - 1)
    a, b = x >> np.uint64(low), x & lower
    for k in reversed(range(ROUNDS)) if back else range(ROUNDS):
        key = np.uint64((seed * 1_000_003 + k * 7_919 + 1) % 2**64)
        if k % 2:
            b = b ^ (tb.mixed(a + key) & lower)
        else:
            a = a ^ (tb.mixed(b + key) & upper)
    return a << np.uint64(low) | b


def permuted(numbers: np.ndarray, count: int, seed: int, back: bool = False) -> np.ndarray:
    """The place of each number below ``count`` in the shuffle, or with ``back`` the reverse."""
    bits = max(2, int(count - 1).bit_length())
    out = _network(numbers.astype(np.uint64), bits, seed, back)
    while (far := out >= count).any():
        out[far] = _network(out[far], bits, seed, back)
    return out.astype(np.int64)


def row_at(shard: int, slot: int, shards: int, count: int, seed: int = 0) -> int:
    """The global number of the row in a slot of a shard."""
    return int(permuted(np.array([slot * shards + shard]), count, seed, back=True)[0])


def numbered(rows: DataFrame, order: list[str], name: str = "_row") -> DataFrame:
    """Rows with their rank (from 0) by ``order``, without bringing them into one task: each
    sorted range counts its own rows, and only the ranges' counts are summed up."""
    ranges = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("_range", F.spark_partition_id())
                     .withColumn("_at", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))), "ranges")
    counts = ranges.groupBy("_range").count()
    before = counts.select("_range", (F.sum("count").over(Window.orderBy("_range")) - F.col("count")).alias("_before"))
    return (ranges.join(small(written(before, "range-starts")), "_range")
            .withColumn(name, F.col("_before") + F.col("_at")).drop("_range", "_at", "_before"))


def sharded(docs: DataFrame, shards: int, seed: int = 0, id_column: str = "doc_id",
            text_column: str = "text") -> DataFrame:
    """``<id>, size, text_crc32, shard, slot`` for every row of ``docs``.

    Shards hold as many rows as each other, give or take one, and slots run from 0 without gaps.
    ``size`` is the text's UTF-8 bytes plus 8 for the id. A null text counts as empty. Rows with
    the same id (also null) are told apart by their text; equal ones may change places. Other
    columns are ignored.
    """
    ready(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = numbered(docs.select(F.col(id_column).alias("_id"), (F.octet_length(text) + 8).cast("bigint").alias("_size"),
                                F.crc32(text).alias("_crc")), ["_id", "_crc", "_size"])
    count = max(1, docs.count())

    @F.pandas_udf("bigint")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), count, seed))

    placed = rows.withColumn("_place", place("_row"))
    return placed.select(F.col("_id").alias(id_column), F.col("_size").alias("size"), F.col("_crc").alias("text_crc32"),
                         (F.col("_place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("_place") / shards).alias("slot"))
