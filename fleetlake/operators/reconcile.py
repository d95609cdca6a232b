"""Differences between two copies of a table, found through a tree of digests over key ranges.

Each side sums up its rows per range of keys: how many there are, and a digest that doesn't depend on their order. Wider
ranges are sums of narrower ones, so the two sides compare the widest ranges first and go down only where they differ.
Rows are compared in the last ranges that remain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys in a range at each level, widest first.
WIDTHS = (1 << 20, 1 << 14, 1 << 8)


def _row_digest(columns: list[str]) -> Column:
    """Two 64-bit halves. Each value stands with its length, or a dash for null, so that no two rows read alike."""
    text = F.concat(*(F.coalesce(F.concat(F.length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")), F.lit("-"))
                      for c in columns))
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))


def range_digests(rows: DataFrame, key: str, columns: list[str], width: int) -> DataFrame:
    """``first_key, rows, a, b`` for every range of ``width`` keys that has rows."""
    first = F.floor(F.col(key) / width).cast("bigint") * width if width > 1 else F.col(key)
    digest = _row_digest([key, *columns])
    return rows.groupBy(first.alias("first_key")).agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor(digest["a"]).alias("a"), F.bit_xor(digest["b"]).alias("b"))


def wider(digests: DataFrame, width: int) -> DataFrame:
    """The digests of ranges of ``width`` keys from those of narrower ones."""
    return digests.groupBy((F.floor(F.col("first_key") / width).cast("bigint") * width).alias("first_key")).agg(
        F.sum("rows").alias("rows"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))


def differing_ranges(one: DataFrame, other: DataFrame, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """The narrowest ranges (``first_key``) whose digests differ; ``one`` and ``other`` are digests of that width."""
    suspects = None
    for width in widths:
        left, right = (wider(side, width) if width != widths[-1] else side for side in (one, other))
        if suspects is not None:
            parent = (F.floor(F.col("first_key") / above).cast("bigint") * above).alias("parent")
            left, right = (side.select("*", parent).join(suspects, "parent", "left_semi").drop("parent") for side in (left, right))
        same = (F.col("l.rows").eqNullSafe(F.col("r.rows")) & F.col("l.a").eqNullSafe(F.col("r.a")) & F.col("l.b").eqNullSafe(F.col("r.b")))
        pairs = left.alias("l").join(right.alias("r"), F.col("l.first_key") == F.col("r.first_key"), "full")
        found = pairs.where(~same).select(F.coalesce("l.first_key", "r.first_key").alias("first_key"))
        suspects, above = found.withColumnRenamed("first_key", "parent"), width
    return suspects.withColumnRenamed("parent", "first_key")


def differences(current: DataFrame, copy: DataFrame, ranges: DataFrame, key: str, columns: list[str], width: int = WIDTHS[-1]) -> DataFrame:
    """Rows that differ within ``ranges``: ``<key>, difference, changed_columns``.

    ``missing`` rows are only in ``current``, ``extra`` ones only in ``copy``. Nulls equal each other.
    """
    first = (F.floor(F.col(key) / width).cast("bigint") * width).alias("first_key")
    now, then = (rows.select(key, F.struct(*columns).alias("row"), first).join(ranges, "first_key", "left_semi") for rows in (current, copy))
    pairs = now.alias("n").join(then.alias("t"), F.col(f"n.{key}") == F.col(f"t.{key}"), "full")
    changed = F.array_compact(F.array(*(F.when(~F.col(f"n.row.{c}").eqNullSafe(F.col(f"t.row.{c}")), F.lit(c)) for c in columns)))
    kind = F.when(F.col(f"t.{key}").isNull(), "missing").when(F.col(f"n.{key}").isNull(), "extra").when(F.size(changed) > 0, "changed")
    found = pairs.select(F.coalesce(f"n.{key}", f"t.{key}").alias(key), kind.alias("difference"), changed.alias("changed_columns"))
    return found.where("difference is not null").withColumn(
        "changed_columns", F.when(F.col("difference") == "changed", F.col("changed_columns")))
