"""Exact duplicates through a minimal perfect hash over known digests.

The SHA-256 digests of known texts are dealt into buckets. Each bucket becomes one index block: a
minimal perfect hash gives every digest a slot of its own, without gaps, and the slot holds the
full digest, the id of the text that stays and how many rows have that text. A digest that isn't
in the index also lands on some slot, so the stored digest is compared before a text counts as
found. Blocks are of bounded size; a bucket that many rows look up (one text may be a third of a
corpus) is answered in several tasks, each with its own copy of the block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import textblocks as tb
from fleetlake.llm.tables import ascii_lower, ready, with_unidentified, written

#: Digests in one index block, and rows that look it up in one task.
BLOCK, LOOKUPS = 100_000, 400_000

_BLOCK_SCHEMA = ("_bucket int, _levels array<bigint>, _bits binary, _digests binary, "
                 "_winners array<bigint>, _sizes array<bigint>")


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where a level of the hash puts each 128-bit key."""
    step = np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))
    return (tb.mixed(keys[:, 0] ^ tb.mixed(keys[:, 1] + step)) % np.uint64(size)).astype(np.int64)


def _keys(digests: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(digests[:, :16]).view(np.uint64)


def perfect_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray]:
    """Level sizes and bits of a minimal perfect hash over distinct digests (rows of 32 bytes).

    At each level a digest alone in its place sets the bit there; the others go on to the next.
    A digest's slot is the number of bits set before its own.
    """
    keys, levels, bits = _keys(digests), [], []
    while len(keys):
        size = 2 * len(keys) + 8
        at = _places(keys, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(size)
        bits.append(alone)
        keys = keys[~alone[at]]
    return levels, np.concatenate(bits) if bits else np.zeros(0, bool)


def slots(digests: np.ndarray, levels: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot of each digest; -1 where no level has a bit for it."""
    keys, out, todo, start = _keys(digests), np.full(len(digests), -1), np.arange(len(digests)), 0
    before = np.cumsum(bits) - bits
    for level, size in enumerate(levels):
        at = start + _places(keys[todo], level, size)
        hit = bits[at]
        out[todo[hit]] = before[at[hit]]
        todo, start = todo[~hit], start + size
    return out


def _bytes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _block(table: pa.Table) -> pa.Table:
    digests = _bytes(table["_digest"])
    levels, bits = perfect_hash(digests)
    order = np.argsort(slots(digests, levels, bits))
    return pa.table({
        "_bucket": pa.array([table["_bucket"][0].as_py()], pa.int32()),
        "_levels": pa.array([levels], pa.list_(pa.int64())),
        "_bits": pa.array([np.packbits(bits).tobytes()], pa.binary()),
        "_digests": pa.array([digests[order].tobytes()], pa.binary()),
        "_winners": pa.array([table["_winner"].to_numpy()[order]], pa.list_(pa.int64())),
        "_sizes": pa.array([table["_size"].to_numpy()[order]], pa.list_(pa.int64()))})


def digest_index(known: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket from distinct digests (``_digest, _winner, _size``)."""
    return (known.withColumn("_bucket", F.expr(f"cast(pmod(xxhash64(_digest), {buckets}) as int)"))
            .groupBy("_bucket").applyInArrow(_block, _BLOCK_SCHEMA))


def _found(rows: pa.Table, block: pa.Table) -> pa.Table:
    winner, size = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    if len(rows) and len(block):
        one = {c: block[c][0] for c in ("_levels", "_bits", "_digests", "_winners", "_sizes")}
        levels = one["_levels"].as_py()
        bits = np.unpackbits(np.frombuffer(one["_bits"].as_py(), np.uint8), count=sum(levels)).astype(bool)
        digests = _bytes(rows["_digest"])
        at = slots(digests, levels, bits)
        stored = np.frombuffer(one["_digests"].as_py(), np.uint8).reshape(-1, 32)
        same = (at >= 0) & (stored[at] == digests).all(1)
        winner[same] = one["_winners"].values.to_numpy()[at[same]]
        size[same] = one["_sizes"].values.to_numpy()[at[same]]
    return pa.table({"_id": rows["_id"], "_digest": rows["_digest"], "_winner": pa.array(winner), "_size": pa.array(size)})


def look_up(rows: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """``_id, _digest, _winner, _size`` for every row; size 0 where the index hasn't the digest."""
    rows = rows.withColumn("_bucket", F.expr(f"cast(pmod(xxhash64(_digest), {buckets}) as int)"))
    parts = rows.groupBy("_bucket").agg(F.ceil(F.count("*") / LOOKUPS).cast("int").alias("_parts"))
    asked = rows.join(parts, "_bucket").withColumn("_part", F.expr("cast(pmod(xxhash64(_id), _parts) as int)"))
    blocks = index.join(parts, "_bucket").withColumn("_part", F.explode(F.expr("sequence(0, _parts - 1)")))
    return (asked.select("_bucket", "_part", "_id", "_digest").groupBy("_bucket", "_part")
            .cogroup(blocks.drop("_parts").groupBy("_bucket", "_part"))
            .applyInArrow(_found, "_id bigint, _digest binary, _winner bigint, _size bigint"))


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Texts are equal when they are the same after lower-casing A-Z only; null counts as empty. Of
    equal texts the row with the largest id stays. Without ``history`` the corpus is its own: the
    index holds every text met more than once, and a text that isn't in it stays as the only one.
    With ``history`` (same columns), texts known from there go, whatever their id, and the new
    ones are grouped among themselves; ``group_size`` counts the rows of the table that the kept
    row belongs to. Ids are integers and unique; a row without one gives nulls. Other
    columns are ignored.
    """
    ready(docs.sparkSession)

    def digests(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(id_column).isNotNull()).select(
            F.col(id_column).cast("bigint").alias("_id"), F.unhex(F.sha2(ascii_lower(F.col(text_column)), 256)).alias("_digest"))

    def distinct(rows: DataFrame) -> DataFrame:
        return rows.groupBy("_digest").agg(F.max("_id").alias("_winner"), F.count("*").alias("_size"))

    rows = written(digests(docs), "digests")
    if history is not None:
        known = written(distinct(digests(history)), "known-digests")
        new, found = _split(rows, known)
        found = found.withColumn("_kept", F.lit(False))
        rows = found.unionByName(_own(new, distinct))
    else:
        rows = _own(rows, distinct)
    return with_unidentified(_named(rows, id_column), docs, id_column)


def _split(rows: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose digest isn't known, and those found with the winner and size of their text."""
    buckets = -(-known.count() // BLOCK) or 1
    looked_up = written(look_up(rows, digest_index(known, buckets), buckets), "looked-up")
    return looked_up.where("_size = 0").select("_id", "_digest"), looked_up.where("_size > 0")


def _own(rows: DataFrame, distinct) -> DataFrame:
    """Every row with the winner among equal texts of the same table."""
    single, repeated = _split(rows, written(distinct(rows).where("_size > 1"), "repeated-digests"))
    return (single.withColumn("_winner", F.col("_id")).withColumn("_size", F.lit(1).cast("bigint"))
            .unionByName(repeated).withColumn("_kept", F.col("_winner") == F.col("_id")))


def _named(rows: DataFrame, id_column: str) -> DataFrame:
    return rows.select(F.col("_id").alias(id_column), F.col("_winner").alias("keep_id"),
                       F.col("_size").alias("group_size"), F.col("_kept").alias("kept"),
                       F.lower(F.hex("_digest")).alias("text_sha256"))
