"""Mixing sources to target weights, in exact blocks dealt to output shards.

Each source's documents stand in a random but reproducible order, repeated as often as its target
needs. That stream of words is cut into blocks, as many as the target calls for. A splitting tree
deals the blocks of all sources to the output shards: every node draws the left half's share from
a multivariate hypergeometric distribution, so shards get equal numbers of blocks, each source's
blocks are used up exactly, and a shard's blend is that of a random draw. Shards take disjoint
runs of a source's blocks and order their documents at random.

Only the plan, a row per source and shard, is made on Spark's driver. Documents are placed by column
expressions: running sums of words within small ranges of the order, plus the sums of the ranges before.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.tables import ready, written

WORD = r"[^\x20\x09-\x0D]+"
#: Documents in a range of the order whose running sum one task computes.
RANGE = 20_000


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight; no source gets above ``most`` times its size, and what is
    over is shared again among the others."""
    out, open_, left = [0.0] * len(sizes), [k for k, n in enumerate(sizes) if n > 0], total
    while open_:
        unit = left / sum(weights[k] for k in open_)
        full = [k for k in open_ if unit * weights[k] > most * sizes[k]]
        for k in full or open_:
            out[k] = float(most * sizes[k]) if full else unit * weights[k]
        left -= sum(out[k] for k in full)
        open_ = [k for k in open_ if k not in full] if full else []
    return out


def split_blocks(blocks: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """How many blocks of each source (column) every shard (row) gets."""
    draw = np.random.default_rng(seed)
    out = np.zeros((shards, len(blocks)), np.int64)
    todo = [(0, shards, np.array(blocks, np.int64))]
    while todo:
        first, end, counts = todo.pop()
        if end - first == 1:
            out[first] = counts
            continue
        middle = (first + end) // 2
        share = int(counts.sum()) * (middle - first) // (end - first)
        left = draw.multivariate_hypergeometric(counts, share) if share else counts * 0
        todo += [(middle, end, counts - left), (first, middle, left)]
    return out


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("_id"), F.col("_size")).bitwiseAND(F.lit((1 << 62) - 1))


def mixed(docs: DataFrame, weights: Sequence[float], share: float = 1.5, most: int = 2, shards: int = 8,
          block_words: int = 100_000, whole: bool = False, seed: int = 0, id_column: str = "doc_id",
          text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``<id>, size, source_size, target, taken, draws`` for every document.

    ``size`` counts the text's words (runs of anything but ASCII white space; null has none).
    Sources, by code point with null last, take ``weights`` in turn and share ``share`` times all
    words; none exceeds ``most`` times its own. ``taken`` is the number of words that the mix takes
    from the document, repeats counted; per source these add up to its target, rounded, because the
    last document is cut. With ``whole`` it is taken in full if at least half of it fits.
    ``draws`` has, for each time the document is taken, its shard, block, random place and words.
    Documents without words are never taken. Ids are unique; other columns are ignored.
    """
    spark = ready(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = written(docs.select(F.col(id_column).alias("_id"), F.col(source_column).alias("_source"),
                               F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("_size")), "word-counts")
    sources = sorted(rows.groupBy("_source").agg(F.sum("_size").alias("words"), F.count("*").alias("rows")).collect(),
                     key=lambda r: (r["_source"] is None, r["_source"] or ""))
    sizes = [r["words"] for r in sources]
    wanted = targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], share * sum(sizes), most)
    blocks = [-(-round(t) // block_words) for t in wanted]
    ends = np.cumsum(split_blocks(blocks, shards, seed), axis=0)
    plan = [{"_source": r["_source"], "_words": n, "_target": t, "_blocks": b, "_ends": ends[:, k].tolist(),
             "_ranges": -(-r["rows"] // RANGE)} for k, (r, n, t, b) in enumerate(zip(sources, sizes, wanted, blocks))]
    schema = ("array<struct<_source string, _words bigint, _target double, _blocks bigint, _ends array<bigint>, "
              "_ranges bigint>>")
    plan = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(plan)), schema)))

    # One row per source: as few as the weights that someone planned.
    placed = (rows.join(F.broadcast(plan), rows["_source"].eqNullSafe(plan["_source"])).drop(plan["_source"])
              .withColumn("_key", _order(seed))
              .withColumn("_range", F.expr(f"cast(_key / {float(1 << 62)} * _ranges as bigint)")))
    before = placed.groupBy("_source", "_range").agg(F.sum("_size").alias("_sum"))
    before = before.select(
        F.col("_source").alias("_s"), F.col("_range").alias("_r"),
        (F.sum("_sum").over(Window.partitionBy("_source").orderBy("_range")) - F.col("_sum")).alias("_before"))
    inside = Window.partitionBy("_source", "_range").orderBy("_key", "_id").rowsBetween(Window.unboundedPreceding, 0)
    start = (placed.withColumn("_upto", F.sum("_size").over(inside))
             .join(before, F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
             .withColumn("_start", F.col("_before") + F.col("_upto") - F.col("_size")))

    def draw(k: Column) -> Column:
        at = F.col("_start") + k * F.col("_words")
        room = F.round(F.col("_target")).cast("bigint") - at
        words = (F.when(2 * room >= F.col("_size"), F.col("_size")).otherwise(0) if whole
                 else F.least(F.greatest(room, F.lit(0)), F.col("_size")))
        block = F.least(F.floor(at * F.col("_blocks") / F.greatest("_target", F.lit(1.0))), F.col("_blocks") - 1)
        shard = F.size(F.filter("_ends", lambda end: end <= block))
        return F.struct(shard.alias("shard"), block.alias("block"),
                        F.xxhash64(F.lit(seed), k, F.col("_id")).alias("place"), words.cast("bigint").alias("words"))

    draws = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most - 1)), draw), lambda d: d["words"] > 0)
    taken = F.aggregate("draws", F.lit(0).cast("bigint"), lambda total, d: total + d["words"])
    return start.withColumn("draws", draws).select(
        F.col("_id").alias(id_column), F.col("_size").alias("size"), F.col("_words").alias("source_size"),
        F.col("_target").alias("target"), taken.alias("taken"), "draws")
