"""Groups of near-duplicate texts by an exact Jaccard join in metric space.

The Jaccard distance 1 - J between sets of word shingles is a metric. Texts that share nothing
are all at distance 1 from each other, where the triangle inequality says nothing, so the join
first finds the neighbourhoods in which distances vary:

1. Copies of a shingle set count as one text (the one with the smallest id).
2. A text can only have a partner if others hold the needed share of its shingles. Shingle
   hashes are dealt into buckets; each bucket tells how many shingles of each text occur elsewhere.
   Half of all hashes suffice: no more shingles may be missing from them than from the whole text.
3. Among the texts left, two partners share one of their rarest shingles (the prefix bound of set
   joins). Texts linked through those form a neighbourhood.
4. In a neighbourhood, pivots create Voronoi regions. With r the largest distance of a link, a text
   joins every region whose pivot is at most 2r farther than its nearest one; by the triangle
   inequality each link then lies within a region. Regions are split again while that makes them
   smaller, and the last ones are compared in full, skipping texts already connected.

No link between different sets is lost, and no pairs are written: only each text's group is.
A neighbourhood beyond ``TILE`` texts is dealt into pairs of tiles, so no task holds all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import textblocks as tb
from fleetlake.llm.tables import only_ids, ready, with_unidentified, written
from fleetlake.operators.graph import connected_components

#: Shingle hashes in a bucket, and texts of a neighbourhood compared in one task.
BUCKET = 4_000_000
TILE = 4_000
#: Texts read to find the most frequent shingles, and how many of those are kept. They only spread the
#: work: a frequent shingle is known to be shared and needn't be counted.
SAMPLE, FREQUENT = 4_000, 1 << 17

_WORDS = tb.byte_values(tb.WHITE_SPACE)


def _sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, set sizes and set members (end to end) of groups of texts."""
    data, offsets = tb.utf8(batch.column(1))
    ids = batch.column(0).to_numpy(zero_copy_only=False)
    for a, b in tb.groups(offsets):
        members, sizes = tb.shingles(*tb.word_hashes(data, offsets[a:b + 1], _WORDS), width)
        yield ids[a:b], sizes, members


def _keys(sizes: np.ndarray, members: np.ndarray) -> np.ndarray:
    """A 128-bit key for each set, as two columns."""
    ends = np.append(0, np.cumsum(sizes))
    out = np.zeros((len(sizes), 2), np.uint64)
    for k, salt in enumerate((0x51, 0xA7)):
        sums = np.append(np.uint64(0), np.cumsum(tb.mixed(members + np.uint64(salt))))
        out[:, k] = sums[ends[1:]] - sums[ends[:-1]]
    return out


def _lower(sizes: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The members in the lower half of all hashes, and how many each set has."""
    low = members < np.uint64(1 << 63)
    upto = np.append(0, np.cumsum(low))
    ends = np.append(0, np.cumsum(sizes))
    return upto[ends[1:]] - upto[ends[:-1]], members[low]


def _profile(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, sizes, members in _sets(batch, width):
            keys = _keys(sizes, members).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(sizes.astype(np.int64)), pa.array(_lower(sizes, members)[0].astype(np.int64)),
                 pa.array(keys[:, 0]), pa.array(keys[:, 1])], names=["_id", "_n", "_half", "_a", "_b"])


def _members(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, sizes, members in _sets(batch, width):
            yield pa.RecordBatch.from_arrays([pa.array(ids), tb.lists(members.view(np.int64), sizes)],
                                             names=["_id", "_members"])


def _dealt(batches: Iterator[pa.RecordBatch], width: int, bits: int, frequent) -> Iterator[pa.RecordBatch]:
    """Each bucket's part of the sets: ids, keys, counts and members. Bucket -1 - k holds counts of
    frequent shingles only."""
    known = frequent.value
    serial = 0
    for batch in batches:
        for ids, sizes, members in _sets(batch, width):
            keys = _keys(sizes, members)
            by_id = np.argsort(ids, kind="stable")
            _, first = np.unique(keys[by_id, 0], return_index=True)
            kept = np.zeros(len(ids), bool)
            kept[by_id[first]] = True
            sizes, members = _lower(sizes, members)
            owner = np.repeat(np.arange(len(ids)), sizes)
            stay = kept[owner]
            owner, values = owner[stay], members[stay]
            if len(known):
                at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                often = known[at] == values
                counts = np.bincount(owner[often], minlength=len(ids))
                has = np.flatnonzero(counts)
                serial += 1
                yield _bucket_row(-1 - serial % (1 << bits), ids[has], keys[has, 0], counts[has], values[:0])
                owner, values = owner[~often], values[~often]
            bucket = (values >> np.uint64(63 - bits)).astype(np.uint16)
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange((1 << bits) + 1))
            for k in range(1 << bits):
                part = order[bounds[k]:bounds[k + 1]]
                counts = np.bincount(owner[part], minlength=len(ids))
                has = np.flatnonzero(counts)
                if len(has):
                    yield _bucket_row(k, ids[has], keys[has, 0], counts[has], values[part])


_BUCKET_COLUMNS = "_bucket int, _ids array<bigint>, _keys array<bigint>, _counts array<int>, _values array<bigint>"


def _bucket_row(bucket, ids, keys, counts, values) -> pa.RecordBatch:
    one = lambda x: tb.lists(x, np.array([len(x)]))
    return pa.RecordBatch.from_arrays(
        [pa.array([bucket], pa.int32()), one(ids.astype(np.int64)), one(keys.view(np.int64)),
         one(counts.astype(np.int32)), one(values.view(np.int64))],
        names=["_bucket", "_ids", "_keys", "_counts", "_values"])


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in table[column].chunks)])


def _shared(table: pa.Table) -> pa.Table:
    """How many shingles of each text in a bucket occur in another set."""
    ids, keys, counts = (_flat(table, c) for c in ("_ids", "_keys", "_counts"))
    if table["_bucket"][0].as_py() >= 0:
        # Copies of a set met in other tasks count once: the smallest id stands for them.
        order = np.lexsort((ids, keys))
        fresh = np.ones(len(ids), bool)
        fresh[1:] = keys[order][1:] != keys[order][:-1]
        stands = np.zeros(len(ids), bool)
        stands[order[fresh]] = True
        owner = np.repeat(np.arange(len(ids)), counts)
        stay = stands[owner]
        owner, values = owner[stay], _flat(table, "_values")[stay]
        order = np.argsort(values)
        values = values[order]
        same = values[1:] == values[:-1]
        often = np.append(same, False) | np.append(False, same)
        counts = np.bincount(owner[order[often]], minlength=len(ids))
    has = counts > 0
    return pa.table({"_id": pa.array(ids[has], pa.int64()), "_shared": pa.array(counts[has], pa.int64())})


def _frequent(texts: DataFrame, width: int, rows: int) -> np.ndarray:
    """The most frequent shingles of a bounded sample, ascending."""
    sample = texts.sample(min(1.0, SAMPLE / max(rows, 1)), seed=7).mapInArrow(
        partial(_members, width=width), "_id bigint, _members array<bigint>")
    often = (sample.select(F.explode("_members").alias("s")).groupBy("s").count()
             .where("count >= 8").orderBy(F.desc("count"), "s").limit(FREQUENT).select("s"))
    return np.sort(np.array([r[0] for r in often.collect()], np.int64).view(np.uint64))


def _roots(sizes: np.ndarray, members: np.ndarray, percent: int, pivots: int = 8, leaf: int = 64) -> np.ndarray:
    """The group of each set (its first member's position), by recursive Voronoi regions."""
    count = len(sizes)
    column = np.unique(members, return_inverse=True)[1]
    starts = np.append(0, np.cumsum(sizes))
    root = np.arange(count)
    marked = np.zeros(column.max(initial=0) + 1, bool)
    reach = 2 * (1 - percent / 100) + 1e-9

    def common(pivot: int, columns: np.ndarray, heads: np.ndarray) -> np.ndarray:
        own = column[starts[pivot]:starts[pivot + 1]]
        marked[own] = True
        out = np.add.reduceat(marked[columns], heads, dtype=np.int64)
        marked[own] = False
        return out

    def columns_of(region: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = sizes[region]
        heads = np.cumsum(n) - n
        return column[np.repeat(starts[region] - heads, n) + np.arange(n.sum())], heads

    def compare(region: np.ndarray) -> None:
        columns, heads = columns_of(region)
        for k, pivot in enumerate(region[:-1].tolist()):
            rest = region[k + 1:]
            if (root[rest] == root[pivot]).all():
                continue
            both = common(pivot, columns[heads[k + 1]:], heads[k + 1:] - heads[k + 1])
            linked = 100 * both >= percent * (sizes[rest] + sizes[pivot] - both)
            joined = np.unique(np.append(root[rest[linked]], root[pivot]))
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]

    todo = [np.arange(count)]
    while todo:
        region = todo.pop()
        if len(region) > leaf:
            columns, heads = columns_of(region)
            chosen = region[np.linspace(0, len(region) - 1, pivots).astype(int)]
            both = np.stack([common(p, columns, heads) for p in chosen.tolist()])
            far = 1 - both / (sizes[region][None] + sizes[chosen][:, None] - both)
            inside = far - far.min(0) <= reach
            if inside.sum() < 2 * len(region) and inside.sum(1).max() < 0.8 * len(region):
                todo += [region[x] for x in inside if x.sum() > 1]
                continue
        if len(region) > 1:
            compare(region)
    return root


def _joined(table: pa.Table, percent: int) -> pa.Table:
    """Each text of a neighbourhood (or pair of tiles) with the smallest id linked to it there."""
    table = table.sort_by("_id").combine_chunks()
    ids = table["_id"].to_numpy()
    root = _roots(table["_n"].to_numpy(), _flat(table, "_members"), percent)
    return pa.table({"_id": pa.array(ids), "_with": pa.array(ids[root])})


def _candidates(texts: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Ids of sets whose shingles occur elsewhere often enough for a link."""
    rows, total = sets.agg(F.count("*"), F.coalesce(F.sum("_half"), F.lit(0))).first()
    bits = max(3, int(np.ceil(np.log2(max(total / BUCKET, 1)))))
    frequent = texts.sparkSession.sparkContext.broadcast(_frequent(texts, width, rows))
    shared = (texts.mapInArrow(partial(_dealt, width=width, bits=bits, frequent=frequent), _BUCKET_COLUMNS)
              .groupBy("_bucket").applyInArrow(_shared, "_id bigint, _shared bigint")
              .groupBy("_id").agg(F.sum("_shared").alias("_shared")))
    missing = F.floor(F.col("_n") * (100 - percent) / 100)
    return sets.join(shared, "_id", "left").where(
        F.coalesce("_shared", F.lit(0)) + missing >= F.col("_half")).select("_id")


def _linked(sets: DataFrame, percent: int) -> DataFrame:
    """``_id, _with``: texts connected by links, from sets with ``_members``."""
    every = sets.select("_id", "_n", F.explode("_members").alias("_s"))
    often = every.groupBy("_s").agg(F.count("*").alias("_df")).where("_df > 1")
    # A text's shingles from rare to frequent; those that no other text has come first.
    ordered = every.join(often, "_s").groupBy("_id", "_n").agg(
        F.sort_array(F.collect_list(F.struct("_df", "_s"))).alias("_rare"))
    needed = F.ceil(F.col("_n") * percent / 100)
    prefix = ordered.withColumn("_take", F.size("_rare") - needed + 1).where("_take > 0")
    edges = prefix.select(F.col("_id").alias("node"), F.explode(F.expr("slice(_rare, 1, int(_take))")).alias("r"))
    near = connected_components(edges.select("node", F.col("r._s").alias("group")))
    tiles = near.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("_tiles")).where(
        "_tiles > 0")
    # Every text meets every other one of its neighbourhood in some pair of tiles.
    placed = (near.join(tiles, "component")
              .withColumn("_t", F.expr("cast(pmod(xxhash64(node), _tiles) as int)"))
              .select(F.col("node").alias("_id"), "component",
                      F.explode(F.expr("transform(sequence(0, _tiles - 1), "
                                       "k -> struct(least(k, _t) as i, greatest(k, _t) as j))")).alias("_pair")))
    joined = (sets.join(placed, "_id").groupBy("component", "_pair.i", "_pair.j")
              .applyInArrow(lambda t: _joined(t, percent), "_id bigint, _with bigint"))
    return joined.where("_id != _with")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """``<id>, n_shingles, component_id`` for every text.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Two texts are
    linked when the intersection of their shingle sets is at least ``percent`` of the union;
    ``component_id`` is the smallest id reachable through links. A text without words (or null)
    has no shingles and no links. Ids are integers and unique; repeated rows of an id and text
    give one row. A row without an id gives nulls. Other columns are ignored.
    """
    ready(docs.sparkSession)
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint").alias("_id"),
                                                           F.col(text_column).alias("_text"))
    sets = written(texts.mapInArrow(partial(_profile, width=width), "_id bigint, _n bigint, _half bigint, _a bigint, _b bigint")
                   .distinct(), "shingle-sets")
    first = sets.where("_n > 0").groupBy("_a", "_b").agg(F.min("_id").alias("_first"), F.max("_n").alias("_n"),
                                                          F.max("_half").alias("_half"))
    first = written(first, "distinct-sets")
    found = written(_candidates(texts, first.select(F.col("_first").alias("_id"), "_n", "_half"), width, percent), "candidates")
    members = written(only_ids(texts, found, "_id").mapInArrow(
        partial(_members, width=width), "_id bigint, _members array<bigint>")
        .dropDuplicates(["_id"]).withColumn("_n", F.size("_members")), "candidate-sets")
    links = _linked(members, percent)
    groups = connected_components(links.select(F.col("_id").alias("node"), F.col("_with").alias("group"))
                                  .union(links.select("_with", "_with")))
    rows = (sets.join(first.drop("_n", "_half"), ["_a", "_b"], "left")
            .withColumn("_first", F.coalesce("_first", "_id"))
            .join(groups.withColumnRenamed("node", "_first"), "_first", "left"))
    rows = rows.select(F.col("_id").alias(id_column), F.col("_n").alias("n_shingles"),
                       F.coalesce("component", "_first").alias("component_id"))
    return with_unidentified(rows, docs, id_column)
