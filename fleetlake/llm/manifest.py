"""A Merkle manifest of a table: one digest for the whole table, and for every row the proof that it belongs to it.

Each row is a leaf. The leaves of a group, in order, are hashed in runs of three, the results again, and so on
until one digest is left; the digests of all groups are then hashed into the root in the same way. A row's proof
holds the siblings on its way to the root, so anyone who has the row, its proof and the root can tell whether the
row was changed, without the table.

Proofs grow by pointer jumping. At first each node holds its siblings below its parent. A join of the nodes with
themselves takes every node from its ancestor to that one's ancestor and puts both proofs together, so the distance
doubles with each join, and a table of a billion rows needs five.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.tables import ready, written

#: Nodes under one parent.
RUN = 3

_NODE = ("_tree", "_at", "_size", "_digest", "_kept")
_PROOF = "array<struct<before: binary, after: binary>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lowercase hex) of a row's values. Each value stands after its length in bytes; null is a dash."""
    values = (c.cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it is the manifest's root only if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(_hex(s["before"]), digest, _hex(s["after"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 (lowercase hex) of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(_hex(s["before"]), _hex(s["after"]))), ""), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _numbered(rows: DataFrame, order: list[str], purpose: str) -> DataFrame:
    """The rows with their number (``_row``, from 0) in the given order. Ranges of the order are sorted apart,
    and each one's first number follows from the sizes of those before it."""
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    placed = written(sorted_rows, purpose)
    sizes = sorted((r["_range"], r["count"]) for r in placed.groupBy(F.shiftright("_place", 33).alias("_range")).count().collect())
    starts, total = [], 0
    for part, size in sizes:
        starts.append((part, total - (part << 33)))
        total += size
    shifts = F.broadcast(rows.sparkSession.createDataFrame(starts, "_range bigint, _shift bigint"))
    return (placed.withColumn("_range", F.shiftright("_place", 33)).join(shifts, "_range")
            .withColumn("_row", F.col("_place") + F.col("_shift")).drop("_range", "_place", "_shift"))


def _parents(nodes: DataFrame) -> DataFrame:
    """One row for each run of nodes: the node above it, and the run itself (``_run``)."""
    runs = nodes.groupBy("_tree", F.expr(f"_at div {RUN}").alias("_up")).agg(
        F.sort_array(F.collect_list(F.struct("_at", "_digest", "_kept"))).alias("_run"), F.first("_size").alias("_below"))
    digest = F.sha2(F.array_join(F.transform("_run", lambda child: _hex(child["_digest"])), ""), 256)
    return runs.select("_tree", F.col("_up").alias("_at"), F.expr(f"(_below + {RUN - 1}) div {RUN}").alias("_size"),
                       F.unhex(digest).alias("_digest"), F.lit(None).cast(nodes.schema["_kept"].dataType).alias("_kept"), "_run")


def _children(parents: DataFrame) -> DataFrame:
    """The nodes of every run, each with the siblings below its parent as the first step of its proof."""
    def joined(part: Column) -> Column:
        return F.aggregate(part, F.lit(b""), lambda digests, child: F.concat(digests, child["_digest"]))

    nodes = parents.select("_tree", "_run", F.posexplode("_run").alias("_place", "_node"))
    step = F.struct(joined(F.slice("_run", 1, F.col("_place"))).alias("before"),
                    joined(F.slice("_run", F.col("_place") + 2, RUN)).alias("after"))
    return nodes.select("_tree", "_node.*", F.array(step).alias("_proof"))


def _trees(leaves: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """The digest of every tree (``_tree, _digest``) and every leaf with its whole proof, from leaves (``_tree, _at, _size,
    _digest, _kept``) numbered from 0 in trees of ``_size`` leaves, the largest of which has ``largest``."""
    complete, levels, nodes = leaves.where("_size = 1"), [], leaves
    tops = complete.select("_tree", "_digest")
    while largest > 1:
        nodes = written(_parents(nodes.where("_size > 1")), "manifest-level")
        tops = tops.unionByName(nodes.where("_size = 1").select("_tree", "_digest"))
        levels.append(_children(nodes))
        largest = -(-largest // RUN)
    none = F.array().cast(_PROOF)
    step = 1
    while step < len(levels):
        for low in range(0, len(levels) - step, 2 * step):
            above = levels[low + step].select("_tree", F.col("_at").alias("_up"), F.col("_proof").alias("_above"))
            jumped = (levels[low].withColumn("_up", F.expr(f"_at div {RUN ** step}")).join(above, ["_tree", "_up"], "left")
                      .withColumn("_proof", F.concat("_proof", F.coalesce("_above", none))).drop("_up", "_above"))
            levels[low] = written(jumped, "manifest-proofs") if low else jumped
        step *= 2
    alone = complete.select("_tree", "_at", "_digest", "_kept", none.alias("_proof"))
    return tops, alone.unionByName(levels[0]) if levels else alone


def manifest(rows: DataFrame, columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"), group: str = "source",
             order: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """``<order>, leaf, subroot, root, proof`` for every row, and the columns in ``keep``.

    A row's digest covers ``columns``. Rows are leaves of the tree of their ``group`` (text, compared by its UTF-8
    bytes, null first) by ``order``, null first; rows equal in both stand in the order of their digests, so a repeated
    row is a leaf of its own. ``proof`` lists, from the leaf up, the siblings before and after the node. A table with
    one row has its digest as root and an empty proof. Other columns are ignored.
    """
    ready(rows.sparkSession)
    leaves = rows.select(
        F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit("-")).alias("_group"), F.col(order).alias("_id"),
        F.unhex(row_digest(*(F.col(c) for c in columns))).alias("_digest"),
        F.struct(F.col(order).alias("_id"), *(F.col(c) for c in keep)).alias("_kept"))
    # Whole texts are read once; sorting takes their digests only.
    numbered = _numbered(written(leaves, "manifest-digests"), ["_group", "_id", "_digest"], "manifest-leaves")
    groups = written(numbered.groupBy("_group").agg(F.min("_row").alias("_tree"), F.count("*").alias("_size")), "manifest-groups")
    total = groups.agg(F.count("*"), F.max("_size")).first()
    in_trees = numbered.join(groups, "_group").withColumn("_at", F.col("_row") - F.col("_tree"))
    tops, proofs = _trees(in_trees.select(*_NODE), total[1] or 0)
    upper = _numbered(tops.withColumn("_kept", F.struct("_tree", "_digest")), ["_tree"], "manifest-subroots").select(
        F.lit(0).cast("bigint").alias("_tree"), F.col("_row").alias("_at"), F.lit(total[0]).cast("bigint").alias("_size"), "_digest", "_kept")
    root, ways = _trees(upper, total[0])
    ways = written(ways.select("_kept._tree", F.col("_kept._digest").alias("_subroot"), F.col("_proof").alias("_way")), "manifest-ways")
    top = root.first()
    return proofs.join(ways, "_tree").select(
        F.col("_kept._id").alias(order), _hex(F.col("_digest")).alias("leaf"), _hex(F.col("_subroot")).alias("subroot"),
        F.lit(top["_digest"].hex() if top else None).cast("string").alias("root"), F.concat("_proof", "_way").alias("proof"),
        *(F.col(f"_kept.{c}").alias(c) for c in keep))


def checked_copies(docs: DataFrame, copy_column: str = "copied_text") -> DataFrame:
    """Documents whose text was copied elsewhere, and whether each copy still belongs to the manifest.

    ``docs`` has the columns ``doc_id, source, lang, n_chars, text`` and the text as it arrived. Returns ``doc_id, leaf, subroot,
    root, proof_sha256, folded_root, verified, proof``: ``folded_root`` is where the copy and the proof of the original lead,
    and ``verified`` says that this is the root. Any row counts, also one without an id or one that is there twice.
    """
    arrived = row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", copy_column)))
    proven = manifest(docs.withColumn("_arrived", arrived), keep=("_arrived",))
    return proven.withColumn("folded_root", folded_root(F.col("_arrived"), F.col("proof"))).select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"), "proof")
