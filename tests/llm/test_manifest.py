"""The manifest against a plain version that hashes the same trees one node at a time."""

from __future__ import annotations

import hashlib

from fleetlake.llm.manifest import checked_copies, manifest

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, copied_text string, leaf string, _tree string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """The top of a tree and the siblings on every leaf's way to it."""
    ways, below = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for number in below[k]:
                    ways[number].append(([nodes[j] for j in run if j < k], [nodes[j] for j in run if j > k]))
        nodes, below = [sha(*(nodes[k] for k in run)) for run in runs], [sum((below[k] for k in run), []) for run in runs]
    return nodes[0], ways


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:5]))) for s in sources]
    trees = [tree([leaf(r[:5]) for r in group]) for group in groups]
    root, upper = tree([t[0] for t in trees])
    for group, (subroot, ways), above in zip(groups, trees, upper):
        for row, way in zip(group, ways):
            digest = leaf((*row[:4], row[5]))
            for before, after in way + above:
                digest = sha(*before, digest, *after)
            proof = sha(*(d for before, after in way + above for d in before + after))
            yield row[0], leaf(row[:5]), subroot, root, proof, digest, digest == root


def in_order(rows):
    return sorted(rows, key=lambda r: tuple((v is not None, v) for v in r))


def test_proofs_equal_the_plain_version(spark):
    rows = [(k, ["a", "é", None, "b", ""][min(k % 9, 4)], None if k % 5 == 0 else "en", None if k % 7 == 0 else k, None if k % 11 == 0 else f"té\n{k}")
            for k in range(400)]
    rows += [(None, "a", None, None, None), (7, "a", "en", 1, "x"), (7, "a", "en", 1, "x"), (1000, "alone", "en", 1, "y" * 100_000)]
    rows = [(*r, r[4] if r[0] is None or r[0] % 3 or r[4] is None else r[4].replace("\n", ""), "x", "y") for r in rows]
    got = checked_copies(spark.createDataFrame(rows, SCHEMA)).drop("proof").collect()
    assert in_order(map(tuple, got)) == in_order(expected(rows))
    assert {r["verified"] for r in got} == {True, False}


def test_small_tables(spark):
    rows = spark.createDataFrame([(1, "a", "en", 3, "abc", "abc", "", "")], SCHEMA)
    only = manifest(rows).first()
    assert only["root"] == only["subroot"] == only["leaf"] == leaf((1, "a", "en", 3, "abc")) and only["proof"] == []
    assert manifest(rows.limit(0)).count() == 0
    many = spark.range(40).selectExpr("id as doc_id", "string(id) as source", "'' as lang", "id as n_chars", "'t' as text", "'t' as copied_text")
    assert checked_copies(many).where("verified").count() == 40
