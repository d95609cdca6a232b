"""Mixing and sharding on built rows, and the laws that their plans keep."""

from __future__ import annotations

import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetlake.llm.mixing import mixed, split_blocks, targets
from fleetlake.llm.sharding import permuted, row_at, sharded


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=12), st.floats(0.1, 1.99))
def test_targets_keep_to_the_total_and_the_limit(sizes, share):
    weights = [(3, 1, 2)[k % 3] for k in range(len(sizes))]
    got = targets(sizes, weights, share * sum(sizes), 2)
    assert abs(sum(got) - share * sum(sizes)) <= 1e-6 * (1 + sum(sizes))
    assert all(t <= 2 * n + 1e-6 for t, n in zip(got, sizes))
    free = {round(t / w, 3) for t, w, n in zip(got, weights, sizes) if 0 < t < 2 * n * (1 - 1e-9)}
    assert len(free) <= 1 or max(free) - min(free) < 1e-3 * max(free)


def test_blocks_are_dealt_out_exactly_and_evenly():
    got = split_blocks([100, 0, 7, 33], 9, seed=1)
    assert got.sum(0).tolist() == [100, 0, 7, 33]
    assert got.sum(1).max() - got.sum(1).min() <= 4 and (got >= 0).all()


def test_mix(spark):
    docs = [(i, "word " * (i % 37), None if i % 5 == 0 else f"s{i % 5}") for i in range(1500)] + [(9000, None, "empty")]
    df = spark.createDataFrame(docs, "doc_id bigint, text string, source string")
    runs = [mixed(d, (3, 1, 2), block_words=500).collect() for d in (df, df.repartition(7, "doc_id"))]
    assert sorted(runs[0], key=lambda r: r["doc_id"]) == sorted(runs[1], key=lambda r: r["doc_id"])
    by_source = {}
    for r in runs[0]:
        source = docs[r["doc_id"]][2] if r["doc_id"] < 1500 else "empty"
        by_source.setdefault(source, []).append(r)
        assert r["size"] == (r["doc_id"] % 37 if r["doc_id"] < 1500 else 0) and r["taken"] <= 2 * r["size"]
        assert r["taken"] == sum(d["words"] for d in r["draws"]) and all(0 <= d["shard"] < 8 for d in r["draws"])
    for rows in by_source.values():
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 1
        assert rows[0]["source_size"] == sum(r["size"] for r in rows)
    assert len(runs[0]) == 1501 and mixed(df.limit(0), (1,)).count() == 0


def test_mix_equals_documents_laid_end_to_end(spark):
    rng = np.random.default_rng(5)
    docs = [(i, "w " * int(rng.integers(0, 60)), ["a", "b", "c", None][min(3, int(rng.exponential(1)))]) for i in range(3000)]
    df = spark.createDataFrame(docs, "doc_id bigint, text string, source string")
    got = {r["doc_id"]: r for r in mixed(df, (3, 1, 2), block_words=900).collect()}
    key = F.xxhash64(F.lit(0), F.col("doc_id"), F.regexp_count("text", F.lit("w")).cast("bigint")).bitwiseAND(F.lit((1 << 62) - 1))
    order = [r["doc_id"] for r in df.orderBy(key, "doc_id").select("doc_id").collect()]
    for source in ("a", "b", "c", None):
        own = [i for i in order if docs[i][2] == source]
        left, taken = round(got[own[0]]["target"]), dict.fromkeys(own, 0)
        for i in own * 2:
            words = min(left, docs[i][1].count("w"))
            taken[i] += words
            left -= words
        assert left == 0 and taken == {i: got[i]["taken"] for i in own}


def test_permutation_and_its_inverse():
    for count in (1, 2, 3, 100, 1025):
        at = permuted(np.arange(count), count, seed=4)
        assert sorted(at.tolist()) == list(range(count))
        assert permuted(at, count, seed=4, back=True).tolist() == list(range(count))


def test_shards(spark):
    docs = [(i * 3, None if i % 7 == 0 else f"é{i}") for i in range(1000)] + [(0, None), (None, "x"), (None, "x")]
    df = spark.createDataFrame(docs, "doc_id bigint, text string")
    got = sharded(df, 24).collect()
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == 1003 and sorted(slots) == list(range(24))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    texts = {i: t or "" for i, t in docs if i}
    for r in got:
        if r["doc_id"]:
            text = texts[r["doc_id"]].encode()
            assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
    # Every place leads back to the row's rank: rows without an id come first, then by id.
    ranked = sorted(got, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, r["text_crc32"]))
    ranks = [row_at(r["shard"], r["slot"], 24, 1003) for r in ranked]
    assert sorted(ranks[:2]) == [0, 1] and ranks[2:] == list(range(2, 1003))
    assert sharded(df.limit(0), 24).count() == 0
