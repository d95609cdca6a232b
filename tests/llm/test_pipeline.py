"""The stages of the corpus pipeline on odd rows, and the pipeline as a whole."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from fleetlake.llm.queries import archived_pages

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, times string, _copy string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A small corpus with nulls, empty and long texts, repeated rows and columns that operators might use too."""
    rng = random.Random(9)
    folder = str(tmp_path_factory.mktemp("corpus"))
    clean = [" ".join(f"w{rng.randrange(900)}" for _ in range(40)) for _ in range(60)]
    texts = [*clean, clean[0], clean[1] + " more", None, "", "x " * 30_000, clean[5] + " " + clean[6]]
    rows = [(k, t, None if k % 7 == 0 else "en", [None, "a", "b"][k % 3], None, "r", "t", None) for k, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, clean[7], None, None, None, None, None, None), (None, None, None, None, None, None, None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(40)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, clean[9]), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, tables, docs, name, stage):
    got = stage(spark, docs, tables)
    if name != "shards":
        assert got.columns == docs.columns and set(got.collect()) <= set(docs.collect())
    else:
        assert got.count() == docs.count()
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_one_of_each_group_stays(spark, tables, docs):
    ids = Counter(r["doc_id"] for r in corpus_pipeline.one_of_each_group(spark, docs, tables).collect())
    assert ids[3] == 1 and ids[None] == 2 and 0 in ids and 60 not in ids and 61 not in ids and 65 in ids


def test_the_mix_counts_rows_and_not_ids(spark, tables, docs):
    same = docs.where("doc_id = 3")
    assert same.count() == 3 and corpus_pipeline.mixed_sources(spark, same, tables).count() in (4, 5)
    nameless = docs.where("doc_id is null and text is not null")
    assert corpus_pipeline.mixed_sources(spark, nameless, tables).count() in (1, 2)


def test_the_whole_pipeline(spark, tables):
    got = corpus_pipeline.run(spark, tables).collect()
    places = {(r["shard"], r["slot"]) for r in got}
    assert len(places) == len(got) > 0 and not {9, 60} & {r["doc_id"] for r in got}


def test_archived_pages_without_an_id(spark, tmp_path):
    html = "<p>" + "text " * 40
    rows = [(1, "http://a/x", html), (None, "http://a/x", html), (None, None, None), (2, None, None), (3, "http://a/x", html)]
    spark.createDataFrame(rows, "page_id bigint, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = archived_pages(spark, str(tmp_path)).collect()
    assert sorted((r["page_id"] or 0, r["record_type"] or "", r["refers_to"] or 0) for r in got) == [
        (0, "", 0), (0, "", 0), (1, "response", 0), (2, "response", 0), (3, "revisit", 1)]
