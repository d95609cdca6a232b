"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on, with the columns of
``docs``; the last one gives their places in the shards. ``run`` writes every stage's result
as Parquet in the shared work folder and reads it for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import decontamination, mixing, near_duplicates, quality, sharding
from fleetlake.llm.queries import MIX_REPEATS, MIX_SHARE, MIX_WEIGHTS, SHARDS
from fleetlake.llm.tables import free_name, only_ids, ready, small, written


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, doesn't reject."""
    labels = ready(spark).read.parquet(f"{tables_dir}/labels.parquet")
    scores = quality.quality_scores(docs, labels)
    return only_ids(docs, written(scores.where("not kept").select("doc_id"), "rejected"), "doc_id", "left_anti")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near duplicates, the document with the smallest id. A row that is there twice counts once; rows without an id stay."""
    groups = near_duplicates.near_duplicate_groups(docs)
    kept = only_ids(docs, written(groups.where("component_id != doc_id").select("doc_id"), "repeated"), "doc_id", "left_anti")
    again = written(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"), "repeated-ids")
    if again.isEmpty():
        return kept
    return only_ids(kept, again, "doc_id", "left_anti").unionByName(only_ids(kept, again, "doc_id").dropDuplicates())


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = ready(spark).read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontamination.benchmark_passages(docs, benchmark).select("doc_id").distinct()
    return only_ids(docs, written(found, "contaminated"), "doc_id", "left_anti")


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources: each document as often as it is taken, whole. Rows count by themselves, whatever their ids."""
    row, times = free_name(docs, "row"), free_name(docs, "times")
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    mix = mixing.mixed(numbered, MIX_WEIGHTS, MIX_SHARE, MIX_REPEATS, whole=True, id_column=row)
    taken = written(mix.where("size(draws) > 0").select(row, F.size("draws").alias(times)), "taken")
    repeated = F.explode(F.sequence(F.lit(1), F.col(times)))
    return numbered.join(small(taken), row).withColumn(times, repeated).select(*(F.col(f"`{c}`") for c in docs.columns))


def shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The shard and slot of every row of the mix."""
    return sharding.sharded(docs, SHARDS)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("mix of sources", mixed_sources),
    ("shards", shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``<tables_dir>/documents.parquet``: ``doc_id, size, text_crc32, shard, slot``."""
    docs = ready(spark).read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
