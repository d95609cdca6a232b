"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, tables_dir)``, reads ``<tables_dir>/<name>.parquet`` whole and returns the
operator's result for every row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm import byte_pairs, decontamination, exact_duplicates, main_text, mixing, near_duplicates, quality
from fleetlake.llm import repeated_lines, sharding, token_counts, web_archive
from fleetlake.llm.tables import ready, with_unidentified

#: Weights that sources take in turn, the words of the mix per word of the corpus, and how often a document may come.
MIX_WEIGHTS, MIX_SHARE, MIX_REPEATS = (3, 1, 2), 1.5, 2
SHARDS = 24


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return ready(spark).read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``."""
    return main_text.extracted_texts(_table(spark, tables_dir, "pages"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages that occur earlier: ``doc_id, text, n_removed``."""
    return repeated_lines.without_repeated_lines(_table(spark, tables_dir, "documents"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays of its equals."""
    return exact_duplicates.exact_duplicates(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document. ``tokenizer`` is the path of a byte-level BPE file; without it,
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return token_counts.token_counts(_table(spark, tables_dir, "documents"), file.read())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back through their index:
    ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    pages = _table(spark, tables_dir, "pages")
    index = web_archive.write_archives(pages, web_archive.archive_folder(spark))
    wanted = pages.where("page_id is not null").select(web_archive.sort_key(F.col("url")).alias("_key"), F.col("page_id").cast("bigint").alias("_id"))
    read = web_archive.read_captures(wanted, index).withColumnRenamed("_id", "page_id").drop("_url", "_payload")
    return with_unidentified(read, pages, "page_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    mix = mixing.mixed(_table(spark, tables_dir, "documents"), MIX_WEIGHTS, MIX_SHARE, MIX_REPEATS)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "draws")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its probability of being one to reject."""
    return quality.quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def shuffled_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot. Shards are equal in rows, so no shard count can be
    changed without moving rows, and ``grown_shard`` is null."""
    return sharding.sharded(_table(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the edits between them."""
    return decontamination.benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of texts that it is linked to."""
    return near_duplicates.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def document_token_ids(spark: SparkSession, tables_dir: str, ranks: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, with digests of both. ``ranks`` is the path of a vocabulary
    in the ``tiktoken`` format; without it, ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    with open(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as file:
        vocabulary = file.read()
    ids = byte_pairs.encoded(_table(spark, tables_dir, "documents"), vocabulary).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    return byte_pairs.decoded(ids, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))
