"""Byte-level BPE: texts to token ids and back, by a recursive query over token positions.

Every task keeps the vocabulary in an in-process DuckDB. The distinct words of its texts are rows, one for each
token and its place in the word. Each step of a recursive query joins neighbouring tokens with the merge table and
contracts each word's pair of the smallest rank, the leftmost one first, until no word has a pair left. A word is
encoded once in a task, and the ids of a text are put together from those of its words. Common words, found in a sample of
bounded size, are encoded once for all tasks. Decoding looks up each id's bytes and aggregates them in order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import partial

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from fleetlake.llm import textblocks as tb
from fleetlake.llm.tables import ready
from fleetlake.llm.token_counts import pretokens

#: Encoded words that a task remembers, words encoded by one query, and tokens decoded by one.
REMEMBERED, ENCODED, DECODED = 1_000_000, 30_000, 1_000_000
#: About how many texts common words are looked for in, how many words are encoded ahead, and their greatest length. These change
#: how long the work takes, never its result.
SAMPLED, COMMON, LONGEST = 20_000, 400_000, 64

# A pair merges wherever both sides together are a token. All places of the best pair in a word may merge at
# once if the new token can't take part in a merge of a smaller rank, which would have come in between.
_MERGES = """
CREATE TABLE merges AS
WITH cuts AS (SELECT token, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary),
pairs AS (SELECT a.token AS a, b.token AS b, c.token AS merged FROM cuts c
          JOIN vocabulary a ON a.hex = left(c.hex, c.cut) JOIN vocabulary b ON b.hex = substr(c.hex, c.cut + 1))
SELECT a, b, merged, merged NOT IN (SELECT unnest([a, b]) FROM pairs WHERE merged < greatest(a, b)) AS everywhere FROM pairs
"""

# Tokens reach from `place` to `stop` in their word. In a run such as "aaaa" the pairs overlap, and every other one merges.
_ENCODE = """
WITH RECURSIVE whole AS (SELECT w.word, v.token FROM words w JOIN vocabulary v ON v.hex = w.hex),
step AS (
  SELECT p.word, p.place, p.place + 2 AS stop, v.token, false AS done
  FROM (SELECT word, hex, unnest(range(0, length(hex), 2)) AS place FROM words WHERE word NOT IN (SELECT word FROM whole)) p
  JOIN vocabulary v ON v.hex = substr(p.hex, p.place + 1, 2)
  UNION ALL (
    WITH pairs AS (
      SELECT s.word, s.place, n.place AS second, n.stop, m.merged, m.everywhere, min(m.merged) OVER (PARTITION BY s.word) AS least
      FROM step s JOIN step n ON n.word = s.word AND n.place = s.stop JOIN merges m ON m.a = s.token AND m.b = n.token
      WHERE NOT s.done AND NOT n.done),
    best AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY place) AS nth FROM pairs WHERE merged = least),
    runs AS (SELECT *, row_number() OVER (PARTITION BY word, place - nth * (second - place) ORDER BY place) AS in_run
             FROM best WHERE everywhere OR nth = 1),
    merging AS (FROM runs WHERE in_run % 2 = 1)
    SELECT s.word, s.place, coalesce(m.stop, s.stop), coalesce(m.merged, s.token), b.word IS NULL
    FROM step s LEFT JOIN (SELECT word FROM best WHERE nth = 1) b ON b.word = s.word
    LEFT JOIN merging m ON m.word = s.word AND m.place = s.place
    WHERE NOT s.done AND NOT EXISTS (FROM merging g WHERE g.word = s.word AND g.second = s.place)))
SELECT word, list(token ORDER BY place) AS ids FROM step WHERE done GROUP BY word
UNION ALL SELECT word, [token] FROM whole
ORDER BY word
"""

_DECODE = """
SELECT unhex(list_aggregate(list_transform(t.ids, lambda id: v.tokens[id + 1]), 'string_agg', '')) AS bytes
FROM texts t, (SELECT list(v.hex ORDER BY n.id) AS tokens FROM (SELECT unnest(range(max(token) + 1)) AS id FROM vocabulary) n
               LEFT JOIN vocabulary v ON v.token = n.id) v
ORDER BY t.text
"""


def _database(ranks: str) -> duckdb.DuckDBPyConnection:
    """A database in memory with the vocabulary; ``ranks`` has a token in base64 and its rank on each line."""
    lines = [line.split() for line in ranks.splitlines() if line.strip()]
    vocabulary = pa.table({"token": pa.array([int(rank) for _, rank in lines], pa.int32()),
                           "hex": [base64.b64decode(token).hex().upper() for token, _ in lines]})
    db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB"})
    db.register("given", vocabulary)
    db.execute("CREATE TABLE vocabulary AS FROM given")
    return db


def _word_ids(db: duckdb.DuckDBPyConnection, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words end to end, and how many each word has."""
    ids, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for start in range(0, len(words), ENCODED):
        part = words[start:start + ENCODED]
        db.register("words", pa.table({"word": pa.array(np.arange(len(part), dtype=np.int32)), "hex": [w.encode().hex().upper() for w in part]}))
        found = db.sql(_ENCODE).to_arrow_table()["ids"].combine_chunks()
        ids.append(found.flatten().to_numpy())
        sizes.append(found.value_lengths().to_numpy())
    return np.concatenate(ids), np.concatenate(sizes)


def _located(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word of some texts, its first byte and the byte after its last one."""
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)), *pretokens(data, offsets, ())]
    return tuple(np.concatenate(column) for column in zip(*parts))


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    return [str(data.data[a:b], "utf-8") for a, b in zip(starts.tolist(), ends.tolist())]


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each batch with their hash and how often they occur."""
    for batch in batches:
        data, offsets = tb.utf8(batch.column(0))
        for a, b in tb.groups(offsets):
            hashes, starts, ends = _located(data, offsets[a:b + 1])
            hashes, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(_strings(data, starts[first], ends[first]), pa.string()), pa.array(hashes.view(np.int64)),
                                              pa.array(counts)], names=["_word", "_hash", "_count"])


def _common_ids(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    db = _database(ranks)
    db.execute(_MERGES)
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(1), tb.lists(*_word_ids(db, batch.column(0).to_pylist()))], names=["_hash", "_ids"])


def _encode(batches: Iterator[pa.RecordBatch], ranks: str, common: Broadcast) -> Iterator[pa.RecordBatch]:
    db = _database(ranks)
    db.execute(_MERGES)
    # Hashes of known words in order, where each one's ids start in `ids`, and how many it has.
    hashes, starts, sizes, ids = common.value
    for batch in batches:
        data, offsets = tb.utf8(batch.column(1))
        for a, b in tb.groups(offsets):
            if len(hashes) > REMEMBERED:
                hashes, starts, sizes, ids = common.value
            found, begins, ends = _located(data, offsets[a:b + 1])
            words, first, word = np.unique(found, return_index=True, return_inverse=True)
            new = ~np.isin(words, hashes, assume_unique=True)
            if new.any():
                new_ids, n = _word_ids(db, _strings(data, begins[first[new]], ends[first[new]]))
                at = np.searchsorted(hashes, words[new])
                hashes, starts, sizes = (np.insert(old, at, more) for old, more in (
                    (hashes, words[new]), (starts, len(ids) + np.cumsum(n) - n), (sizes, n)))
                ids = np.append(ids, new_ids)
            known = np.searchsorted(hashes, words)[word]
            n = sizes[known]
            upto = np.append(0, np.cumsum(n))
            at = np.repeat(starts[known] - upto[:-1], n) + np.arange(upto[-1])
            in_text = np.diff(upto[np.searchsorted(begins, offsets[a:b + 1])])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), tb.lists(ids[at], in_text)], names=["_id", "_ids"])


def _decode(batches: Iterator[pa.RecordBatch], ranks: str) -> Iterator[pa.RecordBatch]:
    """The last column holds the ids, and their bytes take its place."""
    db = _database(ranks)
    for batch in batches:
        ids = batch.columns[-1]
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        ends, a = np.cumsum(sizes), 0
        while a < len(batch):
            b = max(a + 1, int(np.searchsorted(ends, ends[a] - sizes[a] + DECODED, "right")))
            db.register("texts", pa.table({"text": pa.array(np.arange(b - a, dtype=np.int32)), "ids": ids.slice(a, b - a)}))
            data = pc.fill_null(db.sql(_DECODE).to_arrow_table()["bytes"].combine_chunks().cast(pa.binary()), b"")
            others = [column.slice(a, b - a) for column in batch.columns[:-1]]
            yield pa.RecordBatch.from_arrays([*others, data], names=[*batch.schema.names[:-1], "bytes"])
            a = b


def _common(texts: DataFrame, ranks: str) -> Broadcast:
    """Common words for all tasks: their hashes in order, where their ids start, how many they have, and all ids."""
    context = texts.sparkSession.sparkContext
    sample = texts.select("_text").sample(min(1.0, SAMPLED / max(1, texts.count())), seed=1)
    words = (sample.mapInArrow(_words, "_word string, _hash bigint, _count bigint").where(F.length("_word") <= LONGEST)
             .groupBy("_word", "_hash").agg(F.sum("_count").alias("_count")).orderBy(F.desc("_count"), "_word").limit(COMMON))
    rows = (words.select("_word", "_hash").repartition(context.defaultParallelism)
            .mapInArrow(partial(_common_ids, ranks=ranks), "_hash bigint, _ids array<int>").toArrow().combine_chunks())
    hashes = rows["_hash"].to_numpy().view(np.uint64)
    lists = rows["_ids"].combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    order = np.argsort(hashes)
    return context.broadcast((hashes[order], (np.cumsum(sizes) - sizes)[order], sizes[order], lists.flatten().to_numpy().astype(np.int32)))


def encoded(docs: DataFrame, ranks: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, ids`` for every row: the token ids of the whole text, in order.

    ``ranks`` is the text of a vocabulary file in the ``tiktoken`` format (a token in base64 and its rank on each
    line), and the ids are those of that library without special tokens. Texts are split before any merge: contractions such
    as ``'s``; letters, numbers or other signs, each with one space before; white space. Null counts as empty and has no
    ids. Rows may repeat and may lack an id; other columns are ignored.
    """
    ready(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("bigint").alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    rows = texts.mapInArrow(partial(_encode, ranks=ranks, common=_common(texts, ranks)), "_id bigint, _ids array<int>")
    return rows.select(F.col("_id").alias(id_column), F.col("_ids").alias("ids"))


def decoded(rows: DataFrame, ranks: str, ids_column: str = "ids") -> DataFrame:
    """The rows with the ``bytes`` of their token ids in place of the ids; null counts as none.

    The bytes are UTF-8 if the ids are those of a text. Ids outside the vocabulary stand for nothing. A column
    that is already named ``bytes`` is replaced.
    """
    ready(rows.sparkSession)
    others = rows.drop(ids_column, "bytes")
    given = rows.select(*(F.col(f"`{name}`") for name in others.columns), F.col(ids_column).cast("array<int>").alias("bytes"))
    return given.mapInArrow(partial(_decode, ranks=ranks), StructType([*others.schema.fields, StructField("bytes", BinaryType())]))
