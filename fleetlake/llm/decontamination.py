"""Benchmark items in a corpus, also when words were changed, by edit distance.

Edit distance counts words here, in lower case and with ASCII punctuation left out. In scripts that write no
spaces between words, such as Chinese, Japanese and Thai, every character counts as one. A passage is
found in two steps, and neither loses one:

1. An edit spoils at most two of an item's word pairs. So whatever the edits are and wherever they stand, a
   passage within the allowed number keeps a known number of the item's pairs close together.
   The pairs that the fewest items share are counted, and stretches of text with fewer of them are left out.
2. The exact edit distance between the item and the text around such a stretch decides.

The benchmark is the stated query set. It is read in blocks of ``BLOCK`` items, each broadcast in turn,
and no text is moved between executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import textblocks as tb
from fleetlake.llm.tables import ready

BLOCK = 20_000

_PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())
_WORDS = tb.byte_values(_PUNCTUATION)


def _word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and how many words each text has."""
    first, end = int(offsets[0]), int(offsets[-1])
    lead, second = data[first:end], data[first + 1:end + 1]
    # The characters that stand alone take three bytes each.
    alone = np.flatnonzero((lead >= 0xE0) & (lead <= 0xE9))
    alone = alone[alone + 1 < len(lead)]
    a, b = lead[alone], second[alone]
    alone = alone[(a >= 0xE3) | ((a == 0xE0) & (b >= 0xB8)) | ((a == 0xE1) & np.isin(b, [0x80, 0x81, 0x9E, 0x9F]))] + first
    if not len(alone):
        return tb.word_hashes(data, offsets, _WORDS)
    words, _, starts = tb.located_words(data, np.unique(np.concatenate([offsets, alone, alone + 3])), _WORDS)
    return words, np.diff(np.searchsorted(starts, offsets))


def edits(item: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The fewest edits between the item and any stretch of each text (rows of equal length), and
    where that stretch starts."""
    steps = np.arange(texts.shape[1] + 1)
    row = np.zeros((len(texts), len(steps)), np.int64)
    # From the last word to the first, so that a column is where a stretch starts.
    texts = texts[:, ::-1]
    for k, word in enumerate(item[::-1]):
        new = np.empty_like(row)
        new[:, 0] = k + 1
        new[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + (texts != word))
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    return row.min(1), texts.shape[1] - row.argmin(1)


def _pairs(words: np.ndarray) -> np.ndarray:
    return tb.mixed(words[:-1] * np.uint64(3) + words[1:])


def _runs(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[k], first[k] + 1, ...`` for each k, as many as its count."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class _Benchmark:
    """The items of a block, and which of them each word pair points to."""

    def __init__(self, ids: list[int], items: list[np.ndarray], rate: float, min_words: int):
        self.ids, self.items = ids, items
        self.lengths = np.array([len(x) for x in items], np.int64)
        #: The most edits that each item may have.
        self.slack = np.array([int(rate * len(x)) if len(x) >= min_words else 0 for x in items], np.int64)
        pairs = [_pairs(x) for x in items]
        known, shared = np.unique(np.concatenate([np.zeros(0, np.uint64), *pairs]), return_counts=True)
        #: Pairs of each item that a passage keeps at least; under 1, pairs can't tell where to look.
        self.needed = np.zeros(len(items), np.int64)
        chosen, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for k, own in enumerate(pairs):
            spoiled = 2 * int(self.slack[k])
            self.needed[k] = (len(own) - spoiled + 1) // 2
            if self.needed[k] > 0:
                rarest = np.argsort(shared[np.searchsorted(known, own)], kind="stable")[:spoiled + self.needed[k]]
                chosen.append(np.unique(own[rarest]))
                owners.append(np.full(len(chosen[-1]), k))
        chosen, owners = np.concatenate(chosen), np.concatenate(owners)
        order = np.argsort(chosen, kind="stable")
        self.pairs, self.first, self.counts = np.unique(chosen[order], return_index=True, return_counts=True)
        self.owners = owners[order]
        self.common = np.zeros(1 << 20, bool)
        self.common[self.pairs & np.uint64((1 << 20) - 1)] = True

    def pointers(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and place of every pair that points to an item, by item and place."""
        likely = np.flatnonzero(self.common[pairs & np.uint64((1 << 20) - 1)])
        if not len(likely):
            return likely, likely
        at = np.minimum(np.searchsorted(self.pairs, pairs[likely]), len(self.pairs) - 1)
        same = self.pairs[at] == pairs[likely]
        at, counts = at[same], self.counts[at[same]]
        items, places = self.owners[_runs(self.first[at], counts)], np.repeat(likely[same], counts)
        order = np.argsort(items, kind="stable")
        return items[order], places[order]


def _places(words: np.ndarray, begins: np.ndarray, counts: np.ndarray, known: _Benchmark) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each item with the texts and places near which a passage may be: it reaches to the place or starts
    within the item's length behind it."""
    items, places = known.pointers(_pairs(words))
    # The last of the needed pairs belongs to the same item and is within the longest passage.
    last = np.arange(len(items)) + known.needed[items] - 1
    inside = np.minimum(last, len(items) - 1)
    close = ((last < len(items)) & (items[inside] == items)
             & (places[inside] - places <= known.lengths[items] + known.slack[items] - 2))
    items, places = items[close], places[close]
    bounds = np.searchsorted(items, np.arange(len(known.items) + 1))
    for item, length in enumerate(known.lengths.tolist()):
        if known.needed[item] < 1:
            steps = -(-counts // length)
            texts = np.repeat(np.arange(len(counts)), steps)
            yield item, texts, begins[texts] + _runs(np.zeros_like(steps), steps) * length
        elif bounds[item] < bounds[item + 1]:
            own = places[bounds[item]:bounds[item + 1]]
            texts = np.searchsorted(begins, own, "right") - 1
            # One place for all within an item's length.
            own -= (own - begins[texts]) % length
            fresh = np.append(True, own[1:] != own[:-1])
            yield item, texts[fresh], own[fresh]


def _matches(words: np.ndarray, counts: np.ndarray, known: _Benchmark) -> Iterator[tuple[int, int, int, int]]:
    """Text, first word, item and edits of every passage found, the best one for a text and item."""
    if not len(words) or not known.items:
        return
    ends = np.cumsum(counts)
    begins = ends - counts
    for item, texts, places in _places(words, begins, counts, known):
        length, slack = int(known.lengths[item]), int(known.slack[item])
        at = places[:, None] + np.arange(-length - slack, 2 * length + slack)
        inside = (at >= begins[texts][:, None]) & (at < ends[texts][:, None])
        around = np.where(inside, words[np.clip(at, 0, len(words) - 1)], np.uint64(0))
        n, start = edits(known.items[item], around)
        best: dict[int, tuple[int, int]] = {}
        for k in np.flatnonzero(n <= slack).tolist():
            text = int(texts[k])
            found = int(n[k]), int(at[k, 0] + start[k] - begins[text])
            best[text] = min(best.get(text, found), found)
        for text, (fewest, first) in best.items():
            yield text, first, item, fewest


def _search(batches: Iterator[pa.RecordBatch], known) -> Iterator[pa.RecordBatch]:
    bench: _Benchmark = known.value
    for batch in batches:
        data, offsets = tb.utf8(batch.column(1))
        ids = batch.column(0).to_pylist()
        for a, b in tb.groups(offsets):
            words, counts = _word_hashes(data, offsets[a:b + 1])
            found = sorted(_matches(words, counts, bench))
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids[a + x[0]] for x in found], pa.int64()), pa.array([bench.ids[x[2]] for x in found], pa.int64()),
                 pa.array([x[1] for x in found], pa.int64()), pa.array([len(bench.items[x[2]]) for x in found], pa.int64()),
                 pa.array([x[3] for x in found], pa.int64())], names=["_id", "item_id", "first_word", "n_words", "edits"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, rate: float = 0.2, min_words: int = 8,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id>, item_id, first_word, n_words, edits`` for every document and benchmark item it holds.

    An item is held when some stretch of the text is within ``rate`` times the item's words in word edits;
    ``first_word`` is where it starts, from 0. Items under ``min_words`` words, which would
    be close to common phrases, must occur unchanged. Items without words, and null texts or ids, are never found.
    ``benchmark`` has ``item_id`` and ``text``; ids are
    integers. Rows that repeat give repeated results, and other columns are ignored.
    """
    spark = ready(docs.sparkSession)
    texts = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint").alias("_id"), F.lower(F.col(text_column)).alias("_text"))
    found, block = [], []

    def searched(rows: list) -> DataFrame:
        data, offsets = tb.utf8(pa.array([r["text"] for r in rows], pa.string()))
        words, counts = _word_hashes(data, offsets)
        items = np.split(words, np.cumsum(counts)[:-1])
        kept = [k for k, x in enumerate(items) if len(x)]
        known = _Benchmark([rows[k]["item_id"] for k in kept], [items[k] for k in kept], rate, min_words)
        return texts.mapInArrow(partial(_search, known=spark.sparkContext.broadcast(known)),
                                "_id bigint, item_id bigint, first_word bigint, n_words bigint, edits bigint")

    for row in benchmark.select("item_id", F.lower("text").alias("text")).where("text is not null").distinct().toLocalIterator():
        block.append(row)
        if len(block) == BLOCK:
            found, block = [*found, searched(block)], []
    if block or not found:
        found.append(searched(block or [{"item_id": 0, "text": ""}]))
    return reduce(DataFrame.unionByName, found).withColumnRenamed("_id", id_column)
