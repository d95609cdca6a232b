"""Removal of passages that repeat across a corpus, by windows of three lines.

Every three consecutive lines, or more if they are short, are hashed. A window met before, in an earlier document
or further up in the same one, is a later occurrence, and the lines of all such windows go. Windows overlap, so
a repeated passage of any length goes as a whole, and its first occurrence stays.

Long paragraphs count as several lines, cut after each clause. Where no clause ends for ``LONGEST`` words, a line
ends after the word with the smallest hash among them. Only words nearby decide that, so the cuts move
with a passage, whatever stands around it. In Chinese and Japanese text every character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import textblocks as tb
from fleetlake.llm.tables import ready, with_unidentified, written

#: The most words in a line.
LONGEST = 10

_ENDS = b"\n\r.!?,;:"
_LINES, _WORDS = tb.byte_values(_ENDS), tb.byte_values(_ENDS + tb.WHITE_SPACE)


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every line, how many lines each text has, and the byte at which each line starts."""
    first, end = int(offsets[0]), int(offsets[-1])
    own, bounds = data[first:end], offsets
    # The first byte of a Chinese or Japanese character.
    signs = np.flatnonzero((own >= 0xE3) & (own <= 0xE9)) + first
    words, _, starts = tb.located_words(data, np.union1d(offsets, signs) if len(signs) else offsets, _WORDS)
    if len(words) > LONGEST:
        # Each word but the last of a line, which ends there anyway, may be followed by a cut.
        breaks = np.flatnonzero(_LINES[own] == 0) + first
        past = np.searchsorted(breaks, starts) + np.searchsorted(offsets, starts, "right")
        words[np.append(past[1:] != past[:-1], True)] = 0
        near = np.lib.stride_tricks.sliding_window_view(words, LONGEST)
        least = np.unique(near.argmin(1) + np.arange(len(near)))
        cuts = starts[least[words[least] != 0] + 1]
        # White space before the next word belongs to neither line.
        bounds = np.union1d(offsets, cuts - (data[cuts - 1] == 32))
    lines, _, starts = tb.located_words(data, bounds, _LINES, trimmed=32)
    return lines, np.diff(np.searchsorted(starts, offsets)), starts


def _spans(counts: np.ndarray, starts: np.ndarray, offsets: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text of each window, its first line and the one after its last, counted over all texts."""
    owner = np.repeat(np.arange(len(counts)), counts)
    last, first = np.cumsum(counts)[owner], np.arange(len(starts))
    stop = np.minimum(np.maximum(first + 3, np.searchsorted(starts, starts + min_bytes)), last)
    end = np.where(stop == last, offsets[1:][owner], np.append(starts, 0)[stop])
    whole = (first + 3 <= last) | ((counts[owner] < 3) & (first == last - counts[owner]))
    kept = whole & (end - starts >= min_bytes)
    return owner[kept], first[kept], stop[kept]


def _windows(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """The windows of each text: the number of their first line and a 128-bit hash.

    Of equal windows met together only the first one takes part in the search. The others are known to be later ones
    and have no second half of the hash; their first half spreads them over all tasks.
    """
    for batch in batches:
        data, offsets = tb.utf8(batch.column(1))
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for a, b in tb.groups(offsets):
            lines, counts, starts = _lines(data, offsets[a:b + 1])
            owner, first, stop = _spans(counts, starts, offsets[a:b + 1], min_bytes)
            sums, longer = np.zeros((2, len(first)), np.uint64), np.arange(len(first))
            for k in range(int((stop - first).max(initial=0))):
                longer = longer[first[longer] + k < stop[longer]]
                for total, salt in zip(sums, tb.mixed(np.array([2 * k + 1, 2 * k + 2], np.uint64)) | np.uint64(1)):
                    total[longer] += lines[first[longer] + k] * salt
            at = first - (np.cumsum(counts) - counts)[owner]
            doc, (one, two) = ids[a:b][owner], (tb.mixed(h) for h in sums)
            order = np.lexsort((at, doc, two, one))
            later = np.zeros(len(order), bool)
            later[order[1:]] = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
            one[later] = tb.mixed(doc[later].astype(np.uint64) + at[later].astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc), pa.array(at.astype(np.int32)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64), mask=later)],
                names=["_id", "_at", "_a", "_b"])


def _later(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of windows in the order of their hash, id and place, all but the first one of each hash."""
    last = np.zeros(2, np.int64), False
    for batch in batches:
        one, known = batch.column(2).to_numpy(), batch.column(3).is_null().to_numpy(zero_copy_only=False)
        two = batch.column(3).fill_null(0).to_numpy()
        if len(one):
            (before_one, before_two), any_before = last
            same = (one == np.append(before_one, one[:-1])) & (two == np.append(before_two, two[:-1]))
            # A known later window never stands for the first one of another.
            same[1:] &= ~known[:-1]
            same[0] &= any_before
            last = np.array([one[-1], two[-1]]), not known[-1]
            yield batch.select(["_id", "_at"]).filter(pa.array(same | known))


def _cut(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Texts without the lines of their later windows (the third column)."""
    for batch in batches:
        data, every = tb.utf8(batch.column(1))
        for a, b in tb.groups(every):
            offsets, again = every[a:b + 1], batch.column(2).slice(a, b - a)
            lines, counts, starts = _lines(data, offsets)
            owner, first, stop = _spans(counts, starts, offsets, min_bytes)
            ends = np.append(0, np.cumsum(counts))
            later = ends[np.repeat(np.arange(b - a), again.value_lengths().to_numpy())] + again.flatten().to_numpy()
            repeated = np.isin(first, later)
            depth = np.zeros(len(starts) + 1, np.int64)
            np.add.at(depth, first[repeated], 1)
            np.add.at(depth, stop[repeated], -1)
            goes = np.cumsum(depth[:-1]) > 0
            # A line reaches to the start of the next one; what stands before a text's first line stays.
            marks, stays = np.append(offsets[:-1], starts), np.append(np.ones(b - a, bool), ~goes)
            order = np.argsort(marks, kind="stable")
            kept = np.repeat(stays[order], np.diff(np.append(marks[order], offsets[-1])))
            bounds = np.append(0, np.cumsum(kept))[offsets - offsets[0]].astype(np.int32)
            texts = pa.StringArray.from_buffers(b - a, pa.py_buffer(bounds), pa.py_buffer(data[offsets[0]:offsets[-1]][kept]))
            removed = np.diff(np.append(0, np.cumsum(goes))[ends])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), texts, pa.array(removed, pa.int64())],
                                             names=["_id", "_text", "_removed"])


def without_repeated_lines(docs: DataFrame, min_bytes: int = 50, id_column: str = "doc_id",
                           text_column: str = "text") -> DataFrame:
    """``<id>, text, n_removed`` for every document.

    ``text`` is the document without the lines of repeated windows, everything else as it was; null
    counts as empty. A-Z in lower case and white space at a line's start make no difference. Windows
    hold at least ``min_bytes``: shorter passages are common phrases and stay, and so do single repeated lines. The first
    occurrence is the one with the smallest id, then the one further up. Documents of fewer than
    three lines have one window, all they hold. Ids are integers and unique; a row without one gives nulls.
    Other columns are ignored.
    """
    ready(docs.sparkSession)
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    windows = texts.mapInArrow(partial(_windows, min_bytes=min_bytes), "_id bigint, _at int, _a bigint, _b bigint")
    in_order = windows.repartition("_a").sortWithinPartitions("_a", "_b", "_id", "_at")
    later = written(in_order.mapInArrow(_later, "_id bigint, _at int").groupBy("_id").agg(F.collect_set("_at").alias("_later")), "later-windows")
    matched = texts.join(later, "_id", "left")
    rest = matched.where("_later is null").select("_id", "_text", F.lit(0).cast("bigint").alias("_removed"))
    cut = matched.where("_later is not null").mapInArrow(partial(_cut, min_bytes=min_bytes), "_id bigint, _text string, _removed bigint")
    rows = rest.unionByName(cut).select(F.col("_id").alias(id_column), F.col("_text").alias("text"),
                                        F.col("_removed").alias("n_removed"))
    return with_unidentified(rows, docs, id_column)
