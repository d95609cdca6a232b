"""Token counts of whole texts, without tokenising every text.

Byte-pair encoding never merges across pre-tokens (words with the space before them, numbers, runs
of punctuation or white space), so a text has as many tokens as its pre-tokens have pieces. Each distinct
pre-token of the corpus is given to the tokenizer once, and the counts are joined to the pre-token
frequencies of each document and summed. No token ids are ever built for a text.

A few pre-tokens make up most of any text. The most frequent ones are looked up in a table of fixed
size that is sent to all tasks, so only rare pre-tokens take part in the join. Texts are split by
array operations over their code points.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm import textblocks as tb
from fleetlake.llm.tables import ready, with_unidentified, written

#: Frequent pre-tokens that are looked up without a join, and the places for them.
FREQUENT, PLACES = 1 << 18, 1 << 20
#: Distinct pre-tokens that a task gathers before it passes them on.
GATHERED = 1_000_000

_LETTER, _NUMBER, _SPACE = 1, 2, 3
_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


@cache
def _classes() -> tuple[np.ndarray, np.ndarray]:
    """The class of every code point, and its value in a pre-token's hash."""
    import regex

    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\x00" for c in range(0x110000))
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for m in regex.finditer(pattern, every):
            classes[m.start():m.end()] = kind
    return classes, np.random.default_rng(17).integers(1, 2**64, 0x110000, dtype=np.uint64)


def _stops(data: np.ndarray, start: int, end: int) -> int:
    """Where to stop so that no pre-token is cut: a pre-token always starts at a space before an
    ASCII letter."""
    size = tb.RANGE_BYTES
    while start + size < end:
        part = data[start:start + size]
        at = np.flatnonzero((part[:-1] == 32) & ((part[1:] | 32) >= 97) & ((part[1:] | 32) <= 122))
        if len(at) and at[-1]:
            return start + int(at[-1])
        size *= 2
    return end


def pretokens(data: np.ndarray, offsets: np.ndarray, specials: tuple[bytes, ...]
              ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For ranges of the texts: each pre-token's hash, first byte and the byte after its last one.

    The rules are those of byte-level BPE: contractions such as ``'s``; letters, numbers or other
    signs, each with one space before; white space. Special tokens stand alone.
    """
    classes, values = _classes()
    whole = data.tobytes() if specials else b""
    marks = sorted((k, k + len(s)) for s in specials for k in _occurrences(whole, s))
    special = np.array(marks, np.int64).reshape(-1, 2)
    start, end = int(offsets[0]), int(offsets[-1])
    while start < end:
        stop = _stops(data, start, end)
        part = data[start:stop]
        bytes_at = np.flatnonzero((part & 0xC0) != 0x80)
        code = np.frombuffer(part.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
        kind = classes[code]
        own = special[(special[:, 0] >= start) & (special[:, 0] < stop)] - start
        edges = np.concatenate([offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, stop)] - start,
                                own.ravel()])
        head = np.zeros(len(code) + 1, bool)
        head[np.searchsorted(bytes_at, edges)] = True
        head[[0, -1]] = True
        first = head.copy()
        first[1:-1] |= kind[1:] != kind[:-1]
        # Of white space before a word the last character goes off: a space joins the word.
        last = np.flatnonzero((kind[:-1] == _SPACE) & (kind[1:] != _SPACE) & ~head[1:-1])
        first[last] = True
        first[last[code[last] == 32] + 1] = False
        # An apostrophe alone, and the letters of a contraction after it.
        single = np.flatnonzero((code == 39) & first[:-1] & first[1:] & ~head[1:])
        for letters in _CONTRACTIONS:
            n = len(letters)
            at = single[single + n < len(code)]
            for k, letter in enumerate(letters):
                at = at[(code[at + 1 + k] == ord(letter)) & ~head[at + 1 + k]]
            first[at + 1] = False
            after = at + 1 + n
            inside = after < len(code)
            first[after[inside & (kind[np.minimum(after, len(code) - 1)] == _LETTER)]] = True
            single = np.setdiff1d(single, at)
        for a, b in np.searchsorted(bytes_at, own):
            first[a + 1:b] = False
        at = np.flatnonzero(first[:-1])
        value = values[code] * tb._power(tb._BASE, len(code))
        sums = np.append(np.uint64(0), np.cumsum(value))
        hashes = (sums[np.append(at[1:], len(code))] - sums[at]) * tb._power(pow(tb._BASE, -1, 2**64), len(code))[at]
        where = bytes_at[at] + start
        yield tb.mixed(hashes), where, np.append(where[1:], stop)
        start = stop


def _occurrences(text: bytes, special: bytes) -> Iterator[int]:
    at = text.find(special)
    while at >= 0:
        yield at
        at = text.find(special, at + len(special))


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    whole = data.data
    return [str(whole[a:b], "utf-8") for a, b in zip(starts.tolist(), ends.tolist())]


def _distinct(batches: Iterator[pa.RecordBatch], specials: tuple[bytes, ...]) -> Iterator[pa.RecordBatch]:
    """Pre-tokens of a task with their hash and frequency, each about once."""
    hashes, counts, strings = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, object)

    def gathered() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(strings, pa.string()), pa.array(hashes.view(np.int64)),
                                           pa.array(counts)], names=["_token", "_hash", "_count"])

    for batch in batches:
        data, offsets = tb.utf8(batch.column(0))
        for h, starts, ends in pretokens(data, offsets, specials):
            new, at, n = np.unique(h, return_index=True, return_counts=True)
            known = np.searchsorted(hashes, new)
            same = (known < len(hashes)) & (hashes[np.minimum(known, len(hashes) - 1)] == new) if len(hashes) else (
                np.zeros(len(new), bool))
            counts[known[same]] += n[same]
            fresh = ~same
            texts = np.array(_strings(data, starts[at[fresh]], ends[at[fresh]]), object)
            hashes, counts, strings = (np.insert(x, known[fresh], y) for x, y in (
                (hashes, new[fresh]), (counts, n[fresh]), (strings, texts)))
            if len(hashes) > GATHERED:
                yield gathered()
                hashes, counts, strings = hashes[:0], counts[:0], strings[:0]
    yield gathered()


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    """How many pieces the tokenizer makes of each pre-token."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(tokenizer)
    for batch in batches:
        pieces = [len(x.ids) for x in model.encode_batch(batch.column(0).to_pylist(), add_special_tokens=False)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(pieces, pa.int64())],
                                         names=["_token", "_hash", "_count", "_pieces"])


def _frequencies(batches: Iterator[pa.RecordBatch], specials: tuple[bytes, ...], table) -> Iterator[pa.RecordBatch]:
    """For each text: the pieces of its frequent pre-tokens, and its other pre-tokens with frequencies."""
    keys, pieces = table.value
    shift = np.uint64(64 - (PLACES.bit_length() - 1))
    for batch in batches:
        data, offsets = tb.utf8(batch.column(1))
        known = np.zeros(len(batch), np.int64)
        owners, tokens, counts = [np.zeros(0, np.int64)], [], [np.zeros(0, np.int64)]
        for h, starts, ends in pretokens(data, offsets, specials):
            owner = np.searchsorted(offsets, starts, "right") - 1
            place = (h >> shift).astype(np.int64)
            found = keys[place] == h
            known += np.bincount(owner[found], pieces[place[found]], len(batch)).astype(np.int64)
            rest = np.flatnonzero(~found)
            order = rest[np.lexsort((h[rest], owner[rest]))]
            fresh = np.ones(len(order), bool)
            fresh[1:] = (h[order][1:] != h[order][:-1]) | (owner[order][1:] != owner[order][:-1])
            at = np.flatnonzero(fresh)
            owners.append(owner[order[at]])
            tokens += _strings(data, starts[order[at]], ends[order[at]])
            counts.append(np.diff(np.append(at, len(order))))
        n = np.bincount(np.concatenate(owners), minlength=len(batch))
        bounds = pa.array(np.append(0, np.cumsum(n)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(offsets)), pa.array(known),
             pa.ListArray.from_arrays(bounds, pa.array(tokens, pa.string())), tb.lists(np.concatenate(counts), n)],
            names=["_id", "_bytes", "_known", "_tokens", "_counts"])


def token_counts(docs: DataFrame, tokenizer_json: str, limit: int = 1024, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``<id>, n_bytes, n_tokens, over_limit`` for every document.

    ``tokenizer_json`` is the text of a byte-level BPE file of the ``tokenizers`` library. Counts equal
    those of its ``encode`` without added special tokens; special tokens written in a text count as
    one. Null counts as empty. Ids are integers and unique; a row without one gives nulls. Other columns are ignored.
    """
    spark = ready(docs.sparkSession)
    setup = json.loads(tokenizer_json)
    before = setup.get("pre_tokenizer") or {}
    if before.get("type") != "ByteLevel" or before.get("add_prefix_space") or setup.get("normalizer"):
        raise ValueError("only byte-level BPE without normalisation or prefix spaces splits texts this way")
    specials = tuple(t["content"].encode() for t in setup.get("added_tokens", []))
    texts = docs.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("bigint").alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    distinct = (texts.select("_text").mapInArrow(partial(_distinct, specials=specials), "_token string, _hash bigint, _count bigint")
                .groupBy("_token").agg(F.first("_hash").alias("_hash"), F.sum("_count").alias("_count")))
    pieces = written(distinct.mapInArrow(partial(_pieces, tokenizer=tokenizer_json),
                                         "_token string, _hash bigint, _count bigint, _pieces bigint"), "pre-tokens")
    keys, numbers = np.zeros(PLACES, np.uint64), np.zeros(PLACES, np.int32)
    top = pieces.orderBy(F.desc("_count"), "_token").limit(FREQUENT).select("_hash", "_pieces").toArrow()
    hashes = top["_hash"].to_numpy().view(np.uint64)
    # Where two share a place, the more frequent one is written last and stays.
    place = (hashes >> np.uint64(64 - (PLACES.bit_length() - 1))).astype(np.int64)[::-1]
    keys[place], numbers[place] = hashes[::-1], top["_pieces"].to_numpy()[::-1]
    table = spark.sparkContext.broadcast((keys, numbers))
    rows = written(texts.mapInArrow(
        partial(_frequencies, specials=specials, table=table),
        "_id bigint, _bytes bigint, _known bigint, _tokens array<string>, _counts array<bigint>"), "pre-token-frequencies")
    rest = (rows.select("_id", F.explode(F.arrays_zip("_tokens", "_counts")).alias("_x"))
            .select("_id", F.col("_x._tokens").alias("_token"), F.col("_x._counts").alias("_n"))
            .join(pieces.select("_token", "_pieces"), "_token")
            .groupBy("_id").agg(F.sum(F.col("_n") * F.col("_pieces")).alias("_rest")))
    total = F.col("_known") + F.coalesce("_rest", F.lit(0))
    counted = rows.select("_id", "_bytes", "_known").join(rest, "_id", "left").select(
        F.col("_id").alias(id_column), F.col("_bytes").alias("n_bytes"), total.alias("n_tokens"),
        (total > limit).alias("over_limit"))
    return with_unidentified(counted, docs, id_column)
