"""Words and shingles of whole texts as NumPy arrays.

Texts are read in place from Arrow's UTF-8 buffers, so no Python string is built. A word's
64-bit hash is a polynomial over its bytes, taken from running sums for all words of a range at
once. Working memory is bounded by the range size, whatever the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once, and bytes of text whose words are held at once (a single text may exceed it).
RANGE_BYTES = 1 << 18
GROUP_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_PLACES = np.random.default_rng(21).integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)

#: White space as in ``[\x20\x09-\x0D]``.
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    h = values ^ (values >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def byte_values(separators: bytes) -> np.ndarray:
    """The value of each byte in a word's hash: 0 for separators; A-Z count as a-z."""
    values = _BYTE_VALUES.copy()
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[np.frombuffer(separators, np.uint8)] = 0
    return values


_powers = {_BASE: np.ones(0, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, RANGE_BYTES), base, np.uint64)
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text starts (one more than texts)."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def groups(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts (first, end) of at most ``GROUP_BYTES`` together, or one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + GROUP_BYTES, "right")) - 1)
        yield first, end
        first = end


def _range_end(data: np.ndarray, start: int, end: int, values: np.ndarray) -> int:
    """Where to stop hashing so that no word is cut."""
    size = RANGE_BYTES
    while start + size < end:
        gaps = np.flatnonzero(values[data[start:start + size]] == 0)
        if len(gaps):
            return start + int(gaps[-1]) + 1
        size *= 2
    return end


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, and how many words each text has."""
    return located_words(data, offsets, values)[:2]


def located_words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray,
                  trimmed: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word_hashes`` and the byte at which each word starts. Words don't start with the byte
    ``trimmed``, though they may hold it."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    start, end = int(offsets[0]), int(offsets[-1])
    inverse = pow(_BASE, -1, 2**64)
    while start < end:
        stop = _range_end(data, start, end, values)
        value = values[data[start:stop]]
        word = value != 0
        if trimmed is not None:
            fresh = np.append(True, ~word[:-1])
            fresh[offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, stop)] - start] = True
            word &= ~(fresh & (data[start:stop] == trimmed))
            value[~word] = 0
        first = word.copy()
        first[1:] &= ~word[:-1]
        heads = offsets[np.searchsorted(offsets, start):np.searchsorted(offsets, stop)] - start
        first[heads] = word[heads]
        at = np.flatnonzero(first)
        if len(at):
            value *= _power(_BASE, len(value))
            sums = np.cumsum(value, out=value)
            upto = sums[np.append(at[1:], len(value)) - 1]
            h = upto.copy()
            h[1:] -= upto[:-1]
            hashes.append(mixed(h * _power(inverse, len(value))[at]))
            starts.append(at + start)
        start = stop
    where = np.concatenate(starts)
    counts = np.diff(np.searchsorted(where, offsets))
    return np.concatenate(hashes), counts, where


def shingles(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, and how many each text has.

    A text with fewer than ``width`` words has its whole sequence as one shingle.
    """
    ends = np.cumsum(counts)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    first = np.repeat(ends - counts, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    hashes = np.zeros(len(first), np.uint64)
    padded = np.append(words, np.zeros(width, np.uint64))
    last = np.repeat(ends, n)
    short = counts.min(initial=width) < width
    for k in range(width):
        term = padded[first + k] * _PLACES[k]
        hashes += np.where(first + k < last, term, np.uint64(k)) if short else term
    hashes = mixed(hashes)
    bounds = np.append(0, np.cumsum(n))
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[a:b].sort()
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = hashes[1:] != hashes[:-1]
    fresh[bounds[:-1][n > 0]] = True
    total = np.append(0, np.cumsum(fresh))
    return hashes[fresh], total[bounds[1:]] - total[bounds[:-1]]


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow list array of consecutive runs of ``values``."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values))
