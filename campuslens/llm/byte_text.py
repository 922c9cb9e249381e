"""Vectorised work on the UTF-8 bytes of whole Arrow string columns.

Texts stay in the one buffer that Arrow delivers; documents, lines and words
are ranges of it, and a range is compared by a 64-bit hash. Words are runs of
characters other than space and the control characters 9 to 13.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Small enough for the processor's cache with all intermediate arrays.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 16

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
CONTINUATION = (np.arange(256) & 0xC0) == 0x80

BYTE_VALUES = np.random.default_rng(20240521).integers(0, 2**64, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15 | 3
PAIR = np.uint64(0xD6E8FEB86659FD93)


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of consecutive rows that hold about ``SLICE_BYTES`` together.

    A longer text is a slice of its own; a null text is empty.
    """
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, ends, body = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), first + SLICE_ROWS, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def running(flags: np.ndarray) -> np.ndarray:
    """Sums before every position and after the last one."""
    return np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))


def range_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from (starts, ends) to a 64-bit hash of the bytes in each range."""
    n = len(data)
    power = np.multiply.accumulate(np.full(n, BASE, np.uint64))
    inverse = np.multiply.accumulate(np.full(n + 1, pow(BASE, -1, 2**64), np.uint64))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * power)))
    return lambda starts, ends: mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return range_hasher(data)(starts, ends)


def word_ranges(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, document) of every word."""
    inside = ~SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    opens[cuts] |= inside[cuts]
    closes[cuts - 1] |= inside[cuts - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(offsets, starts, "right") - 1


def shingle_hashes(words: np.ndarray, docs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, index of the first word) of every run of ``size`` words inside one document."""
    if len(words) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    last = len(words) - size + 1
    value = words[:last]
    for k in range(1, size):
        value = mix(value * PAIR + words[k:last + k])
    first = np.flatnonzero(docs[:last] == docs[size - 1:])
    return value[first], first


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(equal to another key, equal to an earlier key) for every key."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    any_[order[1:]] = same
    any_[order[:-1]] |= same
    return any_, later


def shingle_sets(texts: pa.Array, size: int):
    """(first row, sorted distinct shingles, offsets by text) slice by slice.

    Letters A to Z are lower-cased. A text with fewer words than ``size`` has
    its whole sequence as the only shingle, one without words has none.
    """
    for first, data, offsets in text_slices(texts):
        data = LOWER[data]
        starts, ends, owner = word_ranges(data, offsets)
        words = range_hashes(data, starts, ends)
        shingles, at = shingle_hashes(words, owner, size)
        docs = owner[at]
        count = np.bincount(owner, minlength=len(offsets) - 1)
        begin = np.cumsum(count) - count
        short = np.flatnonzero((count > 0) & (count < size))
        whole = np.array([int(mix(np.array([hash(tuple(words[begin[d]:begin[d] + count[d]].tolist())) & (2**64 - 1)],
                                           np.uint64))[0]) for d in short], np.uint64)
        shingles, docs = np.concatenate((shingles, whole)), np.concatenate((docs, short))
        # The text in the upper 16 bits and 48 bits of the hash: one plain sort orders both.
        keys = np.sort((docs.astype(np.uint64) << np.uint64(48)) | (shingles >> np.uint64(16)))
        new = np.ones(len(keys), bool)
        new[1:] = keys[1:] != keys[:-1]
        keys = keys[new]
        yield (first, keys & np.uint64(2**48 - 1),
               running(np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=len(count))))
