"""Cutting whole columns of text into words, without a Python object per word.

The functions work on Arrow string arrays as ``mapInArrow`` hands them
over.  A word is a longest run of word bytes; which bytes those are is a
table of 256 flags, so each operator states its own rule.  All separators
are ASCII, which keeps UTF-8 sequences whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

#: Words between white space (space, tab, line feed, vertical tab, form feed, carriage return).
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False

#: Words of ASCII letters, ASCII digits and all characters beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True

#: Lower-cases A to Z and nothing else.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text begins (one more entry than texts); null is empty."""
    texts = texts.cast(pa.string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4) if len(texts) else np.zeros(1, np.int32)
    data = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, word_bytes: np.ndarray = SPACED) -> tuple[pa.StringArray, np.ndarray]:
    """All words of all texts with A to Z lower-cased, and how many words stand before each text (one more entry than texts)."""
    data, bounds = text_bytes(texts)
    inside = word_bytes[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[heads] = inside[heads]
    begins = np.flatnonzero(first)
    kept = _LOWER[data[inside]]
    offsets = np.append(np.cumsum(inside, dtype=np.int32)[begins] - 1, len(kept)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(kept))
    return words, np.searchsorted(begins, bounds)


def hash_words(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word; each distinct word is hashed once."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
    return hashes[np.asarray(coded.indices)]


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    x = hashes ^ (hashes >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def slices(batches: Iterable[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with at most ``most_bytes`` of text each, so that memory does not depend on how
    long the texts are; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, ends = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most_bytes, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop
