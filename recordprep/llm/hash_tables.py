"""Small read-only tables from 64-bit hashes to counts, which are searched where they lie in a file.

A key is kept as the 32 bits behind those that choose its bucket of about a dozen keys, so a key that is not in the table is
taken for another once in some hundred million times.  Keys are in three parts: those whose fields all have their usual values, which
are not written; those whose fields all fit in a byte; and the others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Odd, so that keys that share their first bits still spread over all buckets.
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_KINDS = (None, "<u1", "<i8")


def top(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The first bits of each hash as a number."""
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def _bucket_bits(n: int) -> int:
    return max(n.bit_length() - 4, 0)


def _rest(keys: np.ndarray, bits: int) -> np.ndarray:
    return ((keys << np.uint64(bits)) >> np.uint64(32)).astype("<u4")


def _padded(size: int) -> int:
    return -(-size // 8) * 8


def pack_table(keys: np.ndarray, fields: list[np.ndarray], usual: dict[str, int]) -> bytes:
    """A table of distinct keys; ``fields`` come in the order of ``usual``, which has the usual value of each."""
    plain = np.all([x == value for x, value in zip(fields, usual.values())], axis=0)
    small = np.all([x < 256 for x in fields], axis=0) & ~plain
    keys, sizes, parts = keys * _SPREAD, [], []
    for own, kind in zip((plain, small, ~plain & ~small), _KINDS):
        at = np.flatnonzero(own)
        at = at[np.argsort(keys[at])]
        bits = _bucket_bits(len(at))
        starts = np.append(0, np.cumsum(np.bincount(top(keys[at], bits), minlength=1 << bits)))
        sizes.append(len(at))
        parts += [starts.astype("<u4"), _rest(keys[at], bits), *(x[at].astype(kind) for x in fields if kind)]
    return b"".join([np.array(sizes, "<i8").tobytes(), *(x.tobytes().ljust(_padded(x.nbytes), b"\0") for x in parts)])


def find(table: np.ndarray, keys: np.ndarray, usual: dict[str, int]) -> dict[str, np.ndarray]:
    """The fields of each key in the bytes of a table, 0 where a key is unknown."""
    found = {name: np.zeros(len(keys), np.int64) for name in usual}
    keys, left, at = keys * _SPREAD, np.arange(len(keys)), 24

    def array(n: int, kind: str) -> np.ndarray:
        nonlocal at
        begin, size = at, n * np.dtype(kind).itemsize
        at += _padded(size)
        return table[begin:begin + size].view(kind)

    for n, kind in zip(table[:24].view("<i8").tolist(), _KINDS):
        bits = _bucket_bits(n)
        starts, rests = array((1 << bits) + 1, "<u4"), array(n, "<u4")
        values = [array(n, kind) if kind else None for _ in usual]
        if not n or not len(left):
            continue
        bucket, rest = top(keys, bits), _rest(keys, bits)
        low, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
        high = end
        for _ in range(int((high - low).max()).bit_length()):
            middle = (low + high) >> 1
            less = (rests.take(middle, mode="clip") < rest) & (middle < high)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        hit = (low < end) & (rests.take(low, mode="clip") == rest)
        for (name, value), own in zip(usual.items(), values):
            found[name][left[hit]] = value if own is None else own[low[hit]]
        keys, left = keys[~hit], left[~hit]
    return found


def pack_arrays(arrays: list[np.ndarray]) -> bytes:
    """Arrays of whole numbers, compressed with equal bytes of all entries side by side."""
    planes = [np.ascontiguousarray(x.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T) for x in arrays]
    return np.array([len(arrays), *map(len, arrays)], "<i8").tobytes() + pa.compress(b"".join(x.tobytes() for x in planes), "zstd", asbytes=True)


def unpack_arrays(data: pa.Buffer) -> list[np.ndarray]:
    """The arrays of ``pack_arrays``, as 64-bit integers."""
    sizes = np.frombuffer(data, "<i8", int(np.frombuffer(data, "<i8", 1)[0]), 8)
    planes = np.frombuffer(pa.decompress(data[8 + 8 * len(sizes):], 8 * int(sizes.sum()), "zstd"), np.uint8)
    ends = np.cumsum(8 * sizes)
    return [np.ascontiguousarray(planes[end - 8 * n:end].reshape(8, n).T).view("<i8").ravel() for n, end in zip(sizes.tolist(), ends.tolist())]
