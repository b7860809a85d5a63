"""Static range asymmetric numeral systems (rANS) for blocks of token ids.

All blocks share one frequency table.  A block deals its ids to interleaved
lanes, each with a state of its own, so one step codes an id of every lane with a
few array operations.  Checkpoints hold all states and the place in the stream
every ``STRIDE`` steps; from them the stretches of a block decode side by
side, or one alone.

Layout of a block, little-endian: the magic bytes, a header of 64-bit integers
(``_HEADER``), a crc32 of all that follows, document ids, id counts, checkpoint
places, checkpoint states and the coded words.
"""

from __future__ import annotations

import zlib

import numpy as np

MAGIC = b"RANSIDS1"
#: Frequencies sum to 2 to this power.
SCALE = 22
LANES, STRIDE = 1024, 256
_HEADER = ("bytes", "first", "docs", "ids", "lanes", "checkpoints", "words", "crc")
_LOW = np.uint64(1 << 32)


class Table:
    """Frequencies of all ids that occur, scaled to sum to a power of two; each keeps at least one part."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        self.ids, counts = ids[order].astype(np.int64), counts[order].astype(object)
        spare = (1 << SCALE) - len(self.ids)
        parts = np.array([1 + int(c) * spare // int(sum(counts)) for c in counts] if len(counts) else [], np.int64)
        if len(parts):
            parts[np.argmax(parts)] += (1 << SCALE) - parts.sum()
        self.parts, self.starts = parts.astype(np.uint64), (np.cumsum(parts) - parts).astype(np.uint64)
        self.symbol_of_id = np.zeros(self.ids.max(initial=0) + 1, np.int32)
        self.symbol_of_id[self.ids] = np.arange(len(self.ids))
        self.symbol_of_slot = np.repeat(np.arange(len(parts), dtype=np.int32), parts)


def encode_block(ids: np.ndarray, doc_ids: np.ndarray, sizes: np.ndarray, first: int, table: Table) -> bytes:
    """One block; ``sizes`` are the documents' id counts, ``first`` is the number of ids in earlier blocks."""
    lanes = max(1, min(LANES, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    symbols = np.full(steps * lanes, np.argmax(table.parts) if len(table.parts) else 0, np.int32)
    symbols[:len(ids)] = table.symbol_of_id[ids]
    symbols = symbols.reshape(steps, lanes)
    state, chunks, checkpoints = np.full(lanes, _LOW), [], []
    for step in reversed(range(steps)):
        part, start = table.parts[symbols[step]], table.starts[symbols[step]]
        full = state >> np.uint64(64 - SCALE) >= part
        chunks.append(state[full].astype(np.uint32))
        state = np.where(full, state >> np.uint64(32), state)
        whole = state // part
        state = (whole << np.uint64(SCALE)) + (state - whole * part) + start
        if step % STRIDE == 0:
            checkpoints.append(state)
    chunks, checkpoints = chunks[::-1], checkpoints[::-1]
    places = np.append(0, np.cumsum([len(c) for c in chunks]))[:-1][::STRIDE]
    words = np.concatenate(chunks) if chunks else np.zeros(0, np.uint32)
    body = b"".join(a.tobytes() for a in (doc_ids.astype("<i8"), sizes.astype("<i8"), places.astype("<i8"), np.array(checkpoints, "<u8"), words.astype("<u4")))
    size = len(MAGIC) + 8 * len(_HEADER) + len(body)
    header = np.array([size, first, len(doc_ids), len(ids), lanes, len(places), len(words), zlib.crc32(body)], "<i8")
    return MAGIC + header.tobytes() + body


def decode_block(data: memoryview, table: Table) -> tuple[dict[str, int], np.ndarray, np.ndarray, np.ndarray]:
    """Header, document ids, id counts and ids of the block at the start of ``data``, after checking its checksum."""
    if bytes(data[:len(MAGIC)]) != MAGIC:
        raise ValueError("not a block of coded ids")
    at = len(MAGIC) + 8 * len(_HEADER)
    head = dict(zip(_HEADER, np.frombuffer(data[len(MAGIC):at], "<i8").tolist()))
    if len(data) < head["bytes"] or zlib.crc32(data[at:head["bytes"]]) != head["crc"]:
        raise ValueError(f"block at id {head['first']} is damaged")

    def take(n: int, kind: str) -> np.ndarray:
        nonlocal at
        at += n * np.dtype(kind).itemsize
        return np.frombuffer(data[:at], kind, n, at - n * np.dtype(kind).itemsize)

    doc_ids, sizes, places = take(head["docs"], "<i8"), take(head["docs"], "<i8"), take(head["checkpoints"], "<i8").copy()
    state = take(head["checkpoints"] * head["lanes"], "<u8").reshape(-1, head["lanes"]).copy()
    words = np.append(take(head["words"], "<u4"), np.uint32(0)).astype(np.uint64)
    steps = -(-head["ids"] // head["lanes"])
    out = np.zeros((len(places), STRIDE, head["lanes"]), np.int32)
    for step in range(min(STRIDE, steps)):
        live = len(places) if step < (steps - 1) % STRIDE + 1 else len(places) - 1  # the last stretch may be shorter
        if not live:
            break
        now = state[:live]
        slot = now & np.uint64((1 << SCALE) - 1)
        symbol = table.symbol_of_slot[slot]
        now = table.parts[symbol] * (now >> np.uint64(SCALE)) + slot - table.starts[symbol]
        short = now < _LOW
        where = places[:live, None] + np.cumsum(short, axis=1) - 1
        now = np.where(short, now << np.uint64(32) | words[np.where(short, where, -1)], now)
        places[:live] += short.sum(1)
        state[:live], out[:live, step] = now, symbol
    return head, doc_ids, sizes, table.ids[out.reshape(-1)[:head["ids"]]].astype(np.uint32) if head["ids"] else np.zeros(0, np.uint32)
