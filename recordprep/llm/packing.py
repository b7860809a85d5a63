"""Packing tokenised documents into sequences of a fixed length with few gaps.

Only lengths matter for the plan, and there are no more lengths than a
sequence has places.  Spark counts the pieces of each length; the driver
plans on these counts, longest pieces first: for the gap that a piece leaves it
looks up one, two or three available lengths that sum to the gap exactly, and takes a
combination as often as the counts allow.  Where none fits, the longest piece that does
goes in and the search goes on with the smaller gap.  The plan then maps the
n-th piece of a length to a place, so pieces are placed in parallel.

Every document ends with an end id, so null and empty texts make pieces of one token.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordprep.llm.staging import free_name, staged
from recordprep.llm.tokens import encode, tokenizer_json, with_end
from recordprep.llm.words import slices
from recordprep.sources import read_table

#: Groups into which the pieces of one length are dealt for numbering, so that a common length is no single task.
NUMBERING = 64


def _pair(gap: int, left: np.ndarray) -> tuple[int, int] | None:
    """Two available lengths that fill ``gap``, as even as can be, which saves short pieces for narrow gaps."""
    low = np.arange(gap // 2, 0, -1)
    fits = np.flatnonzero((left[low] > 0) & (left[gap - low] > (low == gap - low)))
    return (int(gap - low[fits[0]]), int(low[fits[0]])) if len(fits) else None


def _exact(gap: int, left: np.ndarray) -> tuple[int, ...] | None:
    """One, two or three available lengths that fill ``gap``."""
    if left[gap]:
        return (gap,)
    if pair := _pair(gap, left):
        return pair
    for longest in np.flatnonzero(left[:gap])[::-1]:
        if 3 * longest < gap:
            break
        left[longest] -= 1
        pair = _pair(gap - longest, left)
        left[longest] += 1
        if pair:
            return (int(longest), *pair)
    return None


def plan_sequences(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how often; ``counts[n]`` pieces have length ``n``."""
    left, plan, room = counts.copy(), [], len(counts) - 1
    for length in range(room, 0, -1):
        while left[length]:
            chosen, gap = [length], room - length
            left[length] -= 1
            while gap and left[1:gap + 1].any():
                more = _exact(gap, left) or (int(np.flatnonzero(left[:gap + 1])[-1]),)
                chosen += more
                gap -= sum(more)
                np.subtract.at(left, list(more), 1)
            need = Counter(chosen)
            times = min(int(left[n]) // k for n, k in need.items())
            for n, k in need.items():
                left[n] -= k * times
            plan.append((tuple(chosen), times + 1))
    return plan


def _places(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows ``length, number of its first piece, first sequence, offset``, sorted."""
    used, sequence, rows = Counter(), 0, []
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4).T


def pack(pieces: DataFrame, room: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; the column ``length`` holds 1 to ``room``.

    ``pieces`` is read twice and has to return the same rows, so pass a written table.  Columns of the two names are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    group = F.pmod(F.xxhash64(*[c for c, t in pieces.dtypes if t in ("bigint", "int")]), F.lit(NUMBERING)).cast("int")
    # at most ``room`` times NUMBERING rows, whatever the number of pieces
    sizes = pieces.select("length", group.alias("group")).groupBy("length", "group").agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values(["length", "group"])
    counts = np.zeros(room + 1, np.int64)
    np.add.at(counts, sizes["length"].to_numpy(np.int64), sizes["n"].to_numpy(np.int64))
    length, start, sequence, offset = _places(plan_sequences(counts))
    base = np.zeros((room + 1, NUMBERING), np.int64)
    base[sizes["length"], sizes["group"]] = sizes["n"]
    base = np.cumsum(base, axis=1) - base
    key = length << 40 | start

    def place(batches):
        for batch in batches:
            n = np.asarray(batch.column("length")).astype(np.int64)
            number = np.asarray(batch.columns[-1]) - 1 + base[n, np.asarray(batch.columns[-2])]
            at = np.searchsorted(key, n << 40 | number, "right") - 1
            columns = [batch.column(c) for c in batch.schema.names[:-2]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence[at] + number - start[at]), pa.array(offset[at])], [*batch.schema.names[:-2], "sequence_id", "offset"])

    own = free_name(pieces, "group")
    numbered = pieces.withColumn(own, group)
    numbered = numbered.withColumn(free_name(numbered, "number"), F.row_number().over(Window.partitionBy("length", own).orderBy(F.lit(0))).cast("long"))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), "sequence_id long, offset long"])
    return numbered.mapInArrow(place, schema)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 1, room: int = 4096) -> DataFrame:
    """Each document's ids with ``end_id`` behind them, cut every ``room`` ids: ``doc_id, piece, start, length, ids``.

    ``tokenizer`` is the content of a tokenizer file; ``ids`` holds little-endian unsigned 32-bit integers.
    """
    def cut(batches):
        for batch in slices(batches, "text", 8 << 20):
            ids, ends = with_end(*encode(batch.column("text"), tokenizer), end_id)
            sizes = np.diff(ends)
            doc = np.repeat(np.arange(len(sizes)), -(-sizes // room))
            piece = np.arange(len(doc)) - np.searchsorted(doc, doc)
            begins = ends[doc] + piece * room
            bounds = pa.py_buffer(np.append(begins * 4, len(ids) * 4).astype(np.int32))
            cuts = pa.Array.from_buffers(pa.binary(), len(doc), [None, bounds, pa.py_buffer(ids.astype("<u4"))])
            lengths = np.diff(np.append(begins, len(ids)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(piece * room), pa.array(lengths), cuts], ["doc_id", "piece", "start", "length", "ids"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed(read_table(spark, data_dir, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` with a checksum of their ids and their places in sequences of 4096 tokens."""
    pieces = staged(token_pieces(docs, tokenizer_json("word_bpe_49k.json")), "pieces")
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
