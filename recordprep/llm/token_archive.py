"""Token archives: all documents' ids in ascending order of document, range-coded in independent blocks.

``write_archive`` sorts the documents by id, encodes them, counts every token id
over the whole corpus, and codes the blocks with the one table that these counts
give.  ``read_archive`` gets the same ids back; each file is read on its own.

An archive is a folder: ``table`` holds the id counts as Parquet, and
``blocks/part=N`` holds the blocks of the N-th stretch of documents, each followed by a line feed.
A null text counts as empty.  Rows without an id come first and are stored under the smallest 64-bit integer.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.llm.binary_files import read_binary, write_binary
from recordprep.llm.range_coding import Table, decode_block, encode_block
from recordprep.llm.staging import remove, staged
from recordprep.llm.tokens import encode, tokenizer_json, with_end
from recordprep.llm.words import slices
from recordprep.sinks.storage import new_work_dir
from recordprep.sources import read_table

_NO_ID = -(1 << 63)


def _stretches(tokenizer: str, end_id: int):
    """Blocks of consecutive documents with their ids as 16- or 32-bit integers."""
    def run(batches):
        part, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", 8 << 20):
            ids, ends = with_end(*encode(batch.column("text"), tokenizer), end_id)
            width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "before": pa.array([before], pa.int64()), "n_ids": pa.array([len(ids)], pa.int64()),
                "doc_ids": pa.array([np.asarray(batch.column("doc_id").fill_null(_NO_ID)).astype("<i8").tobytes()]), "sizes": pa.array([np.diff(ends).astype("<i8").tobytes()]),
                "width": pa.array([width], pa.int32()), "ids": pa.array([ids.astype(f"<u{width}").tobytes()])})
            before += len(ids)
    return run


def _ids(row: dict) -> np.ndarray:
    return np.frombuffer(row["ids"], f"<u{row['width']}")


def _count(batches):
    counts = np.zeros(1, np.int64)
    for batch in batches:
        for row in batch.to_pylist():
            found = np.bincount(_ids(row))
            counts = np.pad(counts, (0, max(0, len(found) - len(counts))))
            counts[:len(found)] += found
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["id", "n"])


@functools.lru_cache(2)
def _table(ids: bytes, counts: bytes) -> Table:
    return Table(np.frombuffer(ids, np.int64), np.frombuffer(counts, np.int64))


def _shared_table(counts: DataFrame) -> tuple[bytes, bytes]:
    """Id counts as two byte strings; there are no more rows than the vocabulary has entries."""
    counts = counts.toPandas()
    return counts["id"].to_numpy(np.int64).tobytes(), counts["n"].to_numpy(np.int64).tobytes()


def write_archive(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) with ``tokenizer``, the content of a tokenizer file, into a new archive."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    blocks = staged(ordered.mapInArrow(_stretches(tokenizer, end_id), "part int, before long, n_ids long, doc_ids binary, sizes binary, width int, ids binary"), "blocks")
    counts = blocks.select("width", "ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    counts.coalesce(1).write.parquet(f"{path}/table")
    table = _shared_table(spark.read.parquet(f"{path}/table"))
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).toPandas().sort_values("part")  # a row for each part
    first = dict(zip(totals["part"].tolist(), (totals["n"].cumsum() - totals["n"]).tolist()))

    def code(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block = encode_block(_ids(row), np.frombuffer(row["doc_ids"], "<i8"), np.frombuffer(row["sizes"], "<i8"), first[row["part"]] + row["before"], _table(*table))
                yield pa.RecordBatch.from_arrays([pa.array([row["part"]], pa.int32()), pa.array([block])], ["part", "block"])

    write_binary(blocks.mapInArrow(code, "part int, block binary"), "block", f"{path}/blocks", "\n", ["part"])
    remove([blocks], spark)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of each document: ids before it, and its own as little-endian unsigned 32-bit integers."""
    table = _shared_table(spark.read.schema("id long, n long").parquet(f"{path}/table"))

    def decode(batches):
        for batch in batches:
            for content in batch.column("content"):
                data = memoryview(content.as_buffer())
                while len(data):
                    head, doc_ids, sizes, ids = decode_block(data, _table(*table))
                    ends = np.append(0, np.cumsum(sizes))
                    ids = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((ends * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                    yield pa.RecordBatch.from_arrays([pa.array(doc_ids, mask=doc_ids == _NO_ID), pa.array(head["first"] + ends[:-1]), ids], ["doc_id", "start", "ids"])
                    data = data[head["bytes"] + 1:]

    return read_binary(spark, f"{path}/blocks").select("content").mapInArrow(decode, "doc_id long, start long, ids binary")


def archived_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token archive, read it back, and return each document's place, size and checksum."""
    path = new_work_dir(spark, "tokens")
    write_archive(read_table(spark, data_dir, "documents"), path, tokenizer_json("byte_bpe_50k.json"))
    return read_archive(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
