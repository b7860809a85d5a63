"""Finding benchmark passages in training documents with an FM-index for each shard.

A phrase is a run of ``window`` words of a benchmark item, or a whole item that
has fewer words.  Documents are read once and never shuffled: every few
megabytes of text form a shard, whose words are numbered by the phrases'
vocabulary.  A word that no phrase has cannot be part of a match, so only
passages of known words, as long as the shortest phrase at least, enter the index.
Backward search finds all phrases, sampled suffix positions tell where, and
overlapping occurrences merge into spans.

Null and empty texts have no words, spans or items.  Items without words match
nothing, repeated item ids count as one item, and an item without an id
counts under the empty name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.llm.fm_index import FmIndex
from recordprep.llm.staging import staged
from recordprep.llm.words import ALPHANUMERIC, slices, split_words, text_bytes
from recordprep.sources import read_table

#: Benchmark text that is searched for at once; more is taken in turns, so the driver and the executors hold this much.
PHRASE_BYTES = 32 << 20
#: Text of one shard.
SHARD_BYTES = 8 << 20

_FOUND = {"n_words": "long", "spans": "array<struct<start: long, stop: long>>", "items": "array<string>"}


class Phrases:
    """The distinct windows of some items, as rows of word numbers, and the items of each."""

    def __init__(self, ids: pa.Array, texts: pa.Array, window: int):
        words, ends = split_words(texts, ALPHANUMERIC)
        coded = words.dictionary_encode()
        self.words, codes = coded.dictionary, np.asarray(coded.indices).astype(np.int32) + 1
        rows, items = [], []
        for item, (start, end) in enumerate(zip(ends, ends[1:])):
            for i in range(start, max(start + 1, end - window + 1) if end > start else start):
                phrase = codes[i:min(i + window, end)]
                rows.append(np.pad(phrase, (window - len(phrase), 0)))
                items.append(item)
        self.rows, of = np.unique(np.array(rows, np.int32).reshape(-1, window), axis=0, return_inverse=True)
        self.lengths = (self.rows > 0).sum(1)
        by = np.argsort(of, kind="stable")
        self.items, self.first_item = np.array(items, np.int64)[by], np.searchsorted(of[by], np.arange(len(self.rows) + 1))
        names = ids.cast(pa.string()).fill_null("").dictionary_encode()
        self.names, self.item_name = names.dictionary, np.asarray(names.indices)


def _ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges, and the range of each."""
    sizes = stops - starts
    of = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(of)) - (np.cumsum(sizes) - sizes)[of] + starts[of], of


def _occurrences(words: pa.Array, ends: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each occurrence in a shard, and its phrase."""
    codes = np.asarray(pc.index_in(words, value_set=phrases.words).fill_null(-1)).astype(np.int32) + 1
    known = codes > 0
    head = known & np.append(True, ~known[:-1])[:len(known)]
    starts = ends[:-1][ends[:-1] < ends[1:]]
    head[starts] = known[starts]
    run = np.cumsum(head) - 1
    long = np.bincount(run[known], minlength=1) >= phrases.lengths.min(initial=1 << 30)
    kept = np.flatnonzero(known & long[run]) if len(run) else np.zeros(0, np.int64)
    if not len(kept):
        return kept, kept
    breaks = np.append(np.flatnonzero(head[kept])[1:], len(kept))
    found = FmIndex(np.insert(codes[kept], breaks, 0))
    slots, phrase = _ranges(*found.search(phrases.rows))
    return np.insert(kept, breaks, -1)[found.locate(slots)], phrase


def _search(phrases: Phrases, carried: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            words, ends = split_words(batch.column("text"), ALPHANUMERIC)
            first, phrase = _occurrences(words, ends, phrases)
            stops, doc = first + phrases.lengths[phrase], np.searchsorted(ends, first, "right") - 1
            items, pair = _ranges(phrases.first_item[phrase], phrases.first_item[phrase + 1])
            found = np.unique(np.stack([doc[pair], phrases.item_name[phrases.items[items]]]), axis=1)
            names = phrases.names.take(pa.array(found[1])).to_pylist()
            if "spans" in batch.schema.names:  # what earlier turns found
                before = batch.column("spans")
                of, before = np.asarray(pc.list_parent_indices(before)), before.flatten()
                first = np.append(first, np.asarray(before.field("start")) + ends[of])
                stops = np.append(stops, np.asarray(before.field("stop")) + ends[of])
            hit = np.cumsum(np.bincount(first, minlength=len(words) + 1) - np.bincount(stops, minlength=len(words) + 1)) > 0
            starts = ends[:-1][ends[:-1] < ends[1:]]
            edge = np.zeros(len(hit), bool)
            edge[starts] = True
            begin = np.flatnonzero(hit & (edge | ~np.append(False, hit[:-1])))
            end = np.flatnonzero(hit[:-1] & (edge[1:] | ~hit[1:] | (np.arange(1, len(hit)) == len(words)))) + 1
            of = np.searchsorted(ends, begin, "right") - 1
            spans = pa.StructArray.from_arrays([pa.array(begin - ends[of]), pa.array(end - ends[of])], ["start", "stop"])
            spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(batch.num_rows + 1)), pa.int32()), spans)
            cuts = np.searchsorted(found[0], np.arange(batch.num_rows + 1))
            items = [names[a:b] for a, b in zip(cuts, cuts[1:])]
            if "items" in batch.schema.names:
                items = [sorted({*a, *b}) for a, b in zip(items, batch.column("items").to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.array(np.diff(ends), pa.int64()), spans, pa.array(items, pa.list_(pa.string()))], [*carried, *_FOUND])
    return run


def _turns(items: DataFrame, window: int) -> Iterator[Phrases]:
    ids, texts, size = [], [], 0
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).where("text is not null").toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1].encode())
        if size >= PHRASE_BYTES:
            yield Phrases(pa.array(ids, pa.string()), pa.array(texts, pa.string()), window)
            ids, texts, size = [], [], 0
    yield Phrases(pa.array(ids, pa.string()), pa.array(texts, pa.string()), window)


def benchmark_overlaps(docs: DataFrame, items: DataFrame, window: int = 13, carried: list[str] | None = None) -> DataFrame:
    """``docs`` with what its texts share with benchmark ``items`` (``item_id``, ``text``).

    Adds ``n_words``, ``spans`` (first word and the word after the last, counted from 0) and ``items`` (ids as
    strings).  Columns of these names are replaced.  ``carried`` names the columns to return, all by default.
    """
    keep = [c for c in (carried or docs.columns) if c not in _FOUND]
    docs = docs.select(*{*keep, "text"})
    for turn, phrases in enumerate(_turns(items, window)):
        docs = staged(docs, "overlaps") if turn else docs
        held = [c for c in docs.columns if c not in _FOUND]
        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in held), *(f"{c} {t}" for c, t in _FOUND.items())])
        docs = docs.mapInArrow(_search(phrases, held), schema)
    return docs.select(*keep, *_FOUND)


def _judged(found: DataFrame) -> DataFrame:
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.withColumn("n_hit", hit).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def without_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` of whose words less than a twentieth stands in benchmark passages."""
    own = F.struct(*docs.columns).alias("document")
    found = benchmark_overlaps(docs.select(own, "text"), items, carried=["document"])
    return _judged(found).where("not contaminated").select("document.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document how many of its words stand in benchmark passages, and a digest of the items found."""
    found = benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), carried=["doc_id"])
    return _judged(found).select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                                 F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
