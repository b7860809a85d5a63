"""Counts of runs of up to three words over a corpus, as small hash tables on shared storage.

Every text is its words with two boundaries before and one after.  Tasks count the runs of three words of
their own texts first.  Runs then meet in the shard of their middle word, which therefore has every run around it: it knows how many
different words precede each pair that begins with this word, and what follows each pair that ends with it.
A word so frequent that it would fill a shard by itself has several shards, chosen by the word behind it; what these
know of the pairs that end with it is added up afterwards.  What shards know of single words goes on to shards of their own.

Most runs occur once, so what moves between tasks names each word once and then only by its number, and the
tables keep keys alone where a count is the usual one.  Files under the folder, each ending in one spare byte:

* ``pairs/kind=runs/shard=N``: how often each run occurs;
* ``pairs/kind=pairs/shard=N``: how many different words precede each pair;
* ``pairs/kind=contexts/shard=N`` and ``contexts/kind=tables/shard=N``: the fields of ``CONTEXT`` for each pair;
* ``words/kind=tables/shard=N``: the fields of ``WORD`` for each word;
* ``pairs/kind=stats``: how many runs occur once, twice, three and four times, and how many pairs have one to four words before them;
* ``words/kind=stats``: the sums that ``WORD_STATS`` names.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordprep.llm.binary_files import read_binary, write_binary
from recordprep.llm.hash_tables import pack_arrays, pack_table, top, unpack_arrays
from recordprep.llm.staging import freed_shuffles, remove
from recordprep.llm.words import hash_words, mix, slices, split_words
from recordprep.sinks.storage import path_exists

#: The bits of a word's hash that are kept: enough for hundreds of millions of words, and an eighth less to move.
KEPT_BITS = np.uint64(0xFFFFFFFFFFFFFF00)
#: Hash of the boundary before and after each text.
BOUNDARY = np.uint64(0x9E3779B97F4A7C15) & KEPT_BITS
#: The fields of each table, with their usual values.  Of each run or pair: its count.
COUNT = {"n": 1}
#: Of each pair that begins a run: how often, and how many different words follow it once, twice or more often.
CONTEXT = {"count": 1, "once": 1, "twice": 0, "more": 0}
#: Of each word: how often it occurs, the sum of its pairs' values, how many pairs it begins with a value of one, two or more, and how many different words precede it.
WORD = {"seen": 1, "count": 1, "once": 1, "twice": 0, "more": 0, "before": 1}
#: Over all words: how many have one, two, three, four, and three or more predecessors, all predecessors, tokens, and words.
WORD_STATS = ("before_1", "before_2", "before_3", "before_4", "before_many", "before_all", "tokens", "words")
#: Bytes of text for each shard, about; texts that are counted at once.
SHARD_BYTES, BATCH_BYTES = 16 << 20, 16 << 20


class Shards(NamedTuple):
    """Where runs are counted: ``2 ** bits`` shards by middle word, and for each frequent word ``2 ** extra`` shards from ``first`` on."""
    bits: int
    frequent: np.ndarray
    extra: np.ndarray
    first: np.ndarray


def _frequent(words: np.ndarray, shards: Shards) -> tuple[np.ndarray, np.ndarray]:
    """Which words are frequent ones, and their numbers."""
    if not len(shards.frequent):
        return np.zeros(len(words), bool), np.zeros(len(words), np.int64)
    at = np.minimum(np.searchsorted(shards.frequent, words), len(shards.frequent) - 1)
    return shards.frequent[at] == words, at


def run_shards(middle: np.ndarray, last: np.ndarray, shards: Shards) -> np.ndarray:
    """The shard of each run, which is also that of the pair of its last two words."""
    own, (often, at) = top(middle, shards.bits), _frequent(middle, shards)
    own[often] = shards.first[at[often]] + (last[often] >> (64 - shards.extra[at[often]]).astype(np.uint64)).astype(np.int64)
    return own


def context_shards(keys: np.ndarray, second: np.ndarray, shards: Shards) -> np.ndarray:
    """The shard that knows what follows each pair: that of its second word; for frequent ones, negative numbers by the pair's key."""
    own, (often, _) = top(second, shards.bits), _frequent(second, shards)
    own[often] = -1 - top(keys[often], shards.bits)
    return own


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + mix(second))


def run_keys(context: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Keys of runs; ``context`` is the key of a run's first two words."""
    return mix(context * np.uint64(5) + mix(last))


def choose_shards(texts: DataFrame) -> Shards:
    """Enough shards for the column ``text``, with further ones for each word that would fill one by itself.

    Only the balance of the work depends on them.
    """
    size, bits = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, 0
    while SHARD_BYTES << bits < size:
        bits += 1
    none = Shards(bits, np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    if not bits:
        return none

    def often(batches):
        for batch in slices(batches, "text", BATCH_BYTES):
            words = split_words(batch.column("text"))[0].dictionary_encode()
            n, total = np.bincount(np.asarray(words.indices), minlength=len(words.dictionary)), len(words) + batch.num_rows
            kept = np.flatnonzero(n << bits >= total)  # a word this frequent in all texts is so in some slice
            hashes = np.append(hash_words(words.dictionary.take(pa.array(kept))) & KEPT_BITS, BOUNDARY)
            yield pa.RecordBatch.from_arrays([pa.array([*hashes.view(np.int64), None], pa.int64()), pa.array([*n[kept], batch.num_rows, total], pa.int64())], ["word", "n"])

    found = texts.select("text").mapInArrow(often, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    # the row without a word counts all tokens; no more than 2 ** bits words can have so large a part of them
    rows = found.orderBy(F.desc("n"), F.col("word").asc_nulls_first()).limit((1 << bits) + 1).collect()
    total = next(r.n for r in rows if r.word is None)
    frequent = sorted((r.word % (1 << 64), r.n) for r in rows if r.word is not None and r.n << bits >= total)
    if not frequent:
        return none
    extra = np.ceil(np.log2([n / total for _, n in frequent])).astype(int) + bits + 1
    return Shards(bits, np.array([word for word, _ in frequent], np.uint64), extra, (1 << bits) + np.cumsum(1 << extra) - (1 << extra))


class Runs(NamedTuple):
    """The tokens of some texts and their distinct runs, ordered by middle, last and first word; words are numbers in ``hashes``."""
    hashes: np.ndarray
    tokens: np.ndarray
    ends: np.ndarray  # where texts begin among the tokens, one more entry than texts
    first: np.ndarray
    middle: np.ndarray
    last: np.ndarray
    which: np.ndarray  # the run that ends with each token
    n: np.ndarray


def token_runs(texts: pa.Array) -> Runs:
    """Cut texts into tokens, frequent words having low numbers; the last token of each text is its boundary."""
    words, ends = split_words(texts)
    hashes, tokens = np.unique(np.append(hash_words(words) & KEPT_BITS, BOUNDARY), return_inverse=True)
    order = np.argsort(-np.bincount(tokens), kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    hashes, tokens = hashes[order], number[tokens]
    boundary, tokens = tokens[-1], np.insert(tokens[:-1], ends[1:], tokens[-1])
    ends = ends + np.arange(len(ends))

    def before(values):
        values = np.append(boundary, values[:-1])[:len(values)]
        values[ends[:-1]] = boundary
        return values

    middle, size, pairs = before(tokens), len(hashes), None
    keys, first = middle * size + tokens, before(middle)
    del words, middle
    if size ** 3 >= 1 << 63:  # only in a very long text
        pairs, keys = np.unique(keys, return_inverse=True)
    runs, which, n = np.unique(keys * size + first, return_inverse=True, return_counts=True)
    pair = runs // size if pairs is None else pairs[runs // size]
    return Runs(hashes, tokens, ends, *(x.astype(np.int32) for x in (runs % size, pair // size, pair % size, which, n)))


def heads(*sorted_by: np.ndarray) -> np.ndarray:
    """Where runs of equal entries begin."""
    return np.flatnonzero(np.append(True, np.any([x[1:] != x[:-1] for x in sorted_by], axis=0))[:len(sorted_by[0])])


def _parts(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard with its entries, in their order."""
    order = np.argsort(shard, kind="stable")
    cuts = heads(shard[order]).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        yield int(shard[order[a]]), order[a:b]


def _message(shard: int, arrays: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([pack_arrays(arrays)], pa.binary())], ["shard", "data"])


_MESSAGES = "shard int, data binary"


def _count(shards: Shards):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            hashes, _, _, first, middle, last, _, n = token_runs(batch.column("text"))
            number = np.zeros(len(hashes), np.int64)
            for shard, at in _parts(run_shards(hashes[middle], hashes[last], shards)):
                pairs = heads(middle[at], last[at])  # runs that end in one pair stand together, so it is written once
                ends = middle[at[pairs]], last[at[pairs]]
                words = np.unique(np.concatenate([*ends, first[at]]))
                number[words] = np.arange(len(words))
                yield _message(shard, [hashes[words], number[ends[0]], number[ends[1]], np.diff(np.append(pairs, len(at))), number[first[at]], n[at]])
    return run


def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the order of all, and where each distinct one begins in it."""
    order = np.argsort(keys)
    begins = heads(keys[order])
    return keys[order[begins]], order, begins


def _sums(hashes: np.ndarray, fields: list[np.ndarray]) -> list[np.ndarray]:
    """The distinct hashes in order, and each field summed by them."""
    hashes, order, begins = _sorted(hashes)
    return [hashes, *(np.add.reduceat(x[order].astype(np.int64), begins) for x in fields)]


def _few(n: np.ndarray) -> np.ndarray:
    """How many values are one, two, three and four."""
    return np.bincount(np.minimum(n, 5), minlength=6)[1:5]


def _merge(shards: Shards):
    def run(table: pa.Table) -> pa.Table:
        runs = []
        for data in table.column("data"):
            words, middle, last, repeats, first, n = unpack_arrays(data.as_buffer())
            words = words.view(np.uint64)
            middle, last = np.repeat(words[middle], repeats), np.repeat(words[last], repeats)
            runs.append((pair_keys(words[first], middle), middle, last, n))
        context, middle, last, n = map(np.concatenate, zip(*runs))
        del runs
        keys, order, begins = _sorted(run_keys(context, last))
        n = np.add.reduceat(n[order], begins)
        context, middle, last = (x[order[begins]] for x in (context, middle, last))
        rows, run_stats = [("runs", pack_table(keys, [n], COUNT))], _few(n)
        often, _ = _frequent(middle, shards)
        for kind, own in (("contexts", ~often), ("begun", often)):
            if own.any():
                sums = _sums(context[own], [n[own], n[own] == 1, n[own] == 2, n[own] > 2])
                rows.append((kind, pack_table(sums[0], sums[1:], CONTEXT) if kind == "contexts" else pack_arrays(sums)))

        keys, order, begins = _sorted(pair_keys(middle, last))
        seen, middle, last = np.add.reduceat(n[order], begins), middle[order[begins]], last[order[begins]]
        # nothing but boundaries precedes the begin of a text, so its pairs keep their counts
        n = np.where(middle == BOUNDARY, seen, np.diff(np.append(begins, len(order))))
        none = np.zeros(len(n), np.int64)
        follows = [np.append(x, none) for x in (seen, n, n == 1, n == 2, n > 2)]
        rows += [("pairs", pack_table(keys, [n], COUNT)), ("stats", np.append(run_stats, _few(n)).astype("<i8").tobytes()),
                 ("sums", pack_arrays(_sums(np.append(middle, last), [*follows, np.append(none, none + 1)])))]
        return _files(table, rows)
    return run


def _files(table: pa.Table, rows: list[tuple[str, bytes]]) -> pa.Table:
    kinds, data = zip(*rows)
    return pa.table({"kind": kinds, "shard": [table.column("shard")[0].as_py()] * len(rows), "data": data}, pa.schema([("kind", pa.string()), ("shard", pa.int32()), ("data", pa.binary())]))


def _add_up(spark, source: str, path: str, layout: dict[str, int], bits: int) -> None:
    """Add up the sums of all files under ``source`` into tables by hash under ``path``."""
    def scatter(batches):
        for batch in batches:
            for content in batch.column("content"):
                arrays = unpack_arrays(content.as_buffer()[:-1])
                for shard, at in _parts(top(arrays[0].view(np.uint64), bits)):
                    yield _message(shard, [x[at] for x in arrays])

    def gather(table: pa.Table) -> pa.Table:
        hashes, *fields = map(np.concatenate, zip(*(unpack_arrays(x.as_buffer()) for x in table.column("data"))))
        hashes, *fields = _sums(hashes.view(np.uint64), fields)
        rows = [("tables", pack_table(hashes, fields, layout))]
        if "before" in layout:
            before, seen = fields[-1], fields[0]
            stats = [*_few(before), (before > 2).sum(), before.sum(), seen.sum(), (seen > 0).sum()]
            rows.append(("stats", np.array(stats, "<i8").tobytes()))
        return _files(table, rows)

    sums = read_binary(spark, source).select("content").mapInArrow(scatter, _MESSAGES)
    write_binary(sums.groupBy("shard").applyInArrow(gather, "kind string, shard int, data binary"), "data", path, "\n", ["kind", "shard"])
    remove([source], spark)


def count_pairs(texts: DataFrame, path: str) -> Shards:
    """Count the column ``text`` into files under ``path``; returns the shards in which they are."""
    spark, shards = texts.sparkSession, choose_shards(texts)
    counted = texts.select("text").mapInArrow(_count(shards), _MESSAGES)
    with freed_shuffles(spark):
        write_binary(counted.groupBy("shard").applyInArrow(_merge(shards), "kind string, shard int, data binary"), "data", f"{path}/pairs", "\n", ["kind", "shard"])
        for kind, folder, layout in (("sums", "words", WORD), ("begun", "contexts", CONTEXT)):
            if path_exists(spark, f"{path}/pairs/kind={kind}"):
                _add_up(spark, f"{path}/pairs/kind={kind}", f"{path}/{folder}", layout, shards.bits)
    return shards
