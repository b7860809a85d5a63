"""Near-duplicate documents by word shingles: an LSH forest proposes, full sets decide.

Each document is the set of its distinct word shingles.  Two documents are
linked when the Jaccard similarity of their sets reaches a threshold, and a
group is everything that links reach.

1. Documents with equal sets collapse to one representative, the smallest id.
2. Every representative gets a row of MinHash values.  The forest keeps
   several sorted orders of these rows: order ``t`` starts at value ``4 t``
   and goes round.  Documents that share the first ``PREFIX`` values of an order are its
   region, however many they are.  A region of more than ``REGION`` documents is split into
   blocks, and each pair of blocks meets in a region of its own, so every pair of documents still meets.
3. A region is a branch of the order's prefix tree.  Its documents are sorted by their further values, so those with the
   longest common prefix stand side by side.  They are compared first; then the depth falls value by value, and
   where all documents below a branch are one family already, nothing is left to compare.  Documents whose
   signatures agree well enough join a family.  The bar lies over four standard deviations under the threshold, so
   that only hopeless pairs fall out.
4. Families are compared on the full sets, in blocks of bounded size: each pair
   of blocks is one task, which walks from document to document and returns
   the links of a spanning forest instead of all pairs.

Nulls and empty texts have an empty set and no links.  Rows that repeat an id
are judged each by its own text.  Rows without an id are grouped with equal
sets only; a group that has no id at all has a null ``component_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.llm.staging import staged
from recordprep.llm.words import hash_words, mix, slices, split_words
from recordprep.operators.graph import connected_components
from recordprep.sinks.storage import new_work_dir
from recordprep.sources import read_table

#: MinHash values of a signature, and sorted orders; each order starts at a value of its own.
HASHES, ORDERS = 96, 24
#: Values of an order that documents of a region share, further values that a region is sorted by, and how many documents one task compares at once, about.
PREFIX, FURTHER, REGION = 4, 8, 4096
#: Shingles that one block of a family holds, about.
BLOCK_SHINGLES = 2_000_000

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles; fewer words than a shingle has count as one."""
    found, ends = split_words(texts)
    hashes = hash_words(found)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for i in range(words):
        runs += hashes[i:len(runs) + i] * _FACTORS[i]
    runs = mix(runs)
    for start, end in zip(ends, ends[1:]):
        if end - start >= words:
            yield np.unique(runs[start:end - words + 1])
        else:
            short = (hashes[start:end] * _FACTORS[:end - start]).sum(dtype=np.uint64, keepdims=True)
            yield mix(short + np.uint64(end - start)) if end > start else hashes[:0]


def _signature(shingles: np.ndarray) -> np.ndarray:
    low = np.full(HASHES, ~np.uint64(0))
    for i in range(0, len(shingles), 1 << 14):
        np.minimum(low, (shingles[i:i + (1 << 14)] * _FACTORS[:, None]).min(1), out=low)
    return mix(low)


def _digest(shingles: np.ndarray) -> int | None:
    """A 64-bit hash of a whole set; None for the empty one."""
    odd = np.arange(1, 2 * len(shingles), 2, dtype=np.uint64)
    return int(mix(shingles * odd).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else None


def _sign(words: int):
    def run(batches):
        for batch in slices(batches, "text"):
            n, digests, signatures, keys = [], [], [], []
            for s in _shingles(batch.column("text"), words):
                n.append(len(s))
                digests.append(_digest(s))
                row = _signature(s)
                signatures.append(row.astype(np.uint8).tobytes() if len(s) else None)
                turned = np.concatenate([row, row])[np.arange(ORDERS)[:, None] * (HASHES // ORDERS) + np.arange(PREFIX + FURTHER)]
                prefix = mix(turned[:, :PREFIX] * _FACTORS[:PREFIX]).sum(1, dtype=np.uint64) + mix(np.arange(ORDERS, dtype=np.uint64))
                # one byte of each further value, the first one on top, sorts as the values do
                further = np.ascontiguousarray(turned[:, PREFIX:].astype(np.uint8)).view(">i8")[:, 0]
                keys.append(np.stack([prefix.astype(np.int64), further.astype(np.int64)], 1).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(n, pa.int64()), pa.array(digests, pa.int64()), pa.array(signatures, pa.binary()), pa.array(keys, pa.binary())], ["doc_id", "text_hash", "n_shingles", "digest", "signature", "prefixes"])
    return run


def _entries(batches):
    """One row for each order of a signature, with its prefix and the values behind it."""
    for batch in batches:
        if batch.num_rows:
            keys = np.frombuffer(b"".join(batch.column("prefixes").to_pylist()), np.int64).reshape(-1, 2)
            nodes = np.repeat(np.asarray(batch.column("node")), ORDERS)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), *(pa.array(np.ascontiguousarray(k)) for k in keys.T)], ["node", "prefix", "further"])


def _roots(parent: np.ndarray) -> np.ndarray:
    while not np.array_equal(up := parent[parent], parent):
        parent = up
    return parent


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Unite the sets of each pair; also which pairs were needed."""
    parent, used = _roots(parent), []
    for k in np.flatnonzero(parent[a] != parent[b]).tolist():
        x, y = int(a[k]), int(b[k])
        while parent[x] != x:
            x = parent[x]
        while parent[y] != y:
            y = parent[y]
        if x != y:
            parent[max(x, y)] = min(x, y)
            used.append(k)
    return _roots(parent), used


def _families(least: int):
    """Links between neighbours of a region whose signatures agree in ``least`` values at least; rows come sorted by region."""
    def links(region, further, node, signature):
        parent, deeper = np.arange(len(node)), np.arange(len(node))
        for depth in range(FURTHER, -1, -1):
            shared = further >> 8 * (FURTHER - depth) if depth else np.zeros_like(further)
            heads = np.append(True, (region[1:] != region[:-1]) | (shared[1:] != shared[:-1]))
            branch, begins = np.cumsum(heads) - 1, np.flatnonzero(heads)
            several = np.minimum.reduceat(parent, begins) != np.maximum.reduceat(parent, begins)
            rows = np.flatnonzero(several[branch])  # branches of one family are done
            for step in range(1, len(rows)):
                same = np.flatnonzero(branch[rows[step:]] == branch[rows[:-step]])
                if not len(same):
                    break
                a, b = rows[same], rows[same + step]
                new = (parent[a] != parent[b]) & (deeper[a] != deeper[b])  # those of a deeper branch have been compared
                a, b = a[new], b[new]
                close = (signature[a] == signature[b]).sum(1) >= least
                a, b = a[close], b[close]
                parent, used = _join(parent, a, b)
                yield node[a[used]], node[b[used]]
            deeper = branch

    def run(batches):
        kept = None
        for batch in _then_none(batches):
            if batch is not None:
                if not batch.num_rows:
                    continue
                new = (*(np.asarray(batch.column(c)) for c in ("region", "further", "node")), np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, HASHES))
                kept = new if kept is None else tuple(np.concatenate(x) for x in zip(kept, new))
            if kept is None:
                continue
            # the last region may go on in the next batch
            cut = len(kept[0]) if batch is None else int(np.searchsorted(kept[0], kept[0][-1]))
            for a, b in links(*(x[:cut] for x in kept)):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            kept = tuple(x[cut:] for x in kept) if batch is not None else None
    return run


def _then_none(batches):
    yield from batches
    yield None


def _full_sets(words: int):
    def run(batches):
        for batch in slices(batches, "text"):
            sets = list(_shingles(batch.column("text"), words))
            # rows that repeat an id may hold another text than the one meant
            meant = pa.array([_digest(s) == node for s, node in zip(sets, batch.column("node").to_pylist())], pa.bool_())
            sets = pa.array([s.tobytes() for s in sets], pa.binary())
            columns = [*(batch.column(c) for c in ("node", "family", "blocks")), sets]
            yield pa.RecordBatch.from_arrays(columns, ["node", "family", "blocks", "shingles"]).filter(meant)
    return run


def _confirm(percent: int):
    """Links of a spanning forest of one pair of blocks, each confirmed on the full sets."""
    def run(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        codes, seen = np.split(codes, np.cumsum(sizes)[:-1]), np.zeros(codes.max() + 1, bool)
        left, a, b = np.argsort(-sizes, kind="stable"), [], []
        while len(left):
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                i = queue.pop()
                near = left[(100 * np.minimum(sizes[left], sizes[i]) >= percent * np.maximum(sizes[left], sizes[i]))]
                if not len(near):
                    continue
                seen[codes[i]] = True
                both = np.add.reduceat(seen[np.concatenate([codes[j] for j in near])], np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
                seen[codes[i]] = False
                linked = near[100 * both >= percent * (sizes[i] + sizes[near] - both)]
                a += [node[i]] * len(linked)
                b += node[linked].tolist()
                queue += linked.tolist()
                left = left[~np.isin(left, linked)]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def _judged_rows(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """What ``near_duplicate_groups`` returns, with the hash of each row's text."""
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    signed = staged(docs.withColumn("text_hash", F.xxhash64("text")).mapInArrow(_sign(words), "doc_id long, text_hash long, n_shingles long, digest long, signature binary, prefixes binary"), "signatures")

    # A node stands for all documents with one set; the digest names it, its smallest id labels it.
    heads = signed.where("digest is not null").groupBy(F.col("digest").alias("node")).agg(F.min("doc_id").alias("head"), F.first("signature").alias("signature"), F.first("prefixes").alias("prefixes"))
    heads = staged(heads, "heads")
    entries = heads.select("node", "prefixes").mapInArrow(_entries, "node long, prefix long, further long")
    entries = entries.join(entries.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "prefix")
    # two blocks make one region; each block of a crowded prefix meets every other
    entries = entries.withColumn("blocks", F.when(F.col("n") > REGION, F.ceil(2 * F.col("n") / REGION)).otherwise(1).cast("int"))
    entries = entries.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    entries = entries.withColumn("other", F.explode(F.expr("filter(sequence(0, blocks - 1), b -> blocks = 1 or b != block)")))
    entries = staged(entries.select("node", F.xxhash64("prefix", F.least("block", "other"), F.greatest("block", "other")).alias("region"), "further"), "regions")
    sure = percent / 100
    least = int(HASHES * (sure - 4.4 * (sure * (1 - sure) / HASHES) ** 0.5))
    close = (entries.join(heads.select("node", "signature"), "node")
             .repartition("region").sortWithinPartitions("region", "further", "node").mapInArrow(_families(least), "a long, b long"))
    maybe = staged(close.distinct(), "families")
    ends = maybe.select(F.col("a").alias("node")).union(maybe.select("b")).distinct()
    family = staged(connected_components(ends, maybe, new_work_dir(spark, "family")).select("node", F.col("component").alias("family")), "members")

    sizes = signed.where("digest is not null").groupBy(F.col("digest").alias("node")).agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    members = family.join(sizes, "node")
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    members = members.join(blocks, "family").select("node", "family", "blocks", "doc_id")
    sets = (docs.join(members, "doc_id").select("node", "family", "blocks", "text").mapInArrow(_full_sets(words), "node long, family long, blocks int, shingles binary"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    paired = (sets.withColumn("block", block).withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .select("node", "family", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "shingles"))
    links = staged(paired.groupBy("family", "low", "high").applyInArrow(_confirm(percent), "a long, b long"), "links")
    ends = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    groups = connected_components(ends, links, new_work_dir(spark, "group"))

    heads = heads.select("node", "head").join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    smallest = heads.where("component is not null").groupBy("group").agg(F.min("head").alias("smallest"))
    label = heads.join(smallest, "group", "left").select(F.col("node").alias("digest"), F.coalesce("smallest", "head").alias("label"))
    return (signed.select("doc_id", "text_hash", "n_shingles", "digest").join(label, "digest", "left")
            .select("doc_id", "text_hash", "n_shingles", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("label")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id`` long, ``text`` string).

    Documents are linked when ``100 * shared >= percent * united`` distinct shingles of ``words`` words.
    ``component_id`` is the smallest id of the group; ``kept`` marks the document that has it.
    """
    return _judged_rows(docs, words, percent).drop("text_hash")


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each near-duplicate group; rows without an id stay."""
    gone = _judged_rows(docs, words, percent).where("not kept").select(F.col("doc_id").alias("gone_id"), "text_hash").distinct()
    same = (docs["doc_id"].cast("long") == gone["gone_id"]) & (F.xxhash64(docs["text"].cast("string")) == gone["text_hash"])
    return docs.join(gone, same, "left_anti").dropDuplicates(docs.columns)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, percent=85)
