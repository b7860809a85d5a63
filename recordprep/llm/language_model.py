"""Scoring texts with an interpolated modified Kneser-Ney model of three-word runs.

``train`` counts the corpus with ``word_pairs``; the counts stay on shared storage as
hash tables.  ``score`` maps these files into the memory of its workers, which
look up each distinct word, pair and run of a few megabytes of text at once, and never load the model whole.

The probability of a token after two others is its discounted count plus the mass that the
discounts freed, spread by its probability after the last one alone.  That comes in the same way from how many
different words precede the pair, and its freed mass is spread by how many precede the token; what
those counts' own discounts free is spread evenly over all known words and one unknown.
A null or empty text is a single boundary token.  Without training texts every
probability is 1.
"""

from __future__ import annotations

import functools
import mmap
import re
import shutil
import tempfile
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.llm.binary_files import read_binary
from recordprep.llm.hash_tables import find, top
from recordprep.llm.word_pairs import CONTEXT, COUNT, WORD, WORD_STATS, Shards, context_shards, count_pairs, heads, pair_keys, run_keys, run_shards, token_runs
from recordprep.llm.words import slices
from recordprep.sinks.storage import new_work_dir, path_exists
from recordprep.sources import read_table

HELD_OUT_FOLDS, HELD_OUT_FOLD = 7, 2
#: Bytes of text that are scored at once; several arrays have an entry for each token.
SCORED_BYTES = 8 << 20


class Model(NamedTuple):
    """Where the counts are, and the figures that hold for all of them."""
    runs: dict[int, str]
    contexts: dict[int, str]
    pairs: dict[int, str]
    words: dict[int, str]
    shards: Shards
    tokens: int
    distinct: int
    run_discounts: np.ndarray  # for runs seen once, twice and more often
    discounts: np.ndarray  # for pairs after one, two and more different words
    lower_discounts: np.ndarray
    predecessors: int
    freed: float  # of all predecessors, by the lower discounts


def _discounts(n: list[int]) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 1, 2 and more, from how many things occur 1 to 4 times."""
    if min(n) <= 0:
        return np.array([0.5, 0.75, 0.9])
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)], 0, (1, 2, 3))


def train(texts: DataFrame, path: str) -> Model:
    """Count the column ``text`` of ``texts`` into the new folder ``path``."""
    spark, shards = texts.sparkSession, count_pairs(texts.select(F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")), path)

    def files(kind: str, folder: str = "pairs") -> dict[int, str]:
        folder = f"{path}/{folder}/kind={kind}"
        found = spark.read.format("binaryFile").load(folder).select("path").collect() if path_exists(spark, folder) else []
        return {int(re.search(r"shard=(\d+)", x.path)[1]): x.path for x in found}

    def stats(folder: str, size: int) -> list[int]:
        """Sums over shards; each has one small file."""
        if not path_exists(spark, f"{path}/{folder}/kind=stats"):
            return [0] * size
        return sum(np.frombuffer(x.content, "<i8", size) for x in read_binary(spark, f"{path}/{folder}/kind=stats").collect()).tolist()

    words = dict(zip(WORD_STATS, stats("words", len(WORD_STATS))))
    lower = _discounts([words[f"before_{k}"] for k in (1, 2, 3, 4)])
    freed = float(lower @ [words["before_1"], words["before_2"], words["before_many"]])
    contexts = files("contexts") | {-1 - shard: file for shard, file in files("tables", "contexts").items()}
    few = stats("pairs", 8)
    return Model(files("runs"), contexts, files("pairs"), files("tables", "words"), shards, words["tokens"], words["words"], _discounts(few[:4]), _discounts(few[4:]), lower, words["before_all"], freed)


@functools.lru_cache(None)
def _mapped(uri: str) -> np.ndarray:
    """The bytes of a file, mapped into memory; one that is not on a mounted file system is copied to an unnamed file first."""
    def mapped(file) -> np.ndarray:  # without a file handle for each of very many tables
        return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ, trackfd=False), np.uint8)

    if urlparse(uri).scheme in ("", "file"):
        with open(unquote(urlparse(uri).path), "rb") as file:
            return mapped(file)
    store, name = pyarrow.fs.FileSystem.from_uri(uri)
    with store.open_input_stream(name) as source, tempfile.TemporaryFile() as copy:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return mapped(copy)


def _look_up(keys: np.ndarray, shards: np.ndarray, files: dict[int, str], usual: dict[str, int]) -> dict[str, np.ndarray]:
    """The fields of each key in the table of its shard, 0 where a key is unknown."""
    found = {name: np.zeros(len(keys), np.int64) for name in usual}
    order = np.argsort(shards)
    cuts = heads(shards[order]).tolist()
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        at = order[a:b]
        if (uri := files.get(int(shards[at[0]]))) is not None:
            for name, values in find(_mapped(uri), keys[at], usual).items():
                found[name][at] = values
    return found


def _judged(texts: pa.Array, model: Model) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Each token's number, what is known of the distinct ones, each token's probability, and where texts begin."""
    hashes, tokens, ends, first, middle, last, which, _ = token_runs(texts)
    word = _look_up(hashes, top(hashes, model.shards.bits), model.words, WORD)
    begins = heads(middle, last)
    pair = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(last))))
    before, after = middle[begins], last[begins]
    shards = run_shards(hashes[before], hashes[after], model.shards)
    n = _look_up(pair_keys(hashes[before], hashes[after]), shards, model.pairs, COUNT)["n"]
    context = pair_keys(hashes[first], hashes[middle])
    n_runs = _look_up(run_keys(context, hashes[last]), shards[pair], model.runs, COUNT)["n"]
    begun = _look_up(context, context_shards(context, hashes[middle], model.shards), model.contexts, CONTEXT)

    less = lambda count, discounts: np.maximum(count - np.append(0, discounts)[np.minimum(count, 3)], 0)
    lower = (less(word["before"], model.lower_discounts) + model.freed / (model.distinct + 1)) / model.predecessors if model.predecessors else np.ones(len(hashes))

    def chances(n, discounts, before, lower):
        freed = discounts[0] * before["once"] + discounts[1] * before["twice"] + discounts[2] * before["more"]
        return np.where(before["count"] > 0, (less(n, discounts) + freed * lower) / np.maximum(before["count"], 1), lower)

    after_one = chances(n, model.discounts, {name: values[before] for name, values in word.items()}, lower[after])
    chance = chances(n_runs, model.run_discounts, begun, after_one[pair])
    return tokens, word, chance[which], ends


def token_chances(texts: pa.Array, model: Model) -> np.ndarray:
    """The probability of each token of all texts, with the end of each text as a token."""
    return _judged(texts, model)[2]


def _scores(texts: pa.Array, model: Model) -> dict[str, np.ndarray]:
    tokens, word, chance, ends = _judged(texts, model)
    base = np.log10((word["seen"] + 1) / (model.tokens + model.distinct + 1))
    added = lambda values: np.add.reduceat(values, ends[:-1]) if len(tokens) else np.zeros(0)
    return {"n_tokens": np.diff(ends), "n_known": added((word["seen"] > 0)[tokens].astype(np.int64)), "base_score": added(base[tokens]), "score": added(np.log10(chance))}


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``n_tokens``, ``n_known``, ``base_score`` (single words, one added to each count) and ``score``, both
    log10 probabilities of the whole text; perplexity is ``10 ** (-score / n_tokens)``.  Columns of these names are replaced."""
    added = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    docs = docs.drop(*added)

    def run(batches):
        for batch in slices(batches, "text", SCORED_BYTES):
            found = _scores(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found.values())], [*batch.schema.names, *found])

    return docs.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), *(f"{c} {t}" for c, t in added.items())]))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for judging the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == HELD_OUT_FOLD, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents scored by a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs.where(~held_out(F.col("doc_id"))), new_work_dir(spark, "language-model"))
    return (score(docs, model).withColumn("held_out", held_out(F.col("doc_id"))).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
