"""Spelling variants: rare words that are one letter away from a much more frequent one.

All texts' words are counted first; the rest works on the vocabulary.  An error lies in one half of a word, so
the other half is exactly alike.  Each word therefore meets those that share its first half, and those that share its
last half, in shards of limited size; a half that very many words share is spread over several shards, and all of
its words are searched in each.  In a shard a bidirectional FM-index finds the words one error away without comparing
pairs.

Words are runs of ASCII letters and the characters from À to ÿ, with only A to Z lower-cased.  Null and empty texts have none.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordprep.llm.staging import staged
from recordprep.llm.two_way_index import TwoWayIndex
from recordprep.llm.words import slices, text_bytes

#: Shortest words that are grouped, in characters; least occurrences; and how much more frequent a form has to be.
SHORTEST, LEAST, TIMES = 7, 2, 10
#: Words of a shard, and words that are searched at once.
SHARD_WORDS, SEARCHED = 25_000, 10_000

_ASCII_LETTERS = np.zeros(256, bool)
_ASCII_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes with A to Z lower-cased, where each text begins, and where each run of letters begins and ends."""
    data, bounds = text_bytes(texts)
    latin = data == 0xC3  # with the byte behind it, one of the characters from À to ÿ
    inside = _ASCII_LETTERS[data] | latin
    inside[1:] |= latin[:-1]
    first, last, filled = inside.copy(), inside.copy(), bounds[:-1] < bounds[1:]
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    heads, tails = bounds[:-1][filled], bounds[1:][filled] - 1  # no run goes on in the next text
    first[heads], last[tails] = inside[heads], inside[tails]
    return _LOWER[data], bounds, np.flatnonzero(first), np.flatnonzero(last) + 1


def _count(batches):
    """Long enough words of each slice of texts, with their number."""
    for batch in slices(batches, "text"):
        data, _, begins, ends = letter_runs(batch.column("text"))
        before = np.append(0, np.cumsum(data & 0xC0 != 0x80))  # characters
        long = before[ends] - before[begins] >= SHORTEST
        begins, ends = begins[long], ends[long]
        inside = np.zeros(len(data) + 1, np.int8)
        inside[begins] = 1
        np.subtract.at(inside, ends, 1)
        data = data[np.cumsum(inside[:-1]).astype(bool)]
        offsets = np.append(0, np.cumsum(ends - begins)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data)))
        counts = pc.value_counts(words)
        yield pa.RecordBatch.from_arrays([counts.field("values"), counts.field("counts")], ["word", "n"])


def vocabulary(texts: DataFrame) -> DataFrame:
    """The words of the column ``text`` with at least ``SHORTEST`` characters and ``LEAST`` occurrences (``n``)."""
    return texts.select("text").mapInArrow(_count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST)


def _halves(word: Column) -> Column:
    """The exact halves by which a word can be found, and whether it searches there itself.

    A word with an inserted or deleted letter has its middle elsewhere, so each word can be found by halves of two lengths.
    """
    size, turned = F.length(word), F.reverse(word)
    first, last = F.floor(size / 2), F.ceil(size / 2)
    half = lambda side, text, length, own: F.struct(F.concat(F.lit(side), F.substr(text, F.lit(1), length.cast("int"))).alias("half"), (length == own).alias("asks"))
    return F.array(*[half("<", word, F.floor((size + d) / 2), first) for d in (-1, 1)],
                   *[half(">", turned, F.ceil((size + d) / 2), last) for d in (-1, 1)])


def _search(table: pa.Table) -> pa.Table:
    """Pairs of an asked word and a word of the shard one error away from it."""
    rows = table.to_pydict()
    found = {"word": [], "near": [], "near_n": []}
    for side in "<>":
        own = [(w, n, held, asks) for w, n, h, held, asks in zip(rows["word"], rows["n"], rows["half"], rows["held"], rows["asks"]) if h[0] == side]
        known, asked = {w: n for w, n, held, _ in own if held}, sorted({w for w, _, _, asks in own if asks})
        index = TwoWayIndex(list(known), asked)
        for i in range(0, len(asked), SEARCHED):
            some = asked[i:i + SEARCHED]
            size = np.array([len(w) for w in some])
            which, near = index.near(some, size // 2 if side == "<" else size - size // 2, side == ">")
            for w, other in zip((some[j] for j in which.tolist()), near):
                # a word that shares the first half too is found by that one
                if side == "<" or w[:len(w) // 2] != other[:len(w) // 2]:
                    found["word"].append(w), found["near"].append(other), found["near_n"].append(known[other])
    return pa.table(found, pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())]))


def near_words(words: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``; each once) that differ by one inserted, deleted or replaced character, in both directions."""
    halves = words.select("word", "n", F.explode(_halves(F.col("word"))).alias("h")).select("word", "n", "h.*")
    crowded = (halves.groupBy("half").agg(F.count(F.lit(1)).alias("members")).where(F.col("members") > shard_words)
               .select("half", F.ceil(F.col("members") / shard_words).cast("int").alias("parts")))
    shards = max(1, math.ceil(4 * words.count() / shard_words))
    spread = halves.join(crowded, "half", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    # a word stands in one part of its half, and is searched in all
    parts = spread.withColumn("own", own).withColumn("part", F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("own"))))
    placed = parts.select("word", "n", "half", "asks", (F.col("part") == F.col("own")).alias("held"), F.pmod(F.xxhash64("half", "part"), F.lit(shards)).alias("shard"))
    return placed.groupBy("shard").applyInArrow(_search, "word string, near string, near_n bigint")


def _roots(forms: DataFrame, most: int) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each round follows chains twice as far.

    Each form is ``TIMES`` as frequent as the word before it, which limits the length of chains.
    """
    roots, length, reach = forms.select("word", F.col("form").alias("root")), math.log(max(most / LEAST, 1), TIMES), 1
    while reach < length:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = staged(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")
        reach *= 2
    return roots


def spelling_variants(texts: DataFrame) -> DataFrame:
    """The words of the column ``text`` with what they are variants of.

    ``word`` and ``n``, its occurrences; ``n_near``, how many words are one character away; ``form``, the most frequent of these
    (the first in order of code points, if several), if it is ``TIMES`` as frequent, and ``form_n``, its occurrences; ``root``, the last in the chain of forms.
    """
    words = staged(vocabulary(texts), "vocabulary")
    pairs = near_words(words)
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), F.col("near")))
    near = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = F.col("best.near_n") >= TIMES * F.col("n")
    judged = staged(words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
                                                            F.when(is_form, F.col("best.near_n")).alias("form_n")), "spelling-forms")
    forms = judged.where("form is not null")
    roots = _roots(forms, forms.agg(F.max("form_n")).first()[0] or 0)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
