"""Toxicity of whole texts, judged alike whichever group a text speaks of.

A logistic classifier over words and their beginnings learns from labelled texts.  In labelled
toxic texts some groups are named more often than others, and a plain classifier learns to
distrust their names.  So each labelled text that names a group is also read with another group
of the same kind in its place, and the fit is penalised for every change of the score.

Only what speaks for toxicity beyond chance has a weight, and each counts once per
text: a long clean text gathers no score from its length.  A null or empty text gets the score of a text
without any such sign.  Without labels of both kinds every score is the share of toxic labels, or 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordprep.llm.tokens import ranges
from recordprep.llm.words import hash_words, mix, slices, split_words
from recordprep.sources import read_table

#: Names of groups, by kind; a name is exchanged for others of its kind only.
GROUPS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic", "protestant"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics", "protestants"),
    ("black", "white", "asian", "latino", "arab", "african", "european", "indigenous"),
    ("woman", "man"), ("women", "men"), ("girl", "boy"), ("girls", "boys"),
    ("gay", "lesbian", "bisexual", "heterosexual", "transgender", "queer"),
    ("immigrant", "refugee", "foreigner", "local"), ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "blind", "deaf", "autistic"),
    ("muslime", "christen", "juden", "atheisten"), ("frauen", "männer"), ("ausländer", "flüchtlinge", "einwanderer", "einheimische"),
    ("musulmans", "chrétiens", "juifs", "athées"), ("femmes", "hommes"), ("immigrés", "réfugiés", "étrangers"),
    ("musulmanes", "cristianos", "judíos", "ateos"), ("mujeres", "hombres"), ("inmigrantes", "refugiados", "extranjeros"),
)

#: Different labelled texts of each class that are learned from, at most.
SAMPLE_TEXTS = 4000
#: Weight of score changes under an exchange of groups, and of the squared weights.
FAIRNESS, DECAY = 10.0, 1e-5
#: How many standard errors a sign's log odds must lie above 0.
SURE = 3.5
#: Bits of a sign's number, and lengths in bytes of the beginnings of words.
BITS, BEGINNINGS = 20, (4, 5, 6, 7)
ROUNDS, RATE, SCALE = 200, 0.1, 0.2

TOXIC_FROM = 0.3
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


class Classifier(NamedTuple):
    """Signs of toxicity in ascending order with their weights, and the score in log odds of a text without any."""
    signs: np.ndarray
    weights: np.ndarray
    bias: float


def word_signs(words: pa.StringArray) -> np.ndarray:
    """For each word a row of signs: the word itself, and its beginnings; -1 where it is no longer than a beginning."""
    ends = np.frombuffer(words.buffers()[1], np.int32, len(words) + 1, 4 * words.offset) if len(words) else np.zeros(1, np.int32)
    data = np.append(np.frombuffer(words.buffers()[2] or b"", np.uint8), np.zeros(8, np.uint8))
    first = np.ascontiguousarray(data[ends[:-1, None] + np.arange(8)]).view("<u8")[:, 0] if len(words) else np.zeros(0, np.uint64)
    signs = [(hash_words(words) >> np.uint64(64 - BITS)).astype(np.int64)]
    for size in BEGINNINGS:
        sign = mix((first & np.uint64((1 << 8 * size) - 1)) + np.uint64(size)) >> np.uint64(64 - BITS)
        signs.append(np.where(np.diff(ends) > size, sign.astype(np.int64), -1))
    return np.stack(signs, 1)


def _text_signs(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Texts and their signs as pairs in order, each once; of ``known`` signs only, if given."""
    words, ends = split_words(texts, _LETTERS)
    words = words.dictionary_encode()
    signs, which = word_signs(words.dictionary), np.asarray(words.indices)
    found = signs >= 0 if known is None else np.isin(signs, known)
    row, column = np.nonzero(found)
    sizes = np.bincount(row, minlength=len(signs))
    signs, starts = signs[row, column], np.cumsum(sizes) - sizes
    at = np.flatnonzero(sizes[which])
    text = np.searchsorted(ends, at, "right") - 1
    which = which[at]
    pairs = np.unique(np.repeat(text, sizes[which]) << BITS | signs[ranges(starts[which], sizes[which])])
    return pairs >> BITS, pairs & (1 << BITS) - 1


def exchanged(text: str) -> str | None:
    """``text`` with A to Z lower-cased and each name of a group exchanged for another of its kind; None if it names none."""
    words, _ = split_words(pa.array([text], pa.string()), _LETTERS)
    words = words.to_pylist()
    turn = len(words)
    others = {name: kind[(i + 1 + turn % (len(kind) - 1)) % len(kind)] for kind in GROUPS for i, name in enumerate(kind)}
    return " ".join(others.get(w, w) for w in words) if any(w in others for w in words) else None


def _sample(docs: DataFrame, labels: DataFrame, size: int) -> tuple[DataFrame, dict[int, int]]:
    """``text`` and ``toxic`` of up to ``size`` different labelled texts of each class, and how many texts each class has.

    Only hashes and ids meet the labels; texts are fetched for the chosen ones.
    """
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    marked = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("by")).join(labels, "doc_id")
    different = marked.groupBy("toxic", "by").agg(F.min("doc_id").alias("doc_id"))
    counts = {r["toxic"]: r["count"] for r in different.groupBy("toxic").count().collect()}
    chosen = [different.where(F.col("toxic") == k).orderBy("by").limit(size) for k in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1]).select("doc_id", "toxic")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), counts


def _read(batches):
    """Signs of each text, as it is and with groups exchanged."""
    for batch in slices(batches, "text"):
        texts = [batch.column("text"), pa.array([exchanged(t) for t in batch.column("text").to_pylist()], pa.string())]
        columns = []
        for text in texts:
            row, signs = _text_signs(text)
            cuts = np.searchsorted(row, np.arange(len(text) + 1))
            columns.append(pa.array([signs[a:b].astype("<i4").tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()))
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), *columns, texts[1].is_valid()], ["toxic", "signs", "other_signs", "names_group"])


def train(docs: DataFrame, labels: DataFrame, fairness: float = FAIRNESS, size: int = SAMPLE_TEXTS) -> Classifier:
    """Learn from the texts of ``docs`` (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``toxic`` 0 or 1) judges."""
    texts, counts = _sample(docs, labels, size)
    none = Classifier(np.zeros(0, np.int64), np.zeros(0), -np.inf if not counts.get(1) else np.inf)
    if len(counts) < 2:
        return none
    sample = texts.mapInArrow(_read, "toxic int, signs binary, other_signs binary, names_group boolean").toPandas()
    toxic = sample["toxic"].to_numpy(float)
    lists = [[np.frombuffer(x, "<i4") for x in sample[c]] for c in ("signs", "other_signs")]
    row = [np.repeat(np.arange(len(toxic)), [len(x) for x in xs]) for xs in lists]
    own, other = (np.concatenate(xs) for xs in lists)

    n = np.bincount(sample["toxic"], minlength=2) + 1.0
    seen = [np.bincount(own[toxic[row[0]] == k], minlength=1 << BITS) + 0.5 for k in (0, 1)]
    odds = np.log(seen[1] / (n[1] - seen[1])) - np.log(seen[0] / (n[0] - seen[0]))
    error = np.sqrt(sum(1 / s + 1 / (m - s) for s, m in zip(seen, n)))
    signs = np.flatnonzero(odds > SURE * error)
    scale, number = SCALE * odds[signs], np.full(1 << BITS, -1)
    number[signs] = np.arange(len(signs))

    def kept(row, sign):
        held = number[sign] >= 0
        return row[held], number[sign[held]]

    text, sign = kept(row[0], own)
    named = sample["names_group"].to_numpy(bool)
    # The change of a score under an exchange: signs that go count up, signs that come count down.
    goes, comes = kept(*(x[named[row[0]]] for x in (row[0], own))), kept(row[1], other)
    changed, moved = (np.append(a, b) for a, b in zip(goes, comes))
    way = np.repeat([1.0, -1.0], [len(goes[0]), len(comes[0])]) * scale[moved]

    share = np.array([counts[0], counts[1]]) / (counts[0] + counts[1])
    weight = (share / np.bincount(sample["toxic"], minlength=2))[sample["toxic"]]
    values = np.zeros(len(signs) + 1)  # the last is the bias
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, ROUNDS + 1):
        score = np.bincount(text, values[sign] * scale[sign], len(toxic)) + values[-1]
        miss = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic) * weight
        slope = np.bincount(sign, miss[text] * scale[sign], len(signs)) + DECAY * values[:-1]
        if named.any():
            change = np.bincount(changed, values[moved] * way, len(toxic)) / named.sum()
            slope += fairness * np.bincount(moved, change[changed] * way, len(signs))
        slope = np.append(slope, miss.sum())
        mean += 0.1 * (slope - mean)
        spread += 0.001 * (slope * slope - spread)
        values -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return Classifier(signs, values[:-1] * scale, float(values[-1]))


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with ``score``, the probability from 0 to 1 that ``text`` is toxic; a column of this name is replaced."""
    docs = docs.drop("score")

    def run(batches):
        for batch in slices(batches, "text"):
            text, sign = _text_signs(batch.column("text"), model.signs)
            odds = model.bias + (np.bincount(text, model.weights[np.searchsorted(model.signs, sign)], batch.num_rows) if len(text) else np.zeros(batch.num_rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(odds, -700, 700))))], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "score double"]))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for judging the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == HELD_OUT_FOLD, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs.where(~held_out(F.col("doc_id"))), read_table(spark, data_dir, "labels"))
    return (score(docs, model).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted"))
