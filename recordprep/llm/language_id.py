"""Language of whole documents by a byte convolutional network.

The driver trains the network on a bounded sample of labelled texts; the
executors apply it to every window of every text, so a long document is judged by
all of it.  A document's probabilities are the mean over its windows, weighted by their bytes.

A text that is null or has no letter is ``und`` with score 0.  If there is nothing to learn from, all are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordprep.llm import byte_network
from recordprep.llm.byte_network import WINDOW
from recordprep.llm.staging import free_name
from recordprep.llm.words import slices, text_bytes
from recordprep.sources import read_table

#: Texts of each language that are learned from, and characters of each, from a place that varies with the text.
SAMPLE_TEXTS, SAMPLE_CHARS = 1500, 256
#: Parts in which each language's texts are ranked first.
RANKED_PARTS = 64
#: Share of documents that are held back from training.
HELD_OUT_FOLDS = 5

UNKNOWN = "und"


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for judging the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(False))


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts cut into windows: their bytes, how many are text, and how many windows stand before each text."""
    data, bounds = text_bytes(texts)
    count = -(-np.diff(bounds) // WINDOW)
    first = np.append(0, np.cumsum(count))
    of = np.repeat(np.arange(len(count)), count)
    begin = bounds[:-1][of] + (np.arange(len(of)) - first[of]) * WINDOW
    size = np.minimum(WINDOW, bounds[1:][of] - begin)
    places = begin[:, None] + np.arange(WINDOW)
    windows = np.append(data, np.zeros(WINDOW, np.uint8))[places]
    windows[np.arange(WINDOW) >= size[:, None]] = 0
    return windows, size, first


def train_language_model(labelled: DataFrame) -> tuple[list[str], byte_network.Network | None]:
    """Languages and network learned from ``labelled`` (``text``, ``lang``), from ``SAMPLE_TEXTS`` different texts of each language."""
    place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.lit(1), F.length("text") - SAMPLE_CHARS)).cast("int") + 1
    chosen, part = Window.partitionBy("lang").orderBy("by"), F.pmod("by", F.lit(RANKED_PARTS))
    sample = (labelled.select("lang", "text").where("lang is not null").where(F.col("text").rlike(r"\p{L}"))
              .select("lang", F.xxhash64("text").alias("by"), F.substring("text", place, F.lit(SAMPLE_CHARS)).alias("text")).distinct()
              # most texts of a language go before those that are left meet in one task
              .withColumn("n", F.row_number().over(Window.partitionBy("lang", part).orderBy("by"))).where(F.col("n") <= SAMPLE_TEXTS)
              .withColumn("n", F.row_number().over(chosen)).where(F.col("n") <= SAMPLE_TEXTS).orderBy("lang", "n").toPandas())
    languages = sorted(set(sample["lang"]))
    if not languages:
        return [], None
    windows, _, first = _windows(pa.array(sample["text"], pa.string()))
    labels = np.searchsorted(languages, sample["lang"].to_numpy(str))
    return languages, byte_network.train(windows, np.repeat(labels, np.diff(first)), len(languages))


def identify_languages(docs: DataFrame, model: tuple[list[str], byte_network.Network | None]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, judged by the column ``text`` alone; columns of these names are replaced."""
    languages, network = model
    docs = docs.drop("lang_pred", "score")

    def judge(batches):
        for batch in slices(batches, "text", 2 << 20):
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            windows, size, first = _windows(batch.column("text"))
            if network is not None and len(windows):
                sums = np.cumsum(np.pad(byte_network.predict(network, windows) * size[:, None].astype(float), ((1, 0), (0, 0))), axis=0)
                sums = np.diff(sums[first], axis=0)
                share = sums / np.maximum(sums.sum(1, keepdims=True), 1e-9)
                lettered = np.asarray(batch.columns[-1])
                names = [languages[i] if ok else UNKNOWN for i, ok in zip(share.argmax(1), lettered)]
                scores = np.where(lettered, share.max(1).clip(0, 1), 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names[:-1], "lang_pred", "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "lang_pred string, score double"])
    return docs.withColumn(free_name(docs, "lettered"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(judge, schema)


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in a language; those without a letter go.  Without labels to learn from, all others stay."""
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    if model[1] is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = F.struct(*docs.columns).alias("document")
    return identify_languages(docs.select(own, "text"), model).where(F.col("lang_pred") != UNKNOWN).select("document.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
