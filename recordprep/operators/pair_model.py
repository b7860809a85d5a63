"""Judging whether two registration lines describe the same person.

Features compare the two lines field by field after cleansing (exact
matches of name, birthday, nationality, sex, and an edit-distance
similarity of the names); a logistic regression from Spark ML, trained
distributedly, turns them into a score.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordprep.functions.dates import normalize_date
from recordprep.functions.records import field, split_fields
from recordprep.functions.text import capitalize_first, merge_names, strip_symbols
from recordprep.sources.lines import RECORD_FIELDS


PARSED = ["first", "last", "customer", "birthday", "nat", "sex", "n"]


def parsed_line(line: Column, prefix: str = "") -> list[Column]:
    """Cleansed comparison fields of one raw line, named :data:`PARSED` after ``prefix``."""
    parts = split_fields(line)
    f = {n: field(parts, i) for i, n in enumerate(RECORD_FIELDS)}
    first = F.lower(strip_symbols(capitalize_first(f["name"])))
    last = F.lower(strip_symbols(f["lastname"]))
    customer = F.lower(merge_names(strip_symbols(capitalize_first(f["name"])), strip_symbols(f["second_name"]),
                                   strip_symbols(f["lastname"])))
    return [
        first.alias(f"{prefix}first"), last.alias(f"{prefix}last"), customer.alias(f"{prefix}customer"),
        normalize_date(f["birthdate"]).alias(f"{prefix}birthday"),
        F.lower(strip_symbols(f["nationality"])).alias(f"{prefix}nat"),
        F.lower(strip_symbols(f["sex"])).alias(f"{prefix}sex"),
        F.size(parts).alias(f"{prefix}n"),
    ]


def _eq(a: str, b: str) -> Column:
    return F.coalesce((F.col(a) == F.col(b)).cast("double"), F.lit(0.0))


def _similarity(a: str, b: str) -> Column:
    longest = F.greatest(F.length(a), F.length(b))
    return F.when(longest > 0, 1.0 - F.levenshtein(a, b) / longest).otherwise(F.lit(1.0))


FEATURES = ["same_line", "same_first", "same_last", "same_customer", "same_birthday", "same_nat",
            "same_sex", "name_sim", "last_sim", "both_dated"]


def pair_features(pairs: DataFrame) -> DataFrame:
    """Feature columns for rows holding ``line_a``, ``line_b`` and their parsed fields.

    The parsed fields are the :data:`PARSED` columns prefixed ``a_`` and
    ``b_``; parsing each line once where it is stored, rather than twice per
    pair here, keeps every generated stage small and the work per pair a
    handful of comparisons.
    """
    return pairs.select(
        "*",
        (F.col("line_a") == F.col("line_b")).cast("double").alias("same_line"),
        _eq("a_first", "b_first").alias("same_first"),
        _eq("a_last", "b_last").alias("same_last"),
        _eq("a_customer", "b_customer").alias("same_customer"),
        _eq("a_birthday", "b_birthday").alias("same_birthday"),
        _eq("a_nat", "b_nat").alias("same_nat"),
        _eq("a_sex", "b_sex").alias("same_sex"),
        _similarity("a_customer", "b_customer").alias("name_sim"),
        _similarity("a_last", "b_last").alias("last_sim"),
        (F.col("a_birthday").isNotNull() & F.col("b_birthday").isNotNull()).cast("double").alias("both_dated"),
    )


def fit_pair_model(train: DataFrame, label: str = "label"):
    """Logistic regression over :data:`FEATURES`; returns the fitted model."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, maxIter=100, regParam=0.001)
    return assembler, lr.fit(assembler.transform(train))


def score_pairs(assembler, model, pairs: DataFrame) -> DataFrame:
    """Adds ``score``, the model's probability that the pair is one person."""
    scored = model.transform(assembler.transform(pairs))
    return scored.withColumn("score", vector_to_array("probability")[1])
