"""Reproducible Bernoulli sampling keyed by row identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 53


def uniform_from_keys(keys: list[str], seed: int) -> Column:
    """A value in [0, 1) derived from the row's key columns and the seed.

    Unlike ``DataFrame.sample`` it does not depend on how the input is
    partitioned, so the same seed and rows always give the same sample.
    """
    h = F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(_SCALE)).cast("double") / F.lit(float(_SCALE))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, keys: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(uniform_from_keys(keys, seed) < F.lit(fraction))
