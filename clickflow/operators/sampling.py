"""Seeded sampling.

Spark draws per partition, so the same seed and input give the same rows only
for the same input layout; what is promised is the distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def sample_bernoulli(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``, at most once."""
    return df.sample(withReplacement=False, fraction=float(fraction), seed=seed)


def sample_poisson(df: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Each row appears a Poisson(``fraction``) number of times."""
    return df.sample(withReplacement=True, fraction=float(fraction), seed=seed)
