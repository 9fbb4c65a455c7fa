"""Keyed and global aggregates, including two-level (per bucket, then overall) forms.

All of these are declarative ``groupBy``/``agg`` plans, so Spark aggregates
partially inside each map task before the shuffle: a hot key costs one row
per task, not one row per occurrence.

Some results depend on how rows are grouped into buckets (a per-bucket
maximum, a starting value added once per bucket). A DataFrame's partitions are
not a stable notion, so those operators take an explicit ``bucket`` column,
for example the source file of a log line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_by_expr(df: DataFrame, key: Column, key_name: str, values: Sequence[str], name: str = "rows") -> DataFrame:
    """Gather whole rows under a computed key, as a sorted list of structs per key.

    The list of one key is held by one task; use it for bounded groups only.
    """
    item = F.struct(*[F.col(v) for v in values])
    return df.groupBy(key.alias(key_name)).agg(F.array_sort(F.collect_list(item)).alias(name))


def group_by_key(df: DataFrame, keys: Sequence[str], value: str, name: str = "values") -> DataFrame:
    """Values per key as a sorted list, duplicates and nulls kept."""
    items = F.collect_list(F.struct(F.col(value).alias("v")))
    return df.groupBy(*keys).agg(F.transform(F.array_sort(items), lambda s: s["v"]).alias(name))


def fold_by_key(
    df: DataFrame, keys: Sequence[str], value: str, zero: int = 0, name: str | None = None, bucket: Column | str | None = None
) -> DataFrame:
    """Keyed sum starting from ``zero``: once per key or, with ``bucket``, once per key and bucket.

    Without values a key's sum is its start. A bucket without rows of a key adds nothing to it.
    """
    total = F.coalesce(F.sum(value), F.lit(0)) + F.lit(zero)
    if bucket is None:
        return df.groupBy(*keys).agg(total.alias(name or value))
    partials = df.groupBy(*keys, _c(bucket).alias("_bucket")).agg(total.alias("_partial"))
    return partials.groupBy(*keys).agg(F.sum("_partial").alias(name or value))


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], value: Column | str, bucket: Column | str, zero: int, name: str
) -> DataFrame:
    """Per key, the sum over buckets of the bucket's maximum, each raised to at least ``zero``."""
    per_bucket = df.groupBy(*keys, _c(bucket).alias("_bucket")).agg(
        F.greatest(F.max(_c(value)), F.lit(zero)).alias("_peak")
    )
    return per_bucket.groupBy(*keys).agg(F.sum("_peak").alias(name))


def mean_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value: Column | str,
    truncate: bool = False,
    names: tuple[str, str, str] = ("sum", "count", "mean"),
) -> DataFrame:
    """Sum, count and mean per key; ``truncate`` divides as integers, then widens."""
    s, c, m = names
    out = df.groupBy(*keys).agg(F.sum(_c(value)).alias(s), F.count(_c(value)).alias(c))
    if truncate:
        mean = F.expr(f"`{s}` div `{c}`").cast("double")
    else:
        mean = F.col(s).cast("double") / F.col(c)
    return out.withColumn(m, mean)


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; values are ignored."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def reduce_all(df: DataFrame, value: Column | str, name: str) -> DataFrame:
    """Global sum; null on empty input, as in SQL."""
    return df.agg(F.sum(_c(value)).alias(name))


def aggregate_all(df: DataFrame, value: Column | str, bucket: Column | str, zero: int, name: str) -> DataFrame:
    """Two-level total: each bucket's partial is ``zero + sum``, then ``zero + sum(partials)``.

    Every bucket present in ``df`` contributes ``zero``, even if its values are
    all null; supply rows for buckets that must count although they are empty.
    """
    per_bucket = df.groupBy(_c(bucket).alias("_bucket")).agg(
        (F.lit(zero) + F.coalesce(F.sum(_c(value)), F.lit(0))).alias("_partial")
    )
    return per_bucket.agg((F.lit(zero) + F.coalesce(F.sum("_partial"), F.lit(0))).cast("long").alias(name))


def bucket_arrays(
    df: DataFrame, bucket: str, order: str, value: str, name: str = "values"
) -> DataFrame:
    """One array per bucket holding ``value`` in ``order``; empty buckets have no row."""
    items = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))
    return df.groupBy(bucket).agg(F.transform(items, lambda s: s["v"]).alias(name))


def bucket_max(df: DataFrame, bucket: str, value: str, name: str) -> DataFrame:
    """Maximum of each bucket; empty buckets have no row."""
    return df.groupBy(bucket).agg(F.max(value).alias(name))


def observed(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named aggregate ``metrics`` gathered during the next action on the result.

    Metrics are read from the returned ``Observation`` after that action. They
    are collected in the stage that runs the action, so retried tasks do not
    count twice.
    """
    obs = Observation(name)
    return df.observe(obs, *[expr.alias(k) for k, expr in metrics.items()]), obs


def count_pivot(df: DataFrame, keys: Sequence[str], kind: str, kinds: Sequence[str], suffix: str = "") -> DataFrame:
    """Counts by key and kind, widened to one column per kind, zero-filled."""
    wide = df.groupBy(*keys).pivot(kind, list(kinds)).count().fillna(0, subset=list(kinds))
    return wide.select(*keys, *[F.col(k).cast("long").alias(f"{k}{suffix}") for k in kinds])
