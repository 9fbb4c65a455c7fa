"""Sorting, top-k and positions.

* :func:`top_n_per_group` keeps the first n rows of each group. Spark plans it
  as a ``WindowGroupLimit`` on both sides of the shuffle, so each map task
  forwards at most n rows per group and a group never has to be sorted whole.
* :func:`top_rows` is a global top-k (``TakeOrderedAndProject``) with a rank.
* :func:`with_position` numbers every row of a total order 1..N without a
  single-partition window: rows are range-partitioned on the order (which
  splits even one hot key over many tasks), each row takes its index inside
  its partition, and a per-partition offset table (one row per partition, so
  its size is bounded by the partition count) is broadcast to add the rows of
  the earlier partitions. The range layout is checkpointed to the shared
  ``spark.checkpoint.dir`` first: range bounds come from a sample seeded per
  RDD, so two evaluations of the same plan may cut the data differently, and
  the sizes and the row indices must come from one fixed layout.

Ties must be broken by the caller: every ordering here should be total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.sources.sinks import ensure_checkpoint_dir

_INDEX_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int, rank: str = "rank"
) -> DataFrame:
    """At most ``n`` rows per group of ``keys``, ranked 1..n by ``order``; ties are cut."""
    w = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(n))


def top_rows(df: DataFrame, order: Sequence[Column | str], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``order`` with their 1-based ``rank`` (all rows if fewer)."""
    first = df.orderBy(*_cols(order)).limit(n)
    return first.withColumn(rank, F.row_number().over(Window.orderBy(*_cols(order))))


def take_n(df: DataFrame, order: Sequence[Column | str], n: int, position: str = "position") -> DataFrame:
    """The first ``n`` rows in dataset order; a DataFrame has none, so ``order`` states it."""
    return top_rows(df, order, n, position).withColumn(position, F.col(position).cast("long"))


def with_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based place of each row in the total ``order``.

    The result stays range-partitioned and sorted on ``order``, so writing it
    produces files that are in order. Unless ``partitions`` is given, there
    are as many ranges as shuffle partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = _cols(order)
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    tagged = ranged.withColumn("_mid", mid).select(
        *[F.col(c) for c in df.columns],
        F.shiftright("_mid", _INDEX_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1)).alias("_idx"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_idx") + F.lit(1)).alias(name)
    )
