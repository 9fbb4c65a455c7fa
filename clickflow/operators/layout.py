"""Partition layout, file layout and reuse. None of these change the rows.

* :func:`compact` merges partitions without a shuffle (fewer, larger files);
  that also narrows the upstream stage, so an expensive upstream asks for the
  shuffling form.
* :func:`rebalance` spreads rows round-robin over n partitions (even files).
* :func:`colocate_by_key` puts equal keys in one partition (one file each).
* :func:`route_by_rule` computes a route id; :func:`partition_by_route` places
  rows by that id directly, and ``write.partitionBy`` gives one folder per route.
* :func:`tag_partition` labels rows with the partition that holds them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compact(df: DataFrame, n: int, parallel_upstream: bool = False) -> DataFrame:
    """At most ``n`` partitions, hence at most ``n`` output files.

    Without a shuffle by default: right when the upstream is cheap (re-writing
    a stored table). With ``parallel_upstream`` the rows are shuffled into
    ``n`` partitions instead, so an expensive upstream (parsing raw lines)
    still runs on every core and only the final write is narrowed.
    """
    return df.repartition(n) if parallel_upstream else df.coalesce(n)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Round-robin over ``n`` partitions: near-equal partition and file sizes."""
    return df.repartition(n)


def colocate_by_key(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Hash-partition on ``keys`` so equal keys share a partition (and a file)."""
    return df.repartition(n, *keys)


def route_by_rule(key: Column, m: int) -> Column:
    """0 for integer keys divisible by ``m`` (sign ignored), 1 for other integers, 0 for null."""
    return F.when(key.isNull(), F.lit(0)).when(key % F.lit(m) == F.lit(0), F.lit(0)).otherwise(F.lit(1))


def partition_by_route(df: DataFrame, n: int, route: Column) -> DataFrame:
    """Place each row in the partition numbered by ``route`` (0 <= route < n)."""
    return df.repartitionById(n, route)


def tag_partition(df: DataFrame, name: str = "partition_id") -> DataFrame:
    """Add the number of the partition holding each row."""
    return df.withColumn(name, F.spark_partition_id())
