"""Joins and set operations with key-value semantics.

Keys compare null-safely (a null key matches a null key), as in a keyed bag.
Note the difference between the three ways of subtracting:

* :func:`subtract_rows` keeps every left row, duplicates included, whose
  value never occurs on the right (one right row removes all equal left rows);
* ``DataFrame.subtract`` is a distinct set difference;
* ``DataFrame.exceptAll`` is a multiset difference.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.operators.ranking import with_position


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def inner_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join on ``keys`` (null matches null); repeated keys multiply."""
    l, r = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys])
    rest_l = [c for c in left.columns if c not in keys]
    rest_r = [c for c in right.columns if c not in keys]
    return l.join(r, cond, "inner").select(
        *[F.col(f"_l.{k}").alias(k) for k in keys],
        *[F.col(f"_l.{c}").alias(c) for c in rest_l],
        *[F.col(f"_r.{c}").alias(c) for c in rest_r],
    )


def cogroup(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_value: str,
    right_value: str,
    left_name: str = "left_values",
    right_name: str = "right_values",
    distinct: bool = False,
) -> DataFrame:
    """One row per key found on either side with both sides' values as sorted lists.

    A side without the key gives an empty list, never null. Null values are
    kept (wrapped in a struct while collected). With ``distinct`` each list
    holds distinct values, and duplicates are removed before the shuffle.
    """
    tagged = left.select(*keys, F.lit(0).alias("_side"), F.col(left_value).alias("_v")).unionByName(
        right.select(*keys, F.lit(1).alias("_side"), F.col(right_value).alias("_v"))
    )
    return cogroup_tagged(tagged, keys, "_side", "_v", (0, 1), (left_name, right_name), distinct)


def cogroup_tagged(
    tagged: DataFrame,
    keys: Sequence[str],
    side: str,
    value: str,
    sides: tuple,
    names: tuple[str, str],
    distinct: bool = False,
) -> DataFrame:
    """:func:`cogroup` over rows that already carry their side in column ``side``.

    Use it when both sides come from one input (one scan instead of a union
    of two); rows whose side is not in ``sides`` are ignored.
    """
    rows = tagged.where(F.col(side).isin(list(sides))).select(*keys, side, value)
    if distinct:
        rows = rows.distinct()

    def collect(tag, name: str) -> Column:
        items = F.collect_list(F.when(F.col(side) == F.lit(tag), F.struct(F.col(value).alias("v"))))
        return F.transform(F.array_sort(items), lambda s: s["v"]).alias(name)

    return rows.groupBy(*keys).agg(collect(sides[0], names[0]), collect(sides[1], names[1]))


def _renamed(table: DataFrame, on: Sequence[str]) -> tuple[list[Column], Column]:
    """The ``on`` columns of ``table`` under new names, and the null-safe condition that matches them."""
    return [table[c].alias(f"_on_{c}") for c in on], reduce(
        lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_on_{c}")) for c in on]
    )


def keep_matching(rows: DataFrame, keys: DataFrame, on: Sequence[str], small: bool = False) -> DataFrame:
    """Rows whose ``on`` columns occur in ``keys`` (left semi join; null matches null).

    Pass ``small=True`` only when ``keys`` has a proven size bound (a top-n, a
    literal list); otherwise the planner decides at run time from its size.
    """
    columns, matches = _renamed(keys, on)
    k = keys.select(*columns)
    return rows.join(F.broadcast(k) if small else k, matches, "left_semi")


def lookup_with_default(
    rows: DataFrame, table: DataFrame, on: Sequence[str], value: str, default, small: bool = False
) -> DataFrame:
    """Add ``value`` looked up in ``table`` by ``on`` (null matches null), or ``default`` where missing."""
    columns, matches = _renamed(table, on)
    t = table.select(*columns, F.col(value).alias("_looked_up"))
    joined = rows.join(F.broadcast(t) if small else t, matches, "left")
    return joined.select(*[c for c in rows.columns if c != value], F.coalesce("_looked_up", F.lit(default)).alias(value))


def zip_by_position(
    left: DataFrame,
    left_order: Sequence[Column | str],
    right: DataFrame,
    right_order: Sequence[Column | str],
    position: str = "position",
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th of ``right``; fails on unequal lengths."""
    a = with_position(left, left_order, "_pos_l")
    b = with_position(right, right_order, "_pos_r")
    joined = a.join(b, a["_pos_l"] == b["_pos_r"], "full_outer")
    pos = F.coalesce(F.col("_pos_l"), F.col("_pos_r"))
    check = F.when(
        F.col("_pos_l").isNull() | F.col("_pos_r").isNull(),
        F.raise_error(F.lit("zip_by_position: inputs differ in length")),
    )
    cols = [c for c in joined.columns if c not in ("_pos_l", "_pos_r")]
    return joined.select(F.coalesce(check.cast("long"), pos).alias(position), *cols)


def subtract_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left rows, duplicates kept, whose full value is absent from ``right``.

    The right side is reduced to distinct values first (map-side), so a hot
    value on the right costs one row; a hot value on the left is split by
    adaptive skew-join handling.
    """
    r = right.distinct()
    return left.join(r, _null_safe(left, r, left.columns), "left_anti")
