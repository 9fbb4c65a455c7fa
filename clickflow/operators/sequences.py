"""Neighbouring rows inside ordered groups, safe for very large groups.

``lead`` over ``Window.partitionBy(key)`` sends a whole group to one task. A
log can hold one group (a crawler session, say) with a large share of all
rows, so :func:`with_next` can cut each group into *splits*: a column that
never decreases along the group's order, such as a time prefix. The successor
of a row is then found in two levels:

1. inside its (group, split) by a window, which bounds the work per task by the
   size of one split;
2. for the last row of a split, the first row of the group's next non-empty
   split: the first and last rows of every split (at most two per split) are
   ordered by (split, position in split) in a second, small window per group.

The rows that have their neighbours in their split and the linked others are
concatenated; no join is needed. Both parts read the same hash exchange on
(group, split).

:func:`with_last` looks the other way and further: it gives each row the latest
value seen in its group so far, such as the last click before a payment. A split
then hands on one value, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    split: Column | None = None,
    prefix: str = "next_",
    previous: bool = False,
) -> DataFrame:
    """Add ``<prefix><c>`` for each ``c`` in ``carry``: its value on the following row.

    Rows are ordered within a group of ``keys`` by ``order`` (ascending), then by
    ``carry`` so equal positions are ordered the same way at both levels.
    ``has_next`` is false (and the next values null) on a group's last row.
    With ``previous`` there is also ``has_previous``, false on a group's first row.
    ``split`` must be non-decreasing along that order.
    """
    keys, order, carry = list(keys), list(order), list(carry)
    tie = order + [c for c in carry if c not in order]
    names = [f"{prefix}{c}" for c in carry]
    if split is None:
        w = Window.partitionBy(*keys).orderBy(*tie)
        linked = df.select(
            "*",
            *[F.lead(c).over(w).alias(n) for c, n in zip(carry, names)],
            F.lead(F.lit(1)).over(w).isNotNull().alias("has_next"),
            F.lag(F.lit(1)).over(w).isNotNull().alias("has_previous"),
        )
        return linked if previous else linked.drop("has_previous")

    staged = df.withColumn("_split", split).repartition(*keys, "_split")
    w = Window.partitionBy(*keys, "_split").orderBy(*tie)
    inner = staged.select(
        "*",
        *[F.lead(c).over(w).alias(f"_in_{n}") for c, n in zip(carry, names)],
        F.lead(F.lit(1)).over(w).isNull().alias("_last"),
        F.row_number().over(w).alias("_pos"),
    )
    edge = F.col("_last") | (F.col("_pos") == F.lit(1))
    across = Window.partitionBy(*keys).orderBy("_split", "_pos")
    outer = edge if previous else F.col("_last")
    body = inner.where(~outer).select(
        *[F.col(c) for c in df.columns],
        *[F.col(f"_in_{n}").alias(n) for n in names],
        F.lit(True).alias("has_next"),
        F.lit(True).alias("has_previous"),
    )
    following = {n: F.lead(c).over(across) for c, n in zip(carry, names)}
    if previous:  # a first row that isn't the last is followed within its split
        following = {n: F.when(F.col("_last"), c).otherwise(F.col(f"_in_{n}")) for n, c in following.items()}
    tail = (
        inner.where(edge)
        .select(
            *[F.col(c) for c in df.columns],
            *[c.alias(n) for n, c in following.items()],
            F.lead(F.lit(1)).over(across).isNotNull().alias("has_next"),
            F.lag(F.lit(1)).over(across).isNotNull().alias("has_previous"),
            "_last",
            "_pos",
        )
        .where(outer)
        .drop("_last", "_pos")
    )
    both = body.unionByName(tail)
    return both if previous else both.drop("has_previous")


def with_last(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: str, split: Column, name: str) -> DataFrame:
    """Add ``name``: the latest ``value`` that isn't null, on the row itself or before it in its group.

    Rows are ordered within a group of ``keys`` by ``order``, along which ``split`` must not decrease.
    One window per (group, split) finds the values inside a split. The last value of each split is then
    carried to the later ones, where the rows before the first value of their own take it. Rows with
    a null key get only values of their own split.
    """
    keys, order = list(keys), [F.col(c) if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(*keys, "_split").orderBy(*order)
    seen = df.withColumn("_split", split).repartition(*keys, "_split").select(
        "*", F.last(value, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_seen"), F.lead(F.lit(1)).over(w).isNull().alias("_ends")
    )
    earlier = Window.partitionBy(*keys).orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    carried = seen.where("_ends").select(*keys, "_split", F.last("_seen", ignorenulls=True).over(earlier).alias("_carried"))
    joined = seen.join(carried.where(F.col("_carried").isNotNull()), [*keys, "_split"], "left")
    return joined.select(*df.columns, F.coalesce("_seen", "_carried").alias(name))


def consecutive_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    split: Column | None = None,
    names: tuple[str, str] = ("from_value", "to_value"),
) -> DataFrame:
    """Each row paired with the next in its group: m rows give m - 1 pairs."""
    nxt = with_next(df, keys, order, [column], split)
    return nxt.where("has_next").select(
        *[F.col(k) for k in keys], F.col(column).alias(names[0]), F.col(f"next_{column}").alias(names[1])
    )
