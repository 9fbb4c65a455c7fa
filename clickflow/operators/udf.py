"""User code on Spark: batch functions, external commands, row and table functions, aggregates.

These are the slow path; the built-in jobs of this library never need them.
They exist so users can bring their own logic, and each keeps data in Arrow
batches rather than moving rows one at a time:

* :func:`map_batches` runs a function over Arrow record batches (``mapInArrow``).
* :func:`pipe_command` streams the lines of each partition through an external program.
* :func:`row_function` wraps a vectorised pandas function as a column function.
* :func:`table_function` wraps a Python class that yields many rows per input row.
* :func:`custom_aggregate` runs a mergeable aggregate in two levels: partial
  states inside each partition, then a merge per key, so a hot key never
  reaches one task as raw rows.
* :func:`fold_states` does the same for an :class:`Aggregate`, whose state may be any Python object
  that grows, such as a map.

Workers need pandas and pyarrow, and whatever modules the user's functions and
classes come from.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_batches(
    df: DataFrame, fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: T.StructType | str
) -> DataFrame:
    """Apply ``fn`` to every Arrow batch of every partition; ``fn`` may change the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield fn(batch)

    return df.mapInArrow(run, schema)


def pipe_command(df: DataFrame, column: str, command: Sequence[str], output: str = "line") -> DataFrame:
    """Stream the values of ``column``, one per line, through ``command``; one row per output line.

    The command runs on the executors, once per partition, and must exist
    there. A non-zero exit status fails the task and so the job. Null values
    are sent as empty lines; values must not contain line feeds. Output bytes
    that are not UTF-8 become replacement characters.
    """
    argv = list(command)
    schema = T.StructType([T.StructField(output, T.StringType(), True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import subprocess
        from itertools import islice
        from threading import Thread

        process = subprocess.Popen(argv, stdin=subprocess.PIPE, stdout=subprocess.PIPE)
        failed = []

        def feed() -> None:
            reading = True
            try:
                for batch in batches:
                    data = "".join(("" if v is None else v) + "\n" for v in batch.column(0).to_pylist())
                    try:
                        if reading:
                            process.stdin.write(data.encode("utf-8"))
                    except BrokenPipeError:  # the command has read enough
                        reading = False
            except Exception as error:
                failed.append(error)
                process.kill()
            finally:
                try:
                    process.stdin.close()
                except BrokenPipeError:
                    pass

        feeder = Thread(target=feed, daemon=True)
        feeder.start()
        while lines := [line.removesuffix(b"\n").decode("utf-8", errors="replace") for line in islice(process.stdout, 10_000)]:
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.string())], names=[output])
        feeder.join()
        if failed:
            raise failed[0]
        if status := process.wait():
            raise subprocess.CalledProcessError(status, argv)

    return df.select(F.col(column)).mapInArrow(run, schema)


def row_function(fn: Callable[[pd.Series], pd.Series], return_type: T.DataType | str) -> Callable[..., Column]:
    """A column function from a vectorised pandas function (Arrow batches, not rows)."""
    return F.pandas_udf(fn, returnType=return_type)


def contains_text(query: str) -> Callable[..., Column]:
    """A parameterised row function: does the text contain ``query`` (case-sensitive)?"""
    needle = str(query)

    def match(values: pd.Series) -> pd.Series:
        return values.str.contains(needle, regex=False)

    return row_function(match, T.BooleanType())


def table_function(handler: type, return_type: T.StructType | str):
    """A user-defined table function from a class with ``eval`` yielding tuples."""
    return F.udtf(handler, returnType=return_type, useArrow=True)


class OrderItems:
    """Yields one ``(position, category_id, product_id)`` row per item of an order.

    The two comma-separated lists are split with Java's rule (trailing empty
    items dropped) and paired by position; a longer list's extra items pair
    with null.
    """

    @staticmethod
    def _items(text):
        if text is None:
            return []
        if text == "":
            return [""]
        parts = text.split(",")
        while parts and parts[-1] == "":
            parts.pop()
        return parts

    def eval(self, category_ids, product_ids):
        cats = self._items(category_ids)
        prods = self._items(product_ids)
        for i in range(max(len(cats), len(prods))):
            yield (
                i + 1,
                cats[i] if i < len(cats) else None,
                prods[i] if i < len(prods) else None,
            )


ORDER_ITEMS_SCHEMA = "position int, category_id string, product_id string"


def custom_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    add: Callable[[pd.DataFrame], pd.DataFrame],
    merge: Callable[[pd.DataFrame], pd.DataFrame],
    finish: Callable[[pd.DataFrame], pd.DataFrame],
    state_schema: T.StructType | str,
    result_schema: T.StructType | str,
    merge_every: int = 16,
) -> DataFrame:
    """A user-defined mergeable aggregate per key of ``keys``.

    ``add(rows)`` turns a batch of input rows into states (one row per key),
    ``merge(states)`` combines states of equal keys, and ``finish(states)``
    turns the merged states of one key into result rows. Each partition
    emits at most one state per key; the shuffle moves states, not rows.
    """
    key_list = list(keys)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending: list[pd.DataFrame] = []
        for pdf in batches:
            if len(pdf):
                pending.append(add(pdf))
            if len(pending) >= merge_every:
                pending = [merge(pd.concat(pending, ignore_index=True))]
        if pending:
            yield merge(pd.concat(pending, ignore_index=True))

    def final(states: pd.DataFrame) -> pd.DataFrame:
        return finish(merge(states))

    states = df.mapInPandas(partial, state_schema)
    return states.groupBy(*key_list).applyInPandas(final, result_schema)


class Aggregate:
    """What a user-defined aggregate does. States are pickled between tasks; ``add`` and ``merge`` may change their first one."""

    def start(self) -> Any:
        """The state before any value."""
        raise NotImplementedError

    def add(self, state: Any, values: list) -> Any:
        """The state after some more values of a key, in no fixed order."""
        raise NotImplementedError

    def merge(self, state: Any, other: Any) -> Any:
        """The state for the values of both."""
        raise NotImplementedError

    def result(self, state: Any) -> tuple:
        """The values of the result columns."""
        raise NotImplementedError


#: States that a task holds before it hands them on, so that many keys need no more memory than few.
STATES_HELD = 100_000


def fold_states(df: DataFrame, key: str, value: str, aggregate: Aggregate, result_schema: str) -> DataFrame:
    """``aggregate`` over the column ``value`` for each ``key``: the key, then the columns of ``result_schema``.

    Each task folds its rows into one state per key, and only states are shuffled. They are merged one
    by one as they arrive, so a key's states are never held together.
    """
    key_type = f"`{key}` {df.schema[key].dataType.simpleString()}"
    result_type = T.StructType.fromDDL(f"{key_type}, {result_schema}")
    arrow_type = df.sparkSession.createDataFrame([], result_type).toArrow().schema

    def packed(states: dict) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(states), arrow_type.field(0).type), pa.array([pickle.dumps(s) for s in states.values()], pa.binary())], names=[key, "state"])

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict = {}
        for batch in batches:
            values: dict = {}
            for k, v in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                values.setdefault(k, []).append(v)
            for k, own in values.items():
                states[k] = aggregate.add(states[k] if k in states else aggregate.start(), own)
            if len(states) > STATES_HELD:
                yield packed(states)
                states = {}
        yield packed(states)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict = {}
        for batch in batches:
            for k, state in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                other = pickle.loads(state)
                states[k] = aggregate.merge(states[k], other) if k in states else other
        rows = [dict(zip(result_type.names, (k, *aggregate.result(s)), strict=True)) for k, s in states.items()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=arrow_type)

    states = df.select(key, value).mapInArrow(fold, f"{key_type}, state binary")
    return states.repartition(key).mapInArrow(combine, result_type)
