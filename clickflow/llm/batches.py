"""Apply a Python function to every row of a DataFrame in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Rows handed back to Spark at a time, so that few results are held at once.
ROWS = 256


def map_rows(df: DataFrame, make: Callable[[], Callable[..., tuple]], fields: dict[str, tuple[str, pa.DataType]]) -> DataFrame:
    """The first column of ``df``, followed by what a function gives for the other columns.

    ``make`` is called once in each task and returns the function, which takes a row's values after
    the first and returns a tuple. ``fields`` names its values, each with Spark's and Arrow's type.
    """
    first = df.columns[0]
    types = [t for _, t in fields.values()]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                results = [function(*row) for row in zip(*[c.to_pylist() for c in part.columns[1:]], strict=True)]
                columns = [pa.array(c, t) for c, t in zip(zip(*results, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=[first, *fields])

    made = T.StructType.fromDDL(", ".join(f"`{name}` {t}" for name, (t, _) in fields.items()))
    return df.mapInArrow(apply, T.StructType([df.schema[first], *made]))
