"""Whiten vectors: turn them onto their main directions, with variance one along each and no covariance.

The directions come from the different vectors only, so copies carry no extra
weight. Tasks gather the mean and the centred products of their own vectors,
and two such summaries are merged exactly, so that no large numbers cancel.
The covariance matrix has as many rows as a vector has components. Its largest
eigenvalues are found on the driver (see :mod:`clickflow.llm.eigen`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.eigen import largest_pairs
from clickflow.sources.sinks import new_output_dir

COMPONENTS = 16
#: Directions with a smaller part of the variance than this hold rounding errors only.
LEAST_SHARE = 1e-12
#: Summaries that reach the driver.
MERGED = 16


class Moments(NamedTuple):
    """Number of vectors, sum of each component, and sums of products of the centred components."""

    n: int
    sums: np.ndarray
    products: np.ndarray


def moments(vectors: np.ndarray) -> Moments:
    """Summary of the rows of ``vectors``; whole numbers are centred without rounding."""
    n, sums = len(vectors), vectors.sum(axis=0)
    centred = (n * vectors - sums) / n
    return Moments(n, sums, centred.T @ centred)


def merge(a: Moments, b: Moments) -> Moments:
    """Summary of both sets of vectors together."""
    # as Python numbers: products of sums may exceed 64 bits
    apart = (a.sums.astype(object) * b.n - b.sums.astype(object) * a.n) / (a.n * b.n)
    apart = apart.astype(np.float64)
    return Moments(a.n + b.n, a.sums + b.sums, a.products + b.products + np.outer(apart, apart) * (a.n * b.n / (a.n + b.n)))


def gather_moments(rows: DataFrame, change: Callable[[np.ndarray], np.ndarray] = lambda vectors: vectors) -> Moments | None:
    """Moments of the column ``vector`` after ``change``, merged in tasks; None without rows."""

    def packed(found: list[Moments]) -> Iterator[pa.RecordBatch]:
        if found:
            m = reduce(merge, found)
            columns = [pa.array([m.n]), pa.array([m.sums.tobytes()]), pa.array([m.products.tobytes()]), pa.array([m.sums.dtype.str])]
            yield pa.RecordBatch.from_arrays(columns, names=["n", "sums", "products", "kind"])

    def unpacked(n: int, sums: bytes, products: bytes, kind: str) -> Moments:
        total = np.frombuffer(sums, dtype=kind)
        return Moments(n, total, np.frombuffer(products).reshape(len(total), -1))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (b.column(0).flatten().to_numpy().reshape(b.num_rows, -1) for b in batches if b.num_rows)
        total = None
        for own in (moments(change(m)) for m in matrices):
            total = merge(total, own) if total else own
        yield from packed([total] if total else [])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed([unpacked(*row.values()) for b in batches for row in b.to_pylist()])

    schema = "n long, sums binary, products binary, kind string"
    merged = rows.select("vector").mapInArrow(summarise, schema).repartition(MERGED).mapInArrow(combine, schema)
    parts = [unpacked(*row) for row in merged.collect()]
    return reduce(merge, parts) if parts else None


class Whitening(NamedTuple):
    """How to whiten a vector: subtract the mean, then multiply by ``axes``.

    ``n`` and ``sums`` belong to the different vectors that it was fitted to, ``explained`` is each
    component's share of the variance. ``error`` is the largest entry by which the covariance of
    these vectors, whitened, differs from the identity.
    """

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    error: float

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return ((self.n * vectors - self.sums) / self.n) @ self.axes


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to the different values of the column ``vector`` (arrays of longs of one length).

    There are fewer components if the vectors are shorter or vary in fewer directions, and none at all
    if they are all equal. Without vectors the result is None.
    """
    spark = vectors.sparkSession
    path = new_output_dir(spark, "whitening-vectors")
    vectors.select("vector").distinct().write.parquet(path)
    different = spark.read.parquet(path)
    found = gather_moments(different)
    if found is None:
        return None
    covariance = found.products / found.n
    variance = float(np.trace(covariance))
    values, directions = largest_pairs(covariance, components)
    kept = values > LEAST_SHARE * variance
    fitted = Whitening(found.n, found.sums, directions[:, kept] / np.sqrt(values[kept]), values[kept] / (variance or 1.0), 0.0)
    if not kept.any():
        return fitted
    check = gather_moments(different, fitted)
    return fitted._replace(error=float(np.abs(check.products / check.n - np.eye(kept.sum())).max()))


def squared_deviations(vectors: np.ndarray, fitted: Whitening) -> list[int]:
    """Exact squared distance of each vector from the mean, times ``n`` squared."""
    apart = fitted.n * vectors - fitted.sums
    if float(np.abs(apart).max(initial=0)) ** 2 * apart.shape[1] >= 2**62:
        apart = apart.astype(object)
    return (apart * apart).sum(axis=1).tolist()


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """(id, deviation, whitened) for ``vectors`` (id, vector); ``whitened`` has one double for each component.

    ``deviation`` is that of :func:`squared_deviations`; the job fails if one exceeds 64 bits.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(fitted)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                matrix = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
                turned, apart = shared.value(matrix), pa.array(squared_deviations(matrix, shared.value), pa.int64())
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * turned.shape[1]
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(turned.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), apart, lists], names=["id", "deviation", "whitened"])

    return vectors.select("id", "vector").mapInArrow(turn, "id long, deviation long, whitened array<double>")


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each row of ``vectors`` (id, vector of longs) and each component, numbered from 1.

    Columns: id, component, ``n`` different vectors, ``deviation``, ``whitened``, ``explained`` and
    ``identity_error``, see :class:`Whitening` and :func:`whiten`. Repeated rows each get their own. Without vectors, or if all are equal, there are no rows.
    """
    fitted = fit_whitening(vectors, components)
    if fitted is None:
        schema = "id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return vectors.sparkSession.createDataFrame([], schema)
    explained = F.lit(fitted.explained.tolist()).cast("array<double>")
    parts = whiten(vectors, fitted).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return parts.select(
        "id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(fitted.error).alias("identity_error"),
    )
