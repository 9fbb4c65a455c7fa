"""Search many query vectors against many vectors, block by block.

Both sides are packed into blocks of a fixed number of vectors, and every
block of queries meets every block of vectors once. A task holds one pair of
blocks, whatever the sizes of the tables, and hands on only the best matches
that each query has in the block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 1_024

#: Arrays of one block by name; ``ids`` and ``vectors`` (one row each) are always there.
Block = dict[str, np.ndarray]


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """(id, vector of doubles) and the columns ``others`` of the vectors that can be compared.

    Null and empty vectors and those with a null or non-finite component are left out, as are null
    ids. Vectors of different lengths can't be compared, so they are an error.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), *others)
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", finite))
    shortest, longest = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if shortest != longest:
        raise ValueError(f"the vectors in {vector_col} have {shortest} to {longest} components")
    return rows


def as_matrix(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """The ids and vectors of Arrow batches with the columns id and vector."""
    ids = np.concatenate([b.column(0).to_numpy() for b in batches])
    return ids, np.concatenate([b.column(1).flatten().to_numpy() for b in batches]).reshape(len(ids), -1)


def _pack(rows: DataFrame, blocks: int, build: Callable[[np.ndarray, np.ndarray], Block], fields: list[str]) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := [b for b in batches if b.num_rows]:
            block = build(*as_matrix(held))
            columns = [pa.array([block[f].tobytes()], pa.binary()) for f in fields]
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), *columns], names=["block", *fields])

    return rows.repartition(blocks).mapInArrow(pack, ", ".join(["block int", *[f"{f} binary" for f in fields]]))


def search_blocks(
    rows: DataFrame,
    queries: DataFrame,
    build: Callable[[np.ndarray, np.ndarray], Block],
    types: dict[str, np.dtype],
    match: Callable[[Block, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray, np.ndarray]]],
    best: int,
    score_type: str,
    order: Callable[[Column], Column],
) -> DataFrame:
    """The ``best`` matches of each query: (query_id, rank, vec_id, score), ties to the smaller vec_id.

    ``rows`` and ``queries`` are (id, vector). ``build`` makes the searchable form of a block, whose
    arrays have the given ``types``. ``match`` takes it with the ids and vectors of a block of queries
    and yields (query id, ids, scores) for each. ``order`` sorts scores, best first. Queries that
    agree in id and vector are searched once.
    """
    queries = queries.distinct()
    blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))
    indexed = _pack(rows, blocks, build, list(types))
    asked = _pack(queries, query_blocks, lambda ids, vectors: {"q_ids": ids, "q_vectors": vectors}, ["q_ids", "q_vectors"])
    vector_type = np.dtype(np.int64) if queries.schema["vector"].dataType.simpleString() == "array<bigint>" else np.dtype(np.float64)
    score = pa.int64() if score_type == "long" else pa.float64()

    everywhere = asked.select("q_ids", "q_vectors", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    pairs = indexed.join(everywhere, "block").select(*types, "q_ids", "q_vectors").repartition(blocks * query_blocks)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (row for batch in batches for row in batch.to_pylist()):
            block = {f: np.frombuffer(pair[f], dtype=t) for f, t in types.items()}
            ids = np.frombuffer(pair["q_ids"], dtype=np.int64)
            vectors = np.frombuffer(pair["q_vectors"], dtype=vector_type).reshape(len(ids), -1)
            block["vectors"] = block["vectors"].reshape(-1, vectors.shape[1])
            found = list(match(block, ids, vectors))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([np.full(len(i), q, dtype=np.int64) for q, i, _ in found])),
                    pa.array(np.concatenate([i for _, i, _ in found]), pa.int64()),
                    pa.array(np.concatenate([s for _, _, s in found]), score),
                ],
                names=["query_id", "vec_id", "score"],
            )

    matches = pairs.mapInArrow(search, f"query_id long, vec_id long, score {score_type}")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order(F.col("score")), "vec_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")


def best_first(ids: np.ndarray, keys: np.ndarray, best: int) -> np.ndarray:
    """Places of the ``best`` smallest ``keys`` in order, ties to the smaller id."""
    if len(keys) > best:
        near = np.flatnonzero(keys <= np.partition(keys, best - 1)[best - 1])
    else:
        near = np.arange(len(keys))
    return near[np.lexsort((ids[near], keys[near]))[:best]]
