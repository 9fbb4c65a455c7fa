"""Approximate nearest neighbours by the order in which vectors see a few pivots.

A vector is represented by its nearest pivots, nearest first. Each pivot has
an inverted file of the vectors that list it, with its place in their lists.
A query reads the files of its own nearest pivots and so gets the footrule
distance between its list and those of all vectors: the sum of how far each
pivot has moved. Vectors with the nearest lists are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import read_table
from clickflow.llm.vectors import Block, best_first, search_blocks, usable_vectors

PIVOTS = 128
#: Pivots in the list of a vector.
LISTED = 64
#: Part of the vectors that is compared exactly, those with the nearest lists.
#: Measured on unit vectors without clusters, in 64 dimensions: recall 0.98 with a tenth of 51,000.
COMPARED = 0.25


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """At most ``pivots`` different vectors, picked by a hash of their ids from a sample eight times as large."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(8 * pivots).collect()
    found = dict.fromkeys(tuple(row["vector"]) for row in sample)
    return np.array(list(found)[:pivots])


def pivot_lists(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector the numbers of its nearest pivots, nearest first."""
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T  # less the vector's own square, which changes no order
    return np.argsort(distance, axis=1, kind="stable")[:, :LISTED]


def inverted_files(ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray) -> Block:
    """The block's vectors and, pivot after pivot, who lists it (``members``) at which ``places``."""
    lists = pivot_lists(vectors, pivots)
    order = np.argsort(lists, axis=None, kind="stable")
    members, places = np.divmod(order, lists.shape[1])
    ends = np.cumsum(np.bincount(lists.ravel(), minlength=len(pivots)))
    return {
        "ids": ids,
        "vectors": vectors,
        "ends": ends.astype(np.int64),
        "members": members.astype(np.int32),
        "places": places.astype(np.int32),
    }


def nearest_in_block(
    block: Block, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, best: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and distances of its nearest vectors among those with the nearest lists."""
    ids, vectors, ends = block["ids"], block["vectors"], block["ends"]
    compared = min(len(ids), max(int(COMPARED * len(ids)), 50 * best))
    for query_id, query, listed in zip(query_ids, queries, pivot_lists(queries, pivots), strict=True):
        # a pivot that both lists hold lowers the footrule distance by twice this much
        shared = np.zeros(len(ids), dtype=np.int64)
        for place, pivot in enumerate(listed):
            file = slice(ends[pivot - 1] if pivot else 0, ends[pivot])
            shared[block["members"][file]] += len(listed) - np.maximum(block["places"][file], place)
        # equally near lists are all compared
        near = np.flatnonzero((shared >= np.partition(shared, -compared)[-compared]) & (ids != query_id))
        distance = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        top = best_first(ids[near], distance, best)
        yield query_id, ids[near][top], distance[top]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the nearest vectors found for each query, by Euclidean distance.

    ``vectors`` and ``queries`` are (id, vector of doubles), all of one length. A query isn't matched
    with vectors that have its own id. Repeated vectors are matches of their own; ties go to the
    smaller id. Every vector is indexed; only the pivots come from a sample. Without vectors or
    queries the result is empty.
    """
    pivots = choose_pivots(vectors)
    if not len(pivots):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    integer, double = np.dtype(np.int32), np.dtype(np.float64)
    return search_blocks(
        vectors,
        queries,
        lambda ids, block: inverted_files(ids, block, pivots),
        {"ids": np.dtype(np.int64), "vectors": double, "ends": np.dtype(np.int64), "members": integer, "places": integer},
        lambda block, ids, asked: nearest_in_block(block, ids, asked, pivots, best),
        best,
        "double",
        lambda score: score.asc(),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings found for each whose id is divisible by 100; zero vectors take no part."""
    rows = usable_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    rows = rows.where(F.exists("vector", lambda x: x != 0))
    return nearest_neighbours(rows, rows.where("id % 100 = 0"))
