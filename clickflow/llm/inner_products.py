"""Exact search for the largest inner products, with most products never computed.

Vectors are taken in the order of falling length. An inner product is at most
the product of the two lengths, so once that is below the score of a query's
last match, the query is done. Before that, vectors are rotated so that their
first coordinates carry most of their length. A partial sum over these, plus
the lengths of what remains (Cauchy-Schwarz), bounds the product from above,
and only products whose bound reaches the last match are computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import read_table
from clickflow.llm.vectors import Block, best_first, search_blocks, usable_vectors

#: The longest vectors: they give the rotation, and every query a first bound for its last match.
SEEDS = 1_024
#: Part of the coordinates in the partial sum.
LEADING = 0.5
#: Vectors compared at a time.
STEP = 1_024
#: Above this, sums of products may be inexact in double precision and are taken in integers.
EXACT = float(1 << 52)


def by_length(ids: np.ndarray, vectors: np.ndarray) -> Block:
    """A block's vectors, longest first."""
    order = np.argsort(-np.linalg.norm(vectors.astype(np.float64), axis=1), kind="stable")
    return {"ids": ids[order], "vectors": vectors[order]}


def _products(queries: np.ndarray, vectors: np.ndarray, bound: float) -> np.ndarray:
    """Inner products as 64-bit integers; those beyond 64 bits wrap around as Spark's do."""
    if bound < EXACT:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def largest_in_block(
    block: Block, query_ids: np.ndarray, queries: np.ndarray, seed_ids: np.ndarray, seeds: np.ndarray, best: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of those matches in the block that can be among its best."""
    ids, vectors = block["ids"], block["vectors"]
    rotation = np.linalg.svd(seeds.astype(np.float64), full_matrices=True)[2].T
    split = max(1, int(LEADING * vectors.shape[1]))
    turned, turned_queries = vectors @ rotation, queries @ rotation
    lengths, query_lengths = np.linalg.norm(turned, axis=1), np.linalg.norm(turned_queries, axis=1)
    rest, query_rest = np.linalg.norm(turned[:, split:], axis=1), np.linalg.norm(turned_queries[:, split:], axis=1)
    longest = query_lengths.max() * max(lengths.max(), np.linalg.norm(seeds.astype(np.float64), axis=1).max())

    first = _products(queries, seeds, longest).astype(np.float64)
    first[query_ids[:, None] == seed_ids] = -np.inf
    last = np.partition(first, -best, axis=1)[:, -best] if len(seeds) >= best else np.full(len(queries), -np.inf)
    found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)) for _ in query_ids]
    for start in range(0, len(ids), STEP):
        step = slice(start, start + STEP)
        # rounding must not rule out a match
        slack = 1e-9 * (query_lengths * lengths[start] + 1)
        open_ = np.flatnonzero(query_lengths * lengths[start] + slack >= last)
        if not len(open_):
            break
        bound = turned_queries[open_, :split] @ turned[step, :split].T + np.outer(query_rest[open_], rest[step])
        possible = (bound + slack[open_, None] >= last[open_, None]) & (query_ids[open_, None] != ids[step])
        columns = np.flatnonzero(possible.any(axis=0))
        if not len(columns):
            continue
        scores = _products(queries[open_], vectors[step][columns], longest)
        for row, query in enumerate(open_):
            hits = np.flatnonzero(possible[row, columns] & (scores[row] >= last[query]))
            if not len(hits):
                continue
            all_ids = np.concatenate([found[query][0], ids[step][columns[hits]]])
            all_scores = np.concatenate([found[query][1], scores[row, hits]])
            top = best_first(all_ids, -all_scores, best)
            found[query] = all_ids[top], all_scores[top]
            if len(top) == best:
                last[query] = max(last[query], all_scores[top[-1]])
    for query_id, (match_ids, scores) in zip(query_ids, found, strict=True):
        yield query_id, match_ids, scores


def largest_products(vectors: DataFrame, queries: DataFrame, best: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the vectors with the largest inner products with each query.

    ``vectors`` and ``queries`` are (id, vector of longs), all of one length. A query isn't matched
    with vectors that have its own id. Repeated vectors are matches of their own; ties go to the
    smaller id. Without vectors or queries the result is empty.
    """
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    longest = vectors.orderBy(F.desc(squares), "id").limit(SEEDS).collect()
    if not longest:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    seed_ids, seeds = np.array([r["id"] for r in longest]), np.array([r["vector"] for r in longest])
    return search_blocks(
        vectors,
        queries,
        by_length,
        {"ids": np.dtype(np.int64), "vectors": np.dtype(np.int64)},
        lambda block, ids, asked: largest_in_block(block, ids, asked, seed_ids, seeds, best),
        best,
        "long",
        lambda score: score.desc(),
    )


def largest_embedding_products(spark: SparkSession, folder: str, scale: int = 64) -> DataFrame:
    """The 20 largest products for each embedding whose id is divisible by 20, on whole numbers of 1 / ``scale``."""
    rows = usable_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale)))
    return largest_products(rows, rows.where("id % 20 = 0"))
