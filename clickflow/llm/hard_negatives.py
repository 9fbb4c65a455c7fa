"""Find hard negatives: rows of other labels that are nearly as close to an anchor as its positives.

Closeness is the inner product of whole-number vectors. Candidates lie in a
Parquet table of blocks. A block holds rows of one label that are neighbours on
a Hilbert curve, and its zone map has the smallest and largest value of each
component. Interval arithmetic on it bounds all products of an anchor with the
block, so an anchor meets only the blocks whose bounds reach the scores it
looks for. What it looks for is a window of scores: at first from its fifth best
score in its own block upwards, then a part of the score of each positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.hilbert import fit_curve
from clickflow.llm.vectors import best_first
from clickflow.sources.sinks import new_output_dir

ROWS_PER_BLOCK = 4_096
#: Rows sorted by one task, zone maps on one page, and anchors that meet a page together.
ROWS_PER_PART = 65_536
ZONES_PER_PAGE = 4_096
ANCHORS_PER_CHUNK = 1_024
#: Rows that the Hilbert curve is fitted to at most. They decide how tight blocks are, not what is found.
SAMPLE = 1_024

LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
#: Above this, sums of products may be inexact in double precision and are taken in integers.
EXACT = float(1 << 52)

ANCHOR_FIELDS = "spot long, anchor_id long, label long, vector array<long>, scores array<long>"


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def _numbers(packed: bytes, width: int = 1) -> np.ndarray:
    found = np.frombuffer(packed, dtype=np.int64)
    return found if width == 1 else found.reshape(-1, width)


def products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of both; those beyond 64 bits wrap around as Spark's do."""
    a, b = anchors.astype(np.float64), vectors.astype(np.float64)
    if np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0) < EXACT:
        return (a @ b.T).astype(np.int64)
    return anchors @ vectors.T


def score_bounds(anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest product that each anchor can have with a vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0).astype(np.float64), np.minimum(anchors, 0).astype(np.float64)
    smallest, largest = up @ low.T + down @ high.T, up @ high.T + down @ low.T
    # rounding must not rule out a match
    slack = 1e-9 * (np.abs(smallest) + np.abs(largest) + 1)
    return smallest - slack, largest + slack


def write_blocks(rows: DataFrame) -> DataFrame:
    """Write (id, label, vector, anchor) as a table of blocks with zone maps, along the Hilbert curve, and read it."""
    spark = rows.sparkSession
    # at most SAMPLE rows
    sample = rows.select("vector").orderBy(F.xxhash64("id", "vector")).limit(SAMPLE).collect()
    curve = spark.sparkContext.broadcast(fit_curve(np.array([r["vector"] for r in sample])))
    parts = -(-rows.count() // ROWS_PER_PART)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                places = curve.value(_matrix(batch.column("vector"), batch.num_rows))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], names=[*batch.schema.names, "place"])

    fields = ["ids", "vectors", "anchors", "low", "high"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        ids, labels = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("id", "label"))
        vectors = np.concatenate([_matrix(b.column("vector"), b.num_rows) for b in held])
        anchors = np.concatenate([b.column("anchor").to_numpy(zero_copy_only=False) for b in held]).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], labels[1:] != labels[:-1]]))
        number = TaskContext.get().partitionId() << 32
        for start, end in zip(starts, [*starts[1:], len(labels)], strict=True):
            for at in range(start, end, ROWS_PER_BLOCK):
                part = slice(at, min(at + ROWS_PER_BLOCK, end))
                arrays = [ids[part], vectors[part], anchors[part], vectors[part].min(axis=0), vectors[part].max(axis=0)]
                columns = [pa.array([number]), pa.array([int(labels[at])]), *[pa.array([a.tobytes()], pa.binary()) for a in arrays]]
                yield pa.RecordBatch.from_arrays(columns, names=["block", "label", *fields])
                number += 1

    placed = rows.select("id", "label", "vector", "anchor").mapInArrow(
        place, "id long, label long, vector array<long>, anchor boolean, place long"
    )
    # the id parts rows at one place, so equal vectors fill as many blocks as they need
    order = ["label", "place", "id"]
    blocks = placed.repartitionByRange(parts, *order).sortWithinPartitions(*order).mapInArrow(
        pack, ", ".join(["block long, label long", *[f"{f} binary" for f in fields]])
    )
    path = new_output_dir(spark, "candidate-blocks")
    blocks.write.parquet(path)
    return spark.read.parquet(path)


def list_anchors(blocks: DataFrame, best: int) -> DataFrame:
    """ANCHOR_FIELDS of every anchor; ``scores`` is its ``best``-th score within its block, or the least number."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids, places = _numbers(row["ids"]), np.flatnonzero(_numbers(row["anchors"]))
            vectors = _numbers(row["vectors"]).reshape(len(ids), -1)
            for at in range(0, len(places), ANCHORS_PER_CHUNK):
                own = places[at : at + ANCHORS_PER_CHUNK]
                scores = products(vectors[own], vectors)
                scores[ids[own][:, None] == ids] = LEAST
                reached = np.partition(scores, -best, axis=1)[:, -best] if len(ids) >= best else np.full(len(own), LEAST)
                columns = [own + (row["block"] << 20), ids[own], np.full(len(own), row["label"]), list(vectors[own]), list(reached[:, None])]
                names = ["spot", "anchor_id", "label", "vector", "scores"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return blocks.select("block", "label", "ids", "vectors", "anchors").mapInArrow(find, ANCHOR_FIELDS)


def search_windows(
    blocks: DataFrame, anchors: DataFrame, same_label: bool, best: int, window: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
) -> DataFrame:
    """(spot, anchor_id, number, rank, vec_id, score): the ``best`` matches in each of the anchors' windows.

    ``window`` turns an anchor's ``scores`` into the smallest and largest score that each window
    takes in. Matches have the anchor's label or, if ``same_label`` is false, any other one.
    """
    zones, chunks = blocks.count(), -(-anchors.count() // ANCHORS_PER_CHUNK)
    pages = max(1, -(-zones // ZONES_PER_PAGE))
    zone = F.struct("block", "label", "low", "high")
    paged = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(pages)).alias("page")).agg(F.collect_list(zone).alias("zones"))
    packed = ["spots", "ids", "vectors", "counts", "scores"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            lengths = batch.column("scores").value_lengths().to_numpy()
            arrays = [batch.column("spot"), batch.column("anchor_id"), batch.column("vector").flatten(), lengths, batch.column("scores").flatten()]
            columns = [pa.array([np.asarray(a, dtype=np.int64).tobytes()], pa.binary()) for a in arrays]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([batch.column("label").to_numpy().tobytes()])], names=[*packed, "labels"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            spots, ids, counts, scores, labels = (_numbers(row[c]) for c in ("spots", "ids", "counts", "scores", "labels"))
            vectors = _numbers(row["vectors"]).reshape(len(ids), -1)
            low, high = (np.stack([_numbers(z[c]) for z in row["zones"]]) for c in ("low", "high"))
            smallest, largest = score_bounds(vectors, low, high)
            owner, (least, most) = np.repeat(np.arange(len(ids)), counts), window(scores)
            for at, z in enumerate(row["zones"]):
                open_ = (largest[owner, at] >= least) & (smallest[owner, at] <= most) & ((labels[owner] == z["label"]) == same_label)
                needed = np.zeros(len(ids), dtype=bool)
                needed[owner[open_]] = True
                if needed.any():
                    arrays = [spots[needed], ids[needed], vectors[needed], counts[needed], scores[needed[owner]]]
                    columns = [pa.array([z["block"]]), *[pa.array([a.tobytes()], pa.binary()) for a in arrays]]
                    yield pa.RecordBatch.from_arrays(columns, names=["block", *packed])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            spots, ids, counts, looked, vec_ids = (_numbers(row[c]) for c in ("spots", "ids", "counts", "scores", "block_ids"))
            scores = products(_numbers(row["vectors"]).reshape(len(ids), -1), _numbers(row["block_vectors"]).reshape(len(vec_ids), -1))
            (least, most), first = window(looked), np.cumsum(counts) - counts
            found = []
            for i, own in enumerate(scores):
                other = vec_ids != ids[i]
                for number in range(counts[i]):
                    hits = np.flatnonzero((own >= least[first[i] + number]) & (own <= most[first[i] + number]) & other)
                    top = hits[best_first(vec_ids[hits], ~own[hits], best)]
                    found.append((np.full(len(top), i), np.full(len(top), number), vec_ids[top], own[top]))
            at, numbers, matches, reached = (np.concatenate(c) for c in zip(*found, strict=True))
            columns = [spots[at], ids[at], numbers, matches, reached]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["spot", "anchor_id", "number", "vec_id", "score"])

    binary = ", ".join(f"{c} binary" for c in packed)
    chunked = anchors.repartition(max(1, chunks)).mapInArrow(pack, f"{binary}, labels binary")
    met = chunked.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).join(paged, "page")
    needed = met.select(*packed, "labels", "zones").mapInArrow(choose, f"block long, {binary}")
    # a given number of partitions, as the comparison takes far longer than these few bytes suggest
    parts = max(1, zones)
    contents = blocks.select("block", F.col("ids").alias("block_ids"), F.col("vectors").alias("block_vectors"))
    pairs = needed.repartition(parts, "block").join(contents.repartition(parts, "block"), "block")
    matches = pairs.select(*packed, "block_ids", "block_vectors").mapInArrow(
        compare, "spot long, anchor_id long, number long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("spot", "number").orderBy(F.desc("score"), "vec_id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= best)


def mine_hard_negatives(
    rows: DataFrame, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its best ``positives``.

    ``rows`` is (id, label, vector of longs, anchor), without nulls and with vectors of one length.
    Positives are other rows of the anchor's label with the highest scores. Negatives are rows of
    other labels that score between ``least_percent`` and ``most_percent`` of the positive, the
    highest first. Ties go to the smaller id; a row is never matched with its own id. Repeated rows
    are matches, and anchors, of their own. A positive without such negatives has no row.

    Columns: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    spark = rows.sparkSession
    if rows.isEmpty():
        schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return spark.createDataFrame([], schema)
    blocks = write_blocks(rows)
    path = new_output_dir(spark, "anchors")
    list_anchors(blocks, positives).write.parquet(path)
    anchors = spark.read.parquet(path)
    near = search_windows(blocks, anchors, True, positives, lambda reached: (reached, np.full(len(reached), MOST)))
    ordered = F.array_sort(F.collect_list(F.struct("rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))))
    path = new_output_dir(spark, "positives")
    near.groupBy("spot").agg(ordered.alias("positives")).write.parquet(path)
    found = spark.read.parquet(path)

    def below(score: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return -(-least_percent * score // 100), most_percent * score // 100

    asked = anchors.drop("scores").join(found.select("spot", F.col("positives.positive_score").alias("scores")), "spot")
    hard = search_windows(blocks, asked.select("spot", "anchor_id", "label", "vector", "scores"), False, negatives, below)
    each = found.select("spot", F.posexplode("positives").alias("number", "positive"))
    return hard.join(each.withColumn("number", F.col("number").cast("long")), ["spot", "number"]).select(
        "anchor_id", "positive.positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive.positive_score", F.col("score").alias("negative_score")
    )

