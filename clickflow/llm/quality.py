"""Score the quality of texts with supervised subword embeddings.

A text is the mean of learned vectors of its words, of the character n-grams
inside them and of the distances at which a word comes again, followed by a
softmax over the two labels. All of them share a table of hashed buckets, so
the model has a fixed size. It is trained with stochastic gradient descent in
numpy.

For scoring, the output layer is applied to the table once. A text's logit is
then the mean of one number for each of its features.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.batches import map_rows
from clickflow.llm.hashing import SPACE, mix, pieces, word_hashes
from clickflow.llm.tables import read_table

BUCKET_BITS = 17
#: Lengths of the character n-grams in bytes, each with a factor that spreads them over the buckets.
GRAM_FACTORS = {3: 0x9E3779B1, 4: 0x85EBCA6B}
#: A word that equals the one this many words before is a feature of its own, whatever the word. Without these
#: features, texts of one word over and over look good, as no unseen word has a vector.
REPEAT_DISTANCES = (1, 2, 3)
#: Every text is filled up with so many features without weight: a few words alone don't decide.
BLANK_FEATURES = 30
DIMENSIONS = 8
EPOCHS = 8
RATE = 0.5

#: Labelled texts that a model is trained on at most, chosen by a hash of their ids.
TRAINING_ROWS = 4_000

#: Texts scored at least this high pass.
THRESHOLD = 0.3


def text_features(text: str) -> Iterator[np.ndarray]:
    """Buckets of the features of ``text``, piece by piece; a character n-gram holds a blank at its ends only."""
    data = text.encode()
    words = word_hashes(data)
    repeats = [np.count_nonzero(words[d:] == words[:-d]) for d in REPEAT_DISTANCES]
    for whole in (words, mix(np.repeat(np.array(REPEAT_DISTANCES, dtype=np.uint64), repeats))):
        yield (whole >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    for piece in pieces(data):
        padded = np.full(len(piece) + 2, 32, dtype=np.uint32)
        padded[1:-1] = piece
        blank = SPACE[padded]
        padded[blank] = 32
        gram, inside = (padded[:-1] << np.uint32(8)) | padded[1:], np.ones(len(padded) - 1, dtype=bool)
        for n, factor in GRAM_FACTORS.items():
            gram = (gram[:-1] << np.uint32(8)) | padded[n - 1 :]
            inside = inside[:-1] & ~blank[n - 2 : -1]
            yield ((gram[inside] * np.uint32(factor)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


class QualityModel(NamedTuple):
    """Logit of label 1 = ``bias`` + the mean of ``weights`` over a text's features."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Probability of label 1; that of a text without features depends on ``bias`` alone."""
        total, n = 0.0, BLANK_FEATURES
        for features in text_features(text):
            total, n = total + float(self.weights[features].sum()), n + len(features)
        return float(1 / (1 + np.exp(-self.bias - total / n)))


def train(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], seed: int = 7) -> QualityModel:
    """Fit the embeddings; a text is given as its buckets and their shares of all its features.

    Without texts of both labels there is nothing to tell apart: every score is then the share of
    label 1, or one half if there are no texts.
    """
    ones = sum(labels)
    if ones in (0, len(labels)):
        share = (ones + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(1 << BUCKET_BITS), float(np.log(share / (1 - share))))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS))
    output, bias = np.zeros((DIMENSIONS, 2)), np.zeros(2)
    steps = EPOCHS * len(labels)
    for step, i in enumerate(np.concatenate([random.permutation(len(labels)) for _ in range(EPOCHS)])):
        buckets, shares = texts[i]
        rate = RATE * (1 - step / steps)
        mean = shares @ vectors[buckets]
        logits = mean @ output + bias
        error = np.exp(logits - logits.max())
        error /= error.sum()
        error[labels[i]] -= 1
        back = output @ error
        output -= rate * np.outer(mean, error)
        bias -= rate * error
        # scaled by the number of features: each of them then moves as if it stood alone
        vectors[buckets] -= rate * np.outer(shares * len(buckets), back) / np.sqrt(len(buckets))
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def train_on_tables(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most ``rows`` labelled texts.

    ``labels`` has doc_id and quality (0 or 1); rows with a null in them, and labels without a text
    in ``docs``, are left out. Labels, and texts where ids repeat, are chosen by hash. Features are made in the tasks; the driver gets a bucket list of
    bounded length for each of the chosen texts.
    """
    chosen = (
        labels.where("doc_id is not null and quality in (0, 1)")
        .select("doc_id", "quality")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "quality")
        .limit(rows)
    )
    # at most ``rows`` pairs of numbers
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")

    def counter():
        def count(text, quality):
            features = np.concatenate([*text_features(text)])
            buckets, counts = np.unique(features, return_counts=True)
            shares = counts / (len(features) + BLANK_FEATURES)
            return quality, buckets.astype("<i4").tobytes(), shares.astype("<f4").tobytes()

        return count

    fields = {"quality": ("int", pa.int32()), "buckets": ("binary", pa.binary()), "shares": ("binary", pa.binary())}
    counted = map_rows(texts.select("doc_id", "text", "quality"), counter, fields)
    # one text for each label, even where ids repeat
    one = F.min_by(F.struct("buckets", "shares"), F.xxhash64("buckets")).alias("one")
    found = sorted(counted.where(F.length("buckets") > 0).groupBy("doc_id", "quality").agg(one).select("doc_id", "quality", "one.*").collect())
    # views of what was collected: the driver holds it once
    samples = [(np.frombuffer(row["buckets"], dtype="<i4"), np.frombuffer(row["shares"], dtype="<f4")) for row in found]
    return train(samples, [row["quality"] for row in found])


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ``score``) for each row of ``docs``; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.bias))

    def scorer():
        held = QualityModel(*shared.value)
        return lambda text: (held.score(text),)

    return map_rows(
        docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")), scorer, {"score": ("double", pa.float64())}
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: a fifth of all ids, by their checksum. Never true for null."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and verdict of every document, by a model that has not seen the held-out ones."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_quality(docs, train_on_tables(docs, labels))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
