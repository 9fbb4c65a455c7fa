"""Decide which texts to keep: fixed limits on counts, then a calibrated classifier.

Words are runs of anything but ASCII white space. A text fails the fixed rules
with fewer than MIN_WORDS words, or if more than MAX_REPEATED percent of its
words lie in a window of WINDOW words that the text holds twice or more.

The rest is judged by a logistic regression on hashed words, pairs of words and
character n-grams. It is trained on labelled texts with AdaGrad. Texts that it
has not seen then turn its scores into probabilities (Platt scaling), so that
the same limits fit every model.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.batches import map_rows
from clickflow.llm.hashing import SPACE, mix, pieces, word_hashes
from clickflow.llm.tables import read_table

MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED = 30
SYMBOLS = b"#*$%&|<>"

#: A text is bad below the first probability of being good, and good from the second on.
BAD_BELOW, GOOD_FROM = 0.3, 0.8

BUCKET_BITS = 18
#: Length of the character n-grams in bytes; blanks count as characters.
GRAM = 4
#: Every text is filled up with so many features without weight: a few words alone don't decide.
BLANK_FEATURES = 50
EPOCHS = 6
RATE = 1.0

#: Labelled texts that a model is trained on at most, chosen by hash. Every fifth of them only calibrates it.
TRAINING_ROWS = 4_000
CALIBRATE_EVERY = 5

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(SYMBOLS)] = True


def repeated_words(words: np.ndarray) -> int:
    """Words inside any window of WINDOW words that occurs at least twice."""
    if len(words) <= WINDOW:
        return 0
    windows = np.zeros(len(words) - WINDOW + 1, dtype=np.uint64)
    for at in range(WINDOW):
        windows = mix(windows * np.uint64(3) + words[at : at + len(windows)])
    order = np.argsort(windows, kind="stable")
    same = np.flatnonzero(windows[order[1:]] == windows[order[:-1]])
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.union1d(order[same], order[same + 1])
    edges[starts] += 1
    edges[starts + WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def feature_buckets(words: np.ndarray, data: bytes) -> Iterator[np.ndarray]:
    """Buckets of a text's words, pairs of words and character n-grams, part by part."""
    shift = np.uint64(64 - BUCKET_BITS)
    yield (words >> shift).astype(np.int64)
    yield (mix(words[:-1] * np.uint64(3) + words[1:]) >> shift).astype(np.int64)
    for piece in pieces(data):
        padded = np.full(len(piece) + 2, 32, dtype=np.uint32)
        padded[1:-1] = piece
        if len(padded) >= GRAM:
            gram = sum(padded[at : len(padded) - GRAM + 1 + at] << np.uint32(8 * at) for at in range(GRAM))
            yield ((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)


class RuleModel(NamedTuple):
    """Probability that a text is good: the logistic function of ``slope * mean weight + bias``."""

    weights: np.ndarray
    slope: float
    bias: float

    def probability(self, words: np.ndarray, data: bytes) -> float:
        total, n = 0.0, BLANK_FEATURES
        for buckets in feature_buckets(words, data):
            total, n = total + float(self.weights[buckets].sum(dtype=np.float64)), n + len(buckets)
        return _logistic(self.slope * total / n + self.bias)


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and bias that turn scores into probabilities of label 1, by Newton's method.

    The targets stay off 0 and 1 by the number of texts with each label, so scores that part the
    labels cleanly still give a finite slope.
    """
    ones, zeros = np.count_nonzero(labels == 1), np.count_nonzero(labels == 0)
    targets = np.where(labels == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    spread = max(float(scores.std()), 1e-9)
    inputs = np.column_stack([(scores - scores.mean()) / spread, np.ones(len(scores))])
    solution = np.zeros(2)
    for _ in range(50):
        p = _logistic(inputs @ solution)
        curvature = (inputs * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ inputs + 1e-6 * np.eye(2)
        solution += np.clip(np.linalg.solve(curvature, inputs.T @ (targets - p) - 1e-6 * solution), -2, 2)
    # a higher score never makes a text less likely to be good
    slope = max(0.0, solution[0]) / spread
    return slope, float(solution[1] - slope * scores.mean())


def train_model(texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], seed: int = 3) -> RuleModel:
    """Fit a model to texts given as their buckets and the buckets' shares of all features.

    If the training or the calibrating texts lack a label there is nothing to tell apart: every
    probability is then the share of label 1, or one half if there are no texts.
    """
    weights, marks = np.zeros(1 << BUCKET_BITS), np.array(labels)
    held = np.arange(len(texts)) % CALIBRATE_EVERY == 0
    if len({*marks[held]}) < 2 or len({*marks[~held]}) < 2:
        share = (marks.sum() + 1) / (len(marks) + 2)
        return RuleModel(weights, 0.0, float(np.log(share / (1 - share))))
    random, bias = np.random.default_rng(seed), 0.0
    steepness, steps = np.full(1 << BUCKET_BITS, 1e-12), np.flatnonzero(~held)
    for i in np.concatenate([random.permutation(steps) for _ in range(EPOCHS)]):
        buckets, shares = texts[i]
        error = _logistic(shares @ weights[buckets] + bias) - marks[i]
        slope = error * shares
        steepness[buckets] += slope * slope
        weights[buckets] -= RATE * slope / np.sqrt(steepness[buckets])
        bias -= 0.1 * error
    scores = np.array([shares @ weights[buckets] for buckets, shares in (texts[i] for i in np.flatnonzero(held))])
    return RuleModel(weights, *calibrate(scores, marks[held]))


def learn_rules(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> RuleModel:
    """Train on at most ``rows`` texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) marks as 0 or 1.

    Labels without a text, texts without a feature and rows with nulls are left out. Features are
    made in the tasks; the driver gets lists of bounded length.
    """
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
    # at most ``rows`` pairs of numbers
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("doc_id"), "quality").limit(rows))

    def counter():
        def count(text, quality):
            data = text.encode()
            found = np.concatenate([*feature_buckets(word_hashes(data), data)])
            buckets, counts = np.unique(found, return_counts=True)
            return quality, buckets.astype("<i4").tobytes(), (counts / (len(found) + BLANK_FEATURES)).astype("<f4").tobytes()

        return count

    fields = {"quality": ("int", pa.int32()), "buckets": ("binary", pa.binary()), "shares": ("binary", pa.binary())}
    texts = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id")
    counted = map_rows(texts.select("doc_id", "text", "quality"), counter, fields).where(F.length("buckets") > 0)
    # one text for each label, even where ids repeat
    one = F.min_by(F.struct("buckets", "shares"), F.xxhash64("buckets")).alias("one")
    found = sorted(counted.groupBy("doc_id", "quality").agg(one).select("doc_id", "quality", "one.*").collect())
    samples = [(np.frombuffer(row["buckets"], dtype="<i4"), np.frombuffer(row["shares"], dtype="<f4")) for row in found]
    return train_model(samples, [row["quality"] for row in found])


def apply_rules(docs: DataFrame, model: RuleModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and verdict for each row of ``docs``; a null text counts as empty, which fails.

    Columns: the id; ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters
    of SYMBOLS; ``n_dup_lines``; ``n_repeat_words``; ``base_failed``, whether the fixed rules fail it;
    ``probability`` of being good; ``grade`` (bad, doubtful or good) by it; and ``kept``, true if
    neither the fixed rules nor the grade speak against the text. Repeated rows each get their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model._replace(weights=model.weights.astype(np.float32)))

    def judge():
        held = shared.value

        def measure(text):
            data = text.encode()
            codes, words = np.frombuffer(data, dtype=np.uint8), word_hashes(data)
            chars = np.count_nonzero((codes & 0xC0) != 0x80) - np.count_nonzero(SPACE[codes])
            symbols = np.count_nonzero(_SYMBOL[codes])
            return len(words), chars, symbols, repeated_lines(text), repeated_words(words), float(held.probability(words, data))

        return measure

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    fields = {name: ("long", pa.int64()) for name in counts} | {"probability": ("double", pa.float64())}
    measured = map_rows(docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")), judge, fields)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    grade = F.when(F.col("probability") < BAD_BELOW, "bad").when(F.col("probability") < GOOD_FROM, "doubtful").otherwise("good")
    graded = measured.select(id_col, *counts, failed.alias("base_failed"), "probability", grade.alias("grade"))
    return graded.withColumn("kept", ~F.col("base_failed") & (F.col("grade") != "bad"))


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, by rules learned from all labels."""
    docs = read_table(spark, folder, "documents")
    verdicts = apply_rules(docs, learn_rules(docs, read_table(spark, folder, "labels")))
    return verdicts.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability", "grade"
    )
