"""Quality rules, whitening and hard negatives against plain versions, on small rows and odd ones."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import eigen, hard_negatives, hilbert, quality_rules, whitening
from clickflow.llm.vectors import usable_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    inside = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_text_counts_equal_a_plain_version(spark):
    rng = random.Random(4)
    parts = ["the", "a|b", "日本", "é#", "😀", "\n", "\n\n", " \t", "\r\n", "\x1c", "\xa0"]
    texts = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(n)) for n in (1, 8, 9, 60, 900)]
    texts += [None, "", " \n ", "one two three four five six seven eight " * 3, "x " * 300_000, "same line\nsame line\nother", "w" * 100_000]
    docs = spark.createDataFrame([(i % 9 or None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    untrained = quality_rules.learn_rules(docs, spark.createDataFrame([(1, None)], "doc_id long, quality int"))
    rows = quality_rules.apply_rules(docs, untrained).collect()
    assert Counter(tuple(r)[:6] for r in rows) == Counter((i % 9 or None, *plain_counts(t)) for i, t in enumerate(texts))
    for r in rows:
        assert r["probability"] == 0.5 and r["grade"] == "doubtful"
        assert r["kept"] != r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
    assert quality_rules.apply_rules(docs.limit(0), untrained).count() == 0


def test_rules_learn_to_tell_unseen_texts_apart(spark):
    # made up: good texts are plain prose, bad ones hold tables and shouting
    rng = random.Random(8)
    plain = lambda: " ".join(rng.choice("river stone walked slowly under old bridge and then home".split()) for _ in range(rng.randrange(25, 80)))
    spoilt = lambda: " | ".join(w.upper() + "!!" if rng.random() < 0.5 else w for w in plain().split())
    rows = [(i, plain() if i % 3 else spoilt(), int(i % 3 > 0)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_rules.learn_rules(docs, docs.where("doc_id < 600").select("doc_id", "quality"))
    unseen = quality_rules.apply_rules(docs.where("doc_id >= 600"), model).join(docs, "doc_id")
    right = unseen.where(~F.col("base_failed")).agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.98


def test_probabilities_match_shares():
    rng = np.random.default_rng(0)
    scores = rng.normal(3, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-(1.5 * scores - 4)))).astype(int)
    slope, bias = quality_rules.calibrate(scores, labels)
    assert abs(slope - 1.5) < 0.1 and abs(bias + 4) < 0.25
    assert quality_rules.calibrate(np.ones(10), np.array([0, 1] * 5))[0] >= 0


SPECTRA = {
    "close together": np.linspace(70, 90, 40),
    "falling": 2.0 ** -np.arange(40),
    "one dominates": np.r_[1e6, np.linspace(1, 2, 39)],
    "repeated": np.r_[[5.0] * 20, [1.0] * 20],
    "few directions": np.r_[3.0, 2.0, 1.0, np.zeros(20)],
    "single": np.array([4.0]),
    "none": np.zeros(4),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_largest_eigenpairs_of_known_spectra(name):
    values = SPECTRA[name]
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigen.largest_pairs(matrix, 16)
    scale = max(values.max(), 1e-300)
    assert np.abs(found - np.sort(values)[::-1][:16]).max() < 1e-13 * scale
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-13 * scale
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max() < 1e-12


def test_whitened_vectors_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 40).astype(int) + 10**6
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 500, axis=0)])
    rows = spark.createDataFrame([(i % 700, v.tolist(), 0.5) for i, v in enumerate(vectors)], "id long, vector array<long>, whitened double")
    got = whitening.whitened_components(rows, 4).toPandas()
    different = np.unique(vectors, axis=0)
    n, sums = len(different), different.sum(axis=0)
    centred = different - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = ((vectors - sums / n) @ axes / np.sqrt(values))[:, ::-1][:, :4]
    assert len(got) == 4 * len(vectors) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for component in range(4):
        own = got[got["component"] == component + 1]
        assert np.allclose(sorted(np.abs(own["whitened"])), sorted(np.abs(want[:, component])), atol=1e-8)
        assert np.allclose(own["explained"], values[::-1][component] / values.sum())
    assert sorted(got["deviation"][got["component"] == 1]) == sorted(((n * vectors - sums) ** 2).sum(axis=1))


def test_whitening_without_variance_or_vectors(spark):
    rows = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "id long, vector array<long>")
    assert whitening.whitened_components(rows).count() == 0
    assert whitening.whitened_components(rows.limit(0)).count() == 0


@pytest.mark.parametrize("directions,bits", [(2, 4), (3, 3), (4, 2), (1, 3)])
def test_hilbert_neighbours_touch(directions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=directions)))
    places = hilbert.curve_places(cells, bits)
    assert sorted(places) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()


def plain_negatives(rows, positives, negatives):
    found = []
    for anchor, label, vector, _ in (r for r in rows if r[3]):
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v, _ in rows if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, -s) for s, i, own in scored if own != label and 50 * -score <= 100 * -s <= 95 * -score]
            found += [(anchor, positive, rank + 1, i, -score, s) for rank, (i, s) in enumerate(fits[:negatives])]
    return Counter(found)


@pytest.mark.parametrize("block", [4_096, 16])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ZONES_PER_PAGE", 5)
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((5, 4)) * 20
    rows = [(i, i % 4, np.floor(centres[i % 5] + rng.standard_normal(4) * 9).astype(int).tolist(), i % 7 == 0) for i in range(400)]
    # one vector many times over, ties, and zero
    rows += [(1000 + i, i % 2, [9, 9, 0, 0], i == 0) for i in range(60)] + [(2000, 1, [0, 0, 0, 0], True), (2001, 9, [5, 5, 5, 5], True)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "id long, label long, vector array<long>, anchor boolean, score int")
    got = hard_negatives.mine_hard_negatives(table, 5, 3)
    assert Counter(tuple(r) for r in got.collect()) == plain_negatives(rows, 5, 3)
    assert hard_negatives.mine_hard_negatives(table.limit(0)).count() == 0
    assert hard_negatives.mine_hard_negatives(table.withColumn("anchor", F.lit(False))).count() == 0


def test_far_blocks_are_not_read():
    low, high = np.array([[0, 0], [10, 10]]), np.array([[1, 1], [11, 12]])
    smallest, largest = hard_negatives.score_bounds(np.array([[1, -1]]), low, high)
    assert np.allclose(smallest, [[-1, -2]], atol=1e-6) and np.allclose(largest, [[1, 1]], atol=1e-6)


def test_vectors_of_mixed_length_are_an_error(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0]), (3, None)], "vec_id long, embedding array<double>")
    with pytest.raises(ValueError, match="1 to 2 components"):
        usable_vectors(table, "vec_id", "embedding")
