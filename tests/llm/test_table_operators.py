"""URL rules, near copies, vector search, components and mixing against brute-force versions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import inner_products, mixing, near_copies, neighbours
from clickflow.llm.components import connected_components
from clickflow.llm.url_rules import judge_urls
from clickflow.llm.vectors import usable_vectors


def test_urls_get_the_longest_fitting_rule(spark):
    rules = [("net", "/", "block"), ("a.net", "/x/", "allow"), ("b.a.net", "/", "block"), ("org", "", "block"), (None, "/", "block"), ("a.net", "/x/", "allow")]
    rng = random.Random(2)
    hosts = ["net", "a.net", "ca.net", "b.a.net", "z.b.a.net", "A.NET", "x.org", "org.com", "a..net", ""]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(['', '/', '/x/', '/x/y', '/X/'])}{rng.choice(['', '?q=/x/', '#://net/'])}" for _ in range(400)]
    urls += [None, "", "a.net/x/", "http://a.net/x/"] + ["http://hot.a.net/x/1"] * 300
    pages = spark.createDataFrame([(i % 350 or None, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")

    def judge(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    got = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, action string"))
    assert Counter(tuple(r) for r in got.collect()) == Counter((i % 350 or None, *judge(u)) for i, u in enumerate(urls))
    assert judge_urls(pages, spark.createDataFrame([], "host string, path string, action string")).where("verdict <> 'allow'").count() == 0


def brute_groups(rows):
    sets = []
    for _, text in rows:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    smallest = defaultdict(lambda: math.inf)
    for i, (doc_id, _) in enumerate(rows):
        smallest[root[i]] = min(smallest[root[i]], math.inf if doc_id is None else doc_id)
    return Counter((d, len(sets[i]), d if not sets[i] or smallest[root[i]] == math.inf else smallest[root[i]]) for i, (d, _) in enumerate(rows))


def test_near_copies_equal_all_pairs(spark):
    rng = random.Random(11)
    word = lambda: rng.choice("alpha beta gamma delta epsilon zeta eta theta".split()) + str(rng.randrange(30))
    rows = [(None, "one two"), (900, None), (901, ""), (902, " \n"), (903, "One TWO"), (904, "one two"), (904, "one two")]
    for base in range(8):
        original = [word() for _ in range(rng.choice([6, 20, 60, 150]))]
        for copy in range(12):
            edited = [w if rng.random() > 0.004 * copy else word() for w in original]
            rows.append((base * 20 + copy, " ".join(edited)))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, class int")
    got = near_copies.link_near_copies(docs)
    assert Counter(tuple(r) for r in got.collect()) == brute_groups(rows)
    kept = [r["doc_id"] for r in near_copies.drop_near_copies(docs).collect()]
    assert len(kept) == len({(c, n > 0) for _, n, c in brute_groups(rows)})
    assert near_copies.link_near_copies(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(10, 60)]
    edges = spark.createDataFrame([*chain, *star, (3, 3), (12, 7)], "x long, y long")
    got = {r["node"]: r["root"] for r in connected_components(edges).collect() if r["node"] != r["root"]}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(10, 60)}


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors with copies, repeated ids and rows that can't be compared."""
    rng = np.random.default_rng(4)
    rows = [(i, [round(float(x), 3) for x in rng.normal(size=8) * (1 + i % 7)]) for i in range(600)]
    rows += [(700 + i, rows[5][1]) for i in range(60)]
    odd = [(1, None), (2, []), (3, [None] * 8), (4, [math.nan] * 8), (5, [math.inf] * 8), (None, [1.0] * 8)]
    return rows, odd


def test_largest_products_are_exact(spark, vectors):
    rows, odd = vectors
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, id int")
    usable = usable_vectors(table, "vec_id", "embedding").withColumn("vector", F.transform("vector", lambda x: F.floor(x * 64)))
    assert usable.count() == len(rows)
    got = defaultdict(list)
    for r in inner_products.largest_products(usable, usable.where("id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in rows}
    for query in (i for i in whole if i % 20 == 0):
        products = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:20]
        assert got[query] == [(i, -s) for s, i in products]
    assert inner_products.largest_products(usable.limit(0), usable.limit(0)).count() == 0


def test_neighbours_found_and_ranked(spark, vectors):
    rows, odd = vectors
    table = usable_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), "vec_id", "embedding")
    found = neighbours.nearest_neighbours(table, table.where("id % 10 = 0")).orderBy("query_id", "rank").collect()
    got = defaultdict(list)
    for r in found:
        got[r["query_id"]].append((r["score"], r["vec_id"]))
    held, hits = dict(rows), 0
    for query, matches in got.items():
        near = sorted((float(np.sqrt(((np.array(v) - held[query]) ** 2).sum())), i) for i, v in rows if i != query)[:10]
        assert matches == sorted(matches) and len(matches) == 10
        hits += len({i for _, i in near} & {i for _, i in matches})
    assert hits >= 0.9 * 10 * len(got) and len(got) == len([i for i in held if i % 10 == 0])
    assert neighbours.nearest_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_mix_reaches_its_target_and_loses_nothing(spark):
    sizes = {"big": 3000, "mid": 900, None: 300, "tiny": 30}
    docs = [(i, source, "w " * 10) for source, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(docs, "doc_id long, source string, text string").withColumn("epoch", F.lit("x"))
    mixed = mixing.mix_sources(table, mixing.word_count(F.col("text")), max_repeats=3.0)
    read = {r["source"]: (r["n"], r["ids"], r["epochs"]) for r in mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("ids"), (F.max("epoch") + 1).alias("epochs")).collect()}
    assert {s: ids for s, (_, ids, _) in read.items()} == sizes
    assert read["big"][0] == 3000 and read["tiny"][0] == 90 and 900 < read["mid"][0] < 2700

    counts = spark.createDataFrame(list(sizes.items()), "source string, words long")
    weights = [r["weight"] for r in mixing.mixing_weights(counts, entropy=0.9).collect()]
    assert sum(weights) == pytest.approx(1)
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(0.9 * math.log(4), abs=1e-6)
    with pytest.raises(ValueError):
        mixing.mixing_weights(counts)
    cut = mixing.mix_sources(table, F.lit(1), entropy=1.0, budget_words=400)
    assert all(90 <= r["count"] <= 160 for r in cut.groupBy("source").count().collect())
    assert mixing.mix_sources(table.limit(0), F.lit(1), entropy=0.5).count() == 0


def test_sketches_never_rule_out_a_link():
    rng = np.random.default_rng(9)
    for size in (1, 2, 7, 60, 900):
        for _ in range(30):
            a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            b = np.unique(np.concatenate([a[: rng.integers(0, len(a) + 1)], rng.integers(0, 1 << 63, rng.integers(1, size + 1), dtype=np.uint64)]))
            assert near_copies.most_shared(near_copies.sketch(a), near_copies.sketch(b)) >= len(np.intersect1d(a, b))
    crowded = np.arange(600, dtype=np.uint64)
    assert near_copies.most_shared(near_copies.sketch(crowded), near_copies.sketch(crowded[:500])) >= 500


def test_a_passage_in_many_texts_links_none_of_them(spark):
    # four fifths of each text are one passage: too little to be alike, too much to stay out of the prefixes
    passage = " ".join(f"common{i}" for i in range(80))
    rows = [(i, f"{passage} " + " ".join(f"own{i}x{j}" for j in range(20))) for i in range(20_000)]
    rows.append((50_000, rows[7][1] + " end"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    grouped = near_copies.link_near_copies(docs)
    assert {r["doc_id"]: r["component_id"] for r in grouped.where("doc_id <> component_id").collect()} == {50_000: 7}
