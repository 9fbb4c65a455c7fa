"""The stages that prepare a corpus, one by one and as a whole, on small and odd documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from clickflow.llm import bpe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `a b` int, `c.d` string, score double"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: prose, junk, copies, a secret, a very long text, repeated rows, nulls and odd column names."""
    rng = random.Random(1)
    words = "river stone walked slowly under the old bridge and then home again with nine birds".split()
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", "s", "ly"]) for _ in range(n))
    row = lambda i, text, source="web": (i, text, "en", source, len(text or ""), 1, "x", 0.5)
    rows = [row(i, prose(rng.randrange(30, 90)), "web" if i % 4 else "books") for i in range(300)]
    rows += [row(300 + i, " | ".join(w.upper() + "!!" for w in prose(40).split())) for i in range(100)]
    rows += [row(400, rows[5][1]), row(401, rows[5][1] + " end"), rows[6], rows[6]]
    rows += [row(402, prose(40) + " password=hunter2hunter2 " + prose(20)), row(403, prose(60_000)), row(404, None, None), row(405, ""), row(None, prose(50))]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(400)] + [(None, 1, 0), (3, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def ids(docs):
    return {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_each_stage_does_its_part(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = {name: stage(spark, docs, folder) for name, stage in corpus_pipeline.STAGES}
    for name, result in list(results.items())[:-1]:
        assert result.columns == docs.columns, name
    good = ids(results["quality classifier"])
    assert len(good & set(range(300))) >= 295 and len(good & set(range(300, 400))) <= 5 and {402, 403} <= good

    single = results["n-gram Jaccard join"]
    assert single.where("doc_id in (5, 400, 401)").count() == single.where("doc_id = 6").count() == 1
    assert {*range(5), None, 404, 405} <= ids(single)

    masked = results["secret scans"]
    assert masked.count() == docs.count() and masked.where("text is null").count() == 1
    assert masked.where("doc_id = 402 and text like '%hunter2%'").count() == 0
    assert masked.where("n_chars <> length(text)").count() == 0

    mixed = results["mixing sources to target weights"]
    assert ids(mixed) == ids(docs) and mixed.where("source = 'books'").count() > docs.where("source = 'books'").count()
    assert results["BPE encoding and decoding"].count() == docs.count()


def test_whole_pipeline_keeps_what_is_good(spark, folder):
    encoded = corpus_pipeline.run(spark, folder)
    decoded = {r["doc_id"]: r["text"] for r in bpe.decode_ids(encoded).collect()}
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(decoded.keys() & set(range(300))) >= 294 and not decoded.keys() & {400, 401}
    assert all(decoded[i] == (texts[i] or "") for i in decoded.keys() - {402}) and "[SECRET]" in decoded[402]


def test_empty_tables_give_no_documents(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
