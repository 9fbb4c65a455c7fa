"""Prepare a corpus for training: filter, deduplicate, mask secrets, mix sources, encode.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables
beside the documents, and returns a DataFrame. All but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.bpe import encode_texts
from clickflow.llm.mixing import mix_sources, word_count
from clickflow.llm.near_copies import drop_near_copies
from clickflow.llm.quality import THRESHOLD, score_quality, train_on_tables
from clickflow.llm.secrets import mask_secrets
from clickflow.llm.tables import read_table
from clickflow.sources.sinks import new_output_dir

#: The mix may read small sources this many times while the largest is read once.
MAX_REPEATS = 2.0


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier passes."""
    model = train_on_tables(docs, read_table(spark, folder, "labels"))
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), model, id_col="row")
    return scored.where(F.col("score") >= THRESHOLD).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, those of small sources repeated."""
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count(F.col("text")).alias("words"))
    return mix_sources(sized, F.col("words"), max_repeats=MAX_REPEATS).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents."""
    return encode_texts(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_copy),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", balance_sources),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``folder``; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
