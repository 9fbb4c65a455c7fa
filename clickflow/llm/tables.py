"""Reading the Parquet tables that the text and vector jobs work on, and narrowing them before a join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Keys are looked up in a broadcast table of at most this many hash buckets before texts are shuffled.
KEY_BUCKETS = 1 << 22


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``; the path may be in any store that Spark reads."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def maybe_among(rows: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """The ``rows`` whose ``key`` may be in ``keys``, or with ``left_anti`` those whose key surely isn't.

    Rows and keys meet by hash bucket, so what is broadcast has a fixed largest size. With many more
    keys than buckets most rows may be among them; the exact join that follows then does the work.
    """
    bucket = lambda key: F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS))
    buckets = keys.select(bucket("key").cast("int").alias("bucket")).distinct()
    return rows.join(F.broadcast(buckets), bucket("key") == F.col("bucket"), how)
