"""Readers for raw log lines and small generated tables.

A raw log arrives as one row per line of a log file: ``src_file`` (the log
file's path, ``<log>/dt=YYYY-MM-DD/<host>.log``), ``line_no`` (1-based position
in that file) and ``value`` (the line's text without its ``\\n``). The lines
are stored as a Parquet dataset; readers always pass the schema explicitly so
no inference job runs and a drifting file fails loudly instead of retyping.
"""

from __future__ import annotations

import os
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

VISIT_LOG = "visit_log"
AD_LOG = "ad_log"
APP_LOG = "app_log"


def log_path(source_dir: str, log: str) -> str:
    """Location of the Parquet line dataset ``log`` inside ``source_dir``."""
    return os.path.join(source_dir, f"{log}.parquet")


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw line dataset with the fixed line schema (no inference)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_log(spark: SparkSession, source_dir: str, log: str) -> DataFrame:
    """Read one of the three raw logs from a folder holding all of them."""
    return read_log_lines(spark, log_path(source_dir, log))


def read_text(spark: SparkSession, path: str, min_partitions: int | None = None) -> DataFrame:
    """Read plain text files: one row per line with ``src_file`` and ``value``.

    Works for a file, a folder or any Hadoop URI. Text files carry no line
    numbers, so ``line_no`` is not produced here; logs that need it are stored
    as line datasets (see :func:`read_log_lines`).
    """
    df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("src_file"), F.col("value")
    )
    if min_partitions is not None and min_partitions > 0:
        df = df.repartition(min_partitions)
    return df


def text_with_positions(raw: DataFrame) -> DataFrame:
    """Select what :func:`number_text_lines` needs from a text read (batch or stream)."""
    return raw.select(
        F.col("_metadata.file_path").alias("src_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value"),
    )


def number_text_lines(positioned: DataFrame, name: Column | None = None) -> DataFrame:
    """``src_file, line_no, value`` from text rows tagged with their file split.

    A line's number is its place within its split (rows of a split keep file
    order) plus the lines of the file's earlier splits, found from one count
    per (file, split). No file is read whole by one task. The text is read
    once: both the counts and the lines come from the same shuffle. ``name``
    replaces ``src_file``; it is worked out once per split, not for each line.
    """
    dealt = positioned.withColumn("_seq", F.monotonically_increasing_id()).repartition("src_file", "_block")
    # counting texts rather than rows keeps all columns here, so Spark reuses the shuffle of the lines
    blocks = dealt.groupBy("src_file", "_block").agg(F.min("_seq").alias("_first"), F.count("value").alias("_lines"))
    earlier = Window.partitionBy("src_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    called = (F.col("src_file") if name is None else name).alias("_name")
    shifts = blocks.select("src_file", "_block", called, (offset - F.col("_first") + 1).alias("_shift"))
    return dealt.join(shifts, ["src_file", "_block"]).select(F.col("_name").alias("src_file"), (F.col("_seq") + F.col("_shift")).alias("line_no"), "value")


def path_below(file_path: Column, folder: str) -> Column:
    """The part of a file's path, as Spark reports it, that follows ``folder``."""
    inside = unquote(urlsplit(folder).path if "://" in folder else folder.removeprefix("file:")).rstrip("/") + "/"
    plain = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    return F.substring(plain, F.locate(inside, plain) + F.lit(len(inside)), F.length(plain))


def read_text_log(spark: SparkSession, path: str, name: Column | None = None) -> DataFrame:
    """Raw text log files, in ``path`` or any folder below it, as a line table: ``src_file, line_no, value``.

    Lines end at ``\n`` only, so a trailing CR stays in ``value``. Files are
    read in splits like any text input and numbered with
    :func:`number_text_lines`; nothing passes through the driver.
    """
    return number_text_lines(text_with_positions(spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)), name)


def number_range(spark: SparkSession, start: int, count: int, slices: int) -> DataFrame:
    """Consecutive longs ``start .. start + count - 1`` as column ``v`` in ``slices`` partitions."""
    return spark.range(start, start + count, 1, max(1, slices)).select(F.col("id").alias("v"))
