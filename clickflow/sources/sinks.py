"""Sinks: text, columnar and SequenceFile folders, per-row side effects and small results.

Every folder writer refuses to write into an existing folder
(``errorifexists``), so a re-run never mixes two outputs. Writers return the
folder they wrote; the matching readers load it back for the next job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared working folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; callers that run without a cluster
    (tests, a laptop) set it before calling. There is no fallback to a
    machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write under ``spark.checkpoint.dir``."""
    base = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared working folder."""
    return f"{shared_dir(spark)}/clickflow-output/{name}-{uuid.uuid4().hex}"


# --- text -------------------------------------------------------------------


def pair_line(key: Column | str, value: Column | str) -> Column:
    """``(key,value)`` text, the printed form of a key-value pair."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.lit("("), k.cast("string"), F.lit(","), v.cast("string"), F.lit(")"))


def write_text(df: DataFrame, path: str, column: Column | str = "line") -> str:
    """Write one text line per row (one file per partition); fails if ``path`` exists."""
    c = F.col(column) if isinstance(column, str) else column
    df.select(c.cast("string").alias("value")).write.mode("errorifexists").text(path)
    return path


def read_text_lines(spark: SparkSession, path: str, name: str = "line") -> DataFrame:
    """Read a text folder back, one row per line in column ``name``."""
    return spark.read.text(path).select(F.col("value").alias(name))


# --- typed records ----------------------------------------------------------


def write_records(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write typed rows as Parquet (self-describing, columnar); fails if ``path`` exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_records(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet folder back, with ``schema`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# --- SequenceFile -------------------------------------------------------------


def write_sequence_file(pairs: DataFrame, path: str, key: str, value: str) -> str:
    """Write ``(key, value)`` pairs as a Hadoop SequenceFile of Text keys and Text values.

    Values are stored as decimal text: Python integers become IntWritable or
    LongWritable depending on their size, and a file cannot mix the two, so
    text keeps any count exact. Fails if ``path`` exists. The pairs pass
    through Python workers, so this is meant for aggregated, small outputs.
    """
    rdd = pairs.select(F.col(key).cast("string"), F.col(value).cast("string")).rdd.map(
        lambda r: (r[0], r[1])
    )
    rdd.saveAsSequenceFile(path)
    return path


def read_sequence_file(spark: SparkSession, path: str, key: str, value: str, value_type: str = "long") -> DataFrame:
    """Read a SequenceFile of Text pairs written by :func:`write_sequence_file`."""
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField(value, T.StringType())])
    rows = spark.sparkContext.sequenceFile(
        path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.Text"
    )
    return spark.createDataFrame(rows, schema).select(F.col(key), F.col(value).cast(value_type).alias(value))


# --- side effects -------------------------------------------------------------


def foreach_sink(df: DataFrame, action: Callable[[Row], None]) -> int:
    """Run ``action`` once per row on the executors; returns the number of rows handled.

    The count comes from an accumulator updated inside the action, so Spark
    applies each successful task's update once even when tasks are retried.
    The side effect itself may repeat on retry and must be idempotent.
    """
    handled = df.sparkSession.sparkContext.accumulator(0)

    def run(rows: Iterable[Row]) -> None:
        n = 0
        for row in rows:
            action(row)
            n += 1
        handled.add(n)

    df.foreachPartition(run)
    return handled.value


# --- small results --------------------------------------------------------------


def collect_result(df: DataFrame, as_map: bool = False, limit: int | None = None):
    """Return a small, finished result to the caller as rows or as a key->value dict.

    Only for the last step of a job; ``limit`` guards against pulling an
    unexpectedly large result to the driver.
    """
    if limit is not None:
        rows = df.take(limit + 1)
        if len(rows) > limit:
            raise ValueError(f"result has more than {limit} rows")
    else:
        rows = df.collect()
    if as_map:
        return {r[0]: r[1] for r in rows}
    return rows
