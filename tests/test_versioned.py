"""Committed versions: readers see only committed work; rewriting a version is idempotent."""

from __future__ import annotations

import os

from pyspark.sql import types as T

from clickflow.sources.versioned import VersionedTable

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_uncommitted_data_stays_invisible(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "t"), SCHEMA)
    assert table.latest_version() == 0 and table.read().count() == 0
    table.write(spark.createDataFrame([("a", 1)], SCHEMA), 1)
    # A run that stopped after writing version 2's data but before its commit record.
    spark.createDataFrame([("a", 99)], SCHEMA).write.parquet(os.path.join(scratch_dir, "t", "data", "rows", "version=2"))
    assert table.latest_version() == 1
    assert rows(table.read()) == [("a", 1)]
    table.write(spark.createDataFrame([("a", 2)], SCHEMA), 2)
    table.write(spark.createDataFrame([("a", 2)], SCHEMA), 2)
    assert table.latest_version() == 2 and rows(table.read()) == [("a", 2)]
    assert table.latest_version(below=2) == 1


def test_parts_commit_together_and_appends_accumulate(spark, scratch_dir):
    table = VersionedTable(spark, os.path.join(scratch_dir, "p"), {"rows": SCHEMA, "files": SCHEMA})
    for v in (1, 2, 3):
        table.write(
            {"rows": spark.createDataFrame([(f"r{v}", v)], SCHEMA), "files": spark.createDataFrame([(f"f{v}", v)], SCHEMA)},
            v,
        )
    assert rows(table.read(part="files")) == [("f3", 3)]
    assert rows(table.read_appended()) == [("r1", 1), ("r2", 2), ("r3", 3)]
    assert rows(table.read_appended(upto=2)) == [("r1", 1), ("r2", 2)]
