"""Sources and sinks: text and Parquet round trips, generated tables, small results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from clickflow.sources.lines import number_range, read_text, read_text_log
from clickflow.sources.sinks import (
    collect_result,
    pair_line,
    read_records,
    read_text_lines,
    write_records,
    write_text,
)


def test_read_text_gives_one_row_per_line(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "logs")
    os.makedirs(folder)
    # Made-up log lines for the test.
    with open(os.path.join(folder, "a.log"), "w") as f:
        f.write("INFO:start\nWARN:disk\n\nERROR:stop\n")
    rows = read_text(spark, folder, min_partitions=3).collect()
    assert sorted(r["value"] for r in rows) == ["", "ERROR:stop", "INFO:start", "WARN:disk"]
    assert all(r["src_file"].endswith("a.log") for r in rows)


def test_text_logs_become_numbered_line_tables(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "raw")
    os.makedirs(folder)
    # Made-up log files for the test: many lines, a trailing CR, blank lines.
    lines_a = [f"INFO:line {i}" + ("\r" if i % 7 == 0 else "") for i in range(1, 3001)]
    lines_b = ["WARN:x", "", "ERROR:y"]
    for name, lines in (("a.log", lines_a), ("b.log", lines_b)):
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write("\n".join(lines) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        got = read_text_log(spark, folder).collect()
    finally:
        spark.conf.set(key, before)
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r["src_file"]), {})[r["line_no"]] = r["value"]
    assert by_file["a.log"] == {i + 1: v for i, v in enumerate(lines_a)}
    assert by_file["b.log"] == {i + 1: v for i, v in enumerate(lines_b)}


def test_lines_are_numbered_in_one_read_of_the_text(spark, scratch_dir):
    # Made-up log file for the test.
    with open(os.path.join(scratch_dir, "a.log"), "w") as f:
        f.write("INFO:start\nERROR:stop\n")
    lines = read_text_log(spark, scratch_dir)
    assert sorted((r["line_no"], r["value"]) for r in lines.collect()) == [(1, "INFO:start"), (2, "ERROR:stop")]
    ran = lines._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert ran.count("FileScan text") == 1 and "ReusedExchange" in ran


def test_files_are_named_once_per_split(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "a.log"), "w") as f:
        f.write("x\ny\n")
    lines = read_text_log(spark, scratch_dir, name=F.reverse(F.right("src_file", F.lit(5))))
    assert sorted(map(tuple, lines.collect())) == [("gol.a", 1, "x"), ("gol.a", 2, "y")]
    above_join, _, below = lines._jdf.queryExecution().optimizedPlan().toString().partition("Join")
    assert "reverse" not in above_join and "reverse" in below


def test_number_range(spark):
    r = number_range(spark, 1, 5, 3)
    assert r.rdd.getNumPartitions() == 3 and sorted(x["v"] for x in r.collect()) == [1, 2, 3, 4, 5]


def test_text_and_record_round_trips(spark, scratch_dir):
    pairs = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 1)], "k int, v long").repartition(2)
    text = os.path.join(scratch_dir, "pairs")
    write_text(pairs, text, pair_line("k", "v"))
    assert sorted(r["line"] for r in read_text_lines(spark, text).collect()) == ["(1,1)", "(2,1)", "(3,1)", "(4,1)"]
    records = os.path.join(scratch_dir, "records")
    write_records(pairs, records)
    back = read_records(spark, records, pairs.schema)
    assert back.schema == pairs.schema and sorted(map(tuple, back.collect())) == [(1, 1), (2, 1), (3, 1), (4, 1)]
    with pytest.raises(Exception):
        write_records(pairs, records)


def test_collect_result(spark):
    df = spark.createDataFrame([("a", 2), ("b", 1)], "k string, v long")
    assert collect_result(df, as_map=True) == {"a": 2, "b": 1}
    with pytest.raises(ValueError):
        collect_result(df, limit=1)
