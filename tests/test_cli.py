"""The command line finds every job and runs one into a new folder."""

from __future__ import annotations

import os

from clickflow import cli
from conftest import data_root


def test_jobs_are_discovered():
    jobs = cli.available_jobs()
    for name in ("top_categories", "page_conversion", "word_count", "merge_daily_category_counts"):
        assert name in jobs


def test_runs_a_job_into_a_new_folder(spark, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert cli.main(["top_categories", os.path.join(data_root(), "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 10


def _action(day: str, category: int) -> str:
    """A click, made up for the test."""
    return f"{day}_1_s_1_{day} 10:00:00_null_{category}_1_null_null_null_null_5"


def test_text_logs_become_tables_and_merge_into_one_target(spark, scratch_dir):
    target = os.path.join(scratch_dir, "daily")
    for part, lines in enumerate([["2026-04-01", "2026-04-02"], ["2026-04-02", "2026-04-02"]]):
        folder = os.path.join(scratch_dir, f"text{part}", f"dt=2026-04-0{part + 2}")
        os.makedirs(folder)
        with open(os.path.join(folder, "host.log"), "w") as file:
            file.write("".join(_action(day, 7) + "\n" for day in lines))
        tables = os.path.join(scratch_dir, f"tables{part}")
        assert cli.main(["line_table", os.path.join(scratch_dir, f"text{part}"), os.path.join(tables, "visit_log.parquet")]) == 0
        out = os.path.join(scratch_dir, f"out{part}")
        assert cli.main(["merge_daily_category_counts", tables, out, "--target", target]) == 0
    merged = spark.read.parquet(out).select("date", "category_id", "click_count").collect()
    assert sorted(map(tuple, merged)) == [("2026-04-01", "7", 1), ("2026-04-02", "7", 3)]
