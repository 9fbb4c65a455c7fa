"""Jobs whose results are not a fixed table: estimates, samples, layouts and side outputs."""

from __future__ import annotations

import glob
import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from clickflow.plans import ads, categories, exports, loading, merge, service_log, sessions
from clickflow.sources.actions import valid_actions
from clickflow.sources.lines import VISIT_LOG, read_log
from conftest import data_root


@pytest.fixture(scope="module")
def source():
    return os.path.join(data_root(), "sf0.01")


def data_files(folder):
    return [p for p in glob.glob(os.path.join(folder, "**", "*.parquet"), recursive=True)]


def test_approx_distinct_sessions_within_five_percent(spark, source):
    actions = valid_actions(read_log(spark, source, VISIT_LOG))
    exact = {
        r["category_id"]: r["n"]
        for r in categories.category_contributions(actions, "session_id")
        .groupBy("category_id").agg(F.countDistinct("session_id").alias("n")).collect()
    }
    got = {r["category_id"]: r["sessions"] for r in categories.approx_distinct_sessions_per_category(actions).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_distinct_users_within_five_percent(spark, source):
    got = {r["province"]: r["users"] for r in ads.approx_distinct_users_per_province_from_logs(spark, source).collect()}
    clicks = ads._clicks(spark, source)
    exact = {r["province"]: r["n"] for r in clicks.groupBy("province").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_session_length_quantiles_have_bounded_rank_error(spark, source):
    actions = valid_actions(read_log(spark, source, VISIT_LOG))
    lengths = sorted(r["n"] for r in actions.groupBy("session_id").agg(F.count(F.lit(1)).alias("n")).collect())
    got = sorted((r["q"], r["length"]) for r in sessions.approx_session_length_quantiles(actions).collect())
    assert [q for q, _ in got] == [0.5, 0.9, 0.99]
    s = len(lengths)
    for q, length in got:
        assert length in lengths
        lo = sum(1 for x in lengths if x < length)
        hi = sum(1 for x in lengths if x <= length)
        assert lo - 0.01 * s <= q * s <= hi + 0.01 * s
    assert [x for _, x in got] == sorted(x for _, x in got)


def test_samples(spark, source):
    n = valid_actions(read_log(spark, source, VISIT_LOG)).count()
    b = exports.sample_actions_bernoulli_from_logs(spark, source)
    assert abs(b.count() - n * 0.5) <= 5 * (n * 0.25) ** 0.5
    assert b.groupBy("src_file", "line_no").count().where("count > 1").count() == 0
    p = exports.sample_actions_with_replacement_from_logs(spark, source)
    assert abs(p.count() - n * 2.0) <= 5 * (n * 2.0) ** 0.5


def test_row_labelling_jobs_keep_every_action(spark, source):
    n = valid_actions(read_log(spark, source, VISIT_LOG)).count()
    tagged = exports.tag_rows_with_partition_from_logs(spark, source)
    assert tagged.count() == n and tagged.where(F.col("partition_id").isNull()).count() == 0
    mapped = exports.batch_map_user_function_from_logs(spark, source)
    assert mapped.count() == n
    flagged = service_log.apply_user_row_function_from_logs(spark, source)
    warn = service_log.search_log_lines_from_logs(spark, source).count()
    assert flagged.where("matches").count() == warn
    assert service_log.notify_warn_lines_from_logs(spark, source).first()["notified_lines"] == warn


def test_output_layouts(spark, source, scratch_dir):
    compact = os.path.join(scratch_dir, "compact")
    exports.compact_action_files_from_logs(spark, source, compact).count()
    assert 1 <= len(data_files(compact)) <= 8

    rebalanced = os.path.join(scratch_dir, "rebalanced")
    ads.rebalance_ad_log_from_logs(spark, source, rebalanced).count()
    counts = [pq.ParquetFile(p).metadata.num_rows for p in data_files(rebalanced)]
    mean = sum(counts) / len(counts)
    assert len(counts) == 16 and all(abs(c - mean) <= 0.1 * mean for c in counts)

    colocated = os.path.join(scratch_dir, "by-session")
    exports.colocate_actions_by_session_from_logs(spark, source, colocated).count()
    files = data_files(colocated)
    assert len(files) <= 32
    per_session = duckdb.sql(
        f"SELECT session_id, count(DISTINCT filename) AS n FROM read_parquet({files!r}, filename=true) GROUP BY 1"
    ).fetchall()
    assert max(n for _, n in per_session) == 1

    routed = os.path.join(scratch_dir, "routed")
    exports.route_users_by_rule_from_logs(spark, source, routed).count()
    assert sorted(os.path.basename(p) for p in glob.glob(os.path.join(routed, "route=*"))) == ["route=0", "route=1"]
    zero = spark.read.parquet(os.path.join(routed, "route=0"))
    assert zero.where(F.col("user_id") % 3 != 0).count() == 0


def test_writers_refuse_existing_folders(spark, source, scratch_dir):
    out = os.path.join(scratch_dir, "pairs")
    assert ads.export_ad_counts_sequence_file_from_logs(spark, source, out).count() > 0
    with pytest.raises(Exception):
        ads.export_ad_counts_sequence_file_from_logs(spark, source, out)
    text = os.path.join(scratch_dir, "text")
    exports.write_page_counts_text_from_logs(spark, source, text).count()
    with pytest.raises(Exception):
        exports.write_page_counts_text_from_logs(spark, source, text)


def test_load_writes_quarantine(spark, source, scratch_dir):
    actions_dir = os.path.join(scratch_dir, "actions")
    quarantine_dir = os.path.join(scratch_dir, "quarantine")
    loaded = loading.load_user_actions_from_logs(spark, source, actions_dir, quarantine_dir)
    total = read_log(spark, source, VISIT_LOG).count()
    bad = spark.read.parquet(quarantine_dir)
    assert loaded.count() + bad.count() == total
    assert loaded.join(bad, ["src_file", "line_no"]).count() == 0


def test_merge_is_idempotent_and_order_free(spark, source, scratch_dir):
    lines = read_log(spark, source, VISIT_LOG)
    files = sorted(r[0] for r in lines.select("src_file").distinct().collect())
    target = os.path.join(scratch_dir, "daily")
    late_first = [files[len(files) // 2 :], files[: len(files) // 2]]
    for batch in late_first + [late_first[0]]:
        merge.merge_daily_category_counts(lines.where(F.col("src_file").isin(batch)), target)
    got = sorted(tuple(r) for r in merge.read_daily_category_counts(spark, target).collect())
    want = sorted(tuple(r) for r in merge.daily_category_counts(valid_actions(lines)).collect())
    assert got == want
