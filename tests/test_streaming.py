"""Streaming jobs fed in waves, with a stop and restart between waves.

Each test writes its own small landing files; the result after the last wave
must equal the batch job over all lines together.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickflow.plans import ads, categories, conversion, service_log
from clickflow.sources.actions import valid_actions
from clickflow.sources.ads import valid_ad_clicks
from clickflow.sources.lines import LINE_SCHEMA, read_log
from clickflow.streaming import jobs
from conftest import data_root

# Made-up visit-log lines: session s-a gets a late line in the second wave that
# falls between two earlier actions and so replaces their hop.
WAVE_1 = [
    ("v/dt=2026-04-01/a.log", 1, "2026-04-01_1_s-a_1_2026-04-01 10:00:01_null_7_70_null_null_null_null_3"),
    ("v/dt=2026-04-01/a.log", 2, "2026-04-01_1_s-a_3_2026-04-01 10:00:05_null_-1_-1_7,8_70,80_null_null_3"),
    ("v/dt=2026-04-01/a.log", 3, "2026-04-01_2_s-b_2_2026-04-01 11:00:00_null_8_81_null_null_null_null_4"),
    ("v/dt=2026-04-01/a.log", 4, "broken line"),
]
WAVE_2 = [
    ("v/dt=2026-04-03/b.log", 1, "2026-04-01_1_s-a_2_2026-04-01 10:00:03_null_-1_-1_null_null_7_71_3"),
    ("v/dt=2026-04-03/b.log", 2, "2026-04-01_2_s-b_3_2026-04-01 11:00:09_null_-1_-1_null_null_null_null_4"),
]


def _feed(spark, waves, start, root):
    landing, out, checkpoint = (os.path.join(root, p) for p in ("landing", "out", "checkpoint"))
    for rows in waves:
        spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = start(spark, landing, out, checkpoint, max_files_per_trigger=1)
        query.awaitTermination()
        assert query.exception() is None
    return out


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_stream_visit_jobs_equal_batch_jobs(spark, scratch_dir):
    lines = spark.createDataFrame(WAVE_1 + WAVE_2, LINE_SCHEMA)
    actions = valid_actions(lines)

    out = _feed(spark, [WAVE_1, WAVE_2], jobs.start_action_loader, os.path.join(scratch_dir, "load"))
    assert _rows(jobs.read_loaded_actions(spark, out)) == _rows(actions)
    assert [r["line_no"] for r in jobs.read_loaded_quarantine(spark, out).collect()] == [4]

    out = _feed(spark, [WAVE_1, WAVE_2], jobs.start_category_counts, os.path.join(scratch_dir, "counts"))
    assert _rows(jobs.read_published(spark, out, jobs.CATEGORY_COUNTS_SCHEMA)) == _rows(categories.category_counts(actions))

    spark.conf.set("spark.sql.streaming.stateStore.providerClass", jobs.ROCKSDB_PROVIDER)
    try:
        out = _feed(spark, [WAVE_1, WAVE_2], jobs.start_page_hop_counts, os.path.join(scratch_dir, "hops"))
    finally:
        spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    got = _rows(jobs.read_page_hop_counts(spark, out))
    assert got == _rows(conversion.page_hop_counts(actions)) == [(1, 2, 1), (2, 3, 2)]


def test_stream_hop_counts_of_many_sessions_with_late_lines(spark, scratch_dir):
    # made-up lines: 120,000 short sessions and a long one, dealt to two waves so that each wave falls between the other's actions
    n = F.col("id")
    second = F.when(n % 4 == 0, n * 7 % 86400).otherwise(n % 3 * 500)
    session = F.when(n % 4 == 0, F.lit("long")).otherwise(F.concat(F.lit("s-"), F.floor(n / 4)))
    time = F.date_format(F.timestamp_seconds(F.lit(1775001600) + second), "yyyy-MM-dd HH:mm:ss")
    value = F.concat_ws("_", F.lit("2026-04-01"), F.lit("1"), session, (n * 31 % 3 + 1).cast("string"), time, F.lit("null_7_70_null_null_null_null_3"))
    lines = spark.range(480_000).select(F.lit("v/dt=2026-04-01/a.log").alias("src_file"), n.alias("line_no"), value.alias("value"))
    landing, out, checkpoint = (os.path.join(scratch_dir, p) for p in ("landing", "out", "checkpoint"))
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", jobs.ROCKSDB_PROVIDER)
    try:
        for wave in (0, 1):
            lines.where(F.floor(F.col("line_no") / 3) % 2 == wave).coalesce(1).write.mode("append").parquet(landing)
            assert jobs.start_page_hop_counts(spark, landing, out, checkpoint).awaitTermination(45), "sessions are handled too slowly"
    finally:
        spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
        for query in spark.streams.active:
            query.stop()
    assert _rows(jobs.read_page_hop_counts(spark, out)) == _rows(conversion.page_hop_counts(valid_actions(lines)))


def test_stream_log_jobs_equal_batch_jobs_on_real_files(spark, scratch_dir):
    source = os.path.join(data_root(), "sf0.001")
    app = read_log(spark, source, "app_log")
    ad = read_log(spark, source, "ad_log")
    app_waves = [[tuple(r) for r in app.where(F.col("src_file") < "service/dt=2026-04-15").collect()],
                 [tuple(r) for r in app.where(F.col("src_file") >= "service/dt=2026-04-15").collect()]]
    ad_waves = [[tuple(r) for r in ad.where(F.col("src_file") >= "ad_click/dt=2026-04-15").collect()],
                [tuple(r) for r in ad.where(F.col("src_file") < "ad_click/dt=2026-04-15").collect()]]

    out = _feed(spark, app_waves, jobs.start_word_count, os.path.join(scratch_dir, "words"))
    assert _rows(jobs.read_published(spark, out, jobs.WORD_COUNT_SCHEMA)) == _rows(service_log.word_count(app))

    out = _feed(spark, app_waves, jobs.start_warn_lines, os.path.join(scratch_dir, "warn"))
    assert _rows(jobs.read_warn_lines(spark, out)) == _rows(service_log.search_lines(app))

    clicks = valid_ad_clicks(ad)
    out = _feed(spark, ad_waves, jobs.start_top_ads_per_province, os.path.join(scratch_dir, "top"))
    assert _rows(jobs.read_published(spark, out, jobs.TOP_ADS_SCHEMA)) == _rows(ads.top_ads_per_province(clicks))

    out = _feed(spark, ad_waves, jobs.start_hourly_ad_clicks, os.path.join(scratch_dir, "hourly"))
    assert _rows(jobs.read_published(spark, out, jobs.HOURLY_SCHEMA)) == _rows(ads.hourly_ad_clicks_per_province(clicks))


def test_text_files_stream_into_typed_actions(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "text-landing")
    out, checkpoint = os.path.join(scratch_dir, "text-out"), os.path.join(scratch_dir, "text-checkpoint")
    os.makedirs(landing)
    waves = [WAVE_1, WAVE_2]
    for i, rows in enumerate(waves):
        with open(os.path.join(landing, f"part-{i}.log"), "w", newline="") as f:
            f.write("\n".join(v for _, _, v in rows) + "\n")
        query = jobs.start_text_action_loader(spark, landing, out, checkpoint, max_files_per_trigger=1)
        query.awaitTermination()
        assert query.exception() is None
    got = jobs.read_loaded_actions(spark, out)
    assert got.count() == 5
    assert sorted(r["line_no"] for r in got.where(F.col("src_file").endswith("part-0.log")).collect()) == [1, 2, 3]
    assert [r["line_no"] for r in jobs.read_loaded_quarantine(spark, out).collect()] == [4]
