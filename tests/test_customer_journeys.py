"""Reports on what users do one step after another, on small logs whose answers are worked out by hand."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from clickflow.operators.aggregates import fold_by_key
from clickflow.operators.sequences import with_last
from clickflow.operators.udf import Aggregate
from clickflow.plans import attribution, baskets, categories, growth, ingest, quality, service_log, sessions, users
from clickflow.sources.actions import valid_actions
from clickflow.sources.ads import valid_ad_clicks
from clickflow.sources.lines import LINE_SCHEMA, read_log


def line(time, user, session, page=1, keyword="null", click=-1, order="null", pay="null", city=1):
    """A made-up action line; products equal categories."""
    return f"{time[:10]}_{user}_{session}_{page}_{time}_{keyword}_{click}_{click}_{order}_{order}_{pay}_{pay}_{city}"


def actions(spark, lines, files=1):
    return valid_actions(log(spark, lines, files))


def log(spark, lines, files=1):
    return spark.createDataFrame([(f"v/f{i % files}.log", i + 1, v) for i, v in enumerate(lines)], LINE_SCHEMA)


def found(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_payments_go_to_the_last_ad(spark):
    # made up: 2026-04-01 10:00:00 UTC is 1775037600000
    noon = 1775037600000
    clicks = [
        f"{noon} p c 1 b", f"{noon} p c 1 a", f"{noon - 1} p c 1 z", f"{noon + 3000} p c 1 late", f"{noon} p c 01 other",
        f"x{noon} p c 1 bad", f"{noon - 10 * 86_400_000} p c 2 old", f"{noon} p c 1 a",
    ]
    paid = [
        line("2026-04-01 10:00:00", 1, "s", pay="5"), line("2026-04-01 10:00:02", 1, "t", pay="5"), line("2026-04-01 09:59:58", 1, "s", pay="5"),
        line("2026-04-01 10:00:00", 2, "u", pay="5"), line("2026-04-01 25:00:00", 2, "u", pay="5"), line("2026-04-01 10:00:09", 1, "s", click=4),
    ]
    got = attribution.payments_by_last_ad(actions(spark, paid), valid_ad_clicks(log(spark, clicks)))
    assert found(got, "ad_id") == [("a", 2, 2, 1), ("b", 1, 0, 0), ("late", 1, 0, 0), ("old", 1, 1, 1), ("other", 1, 0, 0), ("z", 1, 0, 0)]


def test_searches_that_lead_to_clicks(spark):
    lines = [
        line("2026-04-01 10:00:00", 1, "s", click=3), line("2026-04-01 10:00:01", 1, "s", keyword="lamp"), line("2026-04-01 10:00:02", 1, "s"),
        line("2026-04-01 23:00:00", 1, "s", click=3), line("2026-04-01 23:00:01", 1, "s", click=4), line("2026-04-02 10:00:00", 1, "s", keyword="Lamp", click=9),
        line("2026-04-02 10:00:01", 1, "s", keyword="lamp"), line("2026-04-02 10:00:02", 2, "t", click=3),
    ]
    assert found(attribution.search_click_through(actions(spark, lines)), "keyword") == [("Lamp", 1, 0, 0.0), ("lamp", 2, 1, 0.5)]


def test_searches_without_a_session_are_followed_within_their_slice(spark):
    steps = [("10:00:00", "lamp", -1), ("10:00:01", "null", 3), ("11:00:00", "lamp", -1), ("11:20:00", "null", 3)]
    lines = [line(f"2026-04-01 {at}", 1, "s", keyword=keyword, click=click) for at, keyword, click in steps]
    lost = actions(spark, lines).withColumn("session_id", F.lit(None).cast("string"))
    assert found(attribution.search_click_through(lost), "keyword") == [("lamp", 2, 1, 0.5)]
    assert found(attribution.search_click_through(actions(spark, lines)), "keyword") == [("lamp", 2, 2, 1.0)]


def test_searches_and_clicks_are_shuffled_once(spark):
    lines = [line("2026-04-01 10:00:00", 1, "s", keyword="lamp"), line("2026-04-01 11:00:00", 1, "s", click=3)]
    counts = attribution.search_click_through(actions(spark, lines))
    assert [tuple(r) for r in counts.collect()] == [("lamp", 1, 1, 1.0)]
    ran = counts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in ran


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_last_value_crosses_slices(spark, width):
    rows = [(k, i, i if (i * 7 + k) % 11 == 0 else None) for k in range(3) for i in range(60)]
    df = spark.createDataFrame(rows, "k int, at int, v int")
    got = with_last(df, ["k"], ["at"], "v", F.floor(F.col("at") / width), "seen")
    want, last = Counter(), {}
    for k, i, v in rows:
        last[k] = v if v is not None else last.get(k)
        want[k, i, v, last[k]] += 1
    assert Counter(tuple(r) for r in got.collect()) == want


def test_activity_report_counts_nobody_twice(spark):
    lines = [
        line("2026-04-01 10:00:00", 1, "s", click=3, city=1), line("2026-04-01 10:00:01", 1, "s", pay="3", city=2),
        line("2026-04-01 10:00:02", 2, "t", order="3", city=2), line("2026-04-02 10:00:00", 1, "s", city=1),
    ]
    assert found(growth.shop_activity_report(actions(spark, lines)), "level", "date", "city_id") == [
        (0, "2026-04-01", 1, 1, 1, 0, 0, 1, 1, 0), (0, "2026-04-01", 2, 2, 0, 1, 1, 2, 2, 1), (0, "2026-04-02", 1, 1, 0, 0, 0, 1, 1, 0),
        (1, "2026-04-01", None, 3, 1, 1, 1, 2, 2, 1), (1, "2026-04-02", None, 1, 0, 0, 0, 1, 1, 0), (2, None, None, 4, 1, 1, 1, 2, 2, 1),
    ]
    assert growth.shop_activity_report(actions(spark, lines).limit(0)).count() == 0


def test_retention_and_funnel(spark):
    lines = [
        line("2026-04-01 10:00:00", 1, "s", click=3), line("2026-04-03 10:00:00", 1, "s", order="3,4"), line("2026-04-03 10:00:00", 1, "s", pay="3"),
        line("2026-04-01 10:00:00", 2, "t", order="3"), line("2026-04-01 10:00:01", 2, "t", click=3), line("2026-04-01 10:00:02", 2, "t", pay="3"),
        line("2026-04-03 10:00:00", 3, "u", click=4), "2026-04-31_9_s_1_x_null_-1_-1_null_null_null_null_1",
    ]
    assert found(growth.daily_user_retention(actions(spark, lines)), "first_date", "day_number") == [
        ("2026-04-01", 0, 2, 2, 1.0), ("2026-04-01", 2, 2, 1, 0.5), ("2026-04-03", 0, 1, 1, 1.0)
    ]
    assert found(growth.category_purchase_funnel(actions(spark, lines)), "category_id") == [("3", 2, 1, 1), ("4", 1, 0, 0)]


def test_category_mix_and_another_aggregate(spark):
    class LongestId(Aggregate):
        """The longest category id, to stand in for the usual aggregate."""

        def start(self):
            return ""

        def add(self, state, values):
            return max([state, *values], key=len)

        def merge(self, state, other):
            return max(state, other, key=len)

        def result(self, state):
            return (len(state),)

    lines = [line("2026-04-01 10:00:00", 1, "s", order=ids, city=c) for ids, c in (("7,7,8", 1), ("8,07", 1), ("123", 2), (",", 3))]
    orders = actions(spark, lines).repartition(3)
    assert found(baskets.category_mix_per_city(orders), "city_id") == [(1, 5, 3, "7", 0.4, pytest.approx(9 / 25)), (2, 1, 1, "123", 1.0, 1.0)]
    assert found(baskets.category_mix_per_city(orders, LongestId(), "longest int"), "city_id") == [(1, 2), (2, 3)]


def test_categories_in_one_order(spark):
    lines = [line("2026-04-01 10:00:00", 1, "s", order=ids) for ids in ("2,1,2", "1,2,3", "3", ",")]
    assert found(baskets.categories_ordered_together(actions(spark, lines)), "category_a", "category_b") == [
        ("1", "2", 2, 2, 2, 2.0), ("1", "3", 1, 2, 2, 1.0), ("2", "3", 1, 2, 2, 1.0)
    ]
    long = actions(spark, [line("2026-04-01 10:00:00", 1, "s", order=",".join(map(str, range(1500))))])
    assert baskets.categories_ordered_together(long).count() == 1500 * 1499 // 2


def test_start_enters_once_per_city_and_file(spark):
    lines = [line("2026-04-01 10:00:00", 1, "s", order=ids, city=c) for ids, c in (("1,2", 1), ("1", 1), ("1", 1), ("1", 2))]
    assert found(baskets.fold_by_key_per_city(actions(spark, lines, files=2), zero=10), "city_id") == [(1, 24), (2, 11)]
    values = spark.createDataFrame([("a", 1), ("a", 2), ("b", None)], "k string, v int")
    assert found(fold_by_key(values, ["k"], "v", 5), "k") == [("a", 8), ("b", 5)]


def test_rank_moves_look_beyond_the_cut(spark):
    clicks = {"2026-04-01": [1, 1, 1, 2, 2, 3], "2026-04-02": [3, 3, 4], "2026-04-04": [3]}
    lines = [line(f"{day} 10:00:00", 1, "s", click=c) for day, ids in clicks.items() for c in ids]
    assert found(categories.top_category_rank_moves(actions(spark, lines), n=1), "date") == [
        ("2026-04-01", 1, "1", 0), ("2026-04-02", 1, "3", 3), ("2026-04-04", 1, "3", 0)
    ]


def test_visits_and_engagement(spark):
    times = ["10:00:00", "10:30:00", "11:00:01", "11:00:01"]
    lines = [line(f"2026-04-01 {t}", 1, s, page=p) for t, s, p in zip(times, "stst", (1, 2, 1, 1))] + [line("soon", 1, "u", page=3)]
    assert found(sessions.user_visits(actions(spark, lines)), "visit_no") == [
        (1, 1, "2026-04-01 10:00:00", "2026-04-01 10:30:00", 2, 2), (1, 2, "2026-04-01 11:00:01", "2026-04-01 11:00:01", 2, 2)
    ]
    assert found(sessions.page_engagement(actions(spark, lines)), "page_id") == [
        (1, 3, 1, 2, 0, 1, 3601.0), (2, 1, 1, 0, 0, 1, 1801.0), (3, 1, 1, 1, 1, 0, None)
    ]


def test_engagement_of_actions_without_a_page_or_session(spark):
    steps = [("10:00:00", "s", 9), ("10:00:04", "s", 1), ("10:00:00", "t", 9), ("10:00:00", "none", 1), ("12:00:00", "none", 2)]
    lines = [line(f"2026-04-01 {at}", 1, session, page=page) for at, session, page in steps]
    lost = actions(spark, lines).replace("none", None, "session_id").withColumn("page_id", F.expr("nullif(page_id, 9)"))
    assert found(sessions.page_engagement(lost), "page_id") == [(None, 2, 0, 0, 0, 1, 4.0), (1, 2, 1, 1, 0, 1, 7200.0), (2, 1, 0, 1, 0, 0, None)]


def test_engagement_puts_actions_in_order_once(spark):
    pages = sessions.page_engagement(actions(spark, [line("2026-04-01 10:00:00", 1, "s"), line("2026-04-01 11:00:00", 1, "s")]))
    assert [tuple(r) for r in pages.collect()] == [(1, 2, 1, 1, 0, 1, 3600.0)]
    assert "Join" not in pages._jdf.queryExecution().optimizedPlan().toString()


def test_customers_are_scored_against_each_other(spark):
    lines = [line(f"2026-04-0{day} 10:00:0{i}", user, "s", pay=ids) for i, (user, day, ids) in enumerate([(1, 1, "1"), (2, 2, "1"), (2, 3, "1,2"), (3, 3, "4")])]
    assert found(users.customer_segments(actions(spark, lines)), "user_id") == [
        (1, "2026-04-01", 1, 1, 1, 1, 1), (2, "2026-04-03", 2, 3, 2, 4, 4), (3, "2026-04-03", 1, 1, 2, 1, 1)
    ]


def test_stack_traces_join_their_error(spark):
    values = ["lost", "", "ERROR:x", "\tat a", "warn: y", "INFO:z", "INFO:z"]
    assert found(service_log.log_events(log(spark, values)), "first_line_no") == [
        ("v/f0.log", 1, None, 2, "lost\n"), ("v/f0.log", 3, "ERROR", 3, "ERROR:x\n\tat a\nwarn: y"), ("v/f0.log", 6, "INFO", 1, "INFO:z"), ("v/f0.log", 7, "INFO", 1, "INFO:z")
    ]


def test_first_copy_of_a_line_is_kept(spark):
    one, other = line("2026-04-01 10:00:00", 1, "s"), line("2026-04-01 10:00:01", 1, "s")
    kept = quality.dedup_actions(log(spark, [one, other, one, one, "broken", "broken"], files=2))
    assert found(kept.select("src_file", "line_no", "action_time"), "line_no") == [
        ("v/f0.log", 1, "2026-04-01 10:00:00"), ("v/f1.log", 2, "2026-04-01 10:00:01")
    ]


def test_text_files_become_line_tables(spark, scratch_dir):
    import os

    # made up: a name with odd characters, a carriage return, blank lines and no line feed at the end
    files = {("visit_log", "a b+c/dt=2026-04-01/h.log"): "x\r\n\n  y\n", ("visit_log", "top.log"): "é", ("ad_log", "d/e.log"): "1 2\n1 2\n", ("app_log", "f.log"): "\n"}
    for (name, path), text in files.items():
        os.makedirs(os.path.dirname(f"{scratch_dir}/{name}/{path}"), exist_ok=True)
        with open(f"{scratch_dir}/{name}/{path}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    tables = ingest.ingest_text_logs(spark, scratch_dir, f"{scratch_dir}/tables")
    assert found(read_log(spark, tables, "visit_log"), "src_file", "line_no") == [
        ("a b+c/dt=2026-04-01/h.log", 1, "x\r"), ("a b+c/dt=2026-04-01/h.log", 2, ""), ("a b+c/dt=2026-04-01/h.log", 3, "  y"), ("top.log", 1, "é")
    ]
    assert found(read_log(spark, tables, "ad_log"), "line_no") == [("d/e.log", 1, "1 2"), ("d/e.log", 2, "1 2")]
    assert found(read_log(spark, tables, "app_log"), "line_no") == [("f.log", 1, "")]
