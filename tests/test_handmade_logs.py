"""The clickstream and ad analytics on small logs whose answers are worked out by hand."""

from __future__ import annotations

import pytest

from clickflow.plans import ads, baskets, categories, conversion
from clickflow.sources.actions import valid_actions
from clickflow.sources.ads import valid_ad_clicks
from clickflow.sources.lines import LINE_SCHEMA

# Made-up actions. Lines 1 and 2 are out of time order; line 2 is a search; line 3
# repeats an id; line 5's click hides its order and line 7's order hides its
# payment; lines 5 to 7 go from page 1 to page 2 by way of page 9.
ACTIONS = [
    "2024-03-01_1_s-a_2_2024-03-01 10:00:02_null_7_70_null_null_null_null_3",
    "2024-03-01_1_s-a_1_2024-03-01 10:00:01_lamp_-1_-1_null_null_null_null_3",
    "2024-03-01_1_s-a_3_2024-03-01 10:00:03_null_-1_-1_7,8,8_70,80,81_null_null_3",
    "2024-03-01_1_s-a_4_2024-03-01 10:00:04_null_-1_-1_null_null_8,9_80,90_3",
    "2024-03-01_2_s-b_1_2024-03-01 11:00:01_null_8_80_9_90_null_null_5",
    "2024-03-01_2_s-b_9_2024-03-01 11:00:02_null_7_71_null_null_null_null_5",
    "2024-03-01_2_s-b_2_2024-03-01 11:00:03_null_-1_-1_7_71_7_71_5",
    "2024-03-01_2_s-b_1_2024-03-01 11:00:04_null_8_81_null_null_null_null_5",
]

# Made-up ad clicks: a tie at the cut, a short group, a double space, hyphens in values.
AD_CLICKS = [
    "100 north n1 u1 ad-d",
    "101 north n1 u1 ad-d",
    "102 north n2 u2 ad-c",
    "103 north  n2 u3 ad-b",
    "104 north n1 u4 ad-a",
    "105 south-east s1 u5 ad-a",
]


@pytest.fixture()
def actions(spark):
    rows = [("visit/dt=2024-03-01/h.log", i + 1, v) for i, v in enumerate(ACTIONS)]
    return valid_actions(spark.createDataFrame(rows, LINE_SCHEMA))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_category_counts_and_ranking(actions):
    top = categories.top_categories(actions, 10).orderBy("rank")
    assert [tuple(r) for r in top.collect()] == [(1, "8", 2, 2, 1), (2, "7", 2, 2, 0), (3, "9", 0, 0, 1)]


def test_top_sessions_and_cities(actions):
    sessions = categories.top_sessions_per_category(actions)
    assert rows(sessions, "category_id", "session_id", "click_count", "rank") == [
        ("7", "s-a", 1, 1), ("7", "s-b", 1, 2), ("8", "s-b", 2, 1)
    ]
    cities = categories.top_cities_per_category(actions)
    assert rows(cities, "category_id", "city_id", "click_count", "rank") == [
        ("7", 3, 1, 1), ("7", 5, 1, 2), ("8", 5, 2, 1)
    ]


def test_page_conversion(actions):
    assert rows(conversion.page_view_counts(actions), "page_id", "view_count") == [(1, 3), (2, 2), (3, 1), (4, 1)]
    assert rows(conversion.page_hop_counts(actions), "from_page", "to_page", "hop_count") == [
        (1, 2, 1), (2, 3, 1), (3, 4, 1)
    ]
    rates = rows(conversion.page_conversion(actions), "from_page", "to_page", "rate")
    assert rates == [(1, 2, pytest.approx(1 / 3)), (2, 3, pytest.approx(1 / 2)), (3, 4, pytest.approx(1.0))]


def test_top_ads_per_province(spark):
    lines = spark.createDataFrame([("ads/dt=1/h.log", i + 1, v) for i, v in enumerate(AD_CLICKS)], LINE_SCHEMA)
    got = rows(ads.top_ads_per_province(valid_ad_clicks(lines), 3), "province", "ad_id", "click_count", "rank")
    assert got == [
        ("north", "ad-a", 1, 2), ("north", "ad-b", 1, 3), ("north", "ad-d", 2, 1), ("south-east", "ad-a", 1, 1)
    ]


def test_late_lines_by_file_date(spark):
    from clickflow.plans.quality import late_actions

    line = "{d}_1_s_1_{d} 10:00:00_null_-1_-1_null_null_null_null_1"
    # Made-up action lines in files of various dates.
    rows = [
        ("v/dt=2026-04-03/a.log", 1, line.format(d="2026-04-01")),
        ("v/dt=2026-04-01/a.log", 2, line.format(d="2026-04-01")),
        ("v/dt=2026-02-30/a.log", 3, line.format(d="2026-02-01")),
        ("v/a.log", 4, line.format(d="2026-04-01")),
        ("v/dt=2026-04-02/x/dt=2026-05-01/a.log", 5, line.format(d="2026-04-01")),
        ("v/dt=2026-04-09/a.log", 6, line.format(d="2026-4-01")),
        ("v/dt=2026-03-01/a.log", 7, line.format(d="2026-02-27")),
    ]
    got = sorted(tuple(r) for r in late_actions(valid_actions(spark.createDataFrame(rows, LINE_SCHEMA))).collect())
    assert got == [
        ("v/dt=2026-03-01/a.log", 7, "2026-02-27", "2026-03-01", 2),
        ("v/dt=2026-04-02/x/dt=2026-05-01/a.log", 5, "2026-04-01", "2026-04-02", 1),
        ("v/dt=2026-04-03/a.log", 1, "2026-04-01", "2026-04-03", 2),
    ]


def test_repeated_lines_keep_the_first_copy(spark):
    from clickflow.plans.quality import dedup_actions, distinct_lines, duplicate_lines

    a = ACTIONS[0]
    # Made-up deliveries: the same line three times across files, an invalid line twice.
    rows = [
        ("v/dt=2024-03-02/h2.log", 1, a),
        ("v/dt=2024-03-01/h1.log", 9, a),
        ("v/dt=2024-03-01/h1.log", 3, a),
        ("v/dt=2024-03-01/h1.log", 4, ACTIONS[1]),
        ("v/dt=2024-03-01/h1.log", 5, "broken"),
        ("v/dt=2024-03-02/h2.log", 2, "broken"),
    ]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    assert sorted(tuple(r) for r in duplicate_lines(lines).collect()) == [
        (a, 3, "v/dt=2024-03-01/h1.log", 3), ("broken", 2, "v/dt=2024-03-01/h1.log", 5)
    ]
    kept = sorted((r["src_file"], r["line_no"]) for r in dedup_actions(lines).collect())
    assert kept == [("v/dt=2024-03-01/h1.log", 3), ("v/dt=2024-03-01/h1.log", 4)]
    assert distinct_lines(lines).count() == 3


def _lines(spark, values):
    return valid_actions(spark.createDataFrame([("visit/h.log", i + 1, v) for i, v in enumerate(values)], LINE_SCHEMA))


def test_previous_rank_is_that_of_the_day_before(spark):
    # made-up clicks: 7 is first on the 1st and second on the 2nd; on the 4th the day before has no clicks
    clicks = [("01", 7), ("01", 7), ("01", 8), ("02", 9), ("02", 9), ("02", 7), ("04", 9)]
    actions = _lines(spark, [f"2024-03-{d}_1_s_1_2024-03-{d} 10:00:00_null_{c}_1_null_null_null_null_3" for d, c in clicks])
    got = rows(categories.top_categories_with_previous_rank(actions, 2), "date", "rank", "category_id", "previous_rank")
    assert got == [
        ("2024-03-01", 1, "7", 0), ("2024-03-01", 2, "8", 0),
        ("2024-03-02", 1, "9", 0), ("2024-03-02", 2, "7", 1),
        ("2024-03-04", 1, "9", 0),
    ]


def test_basket_size_variance(spark):
    # made-up orders of 1 and 3 items in city 3, and of 2 items in city 5
    orders = [("7", 3), ("7,8,8", 3), ("7,9", 5)]
    actions = _lines(spark, [f"2024-03-01_1_s_1_2024-03-01 10:00:00_null_-1_-1_{ids}_{ids}_null_null_{c}" for ids, c in orders])
    got = rows(baskets.basket_size_variance_per_city(actions), "city_id", "order_count", "mean_size", "size_variance")
    assert [tuple(map(float, r)) for r in got] == [(3, 2, 2, 1), (5, 1, 2, 0)]
