"""Every log job with reference SQL, compared with DuckDB over the same raw tables.

Runs on the smallest scale and on the ``odd`` copy, whose tables hold nulls,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from clickflow.plans import (
    ads,
    attribution,
    baskets,
    categories,
    conversion,
    exports,
    growth,
    loading,
    merge,
    quality,
    service_log,
    sessions,
    users,
)
from conftest import assert_same_rows, data_root

JOBS = [
    (loading, ["load_user_actions", "load_ad_clicks", "load_actions_with_counters", "count_valid_actions"]),
    (categories, [
        "category_counts", "top_categories", "top_sessions_per_category", "top_cities_per_category",
        "top_categories_per_day", "top_categories_with_previous_rank", "category_city_clicks_with_pays", "category_click_order_cities",
        "zip_click_pay_rankings", "top_category_rank_moves",
    ]),
    (conversion, ["page_view_counts", "page_hop_counts", "page_conversion", "page_conversion_per_day",
                  "session_page_hops_all"]),
    (sessions, ["session_summary", "session_page_sequences", "session_length_histogram", "page_engagement", "user_visits"]),
    (attribution, ["payments_by_last_ad", "search_click_through"]),
    (growth, ["shop_activity_report", "daily_user_retention", "category_purchase_funnel"]),
    (ads, [
        "top_ads_per_province", "top_ads_per_city", "hourly_ad_clicks_per_province", "province_ad_lists",
        "file_province_arrays", "sort_ad_ids_numeric", "export_ad_counts_sequence_file", "rebalance_ad_log",
    ]),
    (service_log, [
        "word_count", "word_count_single_space", "matching_word_count", "search_log_lines", "log_level_counts",
        "first_log_lines", "pipe_lines_through_command", "log_events",
    ]),
    (quality, ["distinct_action_lines", "duplicate_action_lines", "invalid_action_lines", "dedup_user_actions",
               "late_action_lines"]),
    (baskets, ["total_ordered_items", "mean_basket_size_per_city", "truncated_mean_basket_size_per_city",
               "peak_basket_sum_per_city", "largest_baskets", "bucketed_click_total", "ordered_items_per_category",
               "fold_by_key_per_city", "category_mix_per_city", "categories_ordered_together"]),
    (users, ["actions_per_user", "union_click_pay_users", "click_and_pay_users", "click_never_pay_users",
             "city_action_counts_desc", "top_search_keywords", "file_latest_action_time", "customer_segments"]),
    (exports, ["archive_user_actions", "compact_action_files", "colocate_actions_by_session", "route_users_by_rule",
               "sorted_action_export", "write_page_counts_text", "number_range"]),
    (merge, ["merge_daily_category_counts"]),
]

CASES = [(mod, name) for mod, names in JOBS for name in names]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("mod,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_reference_sql(spark, mod, name, scale):
    source = os.path.join(data_root(), scale)
    job = getattr(mod, f"{name}_from_logs")
    sql = getattr(mod, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, source), sql, source)
