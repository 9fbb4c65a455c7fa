"""Results do not depend on how the input is partitioned, and the core plans stay in the JVM."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from clickflow.plans import ads, baskets, categories, conversion, service_log, sessions, users
from clickflow.sources.actions import valid_actions
from clickflow.sources.ads import valid_ad_clicks
from clickflow.sources.lines import read_log_lines, log_path
from conftest import data_root

ACTION_JOBS = {
    "category_counts": categories.category_counts,
    "top_categories": categories.top_categories,
    "top_sessions_per_category": categories.top_sessions_per_category,
    "top_cities_per_category": categories.top_cities_per_category,
    "page_view_counts": conversion.page_view_counts,
    "page_hop_counts": conversion.page_hop_counts,
    "page_conversion": conversion.page_conversion,
    "session_page_sequences": sessions.session_page_sequences,
    "peak_basket_sum_per_city": baskets.peak_basket_sum_per_city,
    "click_never_pay_users": users.click_never_pay_users,
}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def visit_lines(spark):
    return read_log_lines(spark, log_path(os.path.join(data_root(), "sf0.01"), "visit_log"))


@pytest.mark.parametrize("name", sorted(ACTION_JOBS))
def test_action_jobs_ignore_input_layout(visit_lines, name):
    job = ACTION_JOBS[name]
    one = job(valid_actions(visit_lines.coalesce(1)))
    many = job(valid_actions(visit_lines.repartition(13, "line_no")))
    assert _rows(one) == _rows(many)


def test_other_logs_ignore_input_layout(spark):
    source = os.path.join(data_root(), "sf0.01")
    ad = read_log_lines(spark, log_path(source, "ad_log"))
    app = read_log_lines(spark, log_path(source, "app_log"))
    assert _rows(ads.top_ads_per_province(valid_ad_clicks(ad.coalesce(1)))) == _rows(
        ads.top_ads_per_province(valid_ad_clicks(ad.repartition(11)))
    )
    assert _rows(service_log.word_count(app.coalesce(1))) == _rows(service_log.word_count(app.repartition(9)))
    assert _rows(baskets.bucketed_click_total(read_log_lines(spark, log_path(source, "visit_log")).repartition(7))) == [
        tuple(r) for r in baskets.bucketed_click_total(read_log_lines(spark, log_path(source, "visit_log"))).collect()
    ]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(ACTION_JOBS))
def test_core_plans_have_no_python_evaluation(visit_lines, monkeypatch, name):
    # without its checkpoints, a job is one plan from the scan to the result
    monkeypatch.setattr(type(visit_lines), "checkpoint", lambda df, eager=True: df)
    plan = _plan(ACTION_JOBS[name](valid_actions(visit_lines)))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan
    assert "PushedFilters" in plan or "ReadSchema" in plan
