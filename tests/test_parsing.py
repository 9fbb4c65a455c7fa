"""Splitting and line typing on small hand-made inputs, including malformed lines."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.logs import log_level
from clickflow.functions.splitting import ASCII_WHITESPACE_RUN, COMMA, SPACE, UNDERSCORE, split_fields
from clickflow.sources.actions import ACTION_FIELDS, parse_action_lines
from clickflow.sources.ads import parse_ad_lines
from clickflow.sources.lines import LINE_SCHEMA


def java_split(text: str, sep_regex: str) -> list[str]:
    """Java String.split semantics, written independently for comparison."""
    if text == "":
        return [""]
    parts = re.split(sep_regex, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


SPLIT_CASES = [
    ("1,2,,", COMMA, ["1", "2"]),
    (",1,,2", COMMA, ["", "1", "", "2"]),
    ("", COMMA, [""]),
    (",,", COMMA, []),
    (" a  b ", SPACE, ["", "a", "", "b"]),
    (" a  b ", ASCII_WHITESPACE_RUN, ["", "a", "b"]),
    ("a \n", SPACE, ["a", "\n"]),
    ("a__\r", UNDERSCORE, ["a", "", "\r"]),
    ("\t \x0b\x0c", ASCII_WHITESPACE_RUN, []),
    ("x\ty", SPACE, ["x\ty"]),
]


def test_split_fields_matches_java_rules(spark):
    rows = [(i, t) for i, (t, _, _) in enumerate(SPLIT_CASES)]
    df = spark.createDataFrame(rows, "i int, t string")
    for i, (text, sep, want) in enumerate(SPLIT_CASES):
        got = df.where(F.col("i") == i).select(split_fields(F.col("t"), sep).alias("p")).first()["p"]
        assert got == want, (text, sep)
        py_sep = {UNDERSCORE: "_", COMMA: ",", SPACE: " ", ASCII_WHITESPACE_RUN: r"[ \t\n\x0b\x0c\r]+"}[sep]
        assert java_split(text, py_sep) == want


# Made-up action lines for the test, each with a known defect or edge.
GOOD = "2026-04-01_7_s-1_3_2026-04-01 10:00:00_null_5_50_null_null_null_null_9"
ACTION_LINES = [
    ("f1", 1, GOOD, None),
    ("f1", 2, GOOD + "\r", "bad_city_id"),
    ("f1", 3, "2026-04-01_7_s-1", "too_few_fields"),
    ("f1", 4, "", "too_few_fields"),
    ("f1", 5, "2026-04-01_7_s-1_NaN_2026-04-01 10:00:00_null_5_50_null_null_null_null_9", "bad_page_id"),
    ("f1", 6, "2026-04-01_ 7_s-1_3_2026-04-01 10:00:00_null_5_50_null_null_null_null_9", "bad_user_id"),
    ("f1", 7, GOOD + "_extra_fields", None),
    ("f1", 8, "2026-04-01_7_s-1_3_2026-04-01 10:00:00_red_lamp_-1_-1_null_null_null_null_9", "bad_click_category_id"),
    ("f1", 9, "2026-04-01_07_s-1_03_2026-04-01 10:00:00_null_-1_-1_8,8,_80,81_NULL_NULL_9", None),
    ("f1", 10, "2026-04-01_99999999999999999999_s_1_t_k_-1_-1_null_null_null_null_1", "bad_user_id"),
    ("f1", 11, GOOD + "___", None),
    ("f1", 12, "_____________", "too_few_fields"),
    ("f1", 13, "2026-04-01_+7_s-1_3_2026-04-01 10:00:00_null_-0_1.5_null_null_null_null_9", "bad_click_product_id"),
    ("f1", 14, None, "too_few_fields"),
]


def test_action_lines_are_typed_or_quarantined_with_reason(spark):
    lines = spark.createDataFrame([r[:3] for r in ACTION_LINES], LINE_SCHEMA)
    got = {r["line_no"]: r for r in parse_action_lines(lines).collect()}
    for _, line_no, _, reason in ACTION_LINES:
        assert got[line_no]["reason"] == reason, line_no
    ok = got[9]
    assert ok["user_id"] == 7 and ok["page_id"] == 3
    assert ok["order_category_ids"] == "8,8," and ok["pay_category_ids"] == "NULL"
    assert got[1]["city_id"] == 9 and got[7]["city_id"] == 9 and got[11]["city_id"] == 9
    typed = [f for f in parse_action_lines(lines).schema.fields if f.name in dict(ACTION_FIELDS)]
    assert [f.name for f in typed] == [n for n, _ in ACTION_FIELDS]
    assert dict((f.name, f.dataType) for f in typed)["user_id"] == T.LongType()


def test_ad_lines_split_on_whitespace_runs(spark):
    # Made-up ad click lines: runs of blanks, a tab, a leading blank, a short line.
    rows = [
        ("a", 1, "100 north n1 u1 ad-d"),
        ("a", 2, "103 north  n2 u3\tad-b\r"),
        ("a", 3, " 104 north n1 u4 ad-a"),
        ("a", 4, "105 south s1 u5"),
        ("a", 5, "106 south s1 u5 017 extra"),
        ("a", 6, None),
    ]
    got = {r["line_no"]: r for r in parse_ad_lines(spark.createDataFrame(rows, LINE_SCHEMA)).collect()}
    assert got[2]["ad_id"] == "ad-b" and got[2]["valid"]
    assert got[3]["ts"] == "" and got[3]["ad_id"] == "u4" and got[3]["valid"]
    assert not got[4]["valid"]
    assert got[5]["ad_id"] == "017" and got[5]["valid"]
    assert got[6]["valid"] is False


@pytest.mark.parametrize(
    "value,level",
    [("WARN:x", "WARN"), ("WARNING: x", "WARNING"), ("warn:x", None), ("\tat x", None), ("", None), ("Ab:c", None)],
)
def test_log_level(spark, value, level):
    df = spark.createDataFrame([(value,)], "value string")
    assert df.select(log_level().alias("l")).first()["l"] == level


def test_split_fields_on_random_texts(spark):
    import random

    rng = random.Random(5)
    alphabet = ["_", ",", " ", "\t", "\r", "\n", "\x0b", "a", "b", "é"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 12))) for _ in range(400)]
    seps = {UNDERSCORE: "_", COMMA: ",", SPACE: " ", ASCII_WHITESPACE_RUN: r"[ \t\n\x0b\x0c\r]+"}
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    cols = [split_fields(F.col("t"), sep).alias(f"p{j}") for j, sep in enumerate(seps)]
    got = {r["i"]: r for r in df.select("i", *cols).collect()}
    for i, text in enumerate(texts):
        for j, py_sep in enumerate(seps.values()):
            assert got[i][f"p{j}"] == java_split(text, py_sep), (text, py_sep)
