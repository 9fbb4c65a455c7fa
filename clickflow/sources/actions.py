"""Typing of the user-action log.

A line holds 13 fields separated by ``_``::

    date _ user_id _ session_id _ page_id _ action_time _ search_keyword _
    click_category_id _ click_product_id _ order_category_ids _ order_product_ids _
    pay_category_ids _ pay_product_ids _ city_id

A line is valid when, after dropping trailing empty fields, it has at least 13
fields and the integer fields (user_id, page_id, click_category_id,
click_product_id, city_id) are each an optional sign and ASCII digits within
the long range. Fields past the 13th (a newer client) are ignored. Text fields
are kept byte for byte, sentinels (``-1``, ``null``) included. Nothing is
trimmed, so a trailing CR makes ``city_id`` invalid.

Every invalid line gets exactly one reason: ``too_few_fields`` or ``bad_<field>``
for the first failing integer field in position order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.splitting import UNDERSCORE, field, split_fields, split_once
from clickflow.functions.validation import parse_long

FIELD_COUNT = 13

# Position and Spark type of each of the 13 fields of an action line.
ACTION_FIELDS = [
    ("date", T.StringType()),
    ("user_id", T.LongType()),
    ("session_id", T.StringType()),
    ("page_id", T.LongType()),
    ("action_time", T.StringType()),
    ("search_keyword", T.StringType()),
    ("click_category_id", T.LongType()),
    ("click_product_id", T.LongType()),
    ("order_category_ids", T.StringType()),
    ("order_product_ids", T.StringType()),
    ("pay_category_ids", T.StringType()),
    ("pay_product_ids", T.StringType()),
    ("city_id", T.LongType()),
]

INTEGER_FIELDS = [name for name, typ in ACTION_FIELDS if isinstance(typ, T.LongType)]
ACTION_COLUMNS = ["src_file", "line_no"] + [name for name, _ in ACTION_FIELDS]

ACTION_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
    + [T.StructField(name, typ, True) for name, typ in ACTION_FIELDS]
)

TOO_FEW_FIELDS = "too_few_fields"

# Lines set aside by the loaders, with the reason they failed validation.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("reason", T.StringType(), True),
    ]
)


def _reason(parts: Column, parsed: dict[str, Column]) -> Column:
    rule = F.when(F.size(parts) < F.lit(FIELD_COUNT), F.lit(TOO_FEW_FIELDS))
    for name in INTEGER_FIELDS:
        rule = rule.when(parsed[name].isNull(), F.lit(f"bad_{name}"))
    return rule


def parse_action_lines(lines: DataFrame) -> DataFrame:
    """Type every line; ``reason`` is null for valid lines.

    Output columns: ``src_file, line_no, value``, the 13 typed fields and
    ``reason``. No shuffle; fully code-generated. The split runs once per line:
    it is produced by a one-row ``explode``, so filters on the typed fields
    stop above it instead of being pushed below and re-splitting the line in
    every predicate. A null line is treated as an empty one (too few fields).
    """
    text = F.coalesce(F.col("value"), F.lit(""))
    staged = split_once(lines, "_parts", split_fields(text, UNDERSCORE))
    parsed: dict[str, Column] = {}
    for pos, (name, typ) in enumerate(ACTION_FIELDS):
        raw = field(F.col("_parts"), pos)
        parsed[name] = parse_long(raw) if isinstance(typ, T.LongType) else raw
    return staged.select(
        "src_file",
        "line_no",
        "value",
        *[parsed[name].alias(name) for name, _ in ACTION_FIELDS],
        _reason(F.col("_parts"), parsed).alias("reason"),
    )


def valid_actions(lines: DataFrame, keep_value: bool = False) -> DataFrame:
    """The typed actions of every valid line, repeats kept."""
    cols = ACTION_COLUMNS + (["value"] if keep_value else [])
    return parse_action_lines(lines).where(F.col("reason").isNull()).select(*cols)


def invalid_action_lines(lines: DataFrame) -> DataFrame:
    """Lines that fail validation: ``src_file, line_no, value, reason``."""
    return (
        parse_action_lines(lines)
        .where(F.col("reason").isNotNull())
        .select("src_file", "line_no", "value", "reason")
    )
