"""Typing of the ad-click log.

A line is ``ts province city user_id ad_id`` separated by runs of ASCII
whitespace. Trailing empty fields are dropped; a leading blank gives an empty
first field and shifts the rest. A line is valid with at least 5 fields, and
fields past the fifth are ignored. Nothing is parsed as a number, so ``'017'``
and ``'17'`` are different ads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.splitting import ASCII_WHITESPACE_RUN, field, split_fields, split_once

AD_FIELDS = ["ts", "province", "city", "user_id", "ad_id"]
AD_COLUMNS = ["src_file", "line_no"] + AD_FIELDS
AD_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType(), True), T.StructField("line_no", T.LongType(), True)]
    + [T.StructField(name, T.StringType(), True) for name in AD_FIELDS]
)


def parse_ad_lines(lines: DataFrame) -> DataFrame:
    """All lines with their five text fields and a ``valid`` flag (null lines are invalid)."""
    text = F.coalesce(F.col("value"), F.lit(""))
    staged = split_once(lines, "_parts", split_fields(text, ASCII_WHITESPACE_RUN))
    return staged.select(
        "src_file",
        "line_no",
        "value",
        *[field(F.col("_parts"), i).alias(name) for i, name in enumerate(AD_FIELDS)],
        (F.size("_parts") >= F.lit(len(AD_FIELDS))).alias("valid"),
    )


def valid_ad_clicks(lines: DataFrame) -> DataFrame:
    """One row per valid click line, repeats kept."""
    return parse_ad_lines(lines).where("valid").select(*AD_COLUMNS)


def invalid_ad_lines(lines: DataFrame) -> DataFrame:
    """Lines with fewer than five fields."""
    return parse_ad_lines(lines).where(~F.col("valid")).select("src_file", "line_no", "value")
