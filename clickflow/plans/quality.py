"""Data-quality jobs over the raw user-action log: bad, repeated and late lines.

Repeats are found by grouping on the raw text with partial aggregation, so a
line delivered many times costs one row per map task; "first copy" is the
minimum of ``(src_file, line_no)``, an aggregate, never a sort of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.validation import parse_iso_date
from clickflow.plans.sql_common import ACTIONS_CTE
from clickflow.sources.actions import invalid_action_lines, valid_actions
from clickflow.sources.lines import VISIT_LOG, read_log


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct raw line text once."""
    return lines.select("value").distinct()


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Values on two or more rows: copies and the first (src_file, line_no) holding them."""
    grouped = lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("src_file", "line_no")).alias("_first")
    )
    return grouped.where(F.col("copies") >= 2).select(
        "value", "copies", F.col("_first.src_file").alias("first_file"), F.col("_first.line_no").alias("first_line_no")
    )


def dedup_actions(lines: DataFrame) -> DataFrame:
    """Typed actions with byte-equal copies removed, keeping the smallest (src_file, line_no).

    Copies go before the lines are parsed, so only raw lines are shuffled and each is parsed once.
    """
    first = lines.groupBy("value").agg(F.min(F.struct("src_file", "line_no")).alias("_first"))
    return valid_actions(first.select("_first.*", "value"))


def file_date(src_file=None):
    """The ten characters after the first ``dt=`` of a log file path, or null."""
    path = F.col("src_file") if src_file is None else src_file
    pos = F.locate("dt=", path)
    return F.when(pos > 0, path.substr(pos + F.lit(3), F.lit(10)))


def late_actions(actions: DataFrame) -> DataFrame:
    """Valid actions whose date is earlier than the date of the file they arrived in."""
    fdate = file_date()
    staged = actions.select(
        "src_file",
        "line_no",
        "date",
        fdate.alias("file_date"),
        parse_iso_date(F.col("date")).alias("_d"),
        parse_iso_date(fdate).alias("_f"),
    )
    return staged.where(F.col("_d") < F.col("_f")).select(
        "src_file", "line_no", "date", "file_date", F.datediff("_f", "_d").cast("int").alias("days_late")
    )


# --- jobs from the raw log folder ------------------------------------------------


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_log(spark, source_dir, VISIT_LOG)


def distinct_action_lines_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_lines(_lines(spark, source_dir))


def duplicate_action_lines_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_lines(_lines(spark, source_dir))


def invalid_action_lines_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return invalid_action_lines(_lines(spark, source_dir))


def dedup_user_actions_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return dedup_actions(_lines(spark, source_dir))


def late_action_lines_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_actions(valid_actions(_lines(spark, source_dir)))


# --- reference SQL (DuckDB) --------------------------------------------------------------

DISTINCT_ACTION_LINES_SQL = "SELECT DISTINCT value FROM visit_log"

DUPLICATE_ACTION_LINES_SQL = """SELECT value, CAST(count(*) AS BIGINT) AS copies,
       min({'f': src_file, 'l': line_no}).f AS first_file, min({'f': src_file, 'l': line_no}).l AS first_line_no
FROM visit_log GROUP BY value HAVING count(*) >= 2"""

INVALID_ACTION_LINES_SQL = f"""WITH {ACTIONS_CTE}
SELECT src_file, line_no, value,
       CASE WHEN n_fields < 13 THEN 'too_few_fields'
            WHEN user_id IS NULL THEN 'bad_user_id'
            WHEN page_id IS NULL THEN 'bad_page_id'
            WHEN click_category_id IS NULL THEN 'bad_click_category_id'
            WHEN click_product_id IS NULL THEN 'bad_click_product_id'
            ELSE 'bad_city_id' END AS reason
FROM parsed_lines
WHERE NOT (n_fields >= 13 AND user_id IS NOT NULL AND page_id IS NOT NULL AND click_category_id IS NOT NULL
           AND click_product_id IS NOT NULL AND city_id IS NOT NULL)"""

DEDUP_USER_ACTIONS_SQL = f"""WITH {ACTIONS_CTE}
SELECT * EXCLUDE (value, rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY src_file, line_no) AS rn FROM actions
) WHERE rn = 1"""

LATE_ACTION_LINES_SQL = f"""WITH {ACTIONS_CTE},
f AS (
  SELECT src_file, line_no, date,
         CASE WHEN strpos(src_file, 'dt=') > 0 THEN substr(src_file, strpos(src_file, 'dt=') + 3, 10) END AS file_date
  FROM actions
),
d AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS dd,
    CASE WHEN regexp_full_match(file_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(file_date, '%Y-%m-%d') AS DATE) END AS fd
  FROM f
)
SELECT src_file, line_no, date, file_date, CAST(date_diff('day', dd, fd) AS INTEGER) AS days_late
FROM d WHERE dd < fd"""
