"""Load jobs: raw log lines to typed tables, with a quarantine for bad lines.

Each job writes typed rows in one pass over the lines and quarantined rows in a
second. Reading a log twice is cheaper than holding all of it between the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators.aggregates import observed
from clickflow.plans.sql_common import ACTIONS_CTE, AD_CLICKS_CTE
from clickflow.sources.actions import ACTION_COLUMNS, ACTION_SCHEMA, parse_action_lines, valid_actions
from clickflow.sources.ads import AD_COLUMNS, AD_SCHEMA, parse_ad_lines
from clickflow.sources.lines import AD_LOG, VISIT_LOG, read_log, read_text_log
from clickflow.sources.sinks import new_output_dir, read_records, write_records

QUARANTINE_COLUMNS = ("src_file", "line_no", "value", "reason")


def load_user_actions(lines: DataFrame, actions_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the typed actions and, in a second pass, the quarantined lines; return the actions read back."""
    parsed = parse_action_lines(lines)
    write_records(parsed.where(F.col("reason").isNull()).select(*ACTION_COLUMNS), actions_dir)
    write_records(
        parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS),
        quarantine_dir,
    )
    return read_records(lines.sparkSession, actions_dir, ACTION_SCHEMA)


def load_ad_clicks(lines: DataFrame, clicks_dir: str, quarantine_dir: str) -> DataFrame:
    """Write the typed clicks and the lines with fewer than five fields; return the clicks."""
    parsed = parse_ad_lines(lines)
    write_records(parsed.where("valid").select(*AD_COLUMNS), clicks_dir)
    write_records(
        parsed.where(~F.col("valid")).select(
            "src_file", "line_no", "value", F.lit("too_few_fields").alias("reason")
        ),
        quarantine_dir,
    )
    return read_records(lines.sparkSession, clicks_dir, AD_SCHEMA)


def load_actions_with_counters(lines: DataFrame, actions_dir: str, quarantine_dir: str) -> DataFrame:
    """Load as :func:`load_user_actions` does, and count total, valid and invalid lines while writing the actions.

    The counts are observed metrics of the write job itself, gathered in the
    stage that writes, so retried tasks are not counted twice.
    """
    parsed = parse_action_lines(lines)
    watched, obs = observed(
        parsed,
        "line_counts",
        total_lines=F.count(F.lit(1)),
        valid_lines=F.count_if(F.col("reason").isNull()),
    )
    write_records(watched.where(F.col("reason").isNull()).select(*ACTION_COLUMNS), actions_dir)
    write_records(parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS), quarantine_dir)
    m = obs.get
    total, valid = int(m.get("total_lines", 0) or 0), int(m.get("valid_lines", 0) or 0)
    schema = T.StructType(
        [T.StructField(n, T.LongType(), False) for n in ("total_lines", "valid_lines", "invalid_lines")]
    )
    return lines.sparkSession.createDataFrame([(total, valid, total - valid)], schema)


def count_valid_actions(lines: DataFrame) -> DataFrame:
    """One row: the number of valid action lines, repeats counted."""
    return valid_actions(lines).agg(F.count(F.lit(1)).alias("action_count"))


# --- jobs from the raw log folder ------------------------------------------------


def line_table_from_logs(spark: SparkSession, text_dir: str) -> DataFrame:
    """The raw text files of one log as the line table that all other jobs read."""
    return read_text_log(spark, text_dir)


def load_user_actions_from_logs(
    spark: SparkSession, source_dir: str, actions_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    return load_user_actions(
        read_log(spark, source_dir, VISIT_LOG),
        actions_dir or new_output_dir(spark, "actions"),
        quarantine_dir or new_output_dir(spark, "actions-quarantine"),
    )


def load_ad_clicks_from_logs(
    spark: SparkSession, source_dir: str, clicks_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    return load_ad_clicks(
        read_log(spark, source_dir, AD_LOG),
        clicks_dir or new_output_dir(spark, "ad-clicks"),
        quarantine_dir or new_output_dir(spark, "ad-clicks-quarantine"),
    )


def load_actions_with_counters_from_logs(
    spark: SparkSession, source_dir: str, actions_dir: str | None = None, quarantine_dir: str | None = None
) -> DataFrame:
    return load_actions_with_counters(
        read_log(spark, source_dir, VISIT_LOG),
        actions_dir or new_output_dir(spark, "actions-counted"),
        quarantine_dir or new_output_dir(spark, "actions-counted-quarantine"),
    )


def count_valid_actions_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return count_valid_actions(read_log(spark, source_dir, VISIT_LOG))


# --- reference SQL (DuckDB) --------------------------------------------------------------

LOAD_USER_ACTIONS_SQL = f"WITH {ACTIONS_CTE}\nSELECT * EXCLUDE (value) FROM actions"

LOAD_AD_CLICKS_SQL = f"WITH {AD_CLICKS_CTE}\nSELECT * FROM clicks"

LOAD_ACTIONS_WITH_COUNTERS_SQL = f"""WITH {ACTIONS_CTE}
SELECT CAST((SELECT count(*) FROM visit_log) AS BIGINT) AS total_lines,
       CAST((SELECT count(*) FROM actions) AS BIGINT) AS valid_lines,
       CAST((SELECT count(*) FROM visit_log) - (SELECT count(*) FROM actions) AS BIGINT) AS invalid_lines"""

COUNT_VALID_ACTIONS_SQL = f"WITH {ACTIONS_CTE}\nSELECT CAST(count(*) AS BIGINT) AS action_count FROM actions"
