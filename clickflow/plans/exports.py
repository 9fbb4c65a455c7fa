"""Export and layout jobs for the typed actions, plus samples and generated ranges.

Each export writes to a new folder (never into an existing one) and returns
what it reads back, so the caller sees exactly what later jobs will see.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators.layout import colocate_by_key, compact, route_by_rule, tag_partition
from clickflow.operators.ranking import with_position
from clickflow.operators.sampling import sample_bernoulli, sample_poisson
from clickflow.operators.udf import map_batches
from clickflow.plans.sql_common import ACTIONS_CTE
from clickflow.sources.actions import ACTION_SCHEMA, valid_actions
from clickflow.sources.lines import VISIT_LOG, number_range, read_log
from clickflow.sources.sinks import (
    new_output_dir,
    pair_line,
    read_records,
    read_text_lines,
    write_records,
    write_text,
)

SAMPLE_COLUMNS = ["src_file", "line_no", "session_id", "page_id", "action_time", "city_id"]
EXPORT_COLUMNS = ["position", "src_file", "line_no", "session_id", "page_id", "action_time"]


def archive_actions(actions: DataFrame, out_dir: str) -> DataFrame:
    """Save typed actions as Parquet and reload them with the same types."""
    write_records(actions, out_dir)
    return read_records(actions.sparkSession, out_dir, ACTION_SCHEMA)


def compact_actions(actions: DataFrame, out_dir: str, files: int = 8) -> DataFrame:
    """Write the actions as at most ``files`` files; parsing stays spread over all cores."""
    rows = actions.select(*SAMPLE_COLUMNS)
    write_records(compact(rows, files, parallel_upstream=True), out_dir)
    return read_records(actions.sparkSession, out_dir, rows.schema)


def colocate_actions_by_session(actions: DataFrame, out_dir: str, files: int = 32) -> DataFrame:
    """Write actions so that each session's rows are in one file (at most ``files`` files)."""
    rows = actions.select("src_file", "line_no", "session_id", "page_id", "action_time")
    write_records(colocate_by_key(rows, files, ["session_id"]), out_dir)
    return read_records(actions.sparkSession, out_dir, rows.schema)


def route_users(actions: DataFrame, out_dir: str, m: int = 3) -> DataFrame:
    """Route 0 for user ids divisible by ``m``, else 1; one output subfolder per route."""
    rows = actions.select("src_file", "line_no", "user_id", route_by_rule(F.col("user_id"), m).alias("route"))
    write_records(rows, out_dir, partition_by=["route"])
    return read_records(actions.sparkSession, out_dir, rows.schema).select("src_file", "line_no", "user_id", "route")


def tag_actions_with_partition(actions: DataFrame) -> DataFrame:
    """Each action with the number of the partition that holds it."""
    return tag_partition(actions.select("src_file", "line_no", "session_id"), "partition_id")


def page_group_batches(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Example user batch function: a coarse page group and a click flag per action."""
    page = batch.column(batch.schema.get_field_index("page_id"))
    click = batch.column(batch.schema.get_field_index("click_category_id"))
    return pa.RecordBatch.from_arrays(
        [
            batch.column(batch.schema.get_field_index("src_file")),
            batch.column(batch.schema.get_field_index("line_no")),
            pc.divide(page, pa.scalar(10, pa.int64())),
            pc.not_equal(click, pa.scalar(-1, pa.int64())),
        ],
        names=["src_file", "line_no", "page_group", "is_click"],
    )


PAGE_GROUP_SCHEMA = "src_file string, line_no long, page_group long, is_click boolean"


def batch_map_actions(actions: DataFrame, fn=page_group_batches, schema=PAGE_GROUP_SCHEMA) -> DataFrame:
    """Run a batch function (Arrow in, Arrow out) over the actions."""
    return map_batches(actions.select("src_file", "line_no", "page_id", "click_category_id"), fn, schema)


def sorted_export(actions: DataFrame, out_dir: str) -> DataFrame:
    """Number actions in one global order (time, file, line) and write them in that order."""
    rows = actions.select("src_file", "line_no", "session_id", "page_id", "action_time")
    numbered = with_position(rows, [F.asc("action_time"), F.asc("src_file"), F.asc("line_no")])
    write_records(numbered.select(*EXPORT_COLUMNS), out_dir)
    return read_records(actions.sparkSession, out_dir).select(*EXPORT_COLUMNS)


def page_counts_text(actions: DataFrame, out_dir: str) -> DataFrame:
    """Write ``(page_id,count)`` lines to a new folder and read them back."""
    counts = actions.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"))
    write_text(counts, out_dir, pair_line("page_id", "n"))
    return read_text_lines(actions.sparkSession, out_dir, "line")


def line_number_range(lines: DataFrame, start: int = 1, slices: int = 64) -> DataFrame:
    """Integers ``start .. start + n - 1`` for the n rows of ``lines``, in ``slices`` partitions."""
    n = lines.count()
    return number_range(lines.sparkSession, start, n, slices)


# --- jobs from the raw log folder ------------------------------------------------


def _actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_actions(read_log(spark, source_dir, VISIT_LOG))


def archive_user_actions_from_logs(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return archive_actions(_actions(spark, source_dir), out_dir or new_output_dir(spark, "actions-archive"))


def compact_action_files_from_logs(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, files: int = 8
) -> DataFrame:
    return compact_actions(_actions(spark, source_dir), out_dir or new_output_dir(spark, "actions-compact"), files)


def colocate_actions_by_session_from_logs(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, files: int = 32
) -> DataFrame:
    return colocate_actions_by_session(
        _actions(spark, source_dir), out_dir or new_output_dir(spark, "actions-by-session"), files
    )


def route_users_by_rule_from_logs(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, m: int = 3
) -> DataFrame:
    return route_users(_actions(spark, source_dir), out_dir or new_output_dir(spark, "actions-routed"), m)


def tag_rows_with_partition_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return tag_actions_with_partition(_actions(spark, source_dir))


def batch_map_user_function_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return batch_map_actions(_actions(spark, source_dir))


def sorted_action_export_from_logs(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return sorted_export(_actions(spark, source_dir), out_dir or new_output_dir(spark, "actions-sorted"))


def write_page_counts_text_from_logs(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    return page_counts_text(_actions(spark, source_dir), out_dir or new_output_dir(spark, "page-counts-text"))


def number_range_from_logs(spark: SparkSession, source_dir: str, start: int = 1, slices: int = 64) -> DataFrame:
    return line_number_range(read_log(spark, source_dir, VISIT_LOG), start, slices)


def sample_actions_bernoulli_from_logs(
    spark: SparkSession, source_dir: str, fraction: float = 0.5, seed: int = 10
) -> DataFrame:
    return sample_bernoulli(_actions(spark, source_dir).select(*SAMPLE_COLUMNS), fraction, seed)


def sample_actions_with_replacement_from_logs(
    spark: SparkSession, source_dir: str, fraction: float = 2.0, seed: int = 10
) -> DataFrame:
    return sample_poisson(_actions(spark, source_dir).select(*SAMPLE_COLUMNS), fraction, seed)


# --- reference SQL (DuckDB) --------------------------------------------------------------

ARCHIVE_USER_ACTIONS_SQL = f"WITH {ACTIONS_CTE}\nSELECT * EXCLUDE (value) FROM actions"

COMPACT_ACTION_FILES_SQL = f"""WITH {ACTIONS_CTE}
SELECT src_file, line_no, session_id, page_id, action_time, city_id FROM actions"""

COLOCATE_ACTIONS_BY_SESSION_SQL = f"""WITH {ACTIONS_CTE}
SELECT src_file, line_no, session_id, page_id, action_time FROM actions"""

ROUTE_USERS_BY_RULE_SQL = f"""WITH {ACTIONS_CTE}
SELECT src_file, line_no, user_id, CAST(CASE WHEN user_id % 3 = 0 THEN 0 ELSE 1 END AS INTEGER) AS route
FROM actions"""

SORTED_ACTION_EXPORT_SQL = f"""WITH {ACTIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY action_time, src_file, line_no) AS BIGINT) AS position,
       src_file, line_no, session_id, page_id, action_time
FROM actions"""

WRITE_PAGE_COUNTS_TEXT_SQL = f"""WITH {ACTIONS_CTE}
SELECT '(' || page_id || ',' || count(*) || ')' AS line FROM actions GROUP BY page_id"""

NUMBER_RANGE_SQL = "SELECT CAST(range AS BIGINT) AS v FROM range(1, 1 + (SELECT count(*) FROM visit_log))"
