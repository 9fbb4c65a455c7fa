"""Service-log jobs: word counts, text search, level counts and user code over lines.

Words are split like Java's ``String.split`` (trailing empty words dropped,
one ``''`` for an empty line, none for a blank line) and kept byte for byte:
case, punctuation and non-ASCII letters are not normalised. Counting is a
partially aggregated ``explode``/``groupBy``; very long lines only make
``explode`` emit more rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.functions.logs import log_level
from clickflow.functions.splitting import ASCII_WHITESPACE_RUN, SPACE, split_fields
from clickflow.operators.ranking import take_n
from clickflow.operators.sequences import with_last
from clickflow.operators.udf import contains_text, pipe_command
from clickflow.plans.sql_common import duck_split
from clickflow.sources.lines import APP_LOG, read_log
from clickflow.sources.sinks import foreach_sink

UPPER_CASE_COMMAND = ("tr", "a-z", "A-Z")
LINES_PER_SLICE = 10_000


def words(lines: DataFrame, separator: str = ASCII_WHITESPACE_RUN) -> DataFrame:
    """One row per word of every line, split with the trailing-empty rule."""
    return lines.select(F.explode(split_fields(F.col("value"), separator)).alias("word"))


def word_count(lines: DataFrame, separator: str = ASCII_WHITESPACE_RUN) -> DataFrame:
    """Occurrences of each distinct word, split on runs of ASCII whitespace."""
    return words(lines, separator).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_single_space(lines: DataFrame) -> DataFrame:
    """Occurrences of each distinct word, split on single spaces."""
    return word_count(lines, SPACE)


def matching_word_count(lines: DataFrame, needle: str = "H") -> DataFrame:
    """Counts of the words containing ``needle`` (case-sensitive); lines without it are skipped early."""
    candidates = lines.where(F.col("value").contains(needle))
    return (
        words(candidates)
        .where(F.col("word").contains(needle))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def search_lines(lines: DataFrame, query: str = "WARN") -> DataFrame:
    """Lines whose text contains ``query`` (case-sensitive), unchanged."""
    return lines.where(F.col("value").contains(query)).select("src_file", "line_no", "value")


def log_level_counts(lines: DataFrame) -> DataFrame:
    """Lines per level prefix (null when a line has none)."""
    return lines.groupBy(log_level().alias("level")).agg(F.count(F.lit(1)).alias("line_count"))


def log_events(lines: DataFrame) -> DataFrame:
    """Entries that span several lines, such as an error with its stack trace, as one row each.

    A line with a level starts an event and the lines after it in its file belong to it; lines before a
    file's first event form one without a level. The start of each line's event is carried along the file
    from one stretch of lines to the next, so no task holds a whole file.
    """
    start = F.when(log_level().isNotNull(), F.struct("line_no", log_level().alias("level")))
    begun = with_last(lines.withColumn("start", start), ["src_file"], ["line_no"], "start", F.floor(F.col("line_no") / LINES_PER_SLICE), "event")
    held = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    events = begun.groupBy("src_file", "event").agg(held.alias("lines"))
    return events.select(
        "src_file", F.col("lines")[0]["line_no"].alias("first_line_no"), "event.level", F.size("lines").cast("long").alias("line_count"),
        F.array_join("lines.value", "\n").alias("text"),
    )


def first_lines(lines: DataFrame, n: int = 20) -> DataFrame:
    """The first n lines in file order (file path as text, then line number)."""
    return take_n(lines, [F.asc("src_file"), F.asc("line_no")], n).select("position", "src_file", "line_no", "value")


def pipe_lines(lines: DataFrame, command: Sequence[str] = UPPER_CASE_COMMAND) -> DataFrame:
    """Each line (CRs removed) through an external command on the executors."""
    cleaned = lines.select(F.regexp_replace("value", "\r", "").alias("value"))
    return pipe_command(cleaned, "value", command, "line")


def flag_matching_lines(lines: DataFrame, query: str = "WARN") -> DataFrame:
    """Applies a parameterised user row function (here: contains ``query``) to every line."""
    matches = contains_text(query)
    return lines.select("src_file", "line_no", matches(F.col("value")).alias("matches"))


def notify_lines(lines: DataFrame, notify: Callable[[Row], None], query: str = "WARN") -> DataFrame:
    """Run ``notify`` once per line containing ``query``, on the executors.

    Returns one row with the number of lines handled (``notified_lines``).
    """
    spark = lines.sparkSession
    handled = foreach_sink(search_lines(lines, query), notify)
    schema = T.StructType([T.StructField("notified_lines", T.LongType(), False)])
    return spark.createDataFrame([(int(handled),)], schema)


def log_notification(row: Row) -> None:
    """Default notification: one line on the executor's standard error."""
    import sys

    print(f"notify {row['src_file']}:{row['line_no']} {row['value']}", file=sys.stderr)


# --- jobs from the raw log folder ------------------------------------------------


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_log(spark, source_dir, APP_LOG)


def word_count_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return word_count(_lines(spark, source_dir))


def word_count_single_space_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return word_count_single_space(_lines(spark, source_dir))


def matching_word_count_from_logs(spark: SparkSession, source_dir: str, needle: str = "H") -> DataFrame:
    return matching_word_count(_lines(spark, source_dir), needle)


def search_log_lines_from_logs(spark: SparkSession, source_dir: str, query: str = "WARN") -> DataFrame:
    return search_lines(_lines(spark, source_dir), query)


def log_level_counts_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return log_level_counts(_lines(spark, source_dir))


def log_events_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return log_events(_lines(spark, source_dir))


def first_log_lines_from_logs(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    return first_lines(_lines(spark, source_dir), n)


def pipe_lines_through_command_from_logs(
    spark: SparkSession, source_dir: str, command: Sequence[str] = UPPER_CASE_COMMAND
) -> DataFrame:
    return pipe_lines(_lines(spark, source_dir), command)


def apply_user_row_function_from_logs(spark: SparkSession, source_dir: str, query: str = "WARN") -> DataFrame:
    return flag_matching_lines(_lines(spark, source_dir), query)


def notify_warn_lines_from_logs(spark: SparkSession, source_dir: str, query: str = "WARN") -> DataFrame:
    return notify_lines(_lines(spark, source_dir), log_notification, query)


# --- reference SQL (DuckDB) --------------------------------------------------------------

_WS = "[ \\t\\n\\v\\f\\r]+"

WORD_COUNT_SQL = f"""SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({duck_split('value', _WS)}) AS word FROM app_log) GROUP BY word"""

WORD_COUNT_SINGLE_SPACE_SQL = f"""SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({duck_split('value', ' ')}) AS word FROM app_log) GROUP BY word"""

MATCHING_WORD_COUNT_SQL = f"""SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest({duck_split('value', _WS)}) AS word FROM app_log)
WHERE contains(word, 'H') GROUP BY word"""

SEARCH_LOG_LINES_SQL = "SELECT src_file, line_no, value FROM app_log WHERE contains(value, 'WARN')"

LOG_LEVEL_COUNTS_SQL = """SELECT nullif(regexp_extract(value, '^([A-Z]+):', 1), '') AS level,
       CAST(count(*) AS BIGINT) AS line_count
FROM app_log GROUP BY 1"""

FIRST_LOG_LINES_SQL = """SELECT CAST(row_number() OVER (ORDER BY src_file, line_no) AS BIGINT) AS position,
       src_file, line_no, value
FROM app_log ORDER BY src_file, line_no LIMIT 20"""

# ASCII a-z made upper case, everything else unchanged, as `tr a-z A-Z` does.
PIPE_LINES_THROUGH_COMMAND_SQL = """SELECT translate(replace(value, chr(13), ''),
       'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS line
FROM app_log"""

LOG_EVENTS_SQL = """WITH l AS (
  SELECT *, nullif(regexp_extract(value, '^([A-Z]+):', 1), '') AS level FROM app_log
),
n AS (SELECT *, count(level) OVER (PARTITION BY src_file ORDER BY line_no) AS event FROM l)
SELECT src_file, min(line_no) AS first_line_no, max(level) AS level, CAST(count(*) AS BIGINT) AS line_count,
       string_agg(value, chr(10) ORDER BY line_no) AS text
FROM n GROUP BY src_file, event"""
