"""Turn the text files that servers write into the line tables that all other jobs read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.sources.lines import AD_LOG, APP_LOG, VISIT_LOG, log_path, path_below, read_log, read_text_log
from clickflow.sources.sinks import new_output_dir, write_records

LOGS = (VISIT_LOG, AD_LOG, APP_LOG)


def ingest_text_logs(spark: SparkSession, text_dir: str, tables_dir: str) -> str:
    """Write one line table in ``tables_dir`` for each log, from the text files below ``<text_dir>/<log>``.

    ``src_file`` is a file's path below the folder of its log. Only a line feed ends a line, and every
    line is kept as it is, empty ones too. Files are read in splits and lines are numbered from the
    number of lines in a file's earlier splits, so no task reads or sorts a whole file. Tables must not
    exist yet. Returns ``tables_dir``, which the other jobs take as their source.
    """
    for log in LOGS:
        folder = f"{text_dir.rstrip('/')}/{log}"
        lines = read_text_log(spark, folder, name=path_below(F.col("src_file"), folder))
        write_records(lines, log_path(tables_dir, log))
    return tables_dir


def ingest_text_logs_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest the text files in ``source_dir`` into new tables; returns all their lines with the name of their ``log``."""
    tables = ingest_text_logs(spark, source_dir, new_output_dir(spark, "line-tables"))
    return reduce(DataFrame.union, [read_log(spark, tables, log).select(F.lit(log).alias("log"), "src_file", "line_no", "value") for log in LOGS])


#: Over the line tables that the text files hold.
INGEST_TEXT_LOGS_SQL = """SELECT 'visit_log' AS log, src_file, line_no, value FROM visit_log
UNION ALL SELECT 'ad_log', src_file, line_no, value FROM ad_log
UNION ALL SELECT 'app_log', src_file, line_no, value FROM app_log"""
