"""Incremental upkeep of daily category counts: merge each new batch of log files.

The target is a :class:`clickflow.sources.versioned.VersionedTable` whose
main part is keyed by ``(date, category_id)`` and whose ``files`` part lists
every source file already merged. A merge:

1. counts the batch under the category rules per (source file, action date),
   and drops files that were merged before (a re-run batch adds nothing);
2. sums those counts per (date, category);
3. unions the counts with the current version and re-aggregates by key
   (existing keys increase, new keys appear), one shuffle of a table that is
   bounded by days x categories;
4. writes the counts and the file list as the next version and commits both
   with one record, so they never disagree.

A stop before the commit leaves the previous version current. The result
after all files are merged is the same for any order and batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.plans.categories import COUNT_COLUMNS, _count_kinds, category_contributions
from clickflow.plans.quality import file_date
from clickflow.plans.sql_common import CONTRIBUTIONS_CTE
from clickflow.sources.actions import valid_actions
from clickflow.sources.lines import VISIT_LOG, read_log
from clickflow.sources.sinks import ensure_checkpoint_dir, new_output_dir
from clickflow.sources.versioned import VersionedTable

DAILY_COUNTS_SCHEMA = T.StructType(
    [T.StructField("date", T.StringType()), T.StructField("category_id", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
)
FILES_SCHEMA = T.StructType([T.StructField("src_file", T.StringType())])


def daily_counts_table(spark: SparkSession, target_dir: str) -> VersionedTable:
    """Counts (part ``rows``) and merged source files (part ``files``), committed together."""
    return VersionedTable(spark, target_dir, {"rows": DAILY_COUNTS_SCHEMA, "files": FILES_SCHEMA})


def daily_category_counts(actions: DataFrame) -> DataFrame:
    """Category counts per action date."""
    return _count_kinds(category_contributions(actions, "date"), "date")


def file_daily_counts(lines: DataFrame) -> DataFrame:
    """Category counts per (source file, action date): small, and enough to merge any batching of files."""
    return _count_kinds(category_contributions(valid_actions(lines), "src_file", "date"), "src_file", "date")


def merge_file_counts(file_counts: DataFrame, target_dir: str) -> int:
    """Upsert per-file daily counts of a batch of files; returns the new committed version.

    Rows without a category stand for files of the batch that hold no valid
    action: they are recorded as merged and add no counts.
    """
    spark = file_counts.sparkSession
    table = daily_counts_table(spark, target_dir)
    version = table.latest_version()
    done = table.read(version, "files")
    fresh = file_counts.join(done, "src_file", "left_anti")
    counted = fresh.where(F.col("category_id").isNotNull())
    batch = counted.groupBy("date", "category_id").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    merged = (
        table.read(version)
        .unionByName(batch)
        .groupBy("date", "category_id")
        .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    )
    files = done.unionByName(fresh.select("src_file")).distinct()
    return table.write({"rows": merged, "files": files}, version + 1)


def merge_daily_category_counts(lines: DataFrame, target_dir: str) -> int:
    """Merge a batch of raw visit-log lines into the target; returns the new version.

    Every source file of the batch is recorded, including files without a
    valid action, so re-running the batch adds nothing. The lines are parsed
    once: their counts are checkpointed to the shared folder.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    counts = file_daily_counts(lines).checkpoint()
    present = lines.select("src_file").distinct().join(counts.select("src_file").distinct(), "src_file", "left_anti")
    empty = present.select("src_file", *[F.lit(None).cast(f.dataType).alias(f.name) for f in counts.schema.fields[1:]])
    return merge_file_counts(counts.unionByName(empty), target_dir)


def read_daily_category_counts(spark: SparkSession, target_dir: str) -> DataFrame:
    """The latest committed daily counts."""
    return daily_counts_table(spark, target_dir).read()


def backfill_daily_category_counts(
    spark: SparkSession, source_dir: str, target_dir: str | None = None, batches: int = 4
) -> DataFrame:
    """Merge every file of the visit log in ``batches`` batches of consecutive file dates.

    The log is read once: per-file daily counts are checkpointed to the shared
    folder and each batch merges its files' rows of that small table.
    """
    ensure_checkpoint_dir(spark)
    target = target_dir or new_output_dir(spark, "daily-category-counts")
    lines = read_log(spark, source_dir, VISIT_LOG)
    counts = file_daily_counts(lines)
    files = lines.select("src_file").distinct()
    every_file = files.join(counts, "src_file", "left")
    per_file = every_file.withColumn("_file_date", file_date()).checkpoint(eager=True)
    dates = [r[0] for r in per_file.select("_file_date").distinct().orderBy(F.asc_nulls_last("_file_date")).collect()]
    size = max(1, -(-len(dates) // max(1, batches)))
    for i in range(0, len(dates), size):
        group = dates[i : i + size]
        known = [d for d in group if d is not None]
        cond = F.col("_file_date").isin(known) if known else F.lit(False)
        if any(d is None for d in group):
            cond = cond | F.col("_file_date").isNull()
        merge_file_counts(per_file.where(cond).drop("_file_date"), target)
    return read_daily_category_counts(spark, target)


def merge_daily_category_counts_from_logs(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    return backfill_daily_category_counts(spark, source_dir, target_dir)


MERGE_DAILY_CATEGORY_COUNTS_SQL = f"""WITH {CONTRIBUTIONS_CTE}
SELECT date, category_id,
       CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
       CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
FROM contributions GROUP BY date, category_id"""
