"""Ad-click analytics: rankings per region, hourly counts, lists and exports.

Every click line counts once, repeats included; ids are text exactly as split.
Counts are partially aggregated per map task before any shuffle, so a hot
province or ad costs one row per task. Lists that a result asks for (all ad
ids of a province) are built from pre-counted (province, ad) pairs, so the
shuffle moves counts, never raw clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.validation import is_ascii_digits
from clickflow.operators.aggregates import bucket_arrays
from clickflow.operators.layout import rebalance
from clickflow.operators.ranking import top_n_per_group, with_position
from clickflow.plans.sql_common import AD_CLICKS_CTE
from clickflow.sources.ads import valid_ad_clicks
from clickflow.sources.lines import AD_LOG, LINE_SCHEMA, log_path, read_log, read_log_lines
from clickflow.sources.sinks import (
    new_output_dir,
    read_records,
    read_sequence_file,
    write_records,
    write_sequence_file,
)

HOUR_MS = 3_600_000


def _counts(clicks: DataFrame, *keys: str) -> DataFrame:
    return clicks.groupBy(*keys).agg(F.count(F.lit(1)).alias("click_count"))


def top_ads_per_province(clicks: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads per province; ties by ad id, cut at ``k``."""
    ranked = top_n_per_group(_counts(clicks, "province", "ad_id"), ["province"], [F.desc("click_count"), F.asc("ad_id")], k)
    return ranked.select("province", "ad_id", "click_count", "rank")


def top_ads_per_city(clicks: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most clicked ads per (province, city); ties by ad id."""
    counted = _counts(clicks, "province", "city", "ad_id")
    ranked = top_n_per_group(counted, ["province", "city"], [F.desc("click_count"), F.asc("ad_id")], k)
    return ranked.select("province", "city", "ad_id", "click_count", "rank")


def hourly_ad_clicks_per_province(clicks: DataFrame) -> DataFrame:
    """Clicks per province and UTC hour of ``ts`` (epoch ms); non-numeric ``ts`` is skipped."""
    ts = F.when(is_ascii_digits(F.col("ts")), F.col("ts").try_cast("long"))
    hour = ts - ts % F.lit(HOUR_MS)
    return (
        clicks.select("province", hour.alias("hour_start_ms"))
        .where(F.col("hour_start_ms").isNotNull())
        .groupBy("province", "hour_start_ms")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def province_ad_lists(clicks: DataFrame) -> DataFrame:
    """Per province, every clicked ad id (one per click) sorted as text."""
    counted = _counts(clicks, "province", "ad_id")
    pairs = F.array_sort(F.collect_list(F.struct("ad_id", "click_count")))
    grouped = counted.groupBy("province").agg(pairs.alias("_pairs"))
    ads = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["ad_id"], p["click_count"].cast("int"))))
    return grouped.select("province", ads.alias("ad_ids"))


def file_province_arrays(clicks: DataFrame) -> DataFrame:
    """Per log file, the provinces of its clicks in line order."""
    return bucket_arrays(clicks, "src_file", "line_no", "province", "provinces")


def numeric_text_order(column: str):
    """Sort keys: digit-only texts by numeric value (any length), then the rest as text."""
    c = F.col(column)
    digits = is_ascii_digits(c)
    stripped = F.regexp_replace(c, "^0+", "")
    return [
        F.asc(~digits),
        F.asc(F.when(digits, F.length(stripped))),
        F.asc(F.when(digits, stripped)),
        F.asc(c),
    ]


def sort_ad_ids_numeric(clicks: DataFrame) -> DataFrame:
    """Distinct ad ids numbered in numeric order (digit-only ids first)."""
    ids = clicks.select("ad_id").distinct()
    return with_position(ids, numeric_text_order("ad_id")).select("position", "ad_id")


def approx_distinct_users_per_province(clicks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct clicking users per province."""
    return clicks.groupBy("province").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users"))


def export_province_counts_sequence_file(clicks: DataFrame, out_dir: str) -> DataFrame:
    """Write clicks per province to a SequenceFile folder and read the pairs back."""
    counts = _counts(clicks, "province")
    write_sequence_file(counts, out_dir, "province", "click_count")
    return read_sequence_file(clicks.sparkSession, out_dir, "province", "click_count")


def rebalance_lines(lines: DataFrame, out_dir: str, files: int = 16) -> DataFrame:
    """Write the raw lines as ``files`` files of near-equal row counts; read them back."""
    write_records(rebalance(lines, files), out_dir)
    return read_records(lines.sparkSession, out_dir, LINE_SCHEMA)


# --- jobs from the raw log folder ------------------------------------------------


def _clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_ad_clicks(read_log(spark, source_dir, AD_LOG))


def top_ads_per_province_from_logs(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    return top_ads_per_province(_clicks(spark, source_dir), k)


def top_ads_per_city_from_logs(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    return top_ads_per_city(_clicks(spark, source_dir), k)


def hourly_ad_clicks_per_province_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return hourly_ad_clicks_per_province(_clicks(spark, source_dir))


def province_ad_lists_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return province_ad_lists(_clicks(spark, source_dir))


def file_province_arrays_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_province_arrays(_clicks(spark, source_dir))


def sort_ad_ids_numeric_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return sort_ad_ids_numeric(_clicks(spark, source_dir))


def approx_distinct_users_per_province_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_users_per_province(_clicks(spark, source_dir))


def export_ad_counts_sequence_file_from_logs(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    out = out_dir or new_output_dir(spark, "province-click-counts")
    return export_province_counts_sequence_file(_clicks(spark, source_dir), out)


def rebalance_ad_log_from_logs(
    spark: SparkSession, source_dir: str, out_dir: str | None = None, files: int = 16
) -> DataFrame:
    out = out_dir or new_output_dir(spark, "ad-log-rebalanced")
    # The round-robin shuffle of the rebalance already spreads the rows.
    return rebalance_lines(read_log_lines(spark, log_path(source_dir, AD_LOG)), out, files)


# --- reference SQL (DuckDB) --------------------------------------------------------------

TOP_ADS_PER_PROVINCE_SQL = f"""WITH {AD_CLICKS_CTE},
c AS (SELECT province, ad_id, CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY 1, 2)
SELECT * FROM (
  SELECT province, ad_id, click_count,
         CAST(row_number() OVER (PARTITION BY province ORDER BY click_count DESC, ad_id) AS INTEGER) AS rank
  FROM c) WHERE rank <= 3"""

TOP_ADS_PER_CITY_SQL = f"""WITH {AD_CLICKS_CTE},
c AS (SELECT province, city, ad_id, CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY 1, 2, 3)
SELECT * FROM (
  SELECT province, city, ad_id, click_count,
         CAST(row_number() OVER (PARTITION BY province, city ORDER BY click_count DESC, ad_id) AS INTEGER) AS rank
  FROM c) WHERE rank <= 3"""

HOURLY_AD_CLICKS_PER_PROVINCE_SQL = f"""WITH {AD_CLICKS_CTE},
t AS (SELECT province, TRY_CAST(ts AS BIGINT) AS ms FROM clicks WHERE regexp_full_match(ts, '[0-9]+'))
SELECT province, ms - ms % 3600000 AS hour_start_ms, CAST(count(*) AS BIGINT) AS click_count
FROM t WHERE ms IS NOT NULL GROUP BY 1, 2"""

PROVINCE_AD_LISTS_SQL = f"""WITH {AD_CLICKS_CTE}
SELECT province, list(ad_id ORDER BY ad_id) AS ad_ids FROM clicks GROUP BY province"""

FILE_PROVINCE_ARRAYS_SQL = f"""WITH {AD_CLICKS_CTE}
SELECT src_file, list(province ORDER BY line_no) AS provinces FROM clicks GROUP BY src_file"""

SORT_AD_IDS_NUMERIC_SQL = f"""WITH {AD_CLICKS_CTE},
ids AS (SELECT DISTINCT ad_id FROM clicks),
k AS (SELECT ad_id, regexp_full_match(ad_id, '[0-9]+') AS num, regexp_replace(ad_id, '^0+', '') AS s FROM ids)
SELECT CAST(row_number() OVER (ORDER BY NOT num, CASE WHEN num THEN length(s) END NULLS FIRST,
       CASE WHEN num THEN s END NULLS FIRST, ad_id) AS BIGINT) AS position, ad_id FROM k"""

EXPORT_AD_COUNTS_SEQUENCE_FILE_SQL = f"""WITH {AD_CLICKS_CTE}
SELECT province, CAST(count(*) AS BIGINT) AS click_count FROM clicks GROUP BY province"""

REBALANCE_AD_LOG_SQL = "SELECT src_file, line_no, value FROM ad_log"
