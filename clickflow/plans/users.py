"""User, city, keyword and file views of the user-action log, and set operations on users.

Clicking users versus paying users (kinds as in category counts):

* ``union_click_pay_users``: every click's and every payment's user, duplicates kept;
* ``click_and_pay_users``: users on both sides, each once;
* ``click_never_pay_users``: click rows of users with no payment, one per click
  (one payment removes all of a user's click rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.actions import NO_LIST, PAY, category_ids, is_click, is_pay
from clickflow.functions.validation import parse_iso_date
from clickflow.operators.aggregates import bucket_max, count_by_key
from clickflow.operators.ranking import top_rows, with_position
from clickflow.plans.quality import dedup_actions
from clickflow.plans.sql_common import ACTIONS_CTE, duck_split
from clickflow.sources.actions import valid_actions
from clickflow.sources.lines import VISIT_LOG, read_log
from clickflow.sources.sinks import ensure_checkpoint_dir

#: Rows that one array is expanded to at most.
_EXPAND = 1_000


def actions_per_user(actions: DataFrame) -> DataFrame:
    """Actions of any kind per user."""
    return count_by_key(actions, ["user_id"], "action_count")



def union_click_pay_users(actions: DataFrame) -> DataFrame:
    """Users of all click and all payment actions, duplicates kept.

    An action is one kind only, so the concatenation of the two sides is the
    actions that are either; one filter reads the log once instead of a union
    of two scans.
    """
    return actions.where(is_click() | is_pay()).select("user_id")


def click_and_pay_users(actions: DataFrame) -> DataFrame:
    """Distinct users with at least one click and one payment.

    One partially aggregated pass per user instead of intersecting two scans.
    """
    per_user = actions.groupBy("user_id").agg(
        F.count_if(is_click()).alias("_clicks"), F.count_if(is_pay()).alias("_pays")
    )
    return per_user.where((F.col("_clicks") > 0) & (F.col("_pays") > 0)).select("user_id")


def click_never_pay_users(actions: DataFrame) -> DataFrame:
    """Click rows of users without any payment, one row per click.

    Clicks and payments are counted per user in one scan, and the clicks of users who never paid are
    then expanded again, in blocks, so that no array grows with a user's number of clicks.
    """
    counts = actions.groupBy("user_id").agg(
        F.count_if(is_click()).alias("_clicks"), F.count_if(is_pay()).alias("_pays")
    )
    last_block = F.floor((F.col("_clicks") - 1) / F.lit(_EXPAND))
    blocks = counts.where((F.col("_clicks") > 0) & (F.col("_pays") == 0)).select(
        "user_id", "_clicks", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("_block")
    )
    rows_left = F.least(F.lit(_EXPAND).cast("long"), F.col("_clicks") - F.col("_block") * _EXPAND)
    return blocks.select("user_id", F.explode(F.sequence(F.lit(1).cast("long"), rows_left)).alias("_row")).select("user_id")


def city_action_counts_desc(actions: DataFrame) -> DataFrame:
    """Actions per city, numbered by city id from highest to lowest."""
    counts = count_by_key(actions, ["city_id"], "action_count")
    return with_position(counts, [F.desc("city_id")]).select("position", "city_id", "action_count")


def top_search_keywords(actions: DataFrame, n: int = 20) -> DataFrame:
    """The n most searched keywords, byte for byte (``'NULL'`` is a keyword)."""
    searches = actions.where(F.col("search_keyword") != F.lit(NO_LIST))
    counts = searches.groupBy(F.col("search_keyword").alias("keyword")).agg(F.count(F.lit(1)).alias("search_count"))
    return top_rows(counts, [F.desc("search_count"), F.asc("keyword")], n, "rank").select(
        "rank", "keyword", "search_count"
    )


def file_latest_action_time(actions: DataFrame) -> DataFrame:
    """Per source file, the greatest action time it holds."""
    return bucket_max(actions, "src_file", "action_time", "latest_action_time")


def customer_segments(actions: DataFrame) -> DataFrame:
    """Every paying user's last payment date, payments and paid items, each with a score from 1 to 5.

    A score is the fifth of all paying users that the user's value falls into: 5 is best, equal values score
    alike. Payments without a valid date are skipped. Users are compared through counts of each value, so
    they are never sorted.
    """
    ensure_checkpoint_dir(actions.sparkSession)
    day = F.when(parse_iso_date(F.col("date")).isNotNull(), F.col("date"))
    paid = actions.where(is_pay()).select("user_id", day.alias("date"), F.size(category_ids(F.lit(PAY))).cast("long").alias("items"))
    users = paid.where(F.col("date").isNotNull()).groupBy("user_id").agg(
        F.max("date").alias("last_pay_date"), F.count(F.lit(1)).alias("payments"), F.sum("items").alias("items")
    ).checkpoint()
    total = users.count()
    scored = users
    for value, score in (("last_pay_date", "recency"), ("payments", "frequency"), ("items", "volume")):
        lower = F.coalesce(F.sum("n").over(Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        scores = users.groupBy(value).agg(F.count(F.lit(1)).alias("n")).select(value, (1 + F.floor(5 * lower / total)).cast("int").alias(score))
        scored = scored.join(scores, value)
    return scored.select("user_id", "last_pay_date", "payments", "items", "recency", "frequency", "volume")


# --- jobs from the raw log folder ------------------------------------------------


def _actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_actions(read_log(spark, source_dir, VISIT_LOG))


def customer_segments_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_segments(dedup_actions(read_log(spark, source_dir, VISIT_LOG)))


def actions_per_user_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return actions_per_user(_actions(spark, source_dir))


def union_click_pay_users_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return union_click_pay_users(_actions(spark, source_dir))


def click_and_pay_users_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return click_and_pay_users(_actions(spark, source_dir))


def click_never_pay_users_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return click_never_pay_users(_actions(spark, source_dir))


def city_action_counts_desc_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return city_action_counts_desc(_actions(spark, source_dir))


def top_search_keywords_from_logs(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    return top_search_keywords(_actions(spark, source_dir), n)


def file_latest_action_time_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_latest_action_time(_actions(spark, source_dir))


# --- reference SQL (DuckDB) --------------------------------------------------------------

_USERS_CTE = f"""WITH {ACTIONS_CTE},
clicks AS (SELECT user_id FROM actions WHERE click_category_id <> -1),
pays AS (SELECT user_id FROM actions WHERE click_category_id = -1 AND order_category_ids = 'null'
         AND pay_category_ids <> 'null')"""

ACTIONS_PER_USER_SQL = f"""WITH {ACTIONS_CTE}
SELECT user_id, CAST(count(*) AS BIGINT) AS action_count FROM actions GROUP BY user_id"""

UNION_CLICK_PAY_USERS_SQL = f"{_USERS_CTE}\nSELECT user_id FROM clicks UNION ALL SELECT user_id FROM pays"

CLICK_AND_PAY_USERS_SQL = f"{_USERS_CTE}\nSELECT user_id FROM clicks INTERSECT SELECT user_id FROM pays"

CLICK_NEVER_PAY_USERS_SQL = f"""{_USERS_CTE}
SELECT user_id FROM clicks c WHERE NOT EXISTS (SELECT 1 FROM pays p WHERE p.user_id IS NOT DISTINCT FROM c.user_id)"""

CITY_ACTION_COUNTS_DESC_SQL = f"""WITH {ACTIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY city_id DESC) AS BIGINT) AS position, city_id,
       CAST(count(*) AS BIGINT) AS action_count
FROM actions GROUP BY city_id"""

TOP_SEARCH_KEYWORDS_SQL = f"""WITH {ACTIONS_CTE},
c AS (SELECT search_keyword AS keyword, CAST(count(*) AS BIGINT) AS search_count
      FROM actions WHERE search_keyword <> 'null' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY search_count DESC, keyword) AS INTEGER) AS rank, keyword, search_count
FROM c ORDER BY search_count DESC, keyword LIMIT 20"""

FILE_LATEST_ACTION_TIME_SQL = f"""WITH {ACTIONS_CTE}
SELECT src_file, max(action_time) AS latest_action_time FROM actions GROUP BY src_file"""

CUSTOMER_SEGMENTS_SQL = f"""WITH {ACTIONS_CTE},
u AS (
  SELECT user_id, max(date) AS last_pay_date, count(*) AS payments, sum(len({duck_split('pay_category_ids', ',')})) AS items
  FROM (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY value) = 1)
  WHERE click_category_id = -1 AND order_category_ids = 'null' AND pay_category_ids <> 'null'
    AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
  GROUP BY user_id
)
SELECT user_id, last_pay_date, CAST(payments AS BIGINT) AS payments, CAST(items AS BIGINT) AS items,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_pay_date) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY items) - 1) // count(*) OVER () AS INTEGER) AS volume
FROM u"""
