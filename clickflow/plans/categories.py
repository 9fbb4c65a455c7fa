"""Product-category analytics over the user-action log.

``category_counts`` counts clicks, orders and payments per category under the
one-kind rule (see :mod:`clickflow.functions.actions`); the top categories are
ranked lexicographically by clicks, then orders, then payments, then id. The
per-category drill-downs (top sessions, top cities) count clicks only.

Plan shape (``top_sessions_per_category``): one scan that parses the lines,
an ``explode`` of contributed ids and one partially aggregated count per
(category, session); from that aggregate (its shuffle is reused), the
category totals give a global top-n (``TakeOrderedAndProject``, broadcast
since its size is bounded by n) that is joined to the click counts, which are
ranked with a ``WindowGroupLimit`` on both sides of the last shuffle. A hot
session costs one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.actions import CLICK, ORDER, PAY, action_kind, category_ids, is_click
from clickflow.functions.validation import parse_iso_date
from clickflow.operators.ranking import top_n_per_group, top_rows
from clickflow.operators.relational import cogroup_tagged, lookup_with_default, zip_by_position
from clickflow.plans.sql_common import CONTRIBUTIONS_CTE
from clickflow.sources.actions import valid_actions
from clickflow.sources.lines import VISIT_LOG, read_log
from clickflow.sources.sinks import ensure_checkpoint_dir

COUNT_COLUMNS = ["click_count", "order_count", "pay_count"]


def category_contributions(actions: DataFrame, *extra: str) -> DataFrame:
    """One row per category id an action contributes: ``kind, category_id`` and ``extra`` columns."""
    kind = action_kind()
    return actions.select(
        *extra, kind.alias("kind"), F.explode(category_ids(kind)).alias("category_id")
    )


def _count_kinds(contributions: DataFrame, *keys: str) -> DataFrame:
    return contributions.groupBy(*keys, "category_id").agg(
        F.count_if(F.col("kind") == F.lit(CLICK)).alias("click_count"),
        F.count_if(F.col("kind") == F.lit(ORDER)).alias("order_count"),
        F.count_if(F.col("kind") == F.lit(PAY)).alias("pay_count"),
    )


def category_counts(actions: DataFrame) -> DataFrame:
    """``category_id, click_count, order_count, pay_count`` for every contributed id."""
    return _count_kinds(category_contributions(actions))


def ranking() -> list:
    """Clicks, then orders, then payments, all descending; then the id as text."""
    return [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]


def top_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` top categories by clicks, orders, payments, then id, with their rank."""
    ranked = top_rows(category_counts(actions), ranking(), n, "rank")
    return ranked.select("rank", "category_id", *COUNT_COLUMNS)


def top_categories_per_day(actions: DataFrame, n: int = 10) -> DataFrame:
    """The top n categories of each action date (the line's date field)."""
    counts = _count_kinds(category_contributions(actions, "date"), "date")
    return top_n_per_group(counts, ["date"], ranking(), n).select("date", "rank", "category_id", *COUNT_COLUMNS)


def top_categories_with_previous_rank(actions: DataFrame, n: int = 10) -> DataFrame:
    """The top n categories of each date with ``previous_rank``, their rank on the day before.

    It is 0 for a category that was not among the top n then. The ranking has n rows a day and is
    checkpointed, so the log is read once.
    """
    ensure_checkpoint_dir(actions.sparkSession)
    top = top_categories_per_day(actions, n).checkpoint()
    day = F.col("date").try_cast("date")
    following = top.where(F.date_format(day, "yyyy-MM-dd") == F.col("date")).select(
        F.date_format(F.date_add(day, 1), "yyyy-MM-dd").alias("date"), "category_id", F.col("rank").alias("previous_rank")
    )
    return lookup_with_default(top, following, ["date", "category_id"], "previous_rank", 0)


def top_category_rank_moves(actions: DataFrame, n: int = 10) -> DataFrame:
    """The top n categories of each date with ``previous_rank``, their rank among all categories of the day before.

    It is 0 for a category that wasn't counted then, and for dates that aren't valid. The ranks of all
    categories of a date are checkpointed, so the log is read once.
    """
    ensure_checkpoint_dir(actions.sparkSession)
    counts = _count_kinds(category_contributions(actions, "date"), "date")
    rank = F.row_number().over(Window.partitionBy("date").orderBy(*ranking()))
    ranks = counts.select("date", rank.alias("rank"), "category_id").checkpoint()
    day = parse_iso_date(F.col("date"))
    following = ranks.where(day.isNotNull()).select(
        F.date_format(F.date_add(day, 1), "yyyy-MM-dd").alias("date"), "category_id", F.col("rank").alias("previous_rank")
    )
    return lookup_with_default(ranks.where(F.col("rank") <= n), following, ["date", "category_id"], "previous_rank", 0)


def top_per_top_category(actions: DataFrame, by: str, n: int = 10, k: int = 10) -> DataFrame:
    """For each of the top ``n`` categories, the ``k`` values of ``by`` with most clicks on it.

    One scan: contributions are counted per (category, ``by``) and checkpointed.
    The category totals (for the top n) and the click counts (for the
    per-category ranking) are both read from that table.
    """
    ensure_checkpoint_dir(actions.sparkSession)
    per = _count_kinds(category_contributions(actions, by), by).checkpoint()
    totals = per.groupBy("category_id").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
    top = top_rows(totals, ranking(), n, "rank").select("category_id")
    clicks = per.where(F.col("click_count") > 0).join(F.broadcast(top), "category_id")
    ranked = top_n_per_group(clicks, ["category_id"], [F.desc("click_count"), F.asc(by)], k)
    return ranked.select("category_id", by, "click_count", "rank")


def top_sessions_per_category(actions: DataFrame, n: int = 10, k: int = 10) -> DataFrame:
    """For each top category, the ``k`` sessions that clicked it most."""
    return top_per_top_category(actions, "session_id", n, k)


def top_cities_per_category(actions: DataFrame, n: int = 10, k: int = 10) -> DataFrame:
    """For each top category, the ``k`` cities that clicked it most."""
    return top_per_top_category(actions, "city_id", n, k)


def category_city_clicks_with_pays(actions: DataFrame) -> DataFrame:
    """Clicks per (category, city) for categories that were also paid, with the pay count.

    Clicks and payments are counted per (category, city) in one scan; a category's
    payments are then summed over the rows of its cities.
    """
    per = _count_kinds(category_contributions(actions, "city_id"), "city_id")
    paid = F.sum("pay_count").over(Window.partitionBy("category_id"))
    both = per.select("category_id", "city_id", "click_count", paid.alias("pay_count"))
    return both.where((F.col("click_count") > 0) & (F.col("pay_count") > 0))


def category_click_order_cities(actions: DataFrame) -> DataFrame:
    """Per category, the sorted distinct cities that clicked it and that ordered it (one scan)."""
    contrib = category_contributions(actions, "city_id")
    return cogroup_tagged(
        contrib, ["category_id"], "kind", "city_id", (CLICK, ORDER), ("click_cities", "order_cities"), distinct=True
    )


def zip_click_pay_rankings(actions: DataFrame) -> DataFrame:
    """Pair the i-th category by clicks with the i-th category by payments.

    The counts (one row per category) are checkpointed once so both rankings
    read them instead of each scanning the log.
    """
    ensure_checkpoint_dir(actions.sparkSession)
    counts = category_counts(actions).checkpoint(eager=True)
    by_clicks = counts.select(F.col("category_id").alias("by_clicks"), "click_count")
    by_pays = counts.select(F.col("category_id").alias("by_pays"), "pay_count")
    zipped = zip_by_position(
        by_clicks,
        [F.desc("click_count"), F.asc("by_clicks")],
        by_pays,
        [F.desc("pay_count"), F.asc("by_pays")],
    )
    return zipped.select("position", "by_clicks", "by_pays")


def approx_distinct_sessions_per_category(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sessions contributing to each category."""
    contrib = category_contributions(actions, "session_id")
    return contrib.groupBy("category_id").agg(
        F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions")
    )


# --- jobs from the raw log folder ------------------------------------------------


def _actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_actions(read_log(spark, source_dir, VISIT_LOG))


def category_counts_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_counts(_actions(spark, source_dir))


def top_categories_from_logs(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return top_categories(_actions(spark, source_dir), n)


def top_categories_per_day_from_logs(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return top_categories_per_day(_actions(spark, source_dir), n)


def top_sessions_per_category_from_logs(spark: SparkSession, source_dir: str, n: int = 10, k: int = 10) -> DataFrame:
    return top_sessions_per_category(_actions(spark, source_dir), n, k)


def top_cities_per_category_from_logs(spark: SparkSession, source_dir: str, n: int = 10, k: int = 10) -> DataFrame:
    return top_cities_per_category(_actions(spark, source_dir), n, k)


def top_categories_with_previous_rank_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_categories_with_previous_rank(valid_actions(read_log(spark, source_dir, VISIT_LOG)))


def top_category_rank_moves_from_logs(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return top_category_rank_moves(_actions(spark, source_dir), n)


def category_city_clicks_with_pays_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_city_clicks_with_pays(_actions(spark, source_dir))


def category_click_order_cities_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_click_order_cities(_actions(spark, source_dir))


def zip_click_pay_rankings_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return zip_click_pay_rankings(_actions(spark, source_dir))


def approx_distinct_sessions_per_category_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_sessions_per_category(_actions(spark, source_dir))


# --- reference SQL (DuckDB, over the raw line views) ---------------------------------

_COUNTS = """SELECT category_id,
       CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
       CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
       CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
FROM contributions GROUP BY category_id"""

CATEGORY_COUNTS_SQL = f"WITH {CONTRIBUTIONS_CTE}\n{_COUNTS}"

_TOP_CTE = f"""WITH {CONTRIBUTIONS_CTE},
counts AS ({_COUNTS}),
top AS (
  SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id) AS INTEGER) AS rank, *
  FROM counts ORDER BY rank LIMIT {{n}}
)"""

TOP_CATEGORIES_SQL = _TOP_CTE.format(n=10) + "\nSELECT rank, category_id, click_count, order_count, pay_count FROM top"

TOP_CATEGORIES_PER_DAY_SQL = f"""WITH {CONTRIBUTIONS_CTE},
counts AS (
  SELECT date, category_id,
         CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_count,
         CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_count,
         CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_count
  FROM contributions GROUP BY date, category_id
)
SELECT * FROM (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY click_count DESC, order_count DESC,
         pay_count DESC, category_id) AS INTEGER) AS rank, category_id, click_count, order_count, pay_count
  FROM counts) WHERE rank <= 10"""


def _top_per_top_sql(by: str, order_by: str) -> str:
    return _TOP_CTE.format(n=10) + f"""
, per AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, {by}, CAST(count(*) AS BIGINT) AS click_count
  FROM actions WHERE click_category_id <> -1
    AND CAST(click_category_id AS VARCHAR) IN (SELECT category_id FROM top)
  GROUP BY 1, 2
)
SELECT * FROM (
  SELECT category_id, {by}, click_count,
         CAST(row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, {order_by}) AS INTEGER) AS rank
  FROM per) WHERE rank <= 10"""


TOP_SESSIONS_PER_CATEGORY_SQL = _top_per_top_sql("session_id", "session_id")
TOP_CITIES_PER_CATEGORY_SQL = _top_per_top_sql("city_id", "city_id")

TOP_CATEGORIES_WITH_PREVIOUS_RANK_SQL = f"""WITH top AS ({TOP_CATEGORIES_PER_DAY_SQL})
SELECT t.date, t.rank, t.category_id, t.click_count, t.order_count, t.pay_count,
       CAST(coalesce(p.rank, 0) AS INTEGER) AS previous_rank
FROM top t LEFT JOIN top p
  ON p.category_id = t.category_id AND p.date = strftime(TRY_CAST(t.date AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')"""

TOP_CATEGORY_RANK_MOVES_SQL = f"""WITH {CONTRIBUTIONS_CTE},
counts AS (
  SELECT date, category_id, count(*) FILTER (WHERE kind = 'click') AS c, count(*) FILTER (WHERE kind = 'order') AS o,
         count(*) FILTER (WHERE kind = 'pay') AS p
  FROM contributions GROUP BY date, category_id
),
ranks AS (
  SELECT date, category_id, CAST(row_number() OVER (PARTITION BY date ORDER BY c DESC, o DESC, p DESC, category_id) AS INTEGER) AS rank
  FROM counts
)
SELECT t.date, t.rank, t.category_id, coalesce(b.rank, 0) AS previous_rank
FROM ranks t LEFT JOIN ranks b ON b.category_id = t.category_id
  AND b.date = strftime(TRY_CAST(t.date AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')
WHERE t.rank <= 10"""

CATEGORY_CITY_CLICKS_WITH_PAYS_SQL = f"""WITH {CONTRIBUTIONS_CTE},
counts AS ({_COUNTS}),
l AS (
  SELECT CAST(click_category_id AS VARCHAR) AS category_id, city_id, CAST(count(*) AS BIGINT) AS click_count
  FROM actions WHERE click_category_id <> -1 GROUP BY 1, 2
)
SELECT l.category_id, l.city_id, l.click_count, c.pay_count
FROM l JOIN counts c ON l.category_id = c.category_id WHERE c.pay_count > 0"""

CATEGORY_CLICK_ORDER_CITIES_SQL = f"""WITH {CONTRIBUTIONS_CTE}
SELECT category_id,
       list_sort(coalesce(list(DISTINCT city_id) FILTER (WHERE kind = 'click'), [])) AS click_cities,
       list_sort(coalesce(list(DISTINCT city_id) FILTER (WHERE kind = 'order'), [])) AS order_cities
FROM contributions WHERE kind IN ('click', 'order') GROUP BY category_id"""

ZIP_CLICK_PAY_RANKINGS_SQL = f"""WITH {CONTRIBUTIONS_CTE},
counts AS ({_COUNTS}),
a AS (SELECT row_number() OVER (ORDER BY click_count DESC, category_id) AS position, category_id FROM counts),
b AS (SELECT row_number() OVER (ORDER BY pay_count DESC, category_id) AS position, category_id FROM counts)
SELECT CAST(a.position AS BIGINT) AS position, a.category_id AS by_clicks, b.category_id AS by_pays
FROM a JOIN b USING (position)"""
