"""Page-to-page conversion along a path of pages.

A session is every action with one ``session_id`` (no time-out), ordered by
``action_time`` as text, then ``page_id``. Each action but a session's last
forms a *hop* with the next one, before any filtering, so 1 -> 9 -> 2 is not a
1 -> 2 hop. For a path ``[p1, p2, ...]`` the wanted hops are ``(p_i, p_i+1)``;
the conversion rate of a hop is its count over all actions on its from-page.

Plan shape: one scan; each action takes its successor with
:func:`clickflow.operators.sequences.with_next`, which cuts sessions into
10-minute slices so a crawler session spanning the month is spread over many
tasks; then a single small aggregate per (page, next page) yields both the
view counts (a window sum over all successors, including none) and the hop
counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.operators.sequences import with_next
from clickflow.plans.sql_common import ACTIONS_CTE
from clickflow.sources.actions import valid_actions
from clickflow.sources.lines import VISIT_LOG, read_log

DEFAULT_PATH = (1, 2, 3, 4, 5, 6, 7)

# Sessions are cut into slices of this many leading characters of action_time
# ("YYYY-MM-DD HH:M", ten minutes) when looking for each action's successor.
SLICE_CHARS = 15


def session_slice(action_time: Column | None = None, chars: int = SLICE_CHARS) -> Column:
    """The 10-minute slice of an action: a prefix of its time, never null."""
    t = F.col("action_time") if action_time is None else action_time
    return F.coalesce(F.substring(t, 1, chars), F.lit(""))


def session_steps(actions: DataFrame, *extra: str) -> DataFrame:
    """Every action with ``next_page_id`` and ``has_next`` (its session successor)."""
    base = actions.select("session_id", "action_time", "page_id", *extra)
    return with_next(base, ["session_id"], ["action_time"], ["page_id"], split=session_slice())


def wanted_hops(spark: SparkSession, path: Sequence[int]) -> DataFrame:
    """The (from, to) pairs of neighbouring path pages as a small DataFrame."""
    pairs = sorted({(int(a), int(b)) for a, b in zip(path[:-1], path[1:])})
    schema = T.StructType([T.StructField("from_page", T.LongType()), T.StructField("to_page", T.LongType())])
    return spark.createDataFrame(pairs, schema)


def _step_counts(actions: DataFrame, path: Sequence[int], *keys: str) -> DataFrame:
    """Actions on the path's from-pages counted by (keys, page, next page or null)."""
    from_pages = sorted({int(p) for p in path[:-1]})
    steps = session_steps(actions, *keys).where(F.col("page_id").isin(from_pages))
    return steps.groupBy(*keys, "page_id", "next_page_id").agg(F.count(F.lit(1)).alias("n"))


def _hops_with_views(actions: DataFrame, path: Sequence[int], *keys: str) -> DataFrame:
    """Wanted hops with their counts and the view count of their from-page.

    The view count is a window sum over the small (page, next page) table, so
    the successor pipeline runs once for both numbers.
    """
    counts = _step_counts(actions, path, *keys)
    counts = counts.withColumn("view_count", F.sum("n").over(Window.partitionBy(*keys, "page_id")))
    wanted = F.broadcast(wanted_hops(actions.sparkSession, path))
    return counts.join(
        wanted, (counts["page_id"] == wanted["from_page"]) & (counts["next_page_id"] == wanted["to_page"])
    ).select(*keys, "from_page", "to_page", F.col("n").alias("hop_count"), "view_count")


def all_page_hops(actions: DataFrame) -> DataFrame:
    """Counts of every direct page-to-page move within sessions (the full hop matrix)."""
    steps = session_steps(actions).where("has_next")
    return steps.groupBy(F.col("page_id").alias("from_page"), F.col("next_page_id").alias("to_page")).agg(
        F.count(F.lit(1)).alias("hop_count")
    )


def page_view_counts(actions: DataFrame, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Actions of any kind on each page of the path but the last."""
    pages = sorted({int(p) for p in path[:-1]})
    return (
        actions.where(F.col("page_id").isin(pages))
        .groupBy("page_id")
        .agg(F.count(F.lit(1)).alias("view_count"))
    )


def page_hop_counts(actions: DataFrame, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Counts of the path's wanted hops; hops that never occur have no row."""
    return _hops_with_views(actions, path).select("from_page", "to_page", "hop_count")


def page_conversion(actions: DataFrame, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """Hop counts over from-page view counts; a hop that never occurs has no row."""
    return _hops_with_views(actions, path).select(
        "from_page", "to_page", "hop_count", "view_count",
        (F.col("hop_count") / F.col("view_count")).alias("rate"),
    )


def page_conversion_per_day(actions: DataFrame, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    """As :func:`page_conversion`, per date field of the from-action (hops may cross midnight)."""
    return _hops_with_views(actions, path, "date").select(
        "date", "from_page", "to_page", "hop_count", "view_count",
        (F.col("hop_count") / F.col("view_count")).alias("rate"),
    )


# --- jobs from the raw log folder ------------------------------------------------


def _actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_actions(read_log(spark, source_dir, VISIT_LOG))


def session_page_hops_all_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return all_page_hops(_actions(spark, source_dir))


def page_view_counts_from_logs(spark: SparkSession, source_dir: str, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    return page_view_counts(_actions(spark, source_dir), path)


def page_hop_counts_from_logs(spark: SparkSession, source_dir: str, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    return page_hop_counts(_actions(spark, source_dir), path)


def page_conversion_from_logs(spark: SparkSession, source_dir: str, path: Sequence[int] = DEFAULT_PATH) -> DataFrame:
    return page_conversion(_actions(spark, source_dir), path)


def page_conversion_per_day_from_logs(
    spark: SparkSession, source_dir: str, path: Sequence[int] = DEFAULT_PATH
) -> DataFrame:
    return page_conversion_per_day(_actions(spark, source_dir), path)


# --- reference SQL (DuckDB) --------------------------------------------------------------

_WANTED = "(page_id BETWEEN 1 AND 6 AND next_page = page_id + 1)"

_STEPS_CTE = f"""WITH {ACTIONS_CTE},
steps AS (
  SELECT date, page_id,
         lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS next_page
  FROM actions
)"""

SESSION_PAGE_HOPS_ALL_SQL = f"""{_STEPS_CTE}
SELECT page_id AS from_page, next_page AS to_page, CAST(count(*) AS BIGINT) AS hop_count
FROM steps WHERE next_page IS NOT NULL GROUP BY 1, 2"""

PAGE_VIEW_COUNTS_SQL = f"""WITH {ACTIONS_CTE}
SELECT page_id, CAST(count(*) AS BIGINT) AS view_count
FROM actions WHERE page_id BETWEEN 1 AND 6 GROUP BY page_id"""

PAGE_HOP_COUNTS_SQL = f"""{_STEPS_CTE}
SELECT page_id AS from_page, next_page AS to_page, CAST(count(*) AS BIGINT) AS hop_count
FROM steps WHERE {_WANTED} GROUP BY 1, 2"""

PAGE_CONVERSION_SQL = f"""{_STEPS_CTE},
views AS (SELECT page_id, count(*) AS view_count FROM steps GROUP BY page_id),
hops AS (SELECT page_id, next_page, count(*) AS hop_count FROM steps WHERE {_WANTED} GROUP BY 1, 2)
SELECT h.page_id AS from_page, h.next_page AS to_page, CAST(h.hop_count AS BIGINT) AS hop_count,
       CAST(v.view_count AS BIGINT) AS view_count, h.hop_count / v.view_count AS rate
FROM hops h JOIN views v USING (page_id)"""

PAGE_CONVERSION_PER_DAY_SQL = f"""{_STEPS_CTE},
views AS (SELECT date, page_id, count(*) AS view_count FROM steps GROUP BY 1, 2),
hops AS (SELECT date, page_id, next_page, count(*) AS hop_count FROM steps WHERE {_WANTED} GROUP BY 1, 2, 3)
SELECT h.date, h.page_id AS from_page, h.next_page AS to_page, CAST(h.hop_count AS BIGINT) AS hop_count,
       CAST(v.view_count AS BIGINT) AS view_count, h.hop_count / v.view_count AS rate
FROM hops h JOIN views v USING (date, page_id)"""
