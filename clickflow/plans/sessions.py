"""Per-session views of the user-action log.

Sessions are keyed by ``session_id`` alone. Aggregates are partial
(map-side), so a crawler session holding a tenth of all lines costs one row per
map task. The page sequence of a session is built in two levels: each
10-minute slice of a session is sorted on its own, then the slices are joined
in order; only the final row of a very long session is large, and that row is
the requested result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.actions import CLICK, ORDER, PAY, action_kind
from clickflow.functions.validation import parse_utc_seconds
from clickflow.operators.sequences import with_next
from clickflow.plans.conversion import session_slice
from clickflow.plans.quality import dedup_actions
from clickflow.plans.sql_common import ACTIONS_CTE
from clickflow.sources.actions import valid_actions
from clickflow.sources.lines import VISIT_LOG, read_log

QUANTILES = (0.5, 0.9, 0.99)


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: users, time span, size, kinds and distinct pages."""
    kind = action_kind()
    return actions.groupBy("session_id").agg(
        F.countDistinct("user_id").alias("user_count"),
        F.min("user_id").alias("first_user_id"),
        F.min("action_time").alias("first_action_time"),
        F.max("action_time").alias("last_action_time"),
        F.count(F.lit(1)).alias("action_count"),
        F.count_if(kind == F.lit(CLICK)).alias("click_actions"),
        F.count_if(kind == F.lit(ORDER)).alias("order_actions"),
        F.count_if(kind == F.lit(PAY)).alias("pay_actions"),
        F.countDistinct("page_id").alias("page_count"),
    )


def page_engagement(actions: DataFrame) -> DataFrame:
    """For each page: views, sessions that start, end or consist of it alone, and the mean time spent on it.

    ``actions`` should hold each action once. Time on a page lasts until the session's next action; it is
    measured only where both times are valid, ``timed_views`` times in all. A session starts with the action
    that has none before it and ends with the one that has none after it.
    """
    steps = with_next(
        actions.select("session_id", "action_time", "page_id"), ["session_id"], ["action_time", "page_id"], ["action_time"],
        split=session_slice(), previous=True,
    )
    seconds = parse_utc_seconds(F.col("next_action_time")) - parse_utc_seconds(F.col("action_time"))
    # actions on no page are viewed only
    first, last = (F.col("page_id").isNotNull() & ~F.col(c) for c in ("has_previous", "has_next"))
    return steps.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("views"), F.count_if(first).alias("entries"), F.count_if(last).alias("exits"),
        F.count_if(first & last).alias("bounces"), F.count(seconds).alias("timed_views"), F.avg(seconds).alias("mean_seconds"),
    )


def user_visits(actions: DataFrame, pause: int = 1800) -> DataFrame:
    """Each user's actions cut into visits, wherever more than ``pause`` seconds pass without one.

    ``actions`` should hold each action once; those without a valid time are skipped. No pause fits into a
    time slot of ``pause`` seconds, so a user's actions are first reduced to their slots. Only these are
    put in order, and there are never more of them than the log's time span allows for each session.
    """
    timed = actions.select("user_id", "session_id", "action_time", parse_utc_seconds(F.col("action_time")).alias("at"))
    slot = F.floor(F.col("at") / pause)
    slots = timed.where(F.col("at").isNotNull()).groupBy("user_id", slot.alias("slot"), "session_id").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.min("action_time").alias("start_time"),
        F.max("action_time").alias("end_time"), F.count(F.lit(1)).alias("action_count"),
    )
    in_time = Window.partitionBy("user_id").orderBy("slot")
    began, ended = F.min("first").over(in_time.rangeBetween(0, 0)), F.max("last").over(in_time.rangeBetween(Window.unboundedPreceding, -1))
    opened = slots.withColumn("opens", F.when(ended.isNull() | (began - ended > pause), F.col("slot")))
    visit = F.max("opens").over(in_time.rangeBetween(Window.unboundedPreceding, 0))
    visits = opened.withColumn("visit", visit).groupBy("user_id", "visit").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.sum("action_count").alias("action_count"), F.countDistinct("session_id").alias("session_count"),
    )
    number = F.row_number().over(Window.partitionBy("user_id").orderBy("visit")).cast("long")
    return visits.select("user_id", number.alias("visit_no"), "start_time", "end_time", "action_count", "session_count")


def session_page_sequences(actions: DataFrame) -> DataFrame:
    """Per session, every visited page in (action_time, page_id) order, and the count."""
    step = F.struct(F.col("action_time"), F.col("page_id"))
    slices = actions.groupBy("session_id", session_slice().alias("slice")).agg(
        F.array_sort(F.collect_list(step)).alias("steps")
    )
    chunk = F.struct(F.col("slice"), F.transform("steps", lambda s: s["page_id"]).alias("pages"))
    joined = slices.groupBy("session_id").agg(F.array_sort(F.collect_list(chunk)).alias("chunks"))
    pages = F.flatten(F.transform("chunks", lambda c: c["pages"]))
    return joined.select("session_id", pages.alias("pages"), F.size(pages).cast("long").alias("action_count"))


def session_length_histogram(actions: DataFrame, width: int = 10) -> DataFrame:
    """Sessions counted by length in actions, in bins ``[bin_start, bin_end]`` of ``width`` lengths.

    A bounded summary of session sizes: two partial aggregates, one per
    session and one per bin, however long the longest session is.
    """
    lengths = actions.groupBy("session_id").agg(F.count(F.lit(1)).alias("length"))
    start = ((F.col("length") - 1) / F.lit(width)).cast("long") * F.lit(width) + F.lit(1)
    binned = lengths.groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias("sessions"))
    return binned.select("bin_start", (F.col("bin_start") + F.lit(width - 1)).alias("bin_end"), "sessions")


def approx_session_length_quantiles(actions: DataFrame, quantiles=QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of actions per session (rank error at most 1/accuracy)."""
    lengths = actions.groupBy("session_id").agg(F.count(F.lit(1)).alias("length"))
    qs = [float(q) for q in quantiles]
    approx = lengths.agg(F.percentile_approx("length", qs, accuracy).alias("lengths"))
    return approx.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("lengths").alias("length")))
    ).select(F.col("q").cast("double"), F.col("length").cast("long"))


def _actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_actions(read_log(spark, source_dir, VISIT_LOG))


def session_summary_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_summary(_actions(spark, source_dir))


def page_engagement_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return page_engagement(dedup_actions(read_log(spark, source_dir, VISIT_LOG)))


def user_visits_from_logs(spark: SparkSession, source_dir: str, pause: int = 1800) -> DataFrame:
    return user_visits(dedup_actions(read_log(spark, source_dir, VISIT_LOG)), pause)


def session_page_sequences_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return session_page_sequences(_actions(spark, source_dir))


def session_length_histogram_from_logs(spark: SparkSession, source_dir: str, width: int = 10) -> DataFrame:
    return session_length_histogram(_actions(spark, source_dir), width)


def approx_session_length_quantiles_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_session_length_quantiles(_actions(spark, source_dir))


SESSION_SUMMARY_SQL = f"""WITH {ACTIONS_CTE},
k AS (SELECT *, CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids <> 'null' THEN 'order'
                     WHEN pay_category_ids <> 'null' THEN 'pay' END AS kind FROM actions)
SELECT session_id,
       CAST(count(DISTINCT user_id) AS BIGINT) AS user_count, min(user_id) AS first_user_id,
       min(action_time) AS first_action_time, max(action_time) AS last_action_time,
       CAST(count(*) AS BIGINT) AS action_count,
       CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_actions,
       CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_actions,
       CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_actions,
       CAST(count(DISTINCT page_id) AS BIGINT) AS page_count
FROM k GROUP BY session_id"""

SESSION_PAGE_SEQUENCES_SQL = f"""WITH {ACTIONS_CTE}
SELECT session_id, list(page_id ORDER BY action_time, page_id) AS pages, CAST(count(*) AS BIGINT) AS action_count
FROM actions GROUP BY session_id"""

SESSION_LENGTH_HISTOGRAM_SQL = f"""WITH {ACTIONS_CTE},
lengths AS (SELECT session_id, count(*) AS length FROM actions GROUP BY session_id)
SELECT CAST((length - 1) // 10 * 10 + 1 AS BIGINT) AS bin_start, CAST((length - 1) // 10 * 10 + 10 AS BIGINT) AS bin_end,
       CAST(count(*) AS BIGINT) AS sessions
FROM lengths GROUP BY 1, 2"""

_ONCE_CTE = f"""WITH {ACTIONS_CTE},
once AS (
  SELECT *, CASE WHEN regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN epoch(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) END AS s
  FROM actions QUALIFY row_number() OVER (PARTITION BY value ORDER BY src_file, line_no) = 1
)"""

PAGE_ENGAGEMENT_SQL = f"""{_ONCE_CTE},
o AS (
  SELECT page_id, lead(s) OVER w - s AS stay, row_number() OVER w AS n, count(*) OVER (PARTITION BY session_id) AS total
  FROM once WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id)
)
SELECT page_id, CAST(count(*) AS BIGINT) AS views, CAST(count(*) FILTER (WHERE n = 1) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE n = total) AS BIGINT) AS exits, CAST(count(*) FILTER (WHERE total = 1) AS BIGINT) AS bounces,
       CAST(count(stay) AS BIGINT) AS timed_views, avg(stay) AS mean_seconds
FROM o GROUP BY page_id"""

USER_VISITS_SQL = f"""{_ONCE_CTE},
gaps AS (SELECT *, s - lag(s) OVER (PARTITION BY user_id ORDER BY s) AS gap FROM once WHERE s IS NOT NULL),
numbered AS (SELECT *, 1 + count(*) FILTER (WHERE gap > 1800) OVER (PARTITION BY user_id ORDER BY s) AS visit_no FROM gaps)
SELECT user_id, CAST(visit_no AS BIGINT) AS visit_no, min(action_time) AS start_time, max(action_time) AS end_time,
       CAST(count(*) AS BIGINT) AS action_count, CAST(count(DISTINCT session_id) AS BIGINT) AS session_count
FROM numbered GROUP BY user_id, visit_no"""
