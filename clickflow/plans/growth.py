"""Reports for management: activity by day and city, returning users, and how far sessions get with a category.

Each report first reduces the log to the distinct combinations that it counts,
partially in every map task, and derives all its figures from those.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.functions.actions import CLICK, KINDS, ORDER, PAY, action_kind
from clickflow.functions.validation import parse_iso_date
from clickflow.plans.categories import category_contributions
from clickflow.plans.sql_common import ACTIONS_CTE, CONTRIBUTIONS_CTE
from clickflow.sources.actions import valid_actions
from clickflow.sources.lines import VISIT_LOG, read_log
from clickflow.sources.sinks import ensure_checkpoint_dir

#: What the rows of each level of the activity report are about.
LEVELS = (["date", "city_id"], ["date"], [])


def shop_activity_report(actions: DataFrame) -> DataFrame:
    """Actions by kind, users, sessions and paying sessions: per date and city, per date, and in all.

    ``level`` is 0, 1 or 2 in this order. The log is read once and reduced to one row for each date,
    city, user and session. The different users and sessions of a level come from those of the level
    below, so none is counted twice and nothing is counted from the log again.
    """
    ensure_checkpoint_dir(actions.sparkSession)
    kind = action_kind()
    base = actions.groupBy("date", "city_id", "user_id", "session_id").agg(
        F.count(F.lit(1)).alias("action_count"), *[F.count_if(kind == F.lit(k)).alias(f"{k}_actions") for k in KINDS]
    ).withColumn("paid", F.col("pay_actions") > 0).checkpoint()

    sums = ["action_count", *[f"{k}_actions" for k in KINDS]]
    parts, users, sessions, counts = [], base, base, base
    for level, keys in enumerate(LEVELS):
        counts = counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
        users = users.select(*keys, "user_id").distinct()
        sessions = sessions.groupBy(*keys, "session_id").agg(F.max("paid").alias("paid"))
        parts += [
            table.withColumn("level", F.lit(level))
            for table in (
                counts,
                users.groupBy(*keys).agg(F.count("user_id").alias("users")),
                sessions.groupBy(*keys).agg(F.count("session_id").alias("sessions"), F.count_if("paid").alias("paying_sessions")),
            )
        ]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    report = together.groupBy("level", "date", "city_id").agg(*[F.sum(c).alias(c) for c in [*sums, "users", "sessions", "paying_sessions"]])
    return report.where(F.col("action_count") > 0)


def daily_user_retention(actions: DataFrame) -> DataFrame:
    """Of the users first seen on a date, how many are active each number of days later.

    Actions without a valid date are skipped. A user is reduced to the set of their active dates, which
    can't hold more than the log has days.
    """
    active = actions.select("user_id", parse_iso_date(F.col("date")).alias("day")).where(F.col("day").isNotNull())
    days = active.groupBy("user_id").agg(F.collect_set("day").alias("days"))
    since = days.select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
    counts = since.groupBy("first", F.datediff("day", "first").alias("day_number")).agg(F.count(F.lit(1)).alias("active_users"))
    # every user is active on their first day
    cohort = F.max("active_users").over(Window.partitionBy("first"))
    return counts.select(
        F.date_format("first", "yyyy-MM-dd").alias("first_date"), "day_number", cohort.alias("cohort_users"), "active_users",
        (F.col("active_users") / cohort).alias("retention"),
    )


def category_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Sessions that click each category, then order it, then pay for it.

    Each step must not come before the earliest time that completes the step before it. That time is
    carried from step to step, so a session's actions are never sorted or gathered.
    """
    ensure_checkpoint_dir(actions.sparkSession)
    keys = ["session_id", "category_id"]
    done = category_contributions(actions, "session_id", "action_time").select(*keys, "kind", "action_time").distinct().checkpoint()
    reached = done.where(F.col("kind") == CLICK).groupBy(*keys).agg(F.min("action_time").alias("since"))
    steps = [reached]
    for kind in (ORDER, PAY):
        later = done.where(F.col("kind") == kind).join(reached, keys).where(F.col("action_time") >= F.col("since"))
        reached = later.groupBy(*keys).agg(F.min("action_time").alias("since"))
        steps.append(reached)
    names = ["click_sessions", "order_sessions", "pay_sessions"]
    counted = [step.select("category_id", *[F.lit(int(n == name)).alias(n) for n in names]) for name, step in zip(names, steps)]
    return reduce(DataFrame.union, counted).groupBy("category_id").agg(*[F.sum(n).alias(n) for n in names])


# --- jobs from the raw log folder ------------------------------------------------


def shop_activity_report_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return shop_activity_report(valid_actions(read_log(spark, source_dir, VISIT_LOG)))


def daily_user_retention_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_user_retention(valid_actions(read_log(spark, source_dir, VISIT_LOG)))


def category_purchase_funnel_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_purchase_funnel(valid_actions(read_log(spark, source_dir, VISIT_LOG)))


# --- reference SQL (DuckDB) --------------------------------------------------------------

SHOP_ACTIVITY_REPORT_SQL = f"""WITH {ACTIONS_CTE},
k AS (SELECT *, CASE WHEN click_category_id <> -1 THEN 'click' WHEN order_category_ids <> 'null' THEN 'order'
                     WHEN pay_category_ids <> 'null' THEN 'pay' END AS kind FROM actions)
SELECT CAST(CASE grouping(date, city_id) WHEN 3 THEN 2 ELSE grouping(date, city_id) END AS INTEGER) AS level, date, city_id,
       CAST(count(*) AS BIGINT) AS action_count,
       CAST(count(*) FILTER (WHERE kind = 'click') AS BIGINT) AS click_actions,
       CAST(count(*) FILTER (WHERE kind = 'order') AS BIGINT) AS order_actions,
       CAST(count(*) FILTER (WHERE kind = 'pay') AS BIGINT) AS pay_actions,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       CAST(count(DISTINCT session_id) FILTER (WHERE kind = 'pay') AS BIGINT) AS paying_sessions
FROM k GROUP BY ROLLUP (date, city_id)"""

DAILY_USER_RETENTION_SQL = f"""WITH {ACTIONS_CTE},
days AS (
  SELECT DISTINCT user_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day FROM actions
  WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
),
firsts AS (SELECT user_id, min(day) AS first FROM days GROUP BY user_id),
cohorts AS (SELECT first, count(*) AS users FROM firsts GROUP BY first)
SELECT strftime(first, '%Y-%m-%d') AS first_date, CAST(date_diff('day', first, day) AS INTEGER) AS day_number,
       CAST(any_value(cohorts.users) AS BIGINT) AS cohort_users, CAST(count(*) AS BIGINT) AS active_users,
       count(*) / any_value(cohorts.users) AS retention
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (first) GROUP BY first, day"""

CATEGORY_PURCHASE_FUNNEL_SQL = f"""WITH {CONTRIBUTIONS_CTE},
c AS (SELECT session_id, category_id, min(action_time) AS t FROM contributions WHERE kind = 'click' GROUP BY 1, 2),
o AS (SELECT session_id, category_id, min(x.action_time) AS t FROM contributions x JOIN c USING (session_id, category_id)
      WHERE x.kind = 'order' AND x.action_time >= c.t GROUP BY 1, 2),
p AS (SELECT DISTINCT session_id, category_id FROM contributions x JOIN o USING (session_id, category_id)
      WHERE x.kind = 'pay' AND x.action_time >= o.t)
SELECT c.category_id, CAST(count(*) AS BIGINT) AS click_sessions, CAST(count(o.session_id) AS BIGINT) AS order_sessions,
       CAST(count(p.session_id) AS BIGINT) AS pay_sessions
FROM c LEFT JOIN o USING (session_id, category_id) LEFT JOIN p USING (session_id, category_id) GROUP BY c.category_id"""
