"""What led to what: the ad before a payment, the search before a click.

Both jobs put causes and effects on one timeline per user or session and carry
the latest cause forward (:func:`clickflow.operators.sequences.with_last`). A
timeline is cut into time slices, so a crawler's actions are spread over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.actions import is_click, is_pay
from clickflow.functions.validation import is_ascii_digits, parse_utc_seconds
from clickflow.operators.sequences import with_last
from clickflow.plans.conversion import session_slice
from clickflow.plans.quality import dedup_actions
from clickflow.plans.sql_common import ACTIONS_CTE, AD_CLICKS_CTE
from clickflow.sources.actions import valid_actions
from clickflow.sources.ads import valid_ad_clicks
from clickflow.sources.lines import AD_LOG, VISIT_LOG, read_log

SLICE_MS = 3_600_000
#: The keyword of an action that is no search.
NO_KEYWORD = "null"


def timed_ad_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks whose ``ts`` is a whole number of milliseconds, with that number as ``ms``."""
    ms = F.when(is_ascii_digits(F.col("ts")), F.col("ts").try_cast("long"))
    return clicks.withColumn("ms", ms).where(F.col("ms").isNotNull())


def payments_by_last_ad(actions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Clicks of each ad, and the payments whose user clicked it last before paying.

    ``clicks`` has text user ids, which must equal an action's user id in plain decimal. A payment
    counts for the latest click at or before it, and among clicks at the same moment for the smallest
    ad id. ``paying_users`` is the number of different users of an ad's payments.
    """
    clicked = timed_ad_clicks(clicks).select("user_id", "ms", "ad_id", F.lit(0).alias("paid"))
    paid = actions.where(is_pay()).select(
        F.col("user_id").cast("string").alias("user_id"), (parse_utc_seconds(F.col("action_time")) * 1000).alias("ms"),
        F.lit(None).cast("string").alias("ad_id"), F.lit(1).alias("paid"),
    )
    timeline = clicked.unionByName(paid.where(F.col("ms").isNotNull()))
    order = ["ms", "paid", F.desc("ad_id")]
    credited = with_last(timeline, ["user_id"], order, "ad_id", F.floor(F.col("ms") / SLICE_MS), "last_ad").where(F.col("last_ad").isNotNull())
    per_user = credited.groupBy(F.col("last_ad").alias("ad_id"), "user_id").agg(
        F.count_if(F.col("paid") == 0).alias("clicks"), F.sum("paid").alias("payments")
    )
    return per_user.groupBy("ad_id").agg(
        F.sum("clicks").alias("click_count"), F.sum("payments").alias("payment_count"), F.count_if(F.col("payments") > 0).alias("paying_users")
    )


def search_click_through(actions: DataFrame) -> DataFrame:
    """How many searches there are for each keyword, and how many led to a click before the session's next search.

    ``actions`` should hold each action once. Actions of a session are taken by time, then by their
    place in the log files.
    """
    search = F.when(F.col("search_keyword") != NO_KEYWORD, F.struct("src_file", "line_no", "search_keyword"))
    # actions without a session are followed within their slice only; no session id holds the separator of fields.
    # as no id is null then, both steps of with_last read the same shuffle
    session = F.coalesce("session_id", F.concat(F.lit("_"), session_slice())).alias("session_id")
    # other actions change nothing; a click on the search's own row comes neither after it nor before it
    steps = actions.where(search.isNotNull() | is_click()).select(session, "action_time", "src_file", "line_no", search.alias("search"))
    led = with_last(steps, ["session_id"], ["action_time", "src_file", "line_no"], "search", session_slice(), "after")
    searches = led.where(F.col("after").isNotNull()).groupBy("after").agg(F.max(F.col("search").isNull()).alias("clicked"))
    counts = searches.groupBy(F.col("after.search_keyword").alias("keyword")).agg(
        F.count(F.lit(1)).alias("search_count"), F.count_if("clicked").alias("clicked_searches")
    )
    return counts.withColumn("click_rate", F.col("clicked_searches") / F.col("search_count"))


# --- jobs from the raw log folder ------------------------------------------------


def payments_by_last_ad_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    clicks = valid_ad_clicks(read_log(spark, source_dir, AD_LOG))
    return payments_by_last_ad(valid_actions(read_log(spark, source_dir, VISIT_LOG)), clicks)


def search_click_through_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return search_click_through(dedup_actions(read_log(spark, source_dir, VISIT_LOG)))


# --- reference SQL (DuckDB) --------------------------------------------------------------

PAYMENTS_BY_LAST_AD_SQL = f"""WITH {ACTIONS_CTE}, {AD_CLICKS_CTE},
c AS (
  SELECT user_id, ad_id, TRY_CAST(ts AS BIGINT) AS ms FROM clicks
  WHERE regexp_full_match(ts, '[0-9]+') AND TRY_CAST(ts AS BIGINT) IS NOT NULL
),
latest AS (SELECT user_id, ms, min(ad_id) AS ad_id FROM c GROUP BY user_id, ms),
p AS (
  SELECT CAST(user_id AS VARCHAR) AS user_id, epoch_ms(try_strptime(action_time, '%Y-%m-%d %H:%M:%S')) AS ms
  FROM actions WHERE click_category_id = -1 AND order_category_ids = 'null' AND pay_category_ids <> 'null'
    AND regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
credited AS (SELECT latest.ad_id, p.user_id FROM p ASOF JOIN latest ON p.user_id = latest.user_id AND p.ms >= latest.ms),
paid AS (SELECT ad_id, count(*) AS n, count(DISTINCT user_id) AS users FROM credited GROUP BY ad_id)
SELECT c.ad_id, CAST(count(*) AS BIGINT) AS click_count, CAST(coalesce(any_value(paid.n), 0) AS BIGINT) AS payment_count,
       CAST(coalesce(any_value(paid.users), 0) AS BIGINT) AS paying_users
FROM c LEFT JOIN paid USING (ad_id) GROUP BY c.ad_id"""

SEARCH_CLICK_THROUGH_SQL = f"""WITH {ACTIONS_CTE},
once AS (SELECT * FROM actions QUALIFY row_number() OVER (PARTITION BY value ORDER BY src_file, line_no) = 1),
segments AS (
  SELECT *, count(*) FILTER (WHERE search_keyword <> 'null') OVER (PARTITION BY session_id ORDER BY action_time, src_file, line_no) AS segment
  FROM once
),
searches AS (
  SELECT max(search_keyword) FILTER (WHERE search_keyword <> 'null') AS keyword,
         bool_or(click_category_id <> -1 AND search_keyword = 'null') AS clicked
  FROM segments WHERE segment > 0 GROUP BY session_id, segment
)
SELECT keyword, CAST(count(*) AS BIGINT) AS search_count, CAST(count(*) FILTER (WHERE clicked) AS BIGINT) AS clicked_searches,
       count(*) FILTER (WHERE clicked) / count(*) AS click_rate
FROM searches GROUP BY keyword"""
