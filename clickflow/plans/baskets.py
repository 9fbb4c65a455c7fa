"""Order-basket statistics and two-level totals over log files.

The basket size of an order is the number of ids in its category list (split
with the trailing-empty rule, untrimmed). Per-file results use the source
file as an explicit bucket, so they depend on which file holds each line and
on nothing else (not on how Spark splits the input).
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.actions import ORDER, basket_size, category_ids, is_click, is_order
from clickflow.operators.aggregates import aggregate_all, aggregate_by_key, fold_by_key, mean_by_key, reduce_all
from clickflow.operators.ranking import top_rows
from clickflow.operators.udf import ORDER_ITEMS_SCHEMA, Aggregate, OrderItems, custom_aggregate, fold_states, table_function
from clickflow.plans.sql_common import ACTIONS_CTE, duck_split
from clickflow.sources.actions import parse_action_lines, valid_actions
from clickflow.sources.lines import VISIT_LOG, read_log
from clickflow.sources.sinks import ensure_checkpoint_dir


def orders(actions: DataFrame) -> DataFrame:
    """Valid order actions with ``basket_size``."""
    return actions.where(is_order()).withColumn("basket_size", basket_size())


def total_ordered_items(actions: DataFrame) -> DataFrame:
    """Sum of basket sizes over all orders; null without orders."""
    return reduce_all(orders(actions), "basket_size", "total_items")


def mean_basket_size_per_city(actions: DataFrame, truncate: bool = False) -> DataFrame:
    """Per city: item sum, order count and mean basket size (true or truncated)."""
    return mean_by_key(
        orders(actions), ["city_id"], "basket_size", truncate, ("item_sum", "order_count", "mean_size")
    )


def peak_basket_sum_per_city(actions: DataFrame, zero: int = 0) -> DataFrame:
    """Per city, the sum over source files of the file's largest basket (at least ``zero``)."""
    return aggregate_by_key(orders(actions), ["city_id"], "basket_size", "src_file", zero, "peak_sum")


def basket_size_variance_per_city(actions: DataFrame) -> DataFrame:
    """Per city: order count, mean basket size and its population variance.

    Shows a user-defined mergeable aggregate. A state is three sums, so a city with very many
    orders reaches its last task as one row for each input partition.
    """
    sums = ["order_count", "item_sum", "square_sum"]

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        size = rows["basket_size"].astype("int64")
        return merge(pd.DataFrame({"city_id": rows["city_id"], "order_count": 1, "item_sum": size, "square_sum": size * size}))

    def merge(states: pd.DataFrame) -> pd.DataFrame:
        return states.groupby("city_id", as_index=False, dropna=False)[sums].sum()

    def finish(states: pd.DataFrame) -> pd.DataFrame:
        mean = states["item_sum"] / states["order_count"]
        variance = (states["square_sum"] / states["order_count"] - mean * mean).clip(lower=0.0)
        return pd.DataFrame({"city_id": states["city_id"], "order_count": states["order_count"], "mean_size": mean, "size_variance": variance})

    rows = orders(actions).select("city_id", "basket_size")
    city = f"city_id {rows.schema['city_id'].dataType.simpleString()}"
    return custom_aggregate(
        rows, ["city_id"], add, merge, finish,
        f"{city}, order_count long, item_sum long, square_sum long",
        f"{city}, order_count long, mean_size double, size_variance double",
    )


def largest_baskets(actions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` orders with the most category ids, ties by file and line."""
    ranked = top_rows(orders(actions), [F.desc("basket_size"), F.asc("src_file"), F.asc("line_no")], n, "rank")
    return ranked.select("rank", "src_file", "line_no", "session_id", "basket_size", "order_category_ids")


def ordered_items_per_category(actions: DataFrame) -> DataFrame:
    """Ordered items per category, by expanding each order into one row per item.

    Uses the lateral table function :class:`clickflow.operators.udf.OrderItems`,
    which pairs the category and product lists by position; items without a
    category (a longer product list) are not counted. Equals the order column
    of the category counts. The table function runs in Python on Arrow-batched
    rows, so this is the user-code path, not the fast one.
    """
    items = table_function(OrderItems, ORDER_ITEMS_SCHEMA)
    orders_only = orders(actions).select("order_category_ids", "order_product_ids")
    expanded = orders_only.lateralJoin(
        items(F.col("order_category_ids").outer(), F.col("order_product_ids").outer())
    )
    return (
        expanded.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("item_count"))
    )


def fold_by_key_per_city(actions: DataFrame, zero: int = 10) -> DataFrame:
    """Items ordered per city, starting from ``zero`` in each log file that holds an order from it."""
    return fold_by_key(orders(actions), ["city_id"], "basket_size", zero, "total", bucket="src_file")


class CategoryMix(Aggregate):
    """How a group's items spread over categories; the state counts the items of each category."""

    SCHEMA = "item_count long, category_count long, top_category_id string, top_share double, concentration double"

    def start(self) -> Counter:
        return Counter()

    def add(self, state: Counter, values: list) -> Counter:
        state.update(values)
        return state

    def merge(self, state: Counter, other: Counter) -> Counter:
        state.update(other)
        return state

    def result(self, state: Counter) -> tuple:
        items = sum(state.values())
        top = min(state, key=lambda category: (-state[category], category))
        return items, len(state), top, state[top] / items, sum((n / items) ** 2 for n in state.values())


def category_mix_per_city(actions: DataFrame, aggregate: Aggregate | None = None, result_schema: str = CategoryMix.SCHEMA) -> DataFrame:
    """For each city: ordered items, categories, the most ordered one with its share, and how concentrated orders are.

    ``concentration`` is the sum of the squared shares of all categories. Another ``aggregate`` of the
    ordered category ids, with its own result columns, can take the place of this one.
    """
    items = actions.where(is_order()).select("city_id", F.explode(category_ids(F.lit(ORDER))).alias("category_id"))
    return fold_states(items, "city_id", "category_id", aggregate or CategoryMix(), result_schema)


def categories_ordered_together(actions: DataFrame) -> DataFrame:
    """Pairs of categories in one order: how many orders hold both, each, and the ratio to what chance would give.

    An order gives one block of pairs for each of its categories, so a long order never stands in
    memory as all its pairs. Pairs are counted in the tasks before they are shuffled. The pair of a
    category with itself counts its orders, and a pair of nulls counts all orders.
    """
    ensure_checkpoint_dir(actions.sparkSession)
    ids = F.concat(F.array(F.lit(None).cast("string")), F.array_sort(F.array_distinct(category_ids(F.lit(ORDER)))))
    blocks = actions.where(is_order()).select(ids.alias("ids")).select("ids", F.posexplode("ids").alias("at", "category_a"))
    partners = F.when(F.col("at") == 0, F.slice("ids", 1, 1)).otherwise(F.slice("ids", F.col("at") + 1, F.size("ids")))
    counts = blocks.select("category_a", F.explode(partners).alias("category_b")).groupBy("category_a", "category_b").agg(
        F.count(F.lit(1)).alias("order_count")
    ).checkpoint()
    total = counts.where("category_a is null").first()
    single = counts.where("category_a = category_b")
    pairs = counts.where("category_a <> category_b")
    for side in "ab":
        pairs = pairs.join(single.select(F.col("category_a").alias(f"category_{side}"), F.col("order_count").alias(f"orders_{side}")), f"category_{side}")
    lift = F.col("order_count") * F.lit(float(total["order_count"] if total else 0)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("category_a", "category_b", "order_count", "orders_a", "orders_b", lift.alias("lift"))


def bucketed_click_total(lines: DataFrame, zero: int = 10) -> DataFrame:
    """Clicks summed per source file and overall, adding ``zero`` once per file and once at the end.

    Every file of the log is a bucket, including files without a valid click.
    """
    parsed = parse_action_lines(lines)
    valid_click = F.col("reason").isNull() & is_click()
    ones = parsed.select("src_file", F.when(valid_click, F.lit(1)).otherwise(F.lit(0)).alias("click"))
    return aggregate_all(ones, "click", "src_file", zero, "total")


# --- jobs from the raw log folder ------------------------------------------------


def _actions(spark: SparkSession, source_dir: str) -> DataFrame:
    return valid_actions(read_log(spark, source_dir, VISIT_LOG))


def total_ordered_items_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_ordered_items(_actions(spark, source_dir))


def mean_basket_size_per_city_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return mean_basket_size_per_city(_actions(spark, source_dir))


def basket_size_variance_per_city_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_size_variance_per_city(_actions(spark, source_dir))


def truncated_mean_basket_size_per_city_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return mean_basket_size_per_city(_actions(spark, source_dir), truncate=True)


def peak_basket_sum_per_city_from_logs(spark: SparkSession, source_dir: str, zero: int = 0) -> DataFrame:
    return peak_basket_sum_per_city(_actions(spark, source_dir), zero)


def largest_baskets_from_logs(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    return largest_baskets(_actions(spark, source_dir), n)


def ordered_items_per_category_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return ordered_items_per_category(_actions(spark, source_dir))


def fold_by_key_per_city_from_logs(spark: SparkSession, source_dir: str, zero: int = 10) -> DataFrame:
    return fold_by_key_per_city(_actions(spark, source_dir), zero)


def category_mix_per_city_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_mix_per_city(_actions(spark, source_dir))


def categories_ordered_together_from_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return categories_ordered_together(_actions(spark, source_dir))


def bucketed_click_total_from_logs(spark: SparkSession, source_dir: str, zero: int = 10) -> DataFrame:
    return bucketed_click_total(read_log(spark, source_dir, VISIT_LOG), zero)


# --- reference SQL (DuckDB) --------------------------------------------------------------

_ORDERS_CTE = f"""WITH {ACTIONS_CTE},
orders AS (
  SELECT *, CAST(len({duck_split('order_category_ids', ',')}) AS BIGINT) AS basket_size
  FROM actions WHERE click_category_id = -1 AND order_category_ids <> 'null'
)"""

TOTAL_ORDERED_ITEMS_SQL = f"{_ORDERS_CTE}\nSELECT CAST(sum(basket_size) AS BIGINT) AS total_items FROM orders"

MEAN_BASKET_SIZE_PER_CITY_SQL = f"""{_ORDERS_CTE}
SELECT city_id, CAST(sum(basket_size) AS BIGINT) AS item_sum, CAST(count(*) AS BIGINT) AS order_count,
       sum(basket_size) / count(*) AS mean_size
FROM orders GROUP BY city_id"""

TRUNCATED_MEAN_BASKET_SIZE_PER_CITY_SQL = f"""{_ORDERS_CTE}
SELECT city_id, CAST(sum(basket_size) AS BIGINT) AS item_sum, CAST(count(*) AS BIGINT) AS order_count,
       CAST(sum(basket_size) // count(*) AS DOUBLE) AS mean_size
FROM orders GROUP BY city_id"""

PEAK_BASKET_SUM_PER_CITY_SQL = f"""{_ORDERS_CTE},
per_file AS (SELECT city_id, src_file, greatest(max(basket_size), 0) AS peak FROM orders GROUP BY 1, 2)
SELECT city_id, CAST(sum(peak) AS BIGINT) AS peak_sum FROM per_file GROUP BY city_id"""

LARGEST_BASKETS_SQL = f"""{_ORDERS_CTE}
SELECT CAST(row_number() OVER (ORDER BY basket_size DESC, src_file, line_no) AS INTEGER) AS rank,
       src_file, line_no, session_id, basket_size, order_category_ids
FROM orders ORDER BY basket_size DESC, src_file, line_no LIMIT 10"""

ORDERED_ITEMS_PER_CATEGORY_SQL = f"""{_ORDERS_CTE}
SELECT category_id, CAST(count(*) AS BIGINT) AS item_count
FROM (SELECT unnest({duck_split('order_category_ids', ',')}) AS category_id FROM orders)
GROUP BY category_id"""

BUCKETED_CLICK_TOTAL_SQL = f"""WITH {ACTIONS_CTE},
per_file AS (
  SELECT v.src_file, 10 + count(a.line_no) FILTER (WHERE a.click_category_id <> -1) AS partial
  FROM (SELECT DISTINCT src_file FROM visit_log) v LEFT JOIN actions a USING (src_file)
  GROUP BY v.src_file
)
SELECT CAST(10 + coalesce(sum(partial), 0) AS BIGINT) AS total FROM per_file"""

FOLD_BY_KEY_PER_CITY_SQL = f"""{_ORDERS_CTE},
per_file AS (SELECT city_id, src_file, 10 + sum(basket_size) AS partial FROM orders GROUP BY 1, 2)
SELECT city_id, CAST(sum(partial) AS BIGINT) AS total FROM per_file GROUP BY city_id"""

CATEGORY_MIX_PER_CITY_SQL = f"""{_ORDERS_CTE},
counts AS (
  SELECT city_id, category_id, count(*) AS n
  FROM (SELECT city_id, unnest({duck_split('order_category_ids', ',')}) AS category_id FROM orders) GROUP BY 1, 2
)
SELECT city_id, CAST(sum(n) AS BIGINT) AS item_count, CAST(count(*) AS BIGINT) AS category_count,
       first(category_id ORDER BY n DESC, category_id) AS top_category_id, max(n) / sum(n) AS top_share,
       sum(n * n) / (sum(n) * sum(n)) AS concentration
FROM counts GROUP BY city_id"""

CATEGORIES_ORDERED_TOGETHER_SQL = f"""{_ORDERS_CTE},
held AS (SELECT DISTINCT src_file, line_no, value, unnest({duck_split('order_category_ids', ',')}) AS category_id FROM orders),
per AS (SELECT category_id, count(*) AS n FROM held GROUP BY category_id)
SELECT a.category_id AS category_a, b.category_id AS category_b, CAST(count(*) AS BIGINT) AS order_count,
       CAST(any_value(pa.n) AS BIGINT) AS orders_a, CAST(any_value(pb.n) AS BIGINT) AS orders_b,
       count(*) * CAST((SELECT count(*) FROM orders) AS DOUBLE) / (any_value(pa.n) * any_value(pb.n)) AS lift
FROM held a JOIN held b ON a.src_file = b.src_file AND a.line_no = b.line_no AND a.category_id < b.category_id
  JOIN per pa ON pa.category_id = a.category_id JOIN per pb ON pb.category_id = b.category_id
GROUP BY 1, 2"""
