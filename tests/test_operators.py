"""Generic operators on small literal inputs and against brute-force versions."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickflow.operators import aggregates as A
from clickflow.operators import layout as L
from clickflow.operators import ranking as R
from clickflow.operators import relational as J
from clickflow.operators import sampling as S
from clickflow.operators import udf as U
from clickflow.operators.sequences import consecutive_pairs, with_next


def ints(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} int")


def pairs(spark, items, kt="string", vt="int"):
    return spark.createDataFrame(items, f"k {kt}, v {vt}")


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# --- joins and set operations ----------------------------------------------------


def test_inner_join_and_cogroup_with_null_and_repeated_keys(spark):
    stock = pairs(spark, [("tea", 12), (None, 5), ("salt", 7), ("tea", 20)])
    price = pairs(spark, [("tea", 3), (None, 9), ("oil", 40)])
    joined = J.inner_join(stock, price.withColumnRenamed("v", "w"), ["k"])
    assert sorted_rows(joined) == sorted([(None, 5, 9), ("tea", 12, 3), ("tea", 20, 3)], key=repr)
    grouped = {r[0]: (sorted(r[1]), sorted(r[2])) for r in J.cogroup(stock, price, ["k"], "v", "v").collect()}
    assert grouped == {"tea": ([12, 20], [3]), None: ([5], [9]), "salt": ([7], []), "oil": ([], [40])}


def test_subtract_keeps_left_duplicates_and_matches_nulls(spark):
    left = ints(spark, [50, 50, 61, None, 72])
    assert sorted_rows(J.subtract_rows(left, ints(spark, [61, None, 99]))) == [(50,), (50,), (72,)]
    assert sorted_rows(J.subtract_rows(left.where("v > 99"), left)) == []


def test_zip_by_position_orders_both_sides_and_refuses_unequal_lengths(spark):
    late, early = ints(spark, [30, 10, 20], "a"), ints(spark, [700, 900, 800], "b")
    assert sorted_rows(J.zip_by_position(late, ["a"], early, ["b"])) == [(1, 10, 700), (2, 20, 800), (3, 30, 900)]
    with pytest.raises(Exception):
        J.zip_by_position(late, ["a"], early.where("b < 900"), ["b"]).collect()


@pytest.mark.parametrize("small", [True, False])
def test_lookups_match_null_keys(spark, small):
    rows = pairs(spark, [("x", 1), (None, 2), ("y", 3)])
    table = spark.createDataFrame([("x", 10), (None, 20), ("z", 30)], "k string, n int")
    assert sorted_rows(J.keep_matching(rows, table, ["k"], small=small)) == sorted([("x", 1), (None, 2)], key=repr)
    found = J.lookup_with_default(rows, table, ["k"], "n", 0, small=small)
    assert sorted_rows(found) == sorted([("x", 1, 10), (None, 2, 20), ("y", 3, 0)], key=repr)


# --- aggregates ----------------------------------------------------------------------


def test_keyed_aggregates_keep_the_null_key(spark):
    df = pairs(spark, [("n", 40), (None, 1), ("n", 2), (None, 1), ("m", 0)])
    assert sorted_rows(A.count_by_key(df, ["k"])) == sorted([("n", 2), (None, 2), ("m", 1)], key=repr)
    assert sorted_rows(A.group_by_key(df, ["k"], "v")) == sorted([("n", [2, 40]), (None, [1, 1]), ("m", [0])], key=repr)
    assert sorted_rows(A.fold_by_key(df, ["k"], "v", 0)) == sorted([("n", 42), (None, 2), ("m", 0)], key=repr)


def test_means_true_and_truncated(spark):
    df = pairs(spark, [("p", 7), ("p", 8), ("q", -3), ("q", -4), ("r", 6)])
    means = lambda truncate: {r["k"]: r["mean"] for r in A.mean_by_key(df, ["k"], "v", truncate=truncate).collect()}
    assert means(False) == {"p": 7.5, "q": -3.5, "r": 6.0}
    assert means(True) == {"p": 7.0, "q": -3.0, "r": 6.0}


def test_bucketed_aggregates_apply_the_start_value_per_bucket(spark):
    df = spark.createDataFrame(
        [("s", 9, 0), ("s", 4, 0), ("s", 30, 5), ("t", 2, 5)], "k string, v int, bucket int"
    )
    assert sorted_rows(A.aggregate_by_key(df, ["k"], "v", "bucket", 0, "peaks")) == [("s", 39), ("t", 2)]
    assert sorted_rows(A.aggregate_by_key(df, ["k"], "v", "bucket", 20, "peaks")) == [("s", 50), ("t", 20)]
    # two buckets and the final sum each start from 100
    assert A.aggregate_all(df, "v", "bucket", 100, "total").first()["total"] == 45 + 300
    assert sorted_rows(A.bucket_arrays(df, "bucket", "v", "k")) == [(0, ["s", "s"]), (5, ["t", "s"])]
    assert sorted_rows(A.bucket_max(df, "bucket", "v", "most")) == [(0, 9), (5, 30)]


def test_global_sum_and_observation(spark):
    df = pairs(spark, [("u", 15), ("w", None), ("w", 6)])
    assert A.reduce_all(df, "v", "s").first()["s"] == 21
    assert A.reduce_all(df.where("v > 99"), "v", "s").first()["s"] is None
    watched, obs = A.observed(df, "sum", total=F.sum("v"))
    watched.write.format("noop").mode("overwrite").save()
    assert obs.get["total"] == 21


def test_count_pivot_fills_zero(spark):
    df = spark.createDataFrame([("x", "click"), ("x", "pay"), ("y", "order")], "k string, kind string")
    got = sorted_rows(A.count_pivot(df, ["k"], "kind", ["click", "order", "pay"]))
    assert got == [("x", 1, 0, 1), ("y", 0, 1, 0)]


def test_group_by_expression(spark):
    got = A.group_by_expr(ints(spark, [105, 23, 210, 44]), F.col("v") % 5, "rest", ["v"])
    assert {r["rest"]: sorted(x["v"] for x in r["rows"]) for r in got.collect()} == {0: [105, 210], 3: [23], 4: [44]}


# --- ordering ----------------------------------------------------------------------------


def test_take_n_numbers_the_first_rows(spark):
    df = ints(spark, [17, 5, 5, 11])
    assert [tuple(r) for r in R.take_n(df, ["v"], 3).collect()] == [(5, 1), (5, 2), (11, 3)]
    assert R.take_n(df.where("v > 99"), ["v"], 3).count() == 0


def test_top_n_per_group_cuts_ties(spark):
    df = spark.createDataFrame([("p", "x", 2), ("p", "y", 1), ("p", "z", 1), ("q", "x", 5)], "g string, i string, n int")
    got = sorted_rows(R.top_n_per_group(df, ["g"], [F.desc("n"), F.asc("i")], 2))
    assert got == [("p", "x", 2, 1), ("p", "y", 1, 2), ("q", "x", 5, 1)]


def test_with_position_is_dense_and_ordered(spark):
    rng = random.Random(7)
    keys = rng.sample(range(100000), 3000)
    df = spark.createDataFrame([(k, k % 5) for k in keys], "k int, g int").repartition(5)
    got = {r["k"]: r["position"] for r in R.with_position(df, [F.asc("g"), F.desc("k")], partitions=6).collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(keys, key=lambda k: (k % 5, -k)))}
    assert got == want


# --- neighbouring rows --------------------------------------------------------------------


def brute_force_next(rows):
    by_key = {}
    for key, t, v in rows:
        by_key.setdefault(key, []).append((t, v))
    out = []
    for key, items in by_key.items():
        items.sort()
        out += [(key, a[1], b[1]) for a, b in zip(items, items[1:])]
    return sorted(out)


@pytest.mark.parametrize("split", [False, True])
def test_with_next_matches_brute_force_with_a_hot_group(spark, split):
    rng = random.Random(11)
    rows = [("hot", f"{rng.randrange(0, 400):04d}", rng.randrange(1, 6)) for _ in range(2000)]
    rows += [(f"s{rng.randrange(40)}", f"{rng.randrange(0, 400):04d}", rng.randrange(1, 6)) for _ in range(600)]
    df = spark.createDataFrame(rows, "key string, t string, v long")
    chunk = F.substring("t", 1, 2) if split else None
    got = sorted_rows(consecutive_pairs(df, ["key"], ["t"], "v", chunk))
    assert got == brute_force_next(rows)
    last = with_next(df, ["key"], ["t"], ["v"], chunk).where(~F.col("has_next"))
    assert last.count() == len({r[0] for r in rows})
    first = with_next(df, ["key"], ["t"], ["v"], chunk, previous=True).where(~F.col("has_previous"))
    assert sorted_rows(first.select("key", "t", "v")) == sorted(min(r for r in rows if r[0] == key) for key in {r[0] for r in rows})


# --- layout and sampling ------------------------------------------------------------------


def test_layout_keeps_rows(spark):
    df = ints(spark, list(range(100)))
    assert L.compact(df, 3).rdd.getNumPartitions() <= 3
    assert L.compact(df, 3, parallel_upstream=True).rdd.getNumPartitions() <= 3
    assert L.rebalance(df, 7).rdd.getNumPartitions() == 7
    colocated = L.tag_partition(L.colocate_by_key(df.withColumn("k", F.col("v") % 10), 4, ["k"]))
    assert colocated.groupBy("k").agg(F.countDistinct("partition_id").alias("n")).where("n > 1").count() == 0
    routed = L.tag_partition(L.partition_by_route(df, 2, L.route_by_rule(F.col("v"), 3)))
    bad = routed.where(((F.col("v") % 3 == 0) & (F.col("partition_id") != 0)) | ((F.col("v") % 3 != 0) & (F.col("partition_id") != 1)))
    assert bad.count() == 0


def test_samples_stay_within_bounds(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "v")
    n = S.sample_bernoulli(df, 0.5, 10).count()
    assert abs(n - 10000) <= 5 * (20000 * 0.25) ** 0.5
    m = S.sample_poisson(df, 2.0, 10)
    assert abs(m.count() - 40000) <= 5 * (20000 * 2.0) ** 0.5
    assert m.join(df, "v", "left_anti").count() == 0


# --- user code ----------------------------------------------------------------------------


def test_map_batches_and_row_function(spark):
    import pyarrow.compute as pc
    import pyarrow as pa

    df = ints(spark, [1, 2, 3, 4])

    def double(batch):
        return pa.RecordBatch.from_arrays([pc.multiply(batch.column(0), pa.scalar(2, pa.int32()))], names=["v"])

    assert sorted_rows(U.map_batches(df, double, "v int")) == [(2,), (4,), (6,), (8,)]
    lines = spark.createDataFrame([("WARN:a",), ("INFO:b",), ("DEBUG:c",)], "value string")
    flagged = lines.where(U.contains_text("WARN")(F.col("value")))
    assert [r["value"] for r in flagged.collect()] == ["WARN:a"]


def test_pipe_command(spark):
    df = spark.createDataFrame([("one line",), ("",), ("naïve  text",)], "w string").repartition(2)
    got = sorted(r["line"] for r in U.pipe_command(df, "w", ["sed", "s/$/;/"]).collect())
    assert got == [";", "naïve  text;", "one line;"]
    with pytest.raises(Exception):
        U.pipe_command(df, "w", ["false"]).collect()


def test_pipe_command_runs_once_per_partition_and_takes_any_bytes(spark):
    lines = spark.range(0, 25_000, 1, 2).selectExpr("cast(id as string) as w")
    assert sorted(int(r["line"]) for r in U.pipe_command(lines, "w", ["wc", "-l"]).collect()) == [12_500, 12_500]
    assert U.pipe_command(lines, "w", ["head", "-n", "1"]).count() == 2
    odd = U.pipe_command(lines.limit(1), "w", ["printf", r"a\377\n\nb"]).collect()
    assert [r["line"] for r in odd] == ["a\ufffd", "", "b"]


def test_table_function(spark):
    items = U.table_function(U.OrderItems, U.ORDER_ITEMS_SCHEMA)
    spark.udtf.register("order_items", items)
    spark.createDataFrame([("7,8,8,", "70,80,81")], "c string, p string").createOrReplaceTempView("orders_t")
    got = [tuple(r) for r in spark.sql("SELECT o.* FROM orders_t, LATERAL order_items(c, p) o").collect()]
    assert got == [(1, "7", "70"), (2, "8", "80"), (3, "8", "81")]


def test_custom_aggregate_matches_builtin_mean(spark):
    rng = random.Random(3)
    df = spark.createDataFrame([(f"k{rng.randrange(5)}", rng.randrange(100)) for _ in range(3000)], "k string, v int")

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.groupby("k", as_index=False).agg(s=("v", "sum"), n=("v", "count"))

    def merge(states: pd.DataFrame) -> pd.DataFrame:
        return states.groupby("k", as_index=False).agg(s=("s", "sum"), n=("n", "sum"))

    def finish(states: pd.DataFrame) -> pd.DataFrame:
        return states.assign(mean=states["s"] / states["n"])[["k", "mean"]]

    got = U.custom_aggregate(
        df.repartition(4), ["k"], add, merge, finish, "k string, s long, n long", "k string, mean double"
    )
    want = {r["k"]: r["m"] for r in df.groupBy("k").agg(F.avg("v").alias("m")).collect()}
    assert {r["k"]: pytest.approx(want[r["k"]]) for r in got.collect()} == {k: pytest.approx(v) for k, v in want.items()}


def test_positions_and_zip_on_empty_input(spark):
    empty = spark.createDataFrame([], "k int")
    assert R.with_position(empty, ["k"]).count() == 0
    assert J.zip_by_position(empty, ["k"], empty.withColumnRenamed("k", "j"), ["j"]).count() == 0
    assert R.top_rows(empty, ["k"], 3).count() == 0
    assert A.reduce_all(empty, "k", "s").first()["s"] is None


def test_route_rule_ignores_sign(spark):
    df = spark.createDataFrame([(v,) for v in (-6, -4, -3, 0, 3, 4, None)], "u long")
    got = dict((r["u"], r["route"]) for r in df.select("u", L.route_by_rule(F.col("u"), 3).alias("route")).collect())
    assert got == {-6: 0, -4: 1, -3: 0, 0: 0, 3: 0, 4: 1, None: 0}
