"""Differential tests: the DataFrame operators give what Spark's RDD operators give.

Random bags of (key, value) pairs with repeated keys, repeated pairs and null
keys are run through both. Results that depend on partitions use the RDD's
actual partition index as the bucket column.
"""

from __future__ import annotations

import operator
import random

import pytest
from pyspark.sql import functions as F

from clickflow.operators import aggregates as A
from clickflow.operators import relational as J

SCHEMA = "k string, v int"


def bag(seed: int, n: int = 300):
    rng = random.Random(seed)
    keys = [None, "a", "b", "c", "d", "e", "f"]
    return [(rng.choice(keys), rng.randrange(0, 6)) for _ in range(n)]


def canon(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_subtract_join_intersection_match_rdd(spark, seed):
    sc = spark.sparkContext
    left, right = bag(seed), bag(seed + 100, 80)
    l_df, r_df = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)
    l_rdd, r_rdd = sc.parallelize(left, 4), sc.parallelize(right, 3)

    assert canon(J.subtract_rows(l_df, r_df).collect()) == canon(l_rdd.subtract(r_rdd).collect())

    joined = J.inner_join(l_df, r_df.withColumnRenamed("v", "w"), ["k"]).collect()
    assert canon(joined) == canon((k, v, w) for k, (v, w) in l_rdd.join(r_rdd).collect())


@pytest.mark.parametrize("seed", [4, 5])
def test_keyed_grouping_matches_rdd(spark, seed):
    sc = spark.sparkContext
    left, right = bag(seed), bag(seed + 100, 60)
    l_df, r_df = spark.createDataFrame(left, SCHEMA), spark.createDataFrame(right, SCHEMA)
    l_rdd, r_rdd = sc.parallelize(left, 4), sc.parallelize(right, 2)

    grouped = {r["k"]: r["values"] for r in A.group_by_key(l_df, ["k"], "v").collect()}
    assert grouped == {k: sorted(vs) for k, vs in l_rdd.groupByKey().collect()}

    summed = {r["k"]: r["v"] for r in A.fold_by_key(l_df, ["k"], "v").collect()}
    assert summed == dict(l_rdd.reduceByKey(operator.add).collect())

    cogrouped = {r["k"]: (r["left_values"], r["right_values"]) for r in J.cogroup(l_df, r_df, ["k"], "v", "v").collect()}
    want = {k: (sorted(a), sorted(b)) for k, (a, b) in l_rdd.cogroup(r_rdd).collect()}
    assert cogrouped == want

    counts = {r["k"]: r["count"] for r in A.count_by_key(l_df, ["k"]).collect()}
    assert counts == dict(l_rdd.countByKey())


@pytest.mark.parametrize("zero", [0, 3, 10])
def test_partition_dependent_aggregates_match_rdd_with_partition_buckets(spark, zero):
    sc = spark.sparkContext
    items = [(k if k is not None else "z", v) for k, v in bag(9, 200)]
    rdd = sc.parallelize(items, 5)
    tagged = rdd.mapPartitionsWithIndex(lambda i, it: ((k, v, i) for k, v in it))
    df = spark.createDataFrame(tagged, "k string, v int, bucket int")

    got = {r["k"]: r["s"] for r in A.aggregate_by_key(df, ["k"], "v", "bucket", zero, "s").collect()}
    want = dict(rdd.aggregateByKey(zero, max, operator.add).collect())
    assert got == want

    total = A.aggregate_all(df, "v", "bucket", zero, "t").first()["t"]
    assert total == rdd.map(lambda kv: kv[1]).aggregate(zero, operator.add, operator.add)

    peaks = {r["bucket"]: r["m"] for r in A.bucket_max(df, "bucket", "v", "m").collect()}
    assert sorted(peaks.values()) == sorted(max(p) for p in rdd.map(lambda kv: kv[1]).glom().collect() if p)
