"""Judge URLs by host and path rules with a sorted sweep over reversed host names.

A host written from its last label to its first, each label closed by ``/``
(``www.example.net`` becomes ``net/example/www/``), sorts right behind every
domain it belongs to. A rule on a host is then an interval of that order, and
the intervals of two rules are nested or apart. Sweeping rules and URLs
together in sorted order, the last rule seen at each label depth is the only
one of that depth that can still be open, so one value per depth is the whole
stack of active rules.

The sweep runs in parallel: the rows are cut into ranges, each range is swept
on its own, and the stack open at the end of one range is carried into the
next. Ranges are cut by URL id as well, so a host that holds a large share of
all URLs is spread over many tasks.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.sources.sinks import ensure_checkpoint_dir

#: Bits below the partition number in ``monotonically_increasing_id``.
_INDEX_BITS = 33


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Host labels from last to first, each closed by ``/``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "/"), F.lit("/"))


def _rules_by_host(rules: DataFrame) -> DataFrame:
    """One row per rule host: its key, its label depth and its rules (path, name, action)."""
    entry = F.struct(
        F.coalesce("path", F.lit("")).alias("path"),
        F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"),
        F.coalesce("action", F.lit("")).alias("action"),
    )
    named = rules.where(F.length("host") > 0).select(host_key(F.col("host")).alias("key"), entry.alias("entry"))
    return named.groupBy("key").agg(F.collect_set("entry").alias("entries")).select(
        "key", (F.size(F.split("key", "/")) - 1).alias("depth"), "entries"
    )


def judge_urls(
    urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """One row (id, host, path, rule, verdict) for each row of ``urls``.

    ``rules`` has the columns host, path and action. A rule fits its host and
    all subdomains where the URL's path starts with the rule's path. The rule
    with the longest text wins; of equal texts with different actions, the
    alphabetically last action (``block`` after ``allow``). URLs that no rule
    fits get a null rule and ``default``.

    A null URL or one without ``://`` has an empty host and path and fits no
    rule. Null ids and repeated rows are kept as they are. Rules without a
    host are ignored, and a null path counts as empty. The rules of a single
    host are held in one row.
    """
    spark = urls.sparkSession
    by_host = _rules_by_host(rules)
    deepest = by_host.agg(F.max("depth")).first()[0] or 0
    parts = urls.select(
        F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    )
    if not deepest:
        return parts.select(
            F.col("id").alias(id_col), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict")
        )

    # a rule comes before the URLs of the same host
    events = parts.select("*", host_key(F.col("host")).alias("key"), F.lit(1).alias("is_url")).unionByName(
        by_host.withColumn("is_url", F.lit(0)), allowMissingColumns=True
    )
    order = ["key", "is_url", "id", "path"]
    ensure_checkpoint_dir(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # the cut into ranges has to be the same for the sweep and for what is carried between ranges
    cut = events.repartitionByRange(ranges, *order).checkpoint()
    cut = cut.withColumn("range", F.shiftright(F.monotonically_increasing_id(), _INDEX_BITS))

    depths = range(1, deepest + 1)
    opened = F.struct("key", "entries")
    swept = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    own = cut.select(
        "*", *[F.last(F.when(F.col("depth") == d, opened), ignorenulls=True).over(swept).alias(f"own_{d}") for d in depths]
    ).where("is_url = 1")

    ends = cut.groupBy("range").agg(
        *[F.max_by(F.when(F.col("depth") == d, opened), F.when(F.col("depth") == d, F.col("key"))).alias(f"end_{d}") for d in depths]
    )
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        "range", *[F.last(f"end_{d}", ignorenulls=True).over(before).alias(f"carried_{d}") for d in depths]
    )

    def fitting(d: int) -> Column:
        top = F.coalesce(f"own_{d}", f"carried_{d}")
        held = F.when(F.startswith(F.col("key"), top["key"]), top["entries"])
        fits = F.filter(held, lambda e: F.startswith(F.col("path"), e["path"]))
        return F.coalesce(
            F.transform(fits, lambda e: F.struct(F.length(e["rule"]).alias("length"), e["rule"].alias("rule"), e["action"].alias("action"))),
            F.array().cast("array<struct<length:int,rule:string,action:string>>"),
        )

    # one row for each range: as many as there are shuffle partitions
    active = own.join(F.broadcast(carried), "range", "left")
    best = F.array_max(reduce(F.concat, [fitting(d) for d in depths]))
    return active.select("id", "host", "path", best.alias("best")).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"),
    )
