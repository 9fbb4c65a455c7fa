"""Mix sources to target weights: temperature, then budgeted block permutations.

Each source's share of all words is raised to one exponent and normalised.
An exponent of 1 keeps the natural shares and 0 makes all sources equal. The
exponent is bisected until the mix has a wanted entropy, or until no source
is repeated more often than a limit.

The weights are then realised. The documents of a source are dealt into
blocks. Each epoch reads the blocks in a new order, and a source is read epoch
after epoch until its share of the word budget is spent. Blocks stay small
however large their source is, so no task has to order a whole source.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import read_table
from clickflow.sources.sinks import ensure_checkpoint_dir

#: Bisection steps; the exponent is then exact to about 1e-9.
STEPS = 30
#: A source has blocks of about this many words, but at least MIN_BLOCKS of them.
BLOCK_WORDS = 200_000
MIN_BLOCKS = 100


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space, and at least 1, so that every document has a cost."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(1)), F.lit(1)).cast("long")


def _first_met(met: Callable[[float], bool]) -> float:
    """The smallest number in [0, 1] for which ``met`` holds, where it holds from some number on."""
    if met(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if met(middle) else (middle, high)
    return high


def mixing_weights(sizes: DataFrame, entropy: float | None = None, max_repeats: float | None = None) -> DataFrame:
    """``sizes`` (source, words > 0) with ``weight``, which sums to 1 over all sources.

    Give one of the targets. ``entropy`` is a part, from 0 to 1, of the largest entropy that so many
    sources can have; the result is the mix closest to the natural shares that has it. ``max_repeats``
    asks for the most even mix in which no source is read more than that many times while another is
    read once. Every step is an aggregate over the sources, so there can be any number of them.
    """
    if (entropy is None) == (max_repeats is None):
        raise ValueError("give either entropy or max_repeats")
    total, count, least, most = sizes.agg(F.sum("words"), F.count("*"), F.min("words"), F.max("words")).first()
    if not count:
        return sizes.withColumn("weight", F.lit(None).cast("double"))
    share = F.col("words") / F.lit(float(total))

    if max_repeats is not None:
        # a source is read in proportion to weight / share, that is share ** (exponent - 1)
        spread = math.log(most) - math.log(least)
        exponent = _first_met(lambda a: (1 - a) * spread <= math.log(max_repeats))
    else:

        def entropy_at(a: float) -> float:
            raised = F.pow(share, F.lit(a))
            norm, logs = sizes.agg(F.sum(raised), F.sum(raised * F.log(share) * a)).first()
            return math.log(norm) - logs / norm

        exponent = 1 - _first_met(lambda flatter: entropy_at(1 - flatter) >= entropy * math.log(count) - 1e-12)
    raised = F.pow(share, F.lit(exponent))
    return sizes.withColumn("weight", raised / F.lit(sizes.agg(F.sum(raised)).first()[0]))


def mix_sources(
    docs: DataFrame,
    words: Column,
    entropy: float | None = None,
    max_repeats: float | None = None,
    budget_words: float | None = None,
    seed: int = 7,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """The rows of ``docs`` in the mix, one for each time that a document is read.

    ``words`` is the positive size of a document, see :func:`word_count`; the targets are those of
    :func:`mixing_weights`. Adds ``weight`` (of the source), ``epoch`` (from 0), ``block`` (when the
    document's block is read in that epoch, from 1) and ``place`` (sorts the documents in it).

    Without ``budget_words`` the budget is the smallest that reads every document at least once, so
    nothing is lost. With it, a source ends with the block in which its share is spent.

    Null sources together are one source. Repeated rows are documents of their own. Columns of
    ``docs`` that have the name of an added one are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    added = ["weight", "epoch", "block", "place"]
    kept = [c for c in docs.columns if c not in added]
    sized = docs.select(
        *[F.col(f"`{c}`").alias(f"kept_{at}") for at, c in enumerate(kept)],
        F.col(source_col).alias("source"),
        words.alias("words"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("hash"),
    )
    weighed = mixing_weights(
        sized.groupBy("source").agg(F.sum("words").alias("words")).checkpoint(), entropy, max_repeats
    )
    if budget_words is None:
        budget_words = weighed.agg(F.max(F.col("words") / F.col("weight"))).first()[0] or 0.0
    plan = weighed.select(
        F.col("source").alias("of"),
        "weight",
        F.col("words").alias("source_words"),
        F.greatest(F.ceil(F.col("words") / BLOCK_WORDS), F.lit(MIN_BLOCKS)).cast("long").alias("blocks"),
        # rounded, so that a source whose share is a whole number of epochs doesn't begin another one
        F.round(F.col("weight") * budget_words / F.col("words"), 9).alias("epochs"),
    )

    # a row for each source: small, but of no fixed size, so Spark decides how to join
    dealt = sized.join(plan.select("of", "blocks"), F.col("source").eqNullSafe(F.col("of"))).select(
        *sized.columns, F.pmod("hash", "blocks").alias("dealt")
    )
    sizes = dealt.groupBy("source", "dealt").agg(F.sum("words").alias("words"))
    epochs = (
        sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("epochs").cast("int") - 1, F.lit(0)))))
        .withColumn("order", F.xxhash64(F.lit(seed), "epoch", "dealt"))
    )
    shuffled = Window.partitionBy("source", "epoch").orderBy("order", "dealt")
    before = F.coalesce(F.sum("words").over(shuffled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    schedule = (
        epochs.select("*", F.row_number().over(shuffled).alias("block"), before.alias("before"))
        .where(F.col("epoch") * F.col("source_words") + F.col("before") < F.col("epochs") * F.col("source_words"))
        .select(F.col("source").alias("of"), F.col("dealt").alias("at"), "weight", "epoch", "block")
    )
    read = dealt.join(schedule, F.col("source").eqNullSafe(F.col("of")) & (F.col("dealt") == F.col("at")))
    return read.select(
        *[F.col(f"kept_{at}").alias(c) for at, c in enumerate(kept)], "weight", "epoch", "block", F.xxhash64("hash", "epoch").alias("place")
    )


def mixed_documents(spark: SparkSession, folder: str, max_repeats: float = 2.0) -> DataFrame:
    """Reading order of all documents in the most even mix that reads none more than ``max_repeats`` times."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return mix_sources(docs, F.col("words"), max_repeats=max_repeats)
