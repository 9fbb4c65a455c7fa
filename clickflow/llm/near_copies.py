"""Link documents whose sets of word n-grams are alike, by an exact Jaccard join.

N-grams are put in one order for all documents, rare ones first. Two sets can
only be alike if they share an n-gram among the first quarter of each, so
these prefixes are what the join works on. How rare an n-gram is comes from a
table of counts over all documents. The table has a fixed size and n-grams
that fall into one of its buckets are counted together, but the frequent ones
are counted exactly. A bad order would make the join slower, never its result
wrong.

A group of copies is not expanded into all its pairs. Documents with the same
set are one class. Among the classes that share a prefix n-gram, the one in
whose prefix it comes first is the hub, and the others are compared with it.
What is linked then is one component. A second round compares the remaining
pairs, those between different components, so no link is missed.

Before texts are sent anywhere to be compared, a sketch of each set bounds how
many n-grams a pair can share (the suffix filter).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.batches import map_rows
from clickflow.llm.components import connected_components
from clickflow.llm.hashing import distinct, mix, word_hashes
from clickflow.llm.tables import maybe_among, read_table
from clickflow.sources.sinks import ensure_checkpoint_dir

WORDS = 5
#: Alike: intersection / union >= 3 / 4.
SHARE = (3, 4)

#: Buckets of the count table, and how many of them travel in one row.
COUNT_BITS = 20
SLICE_BITS = 12
#: N-grams whose exact counts are known at most, and n-grams that a task counts before it passes counts on.
FREQUENT = 1 << 17
COUNTED = 1 << 20
#: Buckets fuller than this share of all are taken to hold frequent n-grams.
FULL_FROM = 0.99

_PLACE_FACTORS = mix(np.arange(1, WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the different word n-grams of ``text``, A-Z lower-cased; a shorter text is one n-gram."""
    words = word_hashes((text or "").encode().lower())
    if not len(words):
        return words
    count = max(1, len(words) - WORDS + 1)
    total = np.full(count, min(len(words), WORDS), dtype=np.uint64)
    for place, factor in zip(range(min(len(words), WORDS)), _PLACE_FACTORS, strict=False):
        total += words[place : place + count] * factor
    return distinct(mix(total))


def _set_key(found: np.ndarray) -> int:
    """A hash of a whole set."""
    sums = np.array([found.sum(), mix(found).sum(), len(found)], dtype=np.uint64)
    return int(mix((sums * _PLACE_FACTORS[:3]).sum(keepdims=True)).view(np.int64)[0])


def _bucket(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def count_table(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """In how many documents the n-grams of each bucket occur, summed over all documents.

    Each task sends one table of fixed size, cut into slices that are added up in parallel.
    """
    schema, width = "slice int, counts binary", 1 << SLICE_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, dtype=np.uint32)
        waiting, size = [], 0
        for text in (t for batch in batches for t in [*batch.column(0).to_pylist(), None]):
            if text is not None:
                waiting.append(_bucket(shingles(text)))
                size += len(waiting[-1])
            if waiting and (size > 1 << COUNT_BITS or text is None):
                counts += np.bincount(np.concatenate(waiting), minlength=len(counts)).astype(np.uint32)
                waiting, size = [], 0
        if counts.any():
            slices = [part.tobytes() for part in counts.reshape(-1, width)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int32()), pa.array(slices, pa.binary())], names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                totals[at] = totals.get(at, 0) + np.frombuffer(counts, dtype=np.uint32).astype(np.float32)
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], names=["slice", "counts"]
            )

    parts = docs.select(text_col).where(F.col(text_col).isNotNull()).mapInArrow(count, schema)
    table = np.zeros(1 << COUNT_BITS, dtype=np.float32)
    for row in parts.repartition("slice").mapInArrow(add, schema).collect():
        table[row["slice"] * width : (row["slice"] + 1) * width] = np.frombuffer(row["counts"], dtype=np.float32)
    return table


class Rarity(NamedTuple):
    """A number for each n-gram that orders them, rare ones first.

    It is the count of its bucket, or that of a usual bucket if the n-gram shares one with a frequent
    n-gram. The frequent ones come last, by their own counts.
    """

    table: np.ndarray
    frequent: np.ndarray
    counts: np.ndarray

    def __call__(self, found: np.ndarray) -> np.ndarray:
        order = self.table[_bucket(found)]
        if len(self.frequent):
            at = np.minimum(np.searchsorted(self.frequent, found), len(self.frequent) - 1)
            order = np.where(self.frequent[at] == found, self.counts[at], order)
        return order


def rank_grams(docs: DataFrame, text_col: str = "text") -> Rarity:
    """Count the n-grams of all documents; those in buckets that stand out are counted one by one."""
    table = count_table(docs, text_col)
    usual = float(np.median(table))
    # the same share of the buckets at any size
    most = float(np.quantile(table, FULL_FROM))
    full = table > most
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(full))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stands_out = np.unpackbits(shared.value).astype(bool)
        waiting, size = [], 0
        for text in (t for batch in batches for t in [*batch.column(0).to_pylist(), None]):
            if text is not None:
                found = shingles(text)
                waiting.append(found[stands_out[_bucket(found)]])
                size += len(waiting[-1])
            if size > COUNTED or text is None and size:
                grams, counts = np.unique(np.concatenate(waiting), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], names=["gram", "n"])
                waiting, size = [], 0

    listed = docs.select(text_col).where(F.col(text_col).isNotNull()).mapInArrow(count, "gram long, n long")
    # at most FREQUENT pairs of numbers
    top = listed.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") > most - usual).orderBy(F.desc("n"), "gram").limit(FREQUENT).toPandas()
    grams, counts = top["gram"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.float32) + np.float32(most)
    order = np.argsort(grams)
    return Rarity(np.where(full, np.float32(usual), table), grams[order], counts[order])


def _prefixes(docs: DataFrame, rarity: Rarity, text_col: str) -> DataFrame:
    """(gram, place, n_shingles, class) for the prefix of each set; a task gives the prefix of equal sets once."""
    shared = docs.sparkSession.sparkContext.broadcast(rarity)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, seen = shared.value, set()
        for batch in batches:
            grams, lengths, sizes, keys = [], [], [], []
            for text in batch.column(0).to_pylist():
                found = shingles(text)
                key = _set_key(found)
                if not len(found) or key in seen:
                    continue
                seen.add(key)
                length = len(found) - -(-SHARE[0] * len(found) // SHARE[1]) + 1
                grams.append(found[np.lexsort((found, order(found)))[:length]])
                lengths.append(length)
                sizes.append(len(found))
                keys.append(key)
            if keys:
                places = np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])
                columns = [np.concatenate(grams).view(np.int64), places]
                columns += [np.repeat(np.array(values, dtype=kind), lengths) for values, kind in ((sizes, np.int32), (keys, np.int64))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["gram", "place", "n_shingles", "class"])

    return docs.select(text_col).where(F.col(text_col).isNotNull()).mapInArrow(
        prefixes, "gram long, place int, n_shingles int, class long"
    )


def _needed(a: Column, b: Column) -> Column:
    """Shared n-grams that sets of sizes ``a`` and ``b`` have at least if they are alike."""
    return F.ceil(SHARE[0] * (a + b) / F.lit(sum(SHARE)))


def _candidates(met: DataFrame) -> DataFrame:
    """Pairs (a, b) of different classes ``x`` and ``y`` that met at an n-gram and pass the length and positional filters.

    Each pair comes once, whatever the number of n-grams at which it met.
    """
    x, y = (F.col(f"{side}.n_shingles") for side in "xy")
    alike_in_length = SHARE[1] * F.least(x, y) >= SHARE[0] * F.greatest(x, y)
    # at the first n-gram that two sets share, all others that they share come later in both
    later = F.least(x - F.col("x.place"), y - F.col("y.place"))
    ends = F.col("x.class"), F.col("y.class")
    possible = met.where((ends[0] != ends[1]) & alike_in_length & (later >= _needed(x, y)))
    return possible.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()


def sketch(found: np.ndarray) -> np.ndarray:
    """How many n-grams of a set fall into each of about as many parts as it has n-grams, at most 255 in each."""
    bits = max(3, len(found).bit_length())
    return np.minimum(np.bincount((found >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits), 255).astype(np.uint8)


def most_shared(a: np.ndarray, b: np.ndarray) -> int:
    """At least as many n-grams as two sets with these sketches share."""
    short, long = sorted((a.astype(np.int64), b.astype(np.int64)), key=len)
    long = long.reshape(len(short), -1).sum(axis=1)
    # a full part may hold more than it says
    return int(np.where((short == 255) | (long >= 255), np.maximum(short, long) * np.int64(1 << 32), np.minimum(short, long)).sum())


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The candidate pairs whose whole sets are alike.

    The suffix filter compares sketches, which are made where the texts are. The sets of pairs that
    pass are made again, each from the text of one of its documents, and compared.
    """

    def keyed(chosen: DataFrame) -> DataFrame:
        return chosen.select("a").union(chosen.select("b")).distinct().toDF("class").join(classes, "class").select("class", "key").checkpoint()

    def sketcher():
        def describe(text):
            found = shingles(text)
            return len(found), sketch(found).tobytes()

        return describe

    def filter_():
        def possible(n_a, n_b, a, b):
            return (sum(SHARE) * most_shared(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)) >= SHARE[0] * (n_a + n_b),)

        return possible

    def compare():
        def alike(text_a, text_b):
            a, b = shingles(text_a), shingles(text_b)
            union = len(distinct(np.concatenate([a, b])))
            return (SHARE[1] * (len(a) + len(b) - union) >= SHARE[0] * union,)

        return alike

    pair, verdict = F.struct("a", "b").alias("pair"), {"alike": ("boolean", pa.bool_())}
    pairs = pairs.checkpoint()
    paired = keyed(pairs)
    sketched = map_rows(maybe_among(texts, paired), sketcher, {"n": ("long", pa.int64()), "sketch": ("binary", pa.binary())})
    sketched = sketched.join(paired, "key").dropDuplicates(["class"]).select("class", "n", "sketch")
    both = pairs.join(sketched.toDF("a", "n_a", "sketch_a"), "a").join(sketched.toDF("b", "n_b", "sketch_b"), "b")
    left = map_rows(both.select(pair, "n_a", "n_b", "sketch_a", "sketch_b"), filter_, verdict).where("alike").select("pair.*").checkpoint()

    paired = keyed(left)
    chosen = maybe_among(texts, paired).join(paired, "key").dropDuplicates(["class"]).select("class", "text")
    # texts travel, not sets: they take less room, and a set is quickly made from its text
    both = left.join(chosen.toDF("a", "text_a"), "a").join(chosen.toDF("b", "text_b"), "b")
    return map_rows(both.select(pair, "text_a", "text_b"), compare, verdict).where("alike").select("pair.*").checkpoint()


def _keys(docs: DataFrame, id_col: str, text_col: str) -> Column:
    """What tells documents apart: their id and text. Rows without an id sort last."""
    return F.struct(
        F.col(id_col).isNull().alias("nameless"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash")
    ).alias("key")


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(key, n_shingles, first) for each row of ``docs``; ``first`` is the smallest key of its component."""
    ensure_checkpoint_dir(docs.sparkSession)
    key = _keys(docs, id_col, text_col)

    def describe():
        def classify(text):
            found = shingles(text)
            return len(found), _set_key(found)

        return classify

    fields = {"n_shingles": ("long", pa.int64()), "class": ("long", pa.int64())}
    described = map_rows(docs.select(key, text_col), describe, fields).checkpoint()
    classes = described.where("n_shingles > 0").groupBy("class").agg(F.min("key").alias("key")).checkpoint()

    # the hub of an n-gram is the class in whose prefix it comes first
    member = F.struct("place", "class", "n_shingles")
    first = Window.partitionBy("gram").orderBy("place", "class").rowsBetween(Window.unboundedPreceding, 0)
    listed = _prefixes(docs, rank_grams(docs, text_col), text_col).select("gram", member.alias("x"), F.first(member).over(first).alias("y"))
    met = listed.where("x.class <> y.class").checkpoint()
    texts = docs.select(key, F.col(text_col).alias("text"))
    links = _links(_candidates(met), classes, texts)

    # what is left are pairs from different components that share an n-gram
    roots = connected_components(links).select(F.col("node").alias("class"), "root")
    members = met.select("gram", "x.*").union(met.select("gram", "y.*")).distinct()
    rooted = members.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    mixed = rooted.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("gram")
    apart = rooted.join(mixed, "gram").select("gram", F.struct("place", "class", "n_shingles", "root").alias("x")).checkpoint()
    # of two alike sets, the smaller one has a shared n-gram in its first seventh
    early = apart.withColumnRenamed("x", "y").where((sum(SHARE) - 2 * SHARE[0]) * F.col("y.n_shingles") >= sum(SHARE) * F.col("y.place"))
    rest = early.join(apart, "gram").where("y.n_shingles <= x.n_shingles and x.root <> y.root")
    return _label(described, connected_components(links.union(_links(_candidates(rest), classes, texts))))


def _label(described: DataFrame, roots: DataFrame) -> DataFrame:
    """Give each document the smallest key of its component; keys are compared for classes, not for all members."""
    smallest = described.where("n_shingles > 0").groupBy("class").agg(F.min("key").alias("smallest"))
    rooted = smallest.join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    labels = rooted.join(rooted.groupBy("root").agg(F.min("smallest").alias("first")), "root").select("class", "first")
    first = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("key"))
    return described.join(labels, "class", "left").select("key", "n_shingles", first.alias("first"))


def link_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ``n_shingles``, ``component_id``) for each row of ``docs``.

    Two documents are linked if their sets of 5-word n-grams have a Jaccard similarity of 0.75 or
    more. ``component_id`` is the smallest id that links reach from a document, its own included.
    Null and empty texts and those without words have no n-grams and no links. Repeated rows and
    repeated ids are documents of their own. A component's id is null only if all its ids are.
    """
    grouped = _grouped(docs, id_col, text_col)
    return grouped.select(F.col("key.id").alias(id_col), "n_shingles", F.col("first.id").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id; repeated rows go, too."""
    grouped = _grouped(docs, id_col, text_col).checkpoint()
    copies = grouped.where("key <> first").select("key").distinct().checkpoint()
    repeated = grouped.groupBy("key").count().where("count > 1").select("key")
    doubtful = copies.union(repeated).checkpoint()
    keyed = docs.select(F.struct("*").alias("row"), _keys(docs, id_col, text_col))
    # most documents are not in doubt and stay where they are
    kept = maybe_among(keyed, doubtful).join(copies, "key", "left_anti").dropDuplicates(["key"])
    return kept.unionByName(maybe_among(keyed, doubtful, "left_anti")).select("row.*")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return link_near_copies(read_table(spark, folder, "documents"))
