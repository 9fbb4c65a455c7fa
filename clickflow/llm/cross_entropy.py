"""Score texts by the difference of two language models: one of wanted texts, one of all.

Both are bigram models over the same vocabulary of words. Background counts
are scaled to the size of the target, so both models are smoothed alike and
differ in what they were counted on alone. A text's score is the mean over its
words of the target model's loss less the background model's loss. It is
negative for texts that resemble the wanted ones more than texts do in general.

Words and bigrams are counted over all texts. Few of them can each make up more
than a given share of all words; their counts are sent to every task. The places
where other bigrams stand travel once, packed, to the bucket of their word. All
places of such a word meet there, so one shuffle counts the bigram, the word, and
the word before another one. What texts gain or lose by it travels back, packed too.

A bigram is one 64-bit number with 32 bits of the hash of each of its words.
Among n different words, a word shares its number with another one with a
chance of about n / 2**32.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.hashing import mix, word_hashes
from clickflow.llm.tables import maybe_among, read_table
from clickflow.sources.sinks import new_output_dir

#: Bits of a word's hash in a bigram, and the largest number they make.
WORD_BITS = 32
WORD = np.uint64((1 << WORD_BITS) - 1)
#: Weight of the single-word model, in observations.
SMOOTHING = 5.0
#: A word is frequent from one in so many words on, and a bigram surely from two; no more words or bigrams than this can be.
FREQUENT = 1 << 20
#: Words counted at a time in a task, words whose places are sent at a time, and words in a bucket.
COUNTED, PIECE, BUCKET = 1 << 22, 1 << 20, 1 << 20
#: Texts worked on at a time; a text's number takes 15 bits.
TEXTS = 1 << 15
#: Rows handed back at a time.
ROWS = 1 << 16
#: The ids of wanted texts are sent to every task if they are no more than this; else texts and ids meet in a join.
SENT_IDS = 1 << 21


def bigrams(text: str) -> np.ndarray:
    """Each word of ``text``, A-Z lower-cased, with the one before it as one number; 0 stands before the first and for no word."""
    words = np.maximum(word_hashes(text.encode().lower()) >> np.uint64(64 - WORD_BITS), np.uint64(1))
    return (np.append(np.uint64(0), words[:-1]) << np.uint64(WORD_BITS)) | words if len(words) else words


def followed(grams: np.ndarray) -> np.ndarray:
    """Whether another word of the same text comes after each bigram of several texts."""
    return np.append(grams[1:] > WORD, False) if len(grams) else np.zeros(0, dtype=bool)


def pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Values of the first column, numbers of words, and bigrams, for some texts (the last column) at a time."""
    ids, found, held = [], [], 0
    for batch in batches:
        for i, text in enumerate(batch.columns[-1]):
            ids.append(batch.column(0).slice(i, 1))
            found.append(bigrams(text.as_py() or ""))
            held += len(found[-1])
            if held >= size or len(ids) == TEXTS:
                piece = pa.concat_arrays(ids), np.array([len(f) for f in found]), np.concatenate(found)
                ids, found, held = [], [], 0
                yield piece
    if ids:
        piece = pa.concat_arrays(ids), np.array([len(f) for f in found]), np.concatenate(found)
        del ids, found
        yield piece


def _batches(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    table = pa.table(columns)
    yield from table.to_batches(max_chunksize=ROWS)


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of all words (``n``, and ``before`` another one), and of the bigrams (``pair``) that are frequent in a piece.

    A bigram that makes up two in FREQUENT words of all pieces is counted at least half of these times:
    where it isn't frequent, it makes up less than one.
    """
    for _, lengths, grams in pieces(batches, COUNTED):
        pairs, n = np.unique(grams, return_counts=True)
        often = n * FREQUENT >= len(grams)
        yield from _batches(pair=np.ones(often.sum(), dtype=bool), gram=pairs[often].view(np.int64), n=n[often], before=np.zeros(often.sum(), dtype=np.int64))
        del pairs, n, often
        last = grams.astype(np.uint32)  # the half that holds the word itself
        words, n = np.unique(last, return_counts=True)
        firsts, times = np.unique(last[followed(grams)], return_counts=True)
        before = np.zeros(len(words), dtype=np.int64)
        before[np.searchsorted(words, firsts)] = times
        yield from _batches(
            pair=np.zeros(len(words) + 1, dtype=bool), gram=np.append(words, np.uint32(0)).astype(np.int64), n=np.append(n, 0), before=np.append(before, (lengths > 0).sum())
        )


def _places(known: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Where each value of ``found`` is in the sorted ``known``; the length of ``known`` for those that are not."""
    at = np.searchsorted(known, found)
    if len(known):
        at[known[np.minimum(at, len(known) - 1)] != found] = len(known)
    return at


def _sorted(table: pa.Table) -> list[np.ndarray]:
    """The columns of ``table`` in the order of the first, which holds bigrams or words."""
    keys, *values = (c.to_numpy() for c in table.columns)
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    return [keys[order], *[v[order] for v in values]]


def _cut(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between each two ``edges``."""
    offsets = (edges * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype)


class Models:
    """Losses under both models, from counts in the background (n) and the target (m).

    The target's loss less the background's is ``ending`` of a bigram less ``starting`` of its first word.
    """

    def __init__(self, n: int, m: int, size: int):
        self.n, self.m, self.size = n, m, max(size, 1)
        self.scale = m / n if n and m else 1.0

    def ending(self, n, m, word_n, word_m):
        alone_n = (word_n * self.scale + 1) / (self.n * self.scale + self.size)
        return np.log((n * self.scale + SMOOTHING * alone_n) / (m + SMOOTHING * (word_m + 1) / (self.m + self.size)))

    def starting(self, before_n, before_m):
        return np.log((before_n * self.scale + SMOOTHING) / (before_m + SMOOTHING))


def score_cross_entropy(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, ``n_tokens``, ``score``) for each row of ``docs``.

    The background model is counted on all texts of ``docs`` and the target model on all of
    ``target``, in the column of the same name. Texts that are null or without words have no tokens
    and a null score. Without target texts, the target model finds all words equally likely.

    Both are read three times, so they should be stored tables, or filters of one. If a lost task reads rows of
    ``docs`` in another order when it runs again, the job fails with an error instead of mixing texts up.
    """
    spark = docs.sparkSession
    both = docs.select(text_col), target.select(text_col)

    def counted(function: Callable, columns: str, *keys: str) -> DataFrame:
        """Sums of what ``function`` counts, in docs as they are named and in the target with ``_m`` after it."""
        background, wanted = (t.mapInArrow(function, columns) for t in both)
        names = [c for c in background.columns if c not in keys]
        parts = background.unionByName(wanted.withColumnsRenamed({c: f"{c}_m" for c in names}), allowMissingColumns=True)
        return parts.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for name in names for c in (name, f"{name}_m")])

    path = new_output_dir(spark, "words")
    counted(count_words, "pair boolean, gram long, n long, before long", "pair", "gram").write.parquet(path)
    counts = spark.read.schema("pair boolean, gram long, n long, n_m long, before long, before_m long").parquet(path)
    sums = counts.where("not pair").agg(F.sum("n"), F.sum("n_m"), F.count_if(F.col("gram") > 0)).first()
    models = Models(*(s or 0 for s in sums))
    total = models.n + models.m
    often = counts.where((F.col("n") + F.col("n_m")) * FREQUENT >= total)  # at most FREQUENT words, and as many bigrams
    start = counts.where("not pair and gram = 0")
    words = _sorted(often.where("not pair and gram > 0").union(start).drop("pair").toArrow())
    pairs = spark.sparkContext.broadcast(np.sort(often.where("pair").select("gram").toArrow()["gram"].to_numpy().view(np.uint64)))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pairs.value
        n = np.zeros(len(known) + 1, dtype=np.int64)
        for _, _, grams in pieces(batches, COUNTED):
            n += np.bincount(_places(known, grams), minlength=len(n))
        seen = np.flatnonzero(n[:-1])
        yield from _batches(gram=known[seen].view(np.int64), n=n[seen])

    known = _sorted(counted(count_pairs, "gram long, n long", "gram").toArrow())
    shared = spark.sparkContext.broadcast((words, known))
    buckets = np.uint64(total // BUCKET + 1)

    def guesses():
        """Frequent words, what each bigram that ends in one and each word before another one adds if seen once, and frequent bigrams."""
        (words, n, m, before_n, before_m), (known, known_n, known_m) = shared.value
        ends, starts = np.append(models.ending(1, 0, n, m), models.ending(1, 0, 1, 0)), np.append(models.starting(before_n, before_m), models.starting(1, 0))
        at = _places(words, known & WORD)
        return words, ends, starts, known, np.append(models.ending(known_n, known_m, n[at], m[at]) - ends[at], 0)

    # One row for each piece of docs (``ids`` and what its texts have by guesses), and one for each of its buckets: the
    # places of bigrams that aren't frequent, sorted. A word that isn't frequent has one bucket for all its places.
    id_type = docs.schema[id_col].dataType
    answers = T.StructType([*T.StructType.fromDDL("piece long, codes binary, lengths binary, totals binary, parts long"), T.StructField("ids", T.ArrayType(id_type))])
    packed = T.StructType([*answers, *T.StructType.fromDDL("bucket int, wanted boolean, lasts binary, firsts binary")])

    def row_batch(n: int, kind: pa.DataType, **columns: pa.Array) -> pa.RecordBatch:
        types = {"piece": pa.int64(), "parts": pa.int64(), "bucket": pa.int32(), "wanted": pa.bool_(), "ids": pa.list_(kind)}
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(n, types.get(c, pa.binary()))) for c in packed.names], names=packed.names)

    def cut(wanted: bool) -> Callable:
        def function(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, ends, starts, known, values = guesses()
            for number, (ids, lengths, grams) in enumerate(pieces(batches, PIECE)):
                mark = hashlib.blake2b(repr((wanted, TaskContext.get().partitionId(), number, ids.to_pylist())).encode(), digest_size=8)
                mark.update(grams)
                piece = int.from_bytes(mark.digest(), "little", signed=True)
                text, more = np.repeat(np.arange(len(lengths)), lengths), followed(grams)
                word, pair = _places(words, grams & WORD), _places(known, grams)
                guessed = np.bincount(text, ends[word] - more * starts[word] + values[pair], len(lengths)) - (lengths > 0) * starts[0]

                rare = np.flatnonzero(pair == len(known))
                grams = grams[rare]
                bucket = (mix(np.where(word[rare] < len(words), grams, grams & WORD)) % buckets).astype(np.int32)
                turned = (grams << np.uint64(WORD_BITS)) | (grams >> np.uint64(WORD_BITS))
                order = np.argsort(turned)
                order = order[np.argsort(bucket[order], kind="stable")]
                bucket, turned, codes = bucket[order], turned[order], (text[rare] * 2 + more[rare])[order].astype(np.uint16)
                begin = np.flatnonzero(np.diff(bucket, prepend=-1))
                last = (turned >> np.uint64(WORD_BITS)).astype(np.uint32)
                steps = np.diff(last, prepend=np.uint32(0))  # mostly zeros, which compress well
                steps[begin] = last[begin]
                edges = np.append(begin, len(bucket))
                for at in range(0, len(begin), ROWS):
                    part = edges[at : at + ROWS + 1]
                    n = len(part) - 1
                    yield row_batch(
                        n, ids.type, piece=pa.array(np.full(n, piece)), bucket=pa.array(bucket[part[:-1]]), wanted=pa.array(np.full(n, wanted)),
                        lasts=_cut(steps, part), firsts=_cut(turned.astype(np.uint32), part), codes=_cut(codes, part),
                    )
                if not wanted:
                    yield row_batch(
                        1, ids.type, piece=pa.array([piece]), bucket=pa.array([piece % int(buckets)], pa.int32()), ids=pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                        lengths=pa.array([lengths.astype(np.int64).tobytes()]), totals=pa.array([guessed.tobytes()]), parts=pa.array([len(begin)]),
                    )

        return function

    def compare(table: pa.Table) -> pa.Table:
        """What the texts of each piece have beyond the guesses, by the counts of one bucket."""
        words, ends, starts, *_ = guesses()
        _, n, m, *_ = shared.value[0]
        own = table.filter(pc.is_valid(table["ids"])).select(answers.names)
        table = table.filter(pc.is_null(table["ids"]))
        lengths = pc.binary_length(table["codes"]).to_numpy() // 2
        row, codes, steps = np.repeat(np.arange(len(lengths)), lengths), _joined(table["codes"], np.uint16), _joined(table["lasts"], np.uint32)
        begin = np.cumsum(lengths) - lengths
        sums = np.cumsum(steps, dtype=np.uint32)
        last = sums - np.repeat(sums[begin] - steps[begin], lengths)
        wanted, more = table["wanted"].to_numpy()[row].astype(bool), (codes & 1).astype(bool)

        def in_both(at: np.ndarray, some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """How often each place's value comes in the background and in the target, among ``some`` places."""
            size = at.max(initial=-1) + 1
            return tuple(np.bincount(at[some & (wanted == side)], minlength=size)[at] for side in (False, True))

        here = np.unique(last, return_inverse=True)[1]
        pair = np.unique((last.astype(np.uint64) << np.uint64(WORD_BITS)) | _joined(table["firsts"], np.uint32), return_inverse=True)[1]
        every, at = np.ones(len(last), dtype=bool), _places(words, last.astype(np.uint64))
        rare = at == len(words)
        word_n, word_m = (np.where(rare, c, np.append(k, 0)[at]) for c, k in zip(in_both(here, every), (n, m), strict=True))
        beyond = models.ending(*in_both(pair, every), word_n, word_m) - ends[at]
        beyond -= np.where(rare & more, models.starting(*in_both(here, more)) - starts[-1], 0)

        some = np.flatnonzero((beyond != 0) & ~wanted)
        texts, at = np.unique((row[some] << 16) | (codes[some] >> 1), return_inverse=True)
        totals = np.bincount(at, beyond[some], len(texts)).astype(np.float32)
        edges = np.searchsorted(texts, np.arange(len(lengths) + 1) << 16)
        found = {"codes": _cut((texts & 0xFFFF).astype(np.uint16), edges), "totals": _cut(totals, edges)}
        back = pa.table({c: found.get(c, table[c]) for c in answers.names})
        return pa.concat_tables([own, back.filter(pc.invert(table["wanted"]))])

    def add(table: pa.Table) -> pa.Table:
        """Scores of the texts of one piece."""
        own, parts = table.filter(pc.is_valid(table["ids"])), table.filter(pc.is_null(table["ids"]))
        if len(own) != 1 or own["parts"][0].as_py() != len(parts):
            raise RuntimeError("The texts came in another order when a lost task ran again. Store them as a table before they are scored.")
        lengths, totals = _joined(own["lengths"], np.int64), _joined(own["totals"], np.float64)
        totals = totals + np.bincount(_joined(parts["codes"], np.uint16), _joined(parts["totals"], np.float32), len(totals))
        score = pa.array(totals / np.maximum(lengths, 1), mask=lengths == 0)
        return pa.table([own["ids"].combine_chunks().flatten(), pa.array(lengths), score], names=scored.names)

    scored = T.StructType([T.StructField(id_col, id_type), *T.StructType.fromDDL("n_tokens long, score double")])
    wanted = target.select(F.lit(None).cast(id_type), text_col)
    rows = docs.select(id_col, text_col).mapInArrow(cut(False), packed).union(wanted.mapInArrow(cut(True), packed))
    return rows.groupBy("bucket").applyInArrow(compare, answers).groupBy("piece").applyInArrow(add, scored)


def cross_entropy_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, with those labelled as good and harmless as the target."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    good = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select(F.col("doc_id").alias("key"))
    keyed = docs.withColumnRenamed("doc_id", "key")
    if good.limit(SENT_IDS + 1).count() <= SENT_IDS:
        return score_cross_entropy(docs, keyed.join(F.broadcast(good), "key", "left_semi"))
    path = new_output_dir(spark, "target")  # read several times, so texts are shuffled only once
    maybe_among(keyed, good).join(good, "key", "left_semi").write.parquet(path)
    return score_cross_entropy(docs, spark.read.parquet(path))
