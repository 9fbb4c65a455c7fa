"""Find credentials in texts: known forms, and strings that look random.

Known forms are regular expressions. Random-looking strings are found by
Shannon entropy: a window slides over each candidate string, the counts of
its characters are updated by the one that enters and the one that leaves,
and stretches where the entropy reaches the limit for the window's kinds of
characters are reported. Strings that an allow-list explains (UUIDs, plain words,
documented example keys) are left alone.

Everything is a column expression, so a scan is one pass without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.tables import read_table

ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
MIN_ASSIGNED = 6

#: Span kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

#: A whole run of token characters at least one window long, with a digit or with letters of both cases.
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9]|[a-z+/_=-]*[A-Z][A-Z+/_=-]*[a-z]|[A-Z+/_=-]*[a-z][a-z+/_=-]*[A-Z])"
    r"[A-Za-z0-9+/_=-]{20,}"
)
#: Candidates that are nothing else.
ALLOWED = (
    r"^[-_/]*[a-z0-9]{1,15}+(?:[-_/]++[a-z0-9]{1,15}+)++[-_/]*$",  # words and numbers joined into a path or title
    r"^(?:[-_/+=]*+[A-Z]?+[a-z]{2,}+)++[-_/+=]*$",  # words, capitalised or not, joined into a name
    r"^[0-9_=/+-]*$",  # numbers, dates and rules of signs
)
#: Parts that are no secret, whatever stands beside them.
EXPLAINED = (
    r"(?<![0-9a-z])[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}(?![0-9a-z])"  # UUID
    r"|[A-Za-z0-9+/]{30}EXAMPLEKEY|EXAMPLE"  # keys that vendors print in their manuals
    r"|(.)\1{7,}"  # padding
)

#: Long texts are searched in sections that end at a line break or blank which no secret contains.
SECTION = r"""(?s).{4000}.*?(?:\n|(?<=[^\s:="'])\x20(?=[^\s:="']))|.+"""

WINDOW = 20
#: Least entropy of a window in bits per character: of hexadecimal digits, of digits and letters of one case, of others.
HEX_LIMIT, ONE_CASE_LIMIT, LIMIT = 3.0, 3.4, 3.7
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: What a character adds to the counts of a window, each in a byte: digits, upper case, lower case, signs, all that is not hexadecimal.
_KINDS = [
    c.isdigit() | c.isupper() << 8 | c.islower() << 16 | (not c.isalnum()) << 24 | (c not in "0123456789abcdefABCDEF") << 32 for c in ALPHABET
]

_SPAN = "struct<start:int,rank:int,end:int>"


def _none() -> Column:
    return F.array().cast(f"array<{_SPAN}>")


def _span(start: Column, kind: str, end: Column) -> Column:
    return F.struct(
        start.cast("int").alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.cast("int").alias("end")
    )


def _as_spans(found: Column, kind: str) -> Column:
    return F.coalesce(F.transform(found, lambda m: _span(m["start"], kind, m["end"])), _none())


def _matches(text: Column, pattern: str) -> Column:
    """Every leftmost match of ``pattern`` as (start, end, match), in code points.

    Splitting at the pattern gives the texts between the matches; their
    lengths and those of the matches add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    steps = F.arrays_zip(gaps.alias("gap"), found.alias("match"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,match:string>>").alias("out"))

    def place(state: Column, step: Column) -> Column:
        begin = state["at"] + step["gap"]
        end = begin + F.coalesce(F.length(step["match"]), F.lit(0))
        one = F.struct(begin.alias("start"), end.alias("end"), step["match"].alias("match"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(one)).alias("out"))

    placed = F.aggregate(steps, start, place, lambda state: F.filter(state["out"], lambda m: m["match"].isNotNull()))
    return F.when(F.size(found) > 0, placed)


def _base_spans(text: Column) -> Column:
    assigned = F.filter(
        _matches(text, ASSIGNMENT), lambda m: F.length(F.regexp_extract(m["match"], ASSIGNMENT, 1)) >= MIN_ASSIGNED
    )
    spans = [
        _as_spans(found, kind)
        for kind, found in (("assign", assigned), ("access", _matches(text, ACCESS_KEY)), ("hex", _matches(text, HEX_RUN)))
    ]
    return F.concat(*spans)


def _bits(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))


def _limit(kinds: Column) -> Column:
    """Least entropy of a window with these counts of ``_KINDS``. Digits alone and letters alone get no lower limit."""
    none = lambda byte: kinds.bitwiseAND(F.lit(255 << 8 * byte)) == 0
    digits = kinds.bitwiseAND(F.lit(255))
    return (
        F.when((digits == 0) | (digits == WINDOW), LIMIT)
        .when(none(4), HEX_LIMIT)
        .when(none(3) & (none(1) | none(2)), ONE_CASE_LIMIT)
        .otherwise(LIMIT)
    )


def _random_stretch(string: Column) -> Column:
    """(first, last): where the windows of ``string`` that look random begin and end; nulls if none does.

    With c counts over a window of w characters, entropy is log2(w) - sum(c log2 c) / w.
    The sum is carried along: only the counts of the entering and the leaving character change it.
    """
    symbols = F.transform(F.split(string, ""), lambda ch: F.instr(F.lit(ALPHABET), ch))
    kind = lambda symbol: F.coalesce(F.get(F.array(*[F.lit(k).cast("long") for k in _KINDS]), symbol - 1), F.lit(0).cast("long"))
    start = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"),
        F.lit(0.0).alias("sum"),
        F.lit(0).cast("long").alias("kinds"),
        F.lit(None).cast("int").alias("first"),
        F.lit(None).cast("int").alias("last"),
    )
    steps = F.transform(
        symbols,
        lambda enters, i: F.struct(
            (i + 1).alias("end"),
            enters.alias("enters"),
            F.when(i >= WINDOW, F.get(symbols, i - WINDOW)).otherwise(F.lit(0)).alias("leaves"),
        ),
    )

    def slide(state: Column, step: Column) -> Column:
        count = lambda symbol: F.coalesce(F.get(state["counts"], symbol - 1), F.lit(0))
        more, less = count(step["enters"]), count(step["leaves"])
        changed = _bits(more + 1) - _bits(more) + _bits(less - 1) - _bits(less)
        total = state["sum"] + F.when(step["enters"] == step["leaves"], F.lit(0.0)).otherwise(changed)
        kinds = state["kinds"] + kind(step["enters"]) - kind(step["leaves"])
        entropy = F.lit(math.log2(WINDOW)) - total / WINDOW
        random = (step["end"] >= WINDOW) & (entropy >= HEX_LIMIT) & (entropy >= _limit(kinds))
        return F.struct(
            F.transform(
                state["counts"],
                lambda n, i: n + (i + 1 == step["enters"]).cast("int") - (i + 1 == step["leaves"]).cast("int"),
            ).alias("counts"),
            total.alias("sum"),
            kinds.alias("kinds"),
            F.coalesce(state["first"], F.when(random, step["end"] - WINDOW)).alias("first"),
            F.when(random, step["end"]).otherwise(state["last"]).alias("last"),
        )

    return F.aggregate(steps, start, slide, lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")))


def _unexplained(run: Column, base: Column) -> Column:
    """The candidates within ``run`` that remain when the spans of ``base`` and explained parts are cut out of it."""
    touching = F.filter(base, lambda b: (b["start"] < run["end"]) & (run["start"] < b["end"]))
    known = F.transform(touching, lambda b: F.struct(
        F.greatest(b["start"] - run["start"], F.lit(0)).alias("start"), (F.least(b["end"], run["end"]) - run["start"]).alias("end")
    ))
    explained = F.transform(_matches(run["match"], EXPLAINED), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end")))
    blank = lambda text, cut: F.concat(
        F.substring(text, F.lit(1), cut["start"]), F.repeat(F.lit(" "), cut["end"] - cut["start"]), F.substring(text, cut["end"] + 1, F.length(text))
    )
    cuts = F.concat(known, F.coalesce(explained, F.array().cast("array<struct<start:int,end:int>>")))
    left = F.filter(
        _matches(F.aggregate(cuts, run["match"], blank), CANDIDATE),
        lambda m: ~reduce(or_, [F.rlike(m["match"], F.lit(pattern)) for pattern in ALLOWED]),
    )
    placed = F.transform(left, lambda m: F.struct((run["start"] + m["start"]).alias("at"), m["match"].alias("match")))
    return F.coalesce(placed, F.array().cast("array<struct<at:int,match:string>>"))


def _entropy_spans(text: Column, base: Column) -> Column:
    """Random-looking stretches outside the spans of ``base``."""
    candidates = F.flatten(F.transform(_matches(text, CANDIDATE), lambda run: _unexplained(run, base)))
    placed = F.transform(candidates, lambda m: F.struct(m["at"], _random_stretch(m["match"]).alias("part")))
    found = F.filter(placed, lambda p: p["part"]["first"].isNotNull())
    spans = F.transform(found, lambda p: _span(p["at"] + p["part"]["first"], "entropy", p["at"] + p["part"]["last"]))
    return F.coalesce(spans, _none())


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _searched(text: Column) -> Column:
    """The sections of ``text``, each with its secrets at their places within it.

    Work on a section grows with the square of the secrets in it, so it must not hold a whole long text.
    """
    sections = F.regexp_extract_all(text, F.lit(SECTION), F.lit(0))

    def search(part: Column) -> Column:
        spans = _bound(_base_spans(part), lambda base: F.array_sort(F.concat(base, _entropy_spans(part, base))))
        return F.struct(part.alias("text"), spans.alias("spans"))

    return F.transform(sections, search)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the column ``secrets``: an array of (start, rank, end) sorted by start, then kind.

    Positions count code points and ``end`` is exclusive; ``KINDS[rank]`` is the kind. Spans of the
    kinds assign, access and hex may overlap each other; entropy spans lie apart from them. Null and
    empty texts have no secrets. An existing column ``secrets`` is replaced; all others are kept.
    """
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))

    def shifted(parts: Column) -> Column:
        after = lambda state, part: F.struct(
            (state["at"] + F.length(part["text"])).alias("at"), F.concat(state["starts"], F.array(state["at"])).alias("starts")
        )
        starts = F.aggregate(parts, start, after, lambda state: state["starts"])
        moved = lambda part, at: F.transform(
            part["spans"], lambda s: F.struct((s["start"] + at).alias("start"), s["rank"].alias("rank"), (s["end"] + at).alias("end"))
        )
        return F.flatten(F.zip_with(parts, starts, moved))

    return docs.withColumn("secrets", _bound(_searched(F.coalesce(F.col(text_col), F.lit(""))), shifted))


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret in the text replaced by ``mask``; overlapping secrets share one mask."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def masked(part: Column) -> Column:
        text = part["text"]

        def cut(state: Column, span: Column) -> Column:
            before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
            return F.struct(
                F.greatest(state["at"], span["end"]).alias("at"),
                F.when(span["start"] < state["at"], state["parts"])
                .otherwise(F.concat(state["parts"], F.array(before, F.lit(mask))))
                .alias("parts"),
            )

        joined = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
        return F.when(F.size(part["spans"]) > 0, F.aggregate(part["spans"], start, cut, joined)).otherwise(text)

    text = F.col(text_col)
    return docs.withColumn(text_col, F.when(text.isNotNull(), F.array_join(F.transform(_searched(text), masked), "")))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of each document: counts by kind, the spans, and a digest of those of known form."""
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    known = F.filter(spans, lambda s: s["rank"] < KINDS.index("entropy"))
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(known), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
