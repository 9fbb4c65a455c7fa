"""Field splitting with the semantics of line-oriented log formats.

Logs are split the way Java's ``String.split`` does it, which is how the
producing services and the original jobs read them: trailing empty fields are
dropped, leading and inner empty fields are kept, an empty text gives one empty
field and a text made only of separators gives no field at all. Spark's own
``split`` keeps trailing empty fields, so the trailing run of separators is
stripped first. The strip is anchored with ``\\z`` rather than ``$`` because
Java's ``$`` also matches before a final line terminator, which would wrongly
strip separators that precede a trailing CR.

Everything here is a JVM-side column expression; nothing runs in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII whitespace characters: space, tab, LF, vertical tab, form feed, CR.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
ASCII_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
UNDERSCORE = "_"
COMMA = ","
SPACE = " "

# Separators made of a set of single characters: their trailing run is
# stripped with rtrim, which is much cheaper than a regular expression.
_TRAILING_CHARS = {UNDERSCORE: "_", COMMA: ",", SPACE: " ", ASCII_WHITESPACE_RUN: ASCII_WHITESPACE}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, separator: str) -> Column:
    """Split ``text`` on the regular expression ``separator``.

    Returns ``array<string>``: trailing empty fields removed, leading and inner
    ones kept, ``""`` -> ``[""]`` and separators-only text -> ``[]``.
    A null text gives null.
    """
    t = _col(text)
    chars = _TRAILING_CHARS.get(separator)
    if chars is not None:
        stripped = F.rtrim(t, F.lit(chars))
    else:
        stripped = F.regexp_replace(t, f"(?:{separator})+\\z", "")
    return (
        F.when((t != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, separator, -1))
    )


def field(parts: Column, index: int) -> Column:
    """The 0-based ``index``-th element of a split, or null when missing."""
    return F.get(parts, index)


def split_once(lines: DataFrame, name: str, parts: Column) -> DataFrame:
    """``lines`` with ``parts`` computed once per row as column ``name``.

    A plain projection would let the optimizer push later filters below it
    and inline ``parts`` into every predicate, splitting the text again for
    each reference. A one-row ``explode`` keeps a single evaluation while
    staying inside whole-stage code generation.
    """
    return lines.select("*", F.explode(F.array(parts)).alias(name))
