"""Strict text checks used when typing raw log fields.

Spark's casts are lenient (they trim blanks and accept ``1.5`` as an
integer), while the log format is strict: an integer field is an optional
sign and ASCII digits that fit a signed 64-bit long. Each check is a regular
expression anchored with ``\\z`` plus a ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SIGNED_DIGITS = "^[+-]?[0-9]+\\z"
_DIGITS = "^[0-9]+\\z"
_ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"
_ISO_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\\z"


def parse_long(text: Column) -> Column:
    """The text as a long when it is ``[+-]?[0-9]+`` within range, else null."""
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("long"))


def is_ascii_digits(text: Column) -> Column:
    """True for a non-empty text of ASCII digits only."""
    return F.coalesce(text.rlike(_DIGITS), F.lit(False))


def parse_iso_date(text: Column) -> Column:
    """A ``YYYY-MM-DD`` text as a date when it names a real calendar day, else null."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def parse_utc_seconds(text: Column) -> Column:
    """A ``YYYY-MM-DD HH:MM:SS`` text as seconds since 1970 in UTC when it names a real time, else null.

    The session's time zone plays no part.
    """
    days = F.datediff(parse_iso_date(F.substring(text, 1, 10)), F.lit("1970-01-01").cast("date")).cast("long")
    hours, minutes, seconds = (F.substring(text, at, 2).try_cast("long") for at in (12, 15, 18))
    return F.when(text.rlike(_ISO_TIME), ((days * 24 + hours) * 60 + minutes) * 60 + seconds)
