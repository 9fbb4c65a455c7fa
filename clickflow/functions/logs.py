"""Column rules for service log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_level(value: Column | None = None) -> Column:
    """The text before the first ``:`` when it is non-empty ASCII capitals, else null.

    ``'WARN:x'`` gives ``WARN`` and ``'WARNING: x'`` gives ``WARNING``, while
    ``'warn:x'``, a tab-indented stack-trace line and an empty line give null.
    """
    v = F.col("value") if value is None else value
    level = F.regexp_extract(v, "^([A-Z]+):", 1)
    return F.when(level != F.lit(""), level)
