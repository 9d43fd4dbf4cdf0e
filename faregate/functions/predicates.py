"""Small predicates over several columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(cols: list[str]) -> Column:
    """True when any of ``cols`` is NULL."""
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out
