"""Row plumbing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """Pass the rows through a generator so that a later filter stays above it.

    The optimizer pushes a filter below the projections it reads from and replaces
    each column by its defining expression.  For expensive columns (JSON parses,
    byte decoding) that re-evaluates the work once per reference in the condition.
    A filter cannot move below a generator, so the expensive columns are computed
    once, here.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
