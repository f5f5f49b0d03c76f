"""Text expressions: hashtags, words, number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of Unicode letters (general category L).
WORD_PATTERN = r"\p{L}+"


def hashtag_occurrences(hashtags: Column | str = "hashtags") -> Column:
    """Generator of one row per hashtag element (null elements included; callers
    drop them); repeats within a post are kept.  Callers lower-case with ``lower``,
    the full Unicode case mapping without a locale ('İ' becomes 'i' followed by
    U+0307); nothing is trimmed."""
    return F.explode(F.col(hashtags) if isinstance(hashtags, str) else hashtags)


def words(text: Column | str) -> Column:
    """Array of the lower-cased words (maximal runs of letters) of a text."""
    c = F.col(text) if isinstance(text, str) else text
    return F.transform(F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0), lambda w: F.lower(w))


def java_double_text(x: Column) -> Column:
    """A double as Java prints it: '48.0', '2.35', '1.0E-4', '1.0E7'; null stays null."""
    return x.cast("double").cast("string")
