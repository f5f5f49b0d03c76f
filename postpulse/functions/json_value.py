"""Parsing text that must hold exactly one JSON value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_json_value(text: Column) -> Column:
    """``text`` as VARIANT, or null unless it is one JSON value and nothing else.

    The JSON parser stops after the first value and ignores what follows.  So the text is parsed as
    the first element of a list that ends with the text's own hash: only a single complete value
    leaves exactly two elements with the hash in second place.
    """
    mark = F.xxhash64(text)
    wrapped = F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]"))
    parts = F.try_variant_get(F.try_parse_json(wrapped), "$", "array<variant>")
    whole = F.filter(F.array(parts), lambda p: (F.size(p) == 2) & (F.try_variant_get(F.get(p, F.lit(1)), "$", "long") == mark))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))
