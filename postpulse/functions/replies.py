"""Decoding the remote sentiment scorer's replies.

A usable reply body is a JSON string whose content is a JSON string whose content
is a JSON array, e.g. the body text ``"\\"[4]\\""``.  The array's first element is the
class: 0 negative, 2 neutral, 4 positive.  Only the integer 0 labels a post
negative; anything else that decodes (including ``[]`` and ``[2]``) labels it
positive.  Parsing uses Spark's VARIANT type, so the JSON type of each layer is
checked exactly instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.json_value import one_json_value

NEGATIVE, POSITIVE = "negative", "positive"


LAYERS = ["_reply_v1", "_reply_t1", "_reply_v2", "_reply_t2", "_reply_v3", "_reply_t3"]


def with_reply_layers(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add the three JSON layers of a reply body and their types, each parsed once.

    Every layer is its own projection, so a parse is computed once per row and
    shared by the reason, the class and the label.
    """
    out = df.withColumn("_reply_v1", one_json_value(F.col(body_col)))
    out = out.withColumn("_reply_t1", F.schema_of_variant("_reply_v1"))
    out = out.withColumn(
        "_reply_v2",
        one_json_value(F.when(F.col("_reply_t1") == "STRING", F.variant_get("_reply_v1", "$", "string"))),
    )
    out = out.withColumn("_reply_t2", F.schema_of_variant("_reply_v2"))
    out = out.withColumn(
        "_reply_v3",
        one_json_value(F.when(F.col("_reply_t2") == "STRING", F.variant_get("_reply_v2", "$", "string"))),
    )
    return out.withColumn("_reply_t3", F.schema_of_variant("_reply_v3"))


def failure_reason(body: Column) -> Column:
    """Why a reply gives no label, or null for a usable reply (needs ``with_reply_layers``)."""
    return (
        F.when(body.isNull() | (body == ""), F.lit("no_body"))
        .when(F.col("_reply_v1").isNull(), F.lit("not_json"))
        .when(F.col("_reply_t1") != "STRING", F.lit("not_string"))
        .when(F.col("_reply_v2").isNull() | (F.col("_reply_t2") != "STRING"), F.lit("single_encoded"))
        .when(F.col("_reply_v3").isNull() | ~F.col("_reply_t3").startswith("ARRAY"), F.lit("not_array"))
    )


def reply_class() -> Column:
    """The first array element when it is an integer that fits an INT, else null."""
    first = F.try_variant_get("_reply_v3", "$[0]", "variant")
    is_int = F.schema_of_variant(first).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(is_int, F.try_variant_get("_reply_v3", "$[0]", "int"))


def class_label(cls: Column) -> Column:
    """'negative' for class 0, 'positive' for any other decoded reply (null class included)."""
    return F.when(F.coalesce(cls == 0, F.lit(False)), F.lit(NEGATIVE)).otherwise(F.lit(POSITIVE))
