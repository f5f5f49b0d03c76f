"""Decoding raw records of the ingestion topic into typed posts rows.

A record value decodes when it is valid UTF-8, parses as one JSON object (a leading
byte-order mark is invalid), has an integer ``Id``, and every field read is
missing, null or of its JSON type.  Records that do not decode are quarantined with
the first reason that applies; nothing is deduplicated.  Everything here is a
per-record column expression, so the same code serves batch and streaming reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.json_value import one_json_value
from postpulse import schema as S
from postpulse.functions import rows

INTEGER = ("BIGINT",)
NUMBER = ("BIGINT", "DOUBLE", "FLOAT")
STRING = ("STRING",)
BOOLEAN = ("BOOLEAN",)


def _get(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _kind(x: Column) -> Column:
    return F.schema_of_variant(x)


def _absent(x: Column) -> Column:
    return x.isNull() | F.is_variant_null(x)


def _leaf_ok(x: Column, kinds: tuple[str, ...]) -> Column:
    kind = _kind(x)
    ok = kind.isin(*kinds)
    if "DOUBLE" in kinds:
        ok = ok | kind.startswith("DECIMAL")
    return _absent(x) | ok


def _is_object(x: Column) -> Column:
    return _kind(x).startswith("OBJECT")


def _user_ok(u: Column) -> Column:
    return _absent(u) | (
        _is_object(u)
        & _leaf_ok(_get(u, "$.ScreenName"), STRING)
        & _leaf_ok(_get(u, "$.Verified"), BOOLEAN)
        & _leaf_ok(_get(u, "$.FollowersCount"), INTEGER)
        & _leaf_ok(_get(u, "$.ProfileImageURL"), STRING)
    )


# Sub-documents extracted once per record into their own columns.
_PARTS = {
    "_w_id": "$.Id",
    "_w_user": "$.User",
    "_w_rs": "$.RetweetedStatus",
    "_w_geo": "$.GeoLocation",
    "_w_tags": "$.HashtagEntities",
}


def with_parsed_value(wire: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``_status`` (the parsed JSON as VARIANT), its sub-documents and ``reason``
    (null when the record decodes).  Each parse and extraction is its own projection,
    so it runs once per record."""
    value = F.col(value_col)
    out = wire.withColumn("_w_text", F.when(F.is_valid_utf8(value), value.cast("string")))
    is_object = F.regexp_like(F.col("_w_text"), F.lit(r"^[ \t\r\n]*\{"))
    out = out.withColumn("_status", F.when(is_object, one_json_value(F.col("_w_text"))))
    out = out.withColumns({name: _get(F.col("_status"), path) for name, path in _PARTS.items()})
    out = out.withColumns(
        {
            "_w_rs_user": _get(F.col("_w_rs"), "$.User"),
            "_w_tag_list": F.try_variant_get(F.col("_w_tags"), "$", "array<variant>"),
        }
    )
    tags, tag_list, rs, geo = F.col("_w_tags"), F.col("_w_tag_list"), F.col("_w_rs"), F.col("_w_geo")
    v, id_ = F.col("_status"), F.col("_w_id")
    tags_ok = _absent(tags) | (
        tag_list.isNotNull()
        & F.forall(tag_list, lambda e: _absent(e) | (_is_object(e) & _leaf_ok(_get(e, "$.Text"), STRING)))
    )
    fields_ok = (
        _leaf_ok(_get(v, "$.Text"), STRING)
        & _leaf_ok(_get(v, "$.Lang"), STRING)
        & _leaf_ok(_get(v, "$.Retweet"), BOOLEAN)
        & _user_ok(F.col("_w_user"))
        & (_absent(rs) | (_is_object(rs) & _leaf_ok(_get(rs, "$.Id"), INTEGER) & _user_ok(F.col("_w_rs_user"))))
        & tags_ok
        & (
            _absent(geo)
            | (_is_object(geo) & _leaf_ok(_get(geo, "$.Latitude"), NUMBER) & _leaf_ok(_get(geo, "$.Longitude"), NUMBER))
        )
    )
    reason = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(v.isNull(), F.lit("not_json"))
        .when(_absent(id_) | ~_kind(id_).isin(*INTEGER), F.lit("no_id"))
        .when(~fields_ok, F.lit("bad_type"))
    )
    return out.withColumn("reason", reason)


def _user(u: Column) -> Column:
    return F.when(
        u.isNotNull(),
        F.struct(
            u["ScreenName"].alias("screen_name"),
            u["Verified"].alias("verified"),
            u["FollowersCount"].alias("followers_count"),
            u["ProfileImageURL"].alias("profile_image_url"),
        ),
    )


def status_to_post() -> dict[str, Column]:
    """Typed posts columns (all but time, key and offsets) of a validated status, by name.

    Reads ``_w_value``, the parsed value cast to the declared ``STATUS_VALUE``
    schema; validation has already checked every field's JSON type, so the cast
    coerces nothing.
    """
    v = F.col("_w_value")
    return {
        "id": v["Id"],
        "text": v["Text"],
        "lang": v["Lang"],
        "is_retweet": v["Retweet"],
        "user": _user(v["User"]),
        "retweeted": F.when(
            v["RetweetedStatus"].isNotNull(),
            F.struct(v["RetweetedStatus"]["Id"].alias("id"), _user(v["RetweetedStatus"]["User"]).alias("user")),
        ),
        "hashtags": F.transform(v["HashtagEntities"], lambda e: e["Text"]),
        "geo": F.when(
            v["GeoLocation"].isNotNull(),
            F.struct(v["GeoLocation"]["Latitude"].alias("lat"), v["GeoLocation"]["Longitude"].alias("lng")),
        ),
    }


def posts_columns() -> list[Column]:
    """All posts columns of a record whose status is in ``_w_value``."""
    cols = status_to_post()
    cols["event_time"] = F.col("record_ts")
    for copied in ("key", "kafka_partition", "kafka_offset"):
        cols[copied] = F.col(copied)
    return [cols[f].cast(S.POSTS[f].dataType).alias(f) for f in S.POSTS.fieldNames()]


def decode_records(wire: DataFrame) -> DataFrame:
    """Every record with ``reason`` (null when it decodes), the posts columns (null
    when it does not) and the raw ``value``; each record is parsed once."""
    parsed = with_parsed_value(wire)
    typed = F.variant_get(F.col("_status"), "$", S.STATUS_VALUE.simpleString())
    parsed = parsed.withColumn("_w_value", F.when(F.col("reason").isNull(), typed))
    return rows.fence(parsed.select("reason", F.col("value").alias("raw_value"), *posts_columns()))


def accepted(decoded: DataFrame) -> DataFrame:
    """The posts rows among decoded records."""
    return decoded.where(F.col("reason").isNull()).select(*S.POSTS.fieldNames())


def rejected(decoded: DataFrame) -> DataFrame:
    """Records that did not decode: kafka_partition, kafka_offset, reason, raw value."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "reason", F.col("raw_value").alias("value")
    )


def decoded_posts(wire: DataFrame) -> DataFrame:
    """Records that decode, as posts rows (event_time = the record timestamp)."""
    return accepted(decode_records(wire))


def quarantined_records(wire: DataFrame) -> DataFrame:
    """Records that do not decode, with the reason."""
    return rejected(decode_records(wire))
