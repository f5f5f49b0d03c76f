"""Declared schemas of the inputs and of the typed feed results."""

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("screen_name", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("profile_image_url", T.StringType()),
    ]
)

RETWEETED = T.StructType([T.StructField("id", T.LongType()), T.StructField("user", USER)])

GEO = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lng", T.DoubleType())])

# One row per delivered post.  ``event_time`` is the record timestamp of the post.
POSTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("is_retweet", T.BooleanType()),
        T.StructField("user", USER),
        T.StructField("retweeted", RETWEETED),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("geo", GEO),
        T.StructField("key", T.BinaryType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
    ]
)

# Raw records of the ingestion topic.
STATUS_WIRE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
    ]
)

# One row per call of the remote sentiment scorer.
SENTIMENT_REPLIES = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("post_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("latency_ms", T.IntegerType()),
    ]
)

SENTIMENT_TRAIN = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("polarity", T.IntegerType()),
        T.StructField("lang", T.StringType()),
    ]
)

SENTIMENT_LEXICON = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("polarity", T.StringType())]
)

# Writer schemas of an Avro topic, as a schema registry holds them.
STATUS_SCHEMAS = T.StructType([T.StructField("schema_id", T.LongType()), T.StructField("schema", T.StringType())])

TABLES = {
    "posts": POSTS,
    "status_wire": STATUS_WIRE,
    "status_avro": STATUS_WIRE,
    "status_schemas": STATUS_SCHEMAS,
    "sentiment_replies": SENTIMENT_REPLIES,
    "sentiment_train": SENTIMENT_TRAIN,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}

# The JSON value of a raw status record: the fields the jobs read (others are ignored).
STATUS_USER = T.StructType(
    [
        T.StructField("ScreenName", T.StringType()),
        T.StructField("Verified", T.BooleanType()),
        T.StructField("FollowersCount", T.LongType()),
        T.StructField("ProfileImageURL", T.StringType()),
    ]
)

STATUS_VALUE = T.StructType(
    [
        T.StructField("Id", T.LongType()),
        T.StructField("Text", T.StringType()),
        T.StructField("Lang", T.StringType()),
        T.StructField("Retweet", T.BooleanType()),
        T.StructField("User", STATUS_USER),
        T.StructField(
            "RetweetedStatus",
            T.StructType([T.StructField("Id", T.LongType()), T.StructField("User", STATUS_USER)]),
        ),
        T.StructField("HashtagEntities", T.ArrayType(T.StructType([T.StructField("Text", T.StringType())]))),
        T.StructField(
            "GeoLocation",
            T.StructType([T.StructField("Latitude", T.DoubleType()), T.StructField("Longitude", T.DoubleType())]),
        ),
    ]
)
