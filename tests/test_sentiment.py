"""Sentiment queries against their reference SQL, and reply decoding cases."""

import pytest
from pyspark.sql import functions as F

from postpulse.functions import replies as rp
from postpulse.operators import sentiment as sn
from postpulse.plans import sentiment
from tests.helpers import duck

CASES = {
    "scorer_reply_classes": sentiment.scorer_reply_classes,
    "scorer_reply_failures": sentiment.scorer_reply_failures,
    "sentiment_counts": sentiment.sentiment_counts,
    "lexicon_sentiment_scores": sentiment.lexicon_sentiment_scores,
    "sentiment_counts_lexicon": sentiment.sentiment_counts_lexicon,
}


# Made-up reply bodies covering each way a reply can fail or succeed.
BODIES = [
    (None, "no_body", None),
    ("", "no_body", None),
    ("<html>503</html>", "not_json", None),
    ('{"error": "x"}', "not_string", None),
    ("null", "not_string", None),
    ("[4]", "not_string", None),
    ('"[4]"', "single_encoded", None),
    ('"\\"[4 4]\\""', "not_array", None),
    ('"\\"null\\""', "not_array", None),
    ('"\\"[4]\\""', None, 4),
    ('"\\"[0]\\""', None, 0),
    ('"\\"[2]\\""', None, 2),
    ('"\\"[]\\""', None, None),
]


def test_reply_decoding(spark):
    df = rp.with_reply_layers(spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(BODIES)], "i int, body string"))
    got = df.orderBy("i").select(rp.failure_reason(F.col("body")).alias("r"), rp.reply_class().alias("c")).collect()
    for (body, reason, cls), row in zip(BODIES, got):
        assert row["r"] == reason, body
        if reason is None:
            assert row["c"] == cls, body


def test_lexicon_scoring_ignores_case_and_counts_every_occurrence(spark):
    lex = spark.createDataFrame(
        [("good", "positive"), (" Bad ", "negative"), ("bad", "negative"), ("sick", "positive"), ("sick", "negative")],
        "word string, polarity string",
    )
    texts = spark.createDataFrame(
        [(1, "BAD bad good"), (2, "Good, GOOD! bad"), (3, "sick"), (4, "")], "id long, text string"
    )
    out = {r["id"]: (r["positive_words"], r["negative_words"], r["class"]) for r in
           sn.score_with_lexicon(texts, lex).collect()}
    assert out == {1: (1, 2, 0), 2: (2, 1, 4), 3: (1, 1, 4), 4: (0, 0, 4)}


def test_long_word_lists_and_repeated_rows(spark):
    letters = [chr(97 + i) for i in range(26)]
    words = [a + b + c for a in letters for b in letters for c in letters]
    lex = spark.createDataFrame([(w, "negative" if w > "n" else "positive") for w in words], "word string, polarity string")
    texts = spark.createDataFrame([(1, "zzz zzz aaa"), (1, "zzz zzz aaa"), (2, "abc"), (3, None)], "id long, text string")
    out = {r["id"]: (r["copies"], r["positive_words"], r["negative_words"], r["class"]) for r in
           sn.score_with_lexicon(texts, lex).collect()}
    assert out == {1: (2, 1, 2, 0), 2: (1, 1, 0, 4), 3: (1, 0, 0, 4)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_learned_scorer_quality_on_held_out_samples(spark, request, folder):
    path = request.getfixturevalue(folder)
    out = sentiment.sentiment_model_train(spark, path).toPandas()
    train = duck(path).execute(
        "SELECT sample_id, polarity FROM sentiment_train WHERE text IS NOT NULL").df()
    held = train[train.sample_id % 5 == 0]
    assert sorted(out.sample_id) == sorted(held.sample_id)
    assert set(out.predicted) <= {0, 2, 4}
    if len(train) - len(held) >= 400:
        assert (out.predicted == out.polarity).mean() >= 0.62
        neg = out[out.polarity == 0]
        assert (neg.predicted == 0).mean() >= 0.60


def test_learned_counts_cover_every_english_row(spark, sf001):
    got = sentiment.sentiment_counts_learned(spark, sf001).toPandas()
    expected = duck(sf001).execute(
        "SELECT (epoch_ms(event_time) // 10000 + 1) * 10000 AS window_end, count(*) AS n "
        "FROM posts WHERE lang = 'en' AND text IS NOT NULL GROUP BY 1").df()
    merged = got.merge(expected, on="window_end", how="outer")
    assert len(merged) == len(got) == len(expected)
    assert ((merged.positive + merged.negative) == merged.n).all()
