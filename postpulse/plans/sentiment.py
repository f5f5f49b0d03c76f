"""Sentiment of English posts: decoded scorer replies, the word-list scorer and the
per-window positive/negative counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse import session as ps
from postpulse.operators import classifier as clf
from postpulse.operators import sentiment as sn
from postpulse.sources import files, tables

SENTIMENT_WINDOW = "10 seconds"


def scorer_reply_classes_rows(replies: DataFrame) -> DataFrame:
    return sn.reply_labels(replies).select(
        "post_id", "reply_id", F.col("class").cast("int").alias("class"), "label"
    )


def scorer_reply_failures_rows(replies: DataFrame) -> DataFrame:
    return sn.reply_failures(replies)


def labels_of_replies(replies: DataFrame) -> DataFrame:
    """(id, label) per post: the label of its earliest usable reply, or null."""
    return sn.reply_labels(replies).select(F.col("post_id").alias("id"), "label")


def label_posts(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """English rows with their post's label (or null)."""
    english = sn.english_rows(posts).select("id", "event_time")
    return english.join(labels, "id", "left")


def sentiment_counts_rows(posts: DataFrame, replies: DataFrame, size=SENTIMENT_WINDOW) -> DataFrame:
    return sn.class_tally(label_posts(posts, labels_of_replies(replies)), size)


def lexicon_sentiment_scores_rows(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    texts = sn.english_rows(posts).select("id", "text").distinct()
    return sn.score_with_lexicon(texts, lexicon).select(
        "id", "text", "positive_words", "negative_words", F.col("class").cast("int").alias("class"), "label"
    )


def sentiment_counts_lexicon_rows(posts: DataFrame, lexicon: DataFrame, size=SENTIMENT_WINDOW) -> DataFrame:
    english = sn.english_rows(posts).select("event_time", "text")
    return sn.class_tally(sn.score_with_lexicon(english, lexicon), size)


def scorer_reply_classes(spark: SparkSession, folder: str) -> DataFrame:
    return scorer_reply_classes_rows(tables.read_sentiment_replies(spark, folder))


def scorer_reply_failures(spark: SparkSession, folder: str) -> DataFrame:
    return scorer_reply_failures_rows(tables.read_sentiment_replies(spark, folder))


def sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment_counts_rows(tables.read_posts(spark, folder), tables.read_sentiment_replies(spark, folder))


def lexicon_sentiment_scores(spark: SparkSession, folder: str) -> DataFrame:
    return lexicon_sentiment_scores_rows(tables.read_posts(spark, folder), tables.read_sentiment_lexicon(spark, folder))


def sentiment_counts_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return sentiment_counts_lexicon_rows(tables.read_posts(spark, folder), tables.read_sentiment_lexicon(spark, folder))


# ----------------------------------------------------------------------------- learned scorer


def is_held_out() -> F.Column:
    """Samples kept out of training to measure the classifier."""
    return F.col("sample_id") % 5 == 0


def train_sentiment_model(train: DataFrame, model_path: str):
    """Fit the classifier on the non-held-out samples and save it to ``model_path``."""
    model = clf.fit(train.where(~is_held_out()))
    clf.save(model, model_path)
    return model


def held_out_predictions(train: DataFrame, model_path: str) -> DataFrame:
    """(sample_id, polarity, predicted) for the held-out samples."""
    held = train.where(is_held_out() & F.col("text").isNotNull())
    predicted = clf.predict(clf.load(model_path), held)
    return predicted.select("sample_id", F.col("polarity").cast("int").alias("polarity"), "predicted")


def model_of(train: DataFrame) -> str:
    """The path of the classifier trained on exactly these samples; trains it if there is none yet.

    The name holds a hash of all samples and of the classifier's settings, so changed samples get a
    model of their own.  A model appears under its name only when it is complete.
    """
    spark = train.sparkSession
    samples = train.select(F.xxhash64("sample_id", "text", "polarity").cast("decimal(38,0)").alias("h"))
    rows, total = samples.agg(F.count("h"), F.sum("h")).first()
    path = f"{ps.checkpoint_root(spark)}/sentiment-model-{clf.VERSION}-{rows}-{int(total or 0) % 2**64:016x}"
    if not files.exists(spark, path):
        draft = ps.scratch_path(spark, "sentiment-draft")
        train_sentiment_model(train, draft)
        files.publish(spark, draft, path)
    return path


def sentiment_counts_learned_rows(posts: DataFrame, model_path: str, size=SENTIMENT_WINDOW) -> DataFrame:
    """Per 10 s window, English rows predicted negative (class 0) and positive (otherwise)."""
    english = sn.english_rows(posts).select("event_time", "text")
    labelled = clf.predict(clf.load(model_path), english).withColumn(
        "label", F.when(F.col("predicted") == 0, F.lit("negative")).otherwise(F.lit("positive"))
    )
    return sn.class_tally(labelled, size)


def sentiment_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the trained classifier for held-out samples; the model is kept for later scoring."""
    train = tables.read_sentiment_train(spark, folder)
    return held_out_predictions(train, model_of(train))


def sentiment_counts_learned(spark: SparkSession, folder: str) -> DataFrame:
    model = model_of(tables.read_sentiment_train(spark, folder))
    return sentiment_counts_learned_rows(tables.read_posts(spark, folder), model)
