"""The trained classifier is kept and used again until its samples change."""

from postpulse.plans import sentiment
from postpulse.sources import tables


def test_equal_samples_share_a_model(spark, sf0001, monkeypatch):
    samples = tables.read_sentiment_train(spark, sf0001)
    trained = []

    def train(rows, path):
        trained.append(path)
        rows.limit(1).write.parquet(path)

    monkeypatch.setattr(sentiment, "train_sentiment_model", train)
    some = samples.where("sample_id % 7 != 3")
    first = sentiment.model_of(some)
    assert sentiment.model_of(some.repartition(3)) == first and len(trained) == 1
    assert sentiment.model_of(samples.where("sample_id % 7 != 4")) != first and len(trained) == 2
