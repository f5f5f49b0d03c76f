"""A text sentiment classifier trained with Spark MLlib, to replace the remote scorer.

Tokens are maximal runs of letters plus single emoji and other symbols,
lower-cased; features say which hashed tokens a text has; the model is a multinomial logistic
regression with an L1 penalty, which keeps only the informative words (the labelled
texts are mostly filler words around a few cue words, and about 8% of labels are
noise).  Training and scoring are ordinary distributed MLlib stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = r"\p{L}+|[\p{So}\p{Sk}]"
CLASSES = (0, 2, 4)
VERSION = 3  # raise it when a change here makes saved models stale
FEATURES = 1 << 14  # width of the hashed tokens; no vocabulary is gathered or cut


def _pipeline(text_col: str) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=TOKEN_PATTERN, gaps=False,
                           toLowercase=True),
            HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=FEATURES, binary=True),
            LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                               probabilityCol="_probability", rawPredictionCol="_raw",
                               family="multinomial", regParam=0.02, elasticNetParam=1.0, maxIter=300),
        ]
    )


def fit(train: DataFrame, text_col: str = "text", label_col: str = "polarity") -> PipelineModel:
    """Fit on rows with a text; labels are the polarity classes 0, 2, 4."""
    rows = train.where(F.col(text_col).isNotNull() & F.col(label_col).isin(*CLASSES))
    rows = rows.withColumn("_label", (F.col(label_col) / 2).cast("double"))
    return _pipeline(text_col).fit(rows)


def predict(model: PipelineModel, df: DataFrame, out_col: str = "predicted") -> DataFrame:
    """Add ``out_col``, the predicted class 0, 2 or 4, to each row."""
    scored = model.transform(df)
    return scored.withColumn(out_col, (F.col("_prediction") * 2).cast("int")).drop(
        "_tokens", "_features", "_raw", "_probability", "_prediction"
    )


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def scorer(model_path: str):
    """A scorer for the live sentiment feed: the saved model's class, labelled
    negative for 0 and positive otherwise."""

    def score(rows: DataFrame) -> DataFrame:
        predicted = predict(load(model_path), rows)
        return predicted.withColumn(
            "label", F.when(F.col("predicted") == 0, F.lit("negative")).otherwise(F.lit("positive"))
        )

    return score
