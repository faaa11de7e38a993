"""A learned review-sentiment classifier to replace the keyword rule.

The model is a Spark ML pipeline: normalised comment text, word and word-pair
tokens hashed into a fixed-width vector, TF-IDF weighting and a multinomial
naive Bayes classifier.  Training is two aggregation passes over the data (the
document frequencies, then per-label feature sums), so it scales like a
grouped count; the hashed feature space keeps the model size fixed however
large the vocabulary grows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IDF, HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.functions import keyword_sentiment, normalise_label
from roost.functions.text import SENTIMENT_LABELS

TEXT = "_text"
LABEL = "_label"
HOLDOUT_BUCKETS = 10
NUM_FEATURES = 1 << 18


def normalised_text(comments: F.Column) -> F.Column:
    """Comment text with outer spaces removed and letters lower-cased.

    Comments differing only in case or outer spaces get the same features,
    hence the same prediction.
    """
    return F.lower(F.trim(comments))


def labelled_reviews(rated_reviews: DataFrame) -> DataFrame:
    """Rated reviews with a comment and a usable label, plus a fixed held-out marker.

    The hold-out tenth is chosen by a hash of the review's own columns,
    independent of its label, so it is the same on every run.
    """
    label = normalise_label("sentiment")
    usable = rated_reviews.where(F.col("comments").isNotNull() & label.isin(*SENTIMENT_LABELS))
    bucket = F.pmod(F.xxhash64("listing_id", "date", "reviewer_name", "comments"), F.lit(HOLDOUT_BUCKETS))
    return usable.select(
        "comments",
        label.alias(LABEL),
        (bucket == F.lit(0)).alias("_held_out"),
    )


def _features() -> list:
    return [
        SQLTransformer(statement=f"SELECT *, lower(trim(comments)) AS {TEXT} FROM __THIS__"),
        RegexTokenizer(inputCol=TEXT, outputCol="_words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_pairs"),
        SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _tokens FROM __THIS__"),
        HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=NUM_FEATURES),
        IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
    ]


def train(labelled: DataFrame, smoothing: float = 1.0) -> PipelineModel:
    """Fit on the rows not held out; the model maps ``comments`` to ``predicted_sentiment``.

    Labels are indexed first, so the stored model needs no label column to
    score and turns its prediction back into a label itself.
    """
    training = labelled.where(~F.col("_held_out"))
    indexer = StringIndexer(inputCol=LABEL, outputCol="_label_index").fit(training)
    classifier = NaiveBayes(
        featuresCol="_features",
        labelCol="_label_index",
        predictionCol="_prediction",
        modelType="multinomial",
        smoothing=smoothing,
    )
    fitted = Pipeline(stages=[*_features(), classifier]).fit(indexer.transform(training))
    to_label = IndexToString(inputCol="_prediction", outputCol="predicted_sentiment", labels=indexer.labels)
    return PipelineModel(stages=[*fitted.stages, to_label])


def predict(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """Add ``predicted_sentiment`` (never NULL) to reviews with a ``comments`` column."""
    return model.transform(reviews)


def held_out_accuracy(model: PipelineModel, labelled: DataFrame) -> DataFrame:
    """Accuracy of the model and of the keyword rule on the held-out rows."""
    held = labelled.where(F.col("_held_out"))
    scored = predict(model, held)
    return scored.agg(
        F.count(F.lit(1)).alias("held_out_rows"),
        F.avg((F.col("predicted_sentiment") == F.col(LABEL)).cast("double")).alias("model_accuracy"),
        F.avg((keyword_sentiment("comments") == F.col(LABEL)).cast("double")).alias("keyword_accuracy"),
    )
