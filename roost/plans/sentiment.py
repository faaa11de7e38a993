"""Runnable sentiment-model job: train, store, evaluate and score."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roost.operators import sentiment_model as sm
from roost.sources import fresh_work_path, publish_table, read_rated_reviews, read_reviews

MODEL_NAME = "review_sentiment_model"


def _spread(df: DataFrame, partitions: int | None) -> DataFrame:
    return df.repartition(partitions) if partitions else df


def train_and_store(
    spark: SparkSession, data_dir: str, model_path: str, partitions: int | None = None
) -> DataFrame:
    """Train on the labelled source reviews, store the model at a new ``model_path``, return held-out accuracy.

    The accuracy table (model beside keyword rule) is also stored as
    ``sentiment_model_accuracy``.  ``partitions`` spreads the labelled reviews over
    that many tasks; unset, the input keeps its own partitioning.
    """
    labelled = _spread(sm.labelled_reviews(read_rated_reviews(spark, data_dir)), partitions).persist()
    try:
        model = sm.train(labelled)
        model.write().save(model_path)
        return publish_table(sm.held_out_accuracy(PipelineModel.load(model_path), labelled), "sentiment_model_accuracy")
    finally:
        labelled.unpersist()


def score_reviews(
    spark: SparkSession, data_dir: str, model_path: str, partitions: int | None = None
) -> DataFrame:
    """Label every landing review that has a comment with the stored model (``partitions`` as in training)."""
    model = PipelineModel.load(model_path)
    reviews = _spread(read_reviews(spark, data_dir).where(F.col("comments").isNotNull()), partitions)
    scored = sm.predict(model, reviews)
    return scored.select(F.col("id").alias("review_id"), "listing_id", "predicted_sentiment")


def sentiment_model(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Learn review sentiment from upstream labels, store the model, report accuracy, score reviews."""
    model_path = fresh_work_path(spark, f"models/{MODEL_NAME}")
    train_and_store(spark, data_dir, model_path, partitions)
    return score_reviews(spark, data_dir, model_path, partitions)
