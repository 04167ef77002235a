"""Sentiment classifier trained on rated comments so that unrated ones can be labelled too."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmart.functions.dates import utc_literal
from starmart.functions.text import has_content, sentiment, words
from starmart.models.metrics import report_metrics
from starmart.storage.scratch import materialize
from starmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_N_FEATURES = 1 << 16


def classify_feed(
    warehouse: Warehouse, feed: DataFrame, train_before: datetime, model_path: str
) -> DataFrame:
    """Train on opinions received before `train_before`, save the model, and score every comment.

    Returns `opinion_no`, `subset` (train, test or unlabelled), the rating-derived `sentimiento` and
    the `predicted` sentiment. Test accuracy is recorded in the warehouse's model metrics.
    """
    comments = _with_words(get_labelled_comments(feed, train_before)).drop("comentario")
    comments = materialize(comments, "comments")
    model = train(comments.filter("subset = 'train'"))
    if model is None:
        log.warning("No rated comments before %s to learn from", train_before)
        return comments.selectExpr("* EXCEPT (words)", "string(NULL) AS predicted")
    model.save(model_path)
    observation = Observation()
    accuracy_expr = (
        "avg(if(subset = 'test', int(predicted = sentimiento), NULL)) AS test_accuracy"
    )
    predictions = (
        predict(model, comments)
        .drop("words")
        .observe(observation, F.expr(accuracy_expr))
    )
    materialized = materialize(predictions, "predictions")
    report_metrics(warehouse, "sentiment", observation.get)
    return materialized


def get_labelled_comments(feed: DataFrame, train_before: datetime) -> DataFrame:
    """Return deduplicated opinions that have a comment, labelled where the rating is valid."""
    subset = (
        F.when(F.expr("sentimiento IS NULL"), "unlabelled")
        .when(F.col("recibido_en") < utc_literal(train_before), "train")
        .otherwise("test")
    )
    valid_rating = "if(calificacion BETWEEN 1 AND 5, calificacion, NULL)"
    return (
        feed.filter(has_content("comentario"))
        .withColumn("sentimiento", sentiment(valid_rating))
        .select("opinion_no", subset.alias("subset"), "sentimiento", "comentario")
        .distinct()
    )


def train(comments: DataFrame) -> PipelineModel | None:
    """Fit Naive Bayes on rows with `comentario` and `sentimiento`. Return None for empty input.

    Terms are hashed, so the model's size does not depend on the vocabulary.
    """
    labels = sorted(
        row[0] for row in comments.select("sentimiento").distinct().collect()
    )
    if not labels:
        return None
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=_N_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=0.1),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=labels),
        ]
    )
    label_index = F.array_position(F.lit(labels), F.col("sentimiento")) - 1
    return pipeline.fit(_with_terms(comments).withColumn("label", label_index))


def predict(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Add `predicted` to rows with a `comentario`. Load a saved model with `PipelineModel.load`."""
    return model.transform(_with_terms(comments)).select(*comments.columns, "predicted")


def _with_words(comments: DataFrame) -> DataFrame:
    """Tokenize comments into a `words` column, unless it already exists."""
    if "words" in comments.columns:
        return comments
    return comments.withColumn("words", words("coalesce(comentario, '')"))


def _with_terms(comments: DataFrame) -> DataFrame:
    """Add a `terms` column of unigrams and bigrams. Bigrams let the model capture negation."""
    bigrams = (
        "zip_with(words, slice(words, 2, size(words)), (a, b) -> concat_ws(' ', a, b))"
    )
    return _with_words(comments).selectExpr("*", f"concat(words, {bigrams}) AS terms")
