"""Predict missing specialties from biographies and missing topics from event names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, lower, when

from rosterloom.functions.text import strip_to_null
from rosterloom.models.term_votes import predict_labels
from rosterloom.workspace import materialize


def predict_specialties(
    biographies: DataFrame, specializations: DataFrame
) -> DataFrame:
    """Predict a specialty for each person with a biography, training on everyone else's."""
    known_labels = materialize(specializations.select("source_id", "specialization"))
    overviews = biographies.select("source_id", "overview").dropna(subset="overview")
    predictions = predict_labels(overviews, known_labels)
    labelled_ids = known_labels.select(
        "source_id", lit(True).alias("has_label")
    ).distinct()
    correct_labels = known_labels.toDF("source_id", "prediction").withColumn(
        "hit", lit(True)
    )
    return (
        predictions.join(labelled_ids, "source_id", "left")
        .join(correct_labels, ["source_id", "prediction"], "left")
        .select(
            "source_id",
            col("has_label").isNotNull().alias("has_label"),
            col("prediction").alias("predicted_specialty"),
            when(col("has_label"), col("hit").isNotNull()).alias("is_correct"),
        )
    )


def predict_topics(events: DataFrame) -> DataFrame:
    """Predict a topic for each named event, training on the names of other events."""
    topic = strip_to_null("topic").alias("known_topic")
    event_topics = events.select("transaction_id", "cme_name", topic)
    named_events = materialize(event_topics.dropna(subset="cme_name"))
    names = named_events.select("transaction_id", lower("cme_name"))
    predictions = predict_labels(names, named_events.drop("cme_name"))
    return named_events.join(
        predictions.toDF("transaction_id", "predicted_topic"), "transaction_id"
    )
