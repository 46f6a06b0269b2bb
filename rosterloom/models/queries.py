"""Entry points that train and apply each model on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterloom.models import forecast, person_match, segments, suggestions, text_labels
from rosterloom.plans.delivery import (
    build_delivery_tables,
    read_entries,
    read_memberships_and_events,
)
from rosterloom.plans.tables import select_role_entries
from rosterloom.schema import BIOGRAPHIES, EVENTS, SPECIALIZATIONS
from rosterloom.sources.dataset import read_raw_rows, read_table

# Target year for forecasts. Models are trained on earlier years and evaluated on this one.
FORECAST_YEAR = 2025


def person_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each row pair in ``match_labels`` is the same professional."""
    pairs = read_table(spark, data_dir, "match_labels")
    return person_match.score_pairs(read_raw_rows(spark, data_dir), pairs)


def specialty_from_biography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each person's specialty from their biographies to impute missing specialties."""
    tables = build_delivery_tables(spark, data_dir, BIOGRAPHIES, SPECIALIZATIONS)
    return text_labels.predict_specialties(*tables)


def topic_from_event_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each event's topic from its name to impute missing topics and flag suspect ones."""
    return text_labels.predict_topics(*build_delivery_tables(spark, data_dir, EVENTS))


def sponsor_suggestions(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Recommend the five new sponsors most likely to engage each faculty member next."""
    return suggestions.suggest_sponsors(
        *read_memberships_and_events(spark, data_dir), year
    )


def faculty_return_forecast(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Predict each past faculty member's probability of teaching again in ``year``."""
    return forecast.forecast_faculty_return(
        select_role_entries(read_entries(spark, data_dir)), year
    )


def faculty_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment faculty into five tiers, from one-off speakers to the most prominent."""
    return segments.segment_faculty(*read_memberships_and_events(spark, data_dir))
