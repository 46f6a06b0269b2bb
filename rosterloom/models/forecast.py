"""Forecast which past faculty members will teach again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    lit,
    log,
    log1p,
    when,
)

from rosterloom.functions.validity import parse_year
from rosterloom.models.learning import learn_chance
from rosterloom.reports.facts import chaired
from rosterloom.workspace import materialize


def forecast_faculty_return(memberships: DataFrame, year: int) -> DataFrame:
    """Return each past faculty member's probability of teaching in ``year`` and the actual outcome.

    Training uses labels from the latest year before ``year`` and features from the years before
    that. The cutoff then advances for scoring. No data from ``year`` or later leaks into the model.
    """
    activity = materialize(
        memberships.groupBy("source_id", "member_of", parse_year("year").alias("year"))
        .agg(chaired())
        .groupBy("source_id", "year")
        .agg(count("*").alias("events"), count_if("chaired").alias("chaired"))
    )
    last_known_year = activity.filter(col("year") < year).agg(F.max("year")).first()[0]
    scored = learn_chance(
        _build_features_as_of(activity, last_known_year or year - 1),
        _build_features_as_of(activity, year),
    )
    return scored.select(
        "source_id",
        "past_events",
        "last_year",
        col("label").alias("returned"),
        col("prediction").alias("return_score"),
    )


def _build_features_as_of(activity: DataFrame, year: int) -> DataFrame:
    """Build ``features`` for faculty active before ``year``; ``label`` marks activity that year."""
    years_ago = when(col("year") < year, year - col("year"))
    is_past = years_ago.isNotNull()
    event_count = col("events")
    person_stats = activity.groupBy("source_id").agg(
        F.sum(when(is_past, event_count)).alias("past_events"),
        (year - F.min(years_ago)).alias("last_year"),
        F.max(years_ago).alias("years_known"),
        F.sum(event_count * F.pow(lit(0.5), years_ago - 1)).alias("fading_events"),
        F.sum(when(years_ago == 1, event_count).otherwise(0)).alias("latest_events"),
        F.sum(when(is_past, col("chaired"))).alias("chaired_events"),
        bool_or(col("year").eqNullSafe(year)).alias("label"),
    )
    feature_cols = [
        "past_events",
        "fading_events",
        "latest_events",
        "chaired_events",
        "years_known",
    ]
    features = array(*map(log1p, feature_cols), log(year - col("last_year")))
    return person_stats.filter(col("past_events") > 0).withColumn("features", features)
