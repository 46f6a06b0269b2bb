"""Cleaned views of events and memberships, shared by reports and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, concat, count_distinct, year
from pyspark.sql.types import DateType

from rosterloom.functions.keys import key_part
from rosterloom.functions.text import strip_to_null
from rosterloom.functions.validity import parse_year
from rosterloom.operators.skew import lookup
from rosterloom.workspace import materialize_all


def event_facts(events: DataFrame) -> DataFrame:
    """Select each event's key as ``member_of``, trimmed sponsor and topic, and validated year."""
    year_is_date = events.schema["year"].dataType == DateType()
    return events.select(
        col("transaction_id").alias("member_of"),
        strip_to_null("sponsor").alias("sponsor"),
        strip_to_null("topic").alias("topic"),
        (year("year") if year_is_date else parse_year("year")).alias("event_year"),
    )


def roles() -> Column:
    """Return an aggregate expression that counts a person's distinct memberships in an event."""
    return count_distinct(concat("designation", key_part("year", "None"))).alias(
        "roles"
    )


def chaired() -> Column:
    """Return an aggregate expression that is true if any designation contains "chair"."""
    return bool_or(col("designation").contains("chair")).alias("chaired")


def build_participation_and_event_facts(
    memberships: DataFrame, events: DataFrame, *aggregates: Column
) -> list[DataFrame]:
    """Return participation (one row per person and event, with any aggregates) and event facts.

    Both DataFrames are materialized. Duplicate memberships do not affect the result.
    """
    group_keys = ["member_of", "source_id"]
    participation = (
        memberships.groupBy(*group_keys).agg(*aggregates)
        if aggregates
        else memberships[group_keys].distinct()
    )
    return materialize_all(participation, event_facts(events))


def build_appearances(
    memberships: DataFrame, events: DataFrame, *aggregates: Column
) -> DataFrame:
    """Join participation to event facts, spreading large events across tasks to handle skew."""
    return lookup(
        *build_participation_and_event_facts(memberships, events, *aggregates),
        ["member_of"],
    )
