"""Reports on events and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
)

from rosterloom.operators.ranking import top_rows
from rosterloom.operators.skew import HotKeys, lookup
from rosterloom.reports.facts import (
    build_appearances,
    chaired,
    build_participation_and_event_facts,
)
from rosterloom.schema import NAME_PARTS, PROFILE_ID
from rosterloom.workspace import materialize, run_concurrently


def event_roster(
    memberships: DataFrame, profiles: DataFrame, events: DataFrame
) -> DataFrame:
    """Enrich each membership with the person's name and the event's details and faculty size."""
    event_columns = ["cme_name", "sponsor", "topic", "year", "cme_url"]
    event_members = materialize(
        memberships.select(
            col("transaction_id").alias("membership_id"),
            col("member_of").alias("event_id"),
            "source_id",
            "designation",
            PROFILE_ID,
        )
    )
    faculty_sizes = event_members.groupBy("event_id").agg(
        count_distinct("source_id").alias("faculty_size")
    )
    event_details = events.select(
        col("transaction_id").alias("event_id"), *event_columns
    )
    names = profiles.select(col("transaction_id").alias(PROFILE_ID), *NAME_PARTS)
    hot_profile_keys, hot_event_keys = run_concurrently(
        event_members.sparkSession,
        lambda key: HotKeys(event_members, [key]),
        [PROFILE_ID, "event_id"],
    )
    roster = hot_event_keys.join(
        hot_profile_keys.join(event_members, names),
        event_details.join(faculty_sizes, "event_id"),
    )
    member_columns = ["membership_id", "source_id", *NAME_PARTS, "designation"]
    return roster.select(*member_columns, "event_id", *event_columns, "faculty_size")


def top_faculty_by_topic(
    memberships: DataFrame, events: DataFrame, profiles: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each topic's top people by event count; break ties by events chaired, then ID."""
    activity = (
        build_appearances(memberships, events, chaired())
        .dropna(subset="topic")
        .groupBy("topic", "source_id")
        .agg(
            count("*").alias("event_count"), count_if("chaired").alias("chaired_count")
        )
    )
    sort_order = [desc("event_count"), desc("chaired_count"), "source_id"]
    person_columns = ["source_id", "hcp_first_name", "hcp_last_name"]
    return (
        top_rows(activity, ["topic"], sort_order, top_n)
        .join(profiles.select(*person_columns), "source_id")
        .select("topic", "position", *person_columns, "event_count", "chaired_count")
    )


def compute_topic_trends(memberships: DataFrame, events: DataFrame) -> DataFrame:
    """Compute event count, share, annual change, and total and new faculty by topic and year.

    Each window partition, like the broadcast table, has at most one row per four-digit year.
    """
    group_keys = ["topic", "event_year"]
    participation, facts = build_participation_and_event_facts(memberships, events)
    event_counts = (
        facts.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(count("*").alias("event_count"))
    )
    year_totals = event_counts.groupBy("event_year").agg(
        F.sum("event_count").alias("year_total")
    )
    first_year = F.min("event_year").over(Window.partitionBy("topic", "source_id"))
    faculty_counts = (
        lookup(participation, facts, ["member_of"])
        .select(*group_keys, "source_id")
        .dropna()
        .distinct()
        .withColumn("is_new", col("event_year") == first_year)
        .groupBy(*group_keys)
        .agg(count("*").alias("people_count"), count_if("is_new").alias("new_people"))
    )
    previous_year_window = (
        Window.partitionBy("topic").orderBy("event_year").rangeBetween(-1, -1)
    )
    previous_year_count = coalesce(
        F.sum("event_count").over(previous_year_window), lit(0)
    )
    return (
        event_counts.join(broadcast(year_totals), "event_year")
        .join(faculty_counts, group_keys, "left")
        .fillna(0)
        .select(
            *group_keys,
            "event_count",
            (col("event_count") / col("year_total")).alias("year_share"),
            (col("event_count") - previous_year_count).alias("event_change"),
            "people_count",
            "new_people",
        )
    )
