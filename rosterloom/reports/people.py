"""Reports on people."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lag,
    lead,
    length,
    lower,
    struct,
    unix_micros,
)

from rosterloom import schema
from rosterloom.functions.keys import institution_key
from rosterloom.functions.text import sort_and_join
from rosterloom.functions.validity import parse_year
from rosterloom.operators.rows import union_all
from rosterloom.operators.skew import lookup
from rosterloom.plans.staging import deduplicate_entries
from rosterloom.reports.facts import build_appearances
from rosterloom.reports.institutions import workplaces
from rosterloom.schema import NAME_PARTS, PROFILE_ID, Table
from rosterloom.workspace import materialize


def person_directory(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Denormalize the nine tables into one record per professional.

    Tables are aggregated to one row per person before joining, which avoids fan-out between, say,
    specialties and emails. Each list collects only the distinct values that appear in the output.
    """
    institutions = tables[schema.INSTITUTIONS].select("affiliation_id", "affiliation")
    staff = materialize(workplaces(tables[schema.AFFILIATIONS]))
    list_sources = {
        "specialties": (tables[schema.SPECIALIZATIONS], "specialization"),
        "credentials": (tables[schema.CREDENTIALS], "credential"),
        "emails": (tables[schema.CONTACTS], "contact"),
        "institutions": (
            lookup(staff, institutions, ["affiliation_id"]),
            "affiliation",
        ),
    }
    attribute_lists = (
        union_all(
            df.select("source_id", column) for df, column in list_sources.values()
        )
        .groupBy("source_id")
        .agg(
            *(
                sort_and_join(collect_set(column)).alias(name)
                for name, (_, column) in list_sources.items()
            )
        )
    )
    event_stats = (
        build_appearances(tables[schema.MEMBERSHIPS], tables[schema.EVENTS])
        .groupBy("source_id")
        .agg(count("*").alias("event_count"), F.max("event_year").alias("latest_year"))
    )
    biographies = (
        tables[schema.BIOGRAPHIES]
        .dropna(subset="overview")
        .groupBy("source_id")
        .agg(F.min(struct(-length("overview"), "overview")).overview.alias("biography"))
    )
    directory = tables[schema.PROFILES].select("source_id", *NAME_PARTS)
    for summary in (attribute_lists, event_stats, biographies):
        directory = directory.join(summary, "source_id", "left")
    return directory.fillna({"event_count": 0})


def current_contacts(contacts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each stored profile's most recently written email and its distinct address count."""

    def latest_first_sort_keys(timestamp_column: str) -> list[Column]:
        return [col(timestamp_column).isNull(), -unix_micros(timestamp_column)]

    sort_keys = [
        *latest_first_sort_keys("updated_at"),
        *latest_first_sort_keys("created_at"),
        "transaction_id",
    ]
    latest_emails = (
        contacts.filter(col("contact_type") == "email")
        .dropna(subset=["contact", PROFILE_ID])
        .groupBy(col(PROFILE_ID).alias("profile_id"))
        .agg(
            F.min(struct(*sort_keys, "contact", "updated_at")).alias("current"),
            count_distinct(lower("contact")).alias("address_count"),
        )
    )
    return latest_emails.join(
        profiles, col("profile_id") == col("transaction_id")
    ).select(
        "profile_id",
        "hcp_first_name",
        "hcp_last_name",
        "current.contact",
        col("current.updated_at").alias("last_seen_at"),
        "address_count",
    )


def build_affiliation_history(entries: DataFrame) -> DataFrame:
    """Build each person's affiliation periods from their most frequent institution in each year.

    Window partitions hold one row per year for a person, regardless of their number of entries.
    """
    affiliation_entries = deduplicate_entries(
        entries.dropna(subset=["affiliation", "year"]),
        [
            "source_id",
            parse_year("year").alias("year"),
            institution_key().alias("affiliation_id"),
        ],
    )
    most_frequent_affiliation = F.min(
        struct(-col("count"), "affiliation_id")
    ).affiliation_id
    yearly_affiliations = (
        affiliation_entries.groupBy("source_id", "year", "affiliation_id")
        .count()
        .dropna(subset="year")
        .groupBy("source_id", "year")
        .agg(most_frequent_affiliation.alias("affiliation_id"))
    )
    person_window = Window.partitionBy("source_id")
    chronological_window = person_window.orderBy("year")
    affiliation_changes = yearly_affiliations.withColumns(
        {
            "previous_affiliation_id": lag("affiliation_id").over(chronological_window),
            "previous_year": lag("year").over(chronological_window),
            "final_year": F.max("year").over(person_window),
        }
    ).filter(~col("affiliation_id").eqNullSafe(col("previous_affiliation_id")))
    year_before_next_change = lead("previous_year").over(chronological_window)
    return affiliation_changes.select(
        "source_id",
        col("year").alias("first_year"),
        coalesce(year_before_next_change, "final_year").alias("last_year"),
        "affiliation_id",
        "previous_affiliation_id",
        year_before_next_change.isNull().alias("is_latest"),
    )


def faculty_retention(memberships: DataFrame) -> DataFrame:
    """Compute faculty retention by cohort (first teaching year) and years elapsed.

    Partitions of both windows hold at most one row per four-digit year.
    """
    active_years = (
        memberships.select(PROFILE_ID, parse_year("year").alias("year"))
        .dropna()
        .distinct()
    )
    cohorts = (
        active_years.withColumn(
            "cohort_year", F.min("year").over(Window.partitionBy(PROFILE_ID))
        )
        .groupBy("cohort_year", (col("year") - col("cohort_year")).alias("years_since"))
        .agg(count("*").alias("active_people"))
    )
    cohort_size = F.max("active_people").over(Window.partitionBy("cohort_year"))
    return cohorts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_people") / cohort_size}
    )
