"""Entry points that run each report on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterloom.plans.delivery import (
    build_delivery_tables,
    read_entries,
    read_memberships_and_events,
)
from rosterloom.plans.tables import build_tables, event_table, select_role_entries
from rosterloom.reports import events, institutions, people, sponsors
from rosterloom.schema import (
    AFFILIATIONS,
    CONTACTS,
    EVENTS,
    INSTITUTIONS,
    MEMBERSHIPS,
    PROFILES,
    SPECIALIZATIONS,
)
from rosterloom.sources.dataset import read_stored


def event_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized roster of people, roles and events from the raw rows."""
    return events.event_roster(
        *build_delivery_tables(spark, data_dir, MEMBERSHIPS, PROFILES, EVENTS)
    )


def top_faculty_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active faculty members for each topic."""
    (profiles,) = build_delivery_tables(spark, data_dir, PROFILES)
    return events.top_faculty_by_topic(
        *read_memberships_and_events(spark, data_dir), profiles
    )


def topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly event and faculty trends for each topic."""
    return events.compute_topic_trends(*read_memberships_and_events(spark, data_dir))


def sponsor_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, memberships and people by sponsor and year, with subtotals and grand total."""
    return sponsors.roll_up_sponsor_activity(
        *read_memberships_and_events(spark, data_dir)
    )


def disclosure_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text disclosures into rows of person, relationship type and company."""
    return sponsors.aggregate_disclosure_relationships(read_entries(spark, data_dir))


def sponsor_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sponsor's share of a person's events and whether the person disclosed it."""
    entries = read_entries(spark, data_dir)
    return sponsors.find_sponsor_conflicts(
        select_role_entries(entries), event_table(entries), entries
    )


def institution_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's institutions by the number of events at which their people teach."""
    tables = build_delivery_tables(spark, data_dir, INSTITUTIONS, AFFILIATIONS)
    return institutions.institution_ranking(
        *tables, select_role_entries(read_entries(spark, data_dir))
    )


def specialty_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count known professionals by specialty, country and state."""
    tables = build_delivery_tables(
        spark, data_dir, SPECIALIZATIONS, AFFILIATIONS, INSTITUTIONS
    )
    return institutions.specialty_coverage(*tables)


def person_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one denormalized record per professional."""
    entries = read_entries(spark, data_dir)
    return people.person_directory(
        build_tables(entries) | {MEMBERSHIPS: select_role_entries(entries)}
    )


def current_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored person's latest email, since loads also retain all previous addresses."""
    contacts, profiles = (
        read_stored(spark, data_dir, table) for table in (CONTACTS, PROFILES)
    )
    return people.current_contacts(contacts, profiles)


def affiliation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each person's affiliation periods from the years of their events."""
    return people.build_affiliation_history(read_entries(spark, data_dir))


def faculty_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each yearly cohort of new faculty from the stored memberships."""
    return people.faculty_retention(read_stored(spark, data_dir, MEMBERSHIPS))
