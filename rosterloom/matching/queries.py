"""Entry points that run each matching job on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterloom.matching import events, institutions, merge, people
from rosterloom.plans.delivery import (
    TRIAL_RUN_TIME,
    build_delivery_tables,
    read_entries,
    create_trial_target,
)
from rosterloom.plans.staging import DEFAULT_SETTINGS
from rosterloom.plans.tables import profile_table
from rosterloom.schema import AFFILIATIONS, EVENTS, INSTITUTIONS, MEMBERSHIPS, PROFILES
from rosterloom.sinks.journal import require_success
from rosterloom.sources.dataset import read_stored


def cross_source_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people in the delivery who are already stored from other sources."""
    profiles = profile_table(read_entries(spark, data_dir))
    stored_profiles = read_stored(spark, data_dir, PROFILES)
    return people.cross_source_people(
        profiles, stored_profiles, DEFAULT_SETTINGS.source_name
    )


def similar_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of person ids with similar names for manual review."""
    return people.find_similar_name_pairs(
        *build_delivery_tables(spark, data_dir, PROFILES, AFFILIATIONS)
    )


def person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster person ids that belong to the same professional, based on NPIs and emails."""
    return people.person_clusters(read_entries(spark, data_dir))


def merge_duplicate_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each cluster of ids, write to a temporary target and return the merged memberships."""
    result = merge.merge_people(
        read_entries(spark, data_dir), create_trial_target(spark), TRIAL_RUN_TIME
    )
    require_success(result.outcomes)
    return result.memberships


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that differ only in whitespace or topic, and select a survivor for each group."""
    return events.duplicate_events(
        *build_delivery_tables(spark, data_dir, EVENTS, MEMBERSHIPS)
    )


def institution_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster institution name variants and assign each cluster a canonical name."""
    tables = build_delivery_tables(spark, data_dir, INSTITUTIONS, AFFILIATIONS)
    return institutions.cluster_institutions(*tables)
