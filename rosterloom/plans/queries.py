"""Queries that run staging, the nine table builders and trial loads against a data directory.

Trial loads write to a temporary target and never modify the directory's stored tables.
"""

from __future__ import annotations

from contextlib import nullcontext
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rosterloom import schema
from rosterloom.plans import series, staging, tables
from rosterloom.plans.delivery import (
    TRIAL_RUN_TIME,
    kept_value,
    read_entries,
    create_trial_target,
)
from rosterloom.plans.load import (
    Target,
    load_rows,
    load_workbooks,
    read_or_quarantine_workbooks,
)
from rosterloom.quality.keys import compute_table_shapes
from rosterloom.schema import AUDIT_COLUMNS, EVENTS, TABLES, Table
from rosterloom.sinks.constraints import (
    conform,
    split_valid_and_rejected,
    with_audit_times,
)
from rosterloom.sinks.drafts import INSERTED, UPDATED
from rosterloom.sinks.journal import build_outcome_report, require_success
from rosterloom.sinks.store import join_listings, build_key_listing
from rosterloom.sources import batches
from rosterloom.sources.dataset import (
    STORED_NAMES,
    read_raw_rows,
    read_stored,
    read_table,
    workbooks_path,
)
from rosterloom.sources.workbooks import read_files
from rosterloom.workspace import cached, materialize, new_scratch_path, run_concurrently

_DAILY_LOAD = "daily"

# Outcome fields that are not meaningful for a trial load on a fresh target.
_REPORT_EXCLUDED_COLUMNS = ("load_id", "withheld_rows", "last_updated_at", "error")


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all workbook rows as strings. Unreadable files are quarantined and logged."""
    workbook_files = read_files(spark, workbooks_path(spark, data_dir))
    return read_or_quarantine_workbooks(workbook_files, create_trial_target(spark))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the current and legacy rows under a common string schema."""
    current = read_raw_rows(spark, data_dir)
    legacy = read_table(spark, data_dir, "legacy_rows")
    return batches.union_batches(
        {"current": current, "legacy": legacy}, ["session_title"]
    )


def stage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw rows: rename columns and drop curation columns, blank rows and duplicates."""
    return staging.stage_rows(read_raw_rows(spark, data_dir))


def identify_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add cleaned name parts and a person ID to the staged rows. Quarantine rows with no name."""
    raw = read_raw_rows(spark, data_dir)
    create_trial_target(spark).quarantine.add_nameless_rows(staging.nameless_rows(raw))
    return staging.identify_people(
        staging.stage_rows(raw), staging.DEFAULT_SETTINGS.source_name
    )


def event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the event table, with one keyed row per educational event."""
    return tables.event_table(read_entries(spark, data_dir))


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the profile table, with one keyed row per professional."""
    return tables.profile_table(read_entries(spark, data_dir))


def membership_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the membership table, which links people to their roles at events."""
    return tables.membership_table(read_entries(spark, data_dir))


def institution_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the institution table, with one keyed row per institution name and location."""
    return tables.institution_table(read_entries(spark, data_dir))


def affiliation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the affiliation table, which links people to institutions."""
    return tables.affiliation_table(read_entries(spark, data_dir))


def specialization_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the specialization table, with one keyed row per person and specialty."""
    return tables.specialization_table(read_entries(spark, data_dir))


def contact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contact table, with one keyed row per person and email address."""
    return tables.contact_table(read_entries(spark, data_dir))


def credential_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the credential table, with one keyed row per person and credential string."""
    return tables.credential_table(read_entries(spark, data_dir))


def biography_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the biography table, with one keyed row per person, biography and disclosure."""
    return tables.biography_table(read_entries(spark, data_dir))


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast events to the stored schema and report the violation for any a load would reject."""
    columns = ["transaction_id", "therapeutic_area", "sponsor", "cme_name", "topic"]
    events = conform(event_table(spark, data_dir), EVENTS)
    return events.select(*columns, "year_text", "year", "cme_url", "violation")


def insert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the delivery's new events, quarantine rejected ones and return the stored table."""
    target = create_trial_target(spark, data_dir)
    with cached(
        conform(
            tables.build_events_with_position(read_entries(spark, data_dir)), EVENTS
        )
    ) as events:
        valid, rejected = split_valid_and_rejected(events)
        target.quarantine.add_refused_events(rejected)
        target.store.insert_absent(EVENTS, with_audit_times(valid, TRIAL_RUN_TIME))
    return target.store.read(EVENTS)


def upsert_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery's profiles and return the stored table."""
    return _upsert_and_read(spark, data_dir, schema.PROFILES)


def upsert_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery's person-to-event links and return the stored table."""
    return _upsert_and_read(spark, data_dir, schema.MEMBERSHIPS)


def upsert_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery's institutions and return the stored table, which all sources share."""
    return _upsert_and_read(spark, data_dir, schema.INSTITUTIONS)


def upsert_affiliations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery's person-to-institution links and return the stored table."""
    return _upsert_and_read(spark, data_dir, schema.AFFILIATIONS)


def append_specializations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append specializations and return the stored table. The append rejects existing keys."""
    store = create_trial_target(spark, data_dir).store
    batch = with_audit_times(specialization_table(spark, data_dir), TRIAL_RUN_TIME)
    store.append(schema.SPECIALIZATIONS, batch)
    return store.read(schema.SPECIALIZATIONS)


def load_workbook_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks into an empty store and report row and key counts per table."""
    target = create_trial_target(spark)
    outcomes = load_workbooks(
        workbooks_path(spark, data_dir), target, run_time=TRIAL_RUN_TIME
    )
    table_stats = compute_table_shapes(
        {table: target.store.read(table) for table in TABLES}
    )
    report = build_outcome_report(spark, outcomes).join(table_stats, "table_name")
    return report.select(
        "table_name",
        "built_rows",
        "refused_rows",
        "stored_rows",
        "distinct_keys",
        "status",
    )


def load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery into the existing tables and report the outcome for each table."""
    target = create_trial_target(spark, data_dir)
    outcomes = load_rows(
        read_raw_rows(spark, data_dir), target, run_time=TRIAL_RUN_TIME
    )
    return build_outcome_report(spark, outcomes).drop(*_REPORT_EXCLUDED_COLUMNS)


def load_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery on two consecutive days and return stored keys with audit timestamps."""
    raw = read_raw_rows(spark, data_dir)
    target = create_trial_target(spark)
    for run_time in (TRIAL_RUN_TIME, TRIAL_RUN_TIME + timedelta(days=1)):
        require_success(load_rows(raw, target, run_time=run_time))
    return target.store.inventory(*AUDIT_COLUMNS)


def load_configured_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the loads in ``load_configs`` and return how many of them produced each stored key."""
    raw = read_raw_rows(spark, data_dir)
    configs = read_table(spark, data_dir, "load_configs")
    outcomes, load_counts = series.load_folders(
        raw, configs, create_trial_target(spark), TRIAL_RUN_TIME
    )
    require_success(outcomes)
    return load_counts


def load_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill monthly loads and return each key with its retained value and audit timestamps."""
    target = create_trial_target(spark)
    require_success(series.backfill(read_raw_rows(spark, data_dir), target))
    return target.store.inventory(kept_value(), *AUDIT_COLUMNS)


def load_small_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one day's workbooks and return every stored row with its outcome for that load."""
    return _run_daily_load(
        spark, data_dir, create_trial_target(spark, data_dir), TRIAL_RUN_TIME
    )


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks and report the quarantined files, rows and events, with reasons."""
    target = create_trial_target(spark)
    path = workbooks_path(spark, data_dir)
    require_success(load_workbooks(path, target, run_time=TRIAL_RUN_TIME))
    return target.quarantine.report()


def _run_daily_load(
    spark: SparkSession, data_dir: str, target: Target, run_time: datetime
) -> DataFrame:
    path = workbooks_path(spark, data_dir, "delivery_files")
    require_success(
        load_workbooks(path, target, run_time=run_time, load_id=_DAILY_LOAD)
    )
    row_outcomes = {
        table: target.store.read_outcomes(table, _DAILY_LOAD) for table in TABLES
    }
    return build_key_listing(row_outcomes, "outcome", kept_value(), *AUDIT_COLUMNS)


def _upsert_and_read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    store = create_trial_target(spark, data_dir).store
    batch = tables.BUILDERS[table](read_entries(spark, data_dir))
    store.upsert(table, with_audit_times(batch, TRIAL_RUN_TIME))
    return store.read(table)
