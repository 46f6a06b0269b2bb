"""Entry points that run each data quality audit on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterloom.plans.delivery import TRIAL_RUN_TIME, read_entries
from rosterloom.quality import inputs, keys, provenance, stored
from rosterloom.schema import EVENTS
from rosterloom.sinks.constraints import find_violations, with_audit_times
from rosterloom.sources.dataset import (
    STORED_NAMES,
    read_raw_rows,
    read_stored,
    read_stored_tables,
    workbooks_path,
)
from rosterloom.sources.workbooks import UnpackedSheets, read_files


def workbook_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unreadable workbooks and header drift."""
    workbook_files = read_files(spark, workbooks_path(spark, data_dir))
    return inputs.audit_workbook_headers(UnpackedSheets.unpack(workbook_files))


def typed_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivery's date, time, boolean, error and escaped cells as a load parses them."""
    path = workbooks_path(spark, data_dir, "delivery_files")
    return UnpackedSheets.unpack(read_files(spark, path)).typed_cells


def file_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blank, duplicate, missing-name and accepted rows in each file."""
    return inputs.file_row_accounting(read_raw_rows(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cleanliness and cardinality of each raw column."""
    return inputs.column_profile(read_raw_rows(spark, data_dir))


def invalid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find malformed NPIs, emails and years for curators to correct."""
    return inputs.invalid_cells(read_raw_rows(spark, data_dir))


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns and distinct keys of the staged table and the nine output tables."""
    return keys.key_audit(read_entries(spark, data_dir))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people, events and institutions that share a key despite having different key parts."""
    return keys.key_collisions(read_entries(spark, data_dir))


def discarded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs and spellings dropped because deduplication keeps the first value per key."""
    return keys.discarded_values(read_entries(spark, data_dir))


def namesake_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person IDs that have multiple NPIs and so probably merge different people."""
    return keys.namesake_conflicts(read_entries(spark, data_dir))


def row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each row of the nine tables to its source files, showing which rows have only one."""
    return provenance.build_row_lineage(read_entries(spark, data_dir))


def key_migration_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map legacy keys to current keys wherever they differ."""
    return provenance.build_key_migration_map(read_raw_rows(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys for which ``Store.append`` would reject the sheets' event descriptions."""
    event_descriptions = stored.get_distinct_event_descriptions(
        read_entries(spark, data_dir)
    )
    batch = with_audit_times(event_descriptions, TRIAL_RUN_TIME)
    stored_events = read_stored(spark, data_dir, EVENTS)
    return find_violations(batch, EVENTS.without_length_limits(), stored_events)


def load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the delivery against the store to find new, changed, unchanged and stored-only rows."""
    return stored.load_preview(
        read_entries(spark, data_dir), read_stored_tables(spark, data_dir)
    )


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored foreign keys that reference a missing event, person or institution."""
    folder_names = {table.name: name for table, name in STORED_NAMES.items()}
    orphans = stored.orphan_links(read_stored_tables(spark, data_dir))
    return orphans.replace(folder_names, subset="child_table")
