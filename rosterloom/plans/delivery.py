"""Helpers for reading a data folder's delivery and creating temporary targets for trial loads."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from rosterloom.plans.load import Target
from rosterloom.plans.staging import roster_entries
from rosterloom.plans.tables import BUILDERS, event_table, select_role_entries
from rosterloom.schema import Table
from rosterloom.sinks.parquet import ParquetStore
from rosterloom.sources.dataset import STORED_NAMES, read_raw_rows, table_path
from rosterloom.workspace import new_scratch_path

# Trial loads use a fixed run time, so that the results of two trials can be compared.
TRIAL_RUN_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


def read_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery in ``data_dir`` as roster entries, using the default settings."""
    return roster_entries(read_raw_rows(spark, data_dir))


def build_delivery_tables(
    spark: SparkSession, data_dir: str, *tables: Table
) -> list[DataFrame]:
    """Build the given tables from the delivery in ``data_dir``."""
    entries = read_entries(spark, data_dir)
    return [BUILDERS[table](entries) for table in tables]


def read_memberships_and_events(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the delivery's memberships (including duplicates) and its events.

    Skipping deduplication saves a shuffle in jobs that aggregate memberships by person and event.
    """
    entries = read_entries(spark, data_dir)
    return select_role_entries(entries), event_table(entries)


def kept_value() -> Column:
    """Coalesce the columns that can conflict between loads. Each of the nine tables has at most one."""
    return coalesce("cme_url", "source_url", "affiliation").alias("kept_value")


def get_stored_paths(data_dir: str) -> dict[Table, str]:
    """Return the path in ``data_dir`` of each table populated by earlier loads."""
    return {table: table_path(data_dir, name) for table, name in STORED_NAMES.items()}


def create_trial_target(spark: SparkSession, data_dir: str | None = None) -> Target:
    """Create a target in the shared scratch folder, empty or seeded with the tables in ``data_dir``."""
    trial_dir = new_scratch_path(spark, "trial")
    initial_paths = get_stored_paths(data_dir) if data_dir else None
    return Target.at(
        spark, trial_dir, ParquetStore(spark, f"{trial_dir}/tables", initial_paths)
    )
