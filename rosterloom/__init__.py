"""Spark ETL and reporting that normalizes manually entered faculty rosters into nine tables."""

from rosterloom.plans.load import Target, load_rows, load_workbooks
from rosterloom.plans.series import backfill, load_folders
from rosterloom.plans.staging import Settings, roster_entries
from rosterloom.plans.tables import build_tables
from rosterloom.sinks.parquet import ParquetStore

__all__ = [
    "ParquetStore",
    "Settings",
    "Target",
    "backfill",
    "build_tables",
    "load_folders",
    "load_rows",
    "load_workbooks",
    "roster_entries",
]
