"""Readers for a data folder, which holds the built-in queries' tables as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterloom import files, schema
from rosterloom.schema import Table

# The names used in a data folder for the store tables populated by previous loads.
STORED_NAMES = {
    schema.EVENTS: "stored_events",
    schema.PROFILES: "stored_profiles",
    schema.INSTITUTIONS: "stored_institutions",
    schema.MEMBERSHIPS: "stored_memberships",
    schema.AFFILIATIONS: "stored_affiliations",
    schema.CONTACTS: "stored_contacts",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def workbooks_path(
    spark: SparkSession, data_dir: str, name: str = "workbook_files"
) -> str:
    """Return the packed workbook table's path if it exists, else the folder of individual files."""
    packed_paths = files.matching(spark, data_dir, f"{name}.parquet")
    return packed_paths[0] if packed_paths else data_dir


def read_table(
    spark: SparkSession, data_dir: str, name: str, ddl: str | None = None
) -> DataFrame:
    """Read the named table with the given DDL schema, or infer the schema if none is given."""
    reader = spark.read.schema(ddl) if ddl else spark.read
    return reader.parquet(files.literal(table_path(data_dir, name)))


def read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw input from ``roster_rows``. Columns missing from its files are null."""
    return read_table(spark, data_dir, "roster_rows", schema.RAW_SCHEMA)


def read_stored(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table populated by previous loads."""
    return read_table(spark, data_dir, STORED_NAMES[table], table.schema)


def read_stored_tables(spark: SparkSession, data_dir: str) -> dict[Table, DataFrame]:
    """Read all tables populated by previous loads."""
    return {table: read_stored(spark, data_dir, table) for table in STORED_NAMES}
