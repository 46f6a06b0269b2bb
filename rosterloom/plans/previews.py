"""Previews of individual load steps, applied to the whole delivery in a data folder.

Most previews show an input cell next to its transformed value, along with the row's position in
its sheet. They help curators trace how a row was transformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, posexplode, when

from rosterloom.functions import keys, text
from rosterloom.operators import rows
from rosterloom.operators.skew import lookup
from rosterloom.plans import staging, tables
from rosterloom.plans.delivery import TRIAL_RUN_TIME, read_entries
from rosterloom.schema import (
    NAME_PARTS,
    LOCATION_COLUMNS,
    POSITION_COLUMNS,
    PROFILE_ID,
    RAW_CELLS,
)
from rosterloom.sinks.constraints import with_audit_times
from rosterloom.sources.dataset import read_raw_rows


def map_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename raw columns to their staging names."""
    return staging.map_headers(read_raw_rows(spark, data_dir))


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the curation metadata columns from the raw rows."""
    return staging.drop_curation_columns(read_raw_rows(spark, data_dir))


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all missing values in the raw rows to null."""
    return rows.normalize_text_columns(read_raw_rows(spark, data_dir), RAW_CELLS)


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows in which every loaded cell is empty. Duplicates are kept."""
    return staging.drop_blank_rows(_read_conformed_cells(spark, data_dir))


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns used to build events, with their values as entered."""
    return _preview_expressions(spark, data_dir, *tables.EVENT_CELLS)


def require_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that have all required membership fields: name, role and event."""
    role_entries = tables.select_role_entries(read_entries(spark, data_dir))
    return role_entries.select(
        *POSITION_COLUMNS, "hcp_full_name", "designation", "member_of"
    )


def tag_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and therapeutic area assigned to each named row."""
    return read_entries(spark, data_dir).select(
        *POSITION_COLUMNS, "source", "therapeutic_area"
    )


def audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the institution table with audit timestamps, as a load passes it to the store."""
    return with_audit_times(
        tables.institution_table(read_entries(spark, data_dir)), TRIAL_RUN_TIME
    )


def split_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each full name with its first, middle and last name tokens."""
    parts = dict(zip(NAME_PARTS, text.split_name("hcp_full_name")))
    return _preview_expressions(spark, data_dir, "hcp_full_name", **parts)


def normalize_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each full name with the normalized first, middle and last name used in its person ID."""
    parts = dict(
        zip(NAME_PARTS, map(text.normalize_name, text.split_name("hcp_full_name")))
    )
    return _preview_expressions(spark, data_dir, "hcp_full_name", **parts)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's location and credential, lowercased and trimmed."""
    columns = (*LOCATION_COLUMNS, "credential")
    return _preview_expressions(
        spark, data_dir, **{name: text.normalize_text(name) for name in columns}
    )


def year_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year with the normalized string used in keys."""
    return _preview_expressions(
        spark, data_dir, "year", year_text=text.normalize_integer_text("year")
    )


def split_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specialty list with its item count and its items joined by "|"."""
    items = text.split_list("specialization")
    expressions = {"item_count": array_size(items), "items": array_join(items, "|")}
    return _preview_expressions(spark, data_dir, "specialization", **expressions)


def explode_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each specialty list into one row per item, numbered from 0."""
    items = posexplode(text.split_list("specialization")).alias("item_no", "item")
    return _read_conformed_cells(spark, data_dir).select(*POSITION_COLUMNS, items)


def strip_conjunction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each specialty list item before and after stripping a dangling "and"."""
    items = explode_list(spark, data_dir)
    return items.withColumn("specialization", text.strip_conjunction("item"))


def key_part_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four strings that are hashed into each named row's person ID."""
    parts = (part.alias(name) for name, part in keys.person_key_parts().items())
    return read_entries(spark, data_dir).select(*POSITION_COLUMNS, *parts)


def content_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person, profile, event and institution keys of each named row."""
    return read_entries(spark, data_dir).select(
        *POSITION_COLUMNS,
        "source_id",
        keys.profile_key().alias(PROFILE_ID),
        when(tables.has_event_data(), keys.event_key()).alias("member_of"),
        keys.institution_key().alias("affiliation_id"),
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct affiliation and location as entered, with its first row's position."""
    return rows.deduplicate_rows(
        _preview_expressions(spark, data_dir, "affiliation", *LOCATION_COLUMNS),
        POSITION_COLUMNS,
    )


def first_row_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, institution and email from each person's first row, including nulls."""
    columns = ["source_id", "hcp_full_name", "affiliation", "contact"]
    entries = read_entries(spark, data_dir).select(*POSITION_COLUMNS, *columns)
    return rows.first_row_per_key(entries, ["source_id"], POSITION_COLUMNS)


def first_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's first non-null institution, email and URL, possibly from different rows."""
    columns = ["affiliation", "contact", "source_url"]
    by_person = read_entries(spark, data_dir).groupBy("source_id")
    return by_person.agg(
        *(rows.first_non_null(name, POSITION_COLUMNS).alias(name) for name in columns)
    )


def lookup_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each named row to its profile and return the profile's retained source URL."""
    profiles = tables.profile_table(read_entries(spark, data_dir))
    lookup_df = profiles.select(col("transaction_id").alias(PROFILE_ID), "source_url")
    return _join_parent(spark, data_dir, lookup_df, "left")


def lookup_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained event name and URL for each named row that has an event."""
    events = tables.event_table(read_entries(spark, data_dir))
    columns = ["therapeutic_area", "cme_name", "cme_url"]
    lookup_df = events.select(col("transaction_id").alias("member_of"), *columns)
    return _join_parent(spark, data_dir, lookup_df, "inner")


def lookup_affiliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained spelling of each named row's institution, or null if it has none."""
    institutions = tables.institution_table(read_entries(spark, data_dir))
    lookup_df = institutions.select("affiliation_id", "reference", "affiliation")
    return _join_parent(spark, data_dir, lookup_df, "left")


def _read_conformed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.conform_cells(read_raw_rows(spark, data_dir)).drop("modified_at")


def _preview_expressions(
    spark: SparkSession, data_dir: str, *cells: str, **expressions: Column
) -> DataFrame:
    derived_columns = (
        expression.alias(name) for name, expression in expressions.items()
    )
    return _read_conformed_cells(spark, data_dir).select(
        *POSITION_COLUMNS, *cells, *derived_columns
    )


def _join_parent(
    spark: SparkSession, data_dir: str, parent_df: DataFrame, how: str
) -> DataFrame:
    join_key = parent_df.columns[0]
    child_df = content_key(spark, data_dir).select(*POSITION_COLUMNS, join_key)
    return lookup(child_df, parent_df, [join_key], how).select(
        *POSITION_COLUMNS, *parent_df.columns
    )
