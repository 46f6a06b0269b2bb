"""Audits of content keys: cardinality, collisions and values dropped by deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    inline,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from rosterloom.functions import keys
from rosterloom.functions.text import normalize_text
from rosterloom.functions.validity import valid_npi
from rosterloom.operators.rows import union_all
from rosterloom.operators.skew import lookup, with_group_aggregates
from rosterloom.plans.staging import deduplicate_entries
from rosterloom.plans.tables import EVENT_CELLS, build_tables, has_event_data
from rosterloom.schema import (
    NAME_PARTS,
    LOCATION_COLUMNS,
    POSITION_COLUMNS,
    STAGED_CELLS,
    Table,
)
from rosterloom.workspace import materialize

_KEYED_COLUMNS = (
    "source_id",
    "therapeutic_area",
    *EVENT_CELLS,
    "affiliation",
    *LOCATION_COLUMNS,
)


def compute_table_shapes(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Return each table's ``row_count``, ``column_count`` and exact number of ``distinct_keys``."""
    return union_all(
        _compute_shape(table.name, df, table.key, len(df.columns))
        for table, df in tables.items()
    )


def key_audit(entries: DataFrame) -> DataFrame:
    """Return the shapes of the staged table (keyed by person) and the nine tables built from it."""
    staged_columns = [*STAGED_CELLS, *NAME_PARTS, "source", "source_id"]
    person_ids = deduplicate_entries(entries, ["source_id"])
    staged_shape = _compute_shape(
        "staged", person_ids, "source_id", len(staged_columns)
    )
    return staged_shape.unionByName(compute_table_shapes(build_tables(entries)))


def _compute_shape(
    table_name: str, df: DataFrame, key_column: str, column_count: int
) -> DataFrame:
    return df.agg(
        lit(table_name).alias("table_name"),
        count("*").alias("row_count"),
        lit(column_count).alias("column_count"),
        count_distinct(key_column).alias("distinct_keys"),
    )


def key_collisions(entries: DataFrame) -> DataFrame:
    """Find keys generated by more than one distinct list of key parts.

    Parts are hashed without a separator and nulls as placeholder strings, so "Ann A Lee" collides
    with "An Na Lee", and a city entered as "none" collides with a null city.
    """

    def key_struct(key_kind: str, key: Column, parts: Sequence[Column | str]) -> Column:
        return struct(
            lit(key_kind).alias("key_kind"),
            key.alias("row_key"),
            array(*parts).alias("parts"),
        )

    event_parts = [lower("sponsor"), lower("cme_name"), lower("topic"), "year"]
    institution_parts = [lower("affiliation"), *map(normalize_text, LOCATION_COLUMNS)]
    key_structs = array(
        key_struct("person", col("source_id"), [*NAME_PARTS, lower("dedup_id")]),
        key_struct("event", when(has_event_data(), keys.event_key()), event_parts),
        key_struct("institution", keys.institution_key(), institution_parts),
    )
    variants = (
        deduplicate_entries(entries, [*_KEYED_COLUMNS, *NAME_PARTS, "dedup_id"])
        .select(inline(key_structs))
        .dropna(subset="row_key")
        .groupBy("key_kind", "row_key", "parts")
        .count()
    )
    return (
        variants.groupBy("key_kind", "row_key")
        .agg(count("*").alias("variant_count"), F.sum("count").alias("row_count"))
        .filter(col("variant_count") > 1)
    )


def discarded_values(entries: DataFrame) -> DataFrame:
    """Find event URLs, profile URLs and institution spellings dropped for an earlier value."""

    def candidate_struct(column: str, key: Column) -> Column:
        return struct(
            lit(column).alias("column_name"),
            key.alias("row_key"),
            col(column).alias("discarded_value"),
        )

    # An event keeps its first URL even if it is null; a profile keeps its first non-null URL.
    candidates = array(
        candidate_struct("cme_url", when(has_event_data(), keys.event_key())),
        candidate_struct(
            "source_url", when(col("source_url").isNotNull(), keys.profile_key())
        ),
        candidate_struct("affiliation", keys.institution_key()),
    )
    group_keys = ["row_key", "column_name"]
    value_stats = materialize(
        deduplicate_entries(
            entries, [*_KEYED_COLUMNS, "source", "source_url"], with_position=True
        )
        .select(*POSITION_COLUMNS, inline(candidates))
        .dropna(subset="row_key")
        .groupBy(*group_keys, "discarded_value")
        .agg(
            count("*").alias("row_count"),
            F.min(struct(*POSITION_COLUMNS)).alias("first_seen"),
        )
    )
    conflicts = (
        value_stats.groupBy(*group_keys)
        .agg(
            min_by("discarded_value", "first_seen").alias("kept_value"),
            count("*").alias("value_count"),
        )
        .filter(col("value_count") > 1)
    )
    return (
        lookup(
            value_stats.drop("first_seen").dropna(subset="discarded_value"),
            conflicts,
            group_keys,
        )
        .filter(~col("discarded_value").eqNullSafe(col("kept_value")))
        .select("column_name", "row_key", "discarded_value", "kept_value", "row_count")
    )


def namesake_conflicts(entries: DataFrame) -> DataFrame:
    """Find person IDs with multiple valid NPIs and return each NPI with an example row."""
    example_columns = [*POSITION_COLUMNS, "hcp_full_name", "affiliation"]
    columns = ["source_id", "npi", "hcp_full_name", "affiliation"]
    person_npis = materialize(
        deduplicate_entries(entries.dropna(subset="npi"), columns, with_position=True)
        .groupBy("source_id", valid_npi("npi").alias("npi"))
        .agg(
            count("*").alias("row_count"),
            F.min(struct(*example_columns)).alias("example"),
        )
    ).dropna(subset="npi")
    return (
        with_group_aggregates(person_npis, ["source_id"], count("*").alias("npi_count"))
        .filter(col("npi_count") > 1)
        .select("source_id", "npi", "row_count", "npi_count", "example.*")
    )
