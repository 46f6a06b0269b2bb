"""Read-only audits that compare stored tables with each other or with a delivery."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from rosterloom.functions.keys import event_key
from rosterloom.functions.text import sort_and_join, matching_condition_names
from rosterloom.operators.rows import union_all
from rosterloom.operators.skew import lookup
from rosterloom.plans.tables import BUILDERS, EVENT_CELLS, has_event_data
from rosterloom.schema import Table
from rosterloom.sinks.constraints import conform, split_valid_and_rejected
from rosterloom.workspace import run_concurrently


def get_distinct_event_descriptions(entries: DataFrame) -> DataFrame:
    """Return each distinct event description with its key, before deduplication by key."""
    descriptions = entries.filter(has_event_data()).select(
        *EVENT_CELLS, "therapeutic_area"
    )
    return descriptions.distinct().withColumn("transaction_id", event_key())


def load_preview(
    entries: DataFrame, stored_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Classify each key as new, same, different or stored-only, and list the changed columns."""
    return union_all(
        _diff_table(table, entries, df) for table, df in stored_tables.items()
    )


def _diff_table(table: Table, entries: DataFrame, stored_rows: DataFrame) -> DataFrame:
    def nest_values(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            col(table.key).alias("row_key"), struct(*table.values).alias(alias)
        )

    valid_rows, _ = split_valid_and_rejected(conform(BUILDERS[table](entries), table))
    new, old = col("built"), col("stored")
    changed_columns = matching_condition_names(
        **{name: ~new[name].eqNullSafe(old[name]) for name in table.values}
    )
    change_type = (
        when(old.isNull(), "new")
        .when(new.isNull(), "stored_only")
        .when(new == old, "same")
        .otherwise("different")
    )
    joined = nest_values(valid_rows, "built").join(
        nest_values(stored_rows, "stored"), "row_key", "full"
    )
    return joined.select(
        lit(table.name).alias("table_name"),
        "row_key",
        change_type.alias("change"),
        when(new != old, sort_and_join(changed_columns, ",")).alias("changed_columns"),
    )


def orphan_links(stored_tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Find non-null foreign keys with no parent row, such as those left by a partly failed load."""

    def find_orphans(relationship: tuple[Table, str, Table]) -> DataFrame:
        child, column, parent = relationship
        child_keys = (
            stored_tables[child]
            .select(child.key, col(column).alias("missing_key"))
            .dropna()
        )
        parent_keys = stored_tables[parent].select(col(parent.key).alias("missing_key"))
        return lookup(child_keys, parent_keys, ["missing_key"], "left_anti").select(
            lit(child.name).alias("child_table"),
            child.key,
            lit(column).alias("column_name"),
            "missing_key",
        )

    spark = next(iter(stored_tables.values())).sparkSession
    relationships = [
        (child, *foreign_key)
        for child in stored_tables
        for foreign_key in child.parents.items()
    ]
    return union_all(run_concurrently(spark, find_orphans, relationships))
