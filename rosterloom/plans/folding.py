"""Compute the final state of each key after a sequence of loads, in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnull, struct

from rosterloom.operators.digests import get_id_columns, pack, unpack
from rosterloom.schema import Table

# Per key: the first load containing it, the load whose row is retained, and how many contain it.
LOAD_COLUMNS = ("first_load", "writing_load", "load_count")


def merge_loads(
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    load_column: str,
    order_by: Sequence[str] = (),
    coalesce_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the row that ``table`` retains for each key, with ``LOAD_COLUMNS`` added.

    This is the first row by ``order_by`` in the key's latest load, or in its earliest load for an
    insert-only table. Each of ``coalesce_columns`` instead takes its first non-null value in that
    load. ``load_column`` must be numeric. IDs are packed for the shuffle. Only ``load_count`` needs
    a second shuffle, which Spark optimizes away if that column is unused.
    """
    load_number = col(load_column)
    id_columns = get_id_columns(df)
    load_order = (
        [load_number] if table.insert_only else [load_number.isNull(), -load_number]
    )
    value_columns = [
        name
        for name in df.columns
        if name not in (*keys, load_column, *order_by, *coalesce_columns)
    ]

    def first_by_load_order(*fields: Column | str) -> Column:
        return F.min(struct(*load_order, *fields))

    grouped = pack(df, id_columns).groupBy(*keys)
    aggregated = grouped.agg(
        first_by_load_order(
            *order_by, *value_columns, load_number.alias("writing_load")
        ).alias("_row"),
        *(
            first_by_load_order(isnull(name), *order_by, name)[name].alias(name)
            for name in coalesce_columns
        ),
        F.min(load_column).alias("first_load"),
        count_distinct(load_column).alias("load_count"),
    )
    merged = aggregated.select(
        "*", *(f"_row.{name}" for name in (*value_columns, "writing_load"))
    )
    return unpack(merged.drop("_row"), id_columns)
