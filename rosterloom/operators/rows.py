"""Null handling, unions and order-aware deduplication.

First rows are selected with aggregates rather than window functions. Partial aggregation reduces
each task's rows before the shuffle, so a heavily skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import NumericType, StringType

from rosterloom.functions.text import format_whole_number


def normalize_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert ``columns`` to nullable strings, representing every missing value as null.

    Missing columns are added, numbers are formatted as digits, and NaN and empty strings become null.
    """
    types = {field.name: field.dataType for field in df.schema}

    def cast_to_string(name: str) -> Column:
        if isinstance(types.get(name), NumericType):
            return format_whole_number(col(name))
        return (col(name) if name in types else lit(None)).cast("string")

    converted = {
        name: cast_to_string(name)
        for name in columns
        if types.get(name) != StringType()
    }
    return df.withColumns(converted).replace("", None, list(columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def deduplicate_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on all columns except ``order_by``, keeping the first occurrence."""
    value_columns = [name for name in df.columns if name not in order_by]
    first_rows = df.groupBy(*value_columns).agg(
        F.min(struct(*order_by)).alias("_first")
    )
    return first_rows.select("_first.*", *value_columns)


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep_order: bool = False,
) -> DataFrame:
    """Return the first row per key, dropping the ``order_by`` columns unless ``keep_order`` is set."""
    output_columns = [name for name in df.columns if keep_order or name not in order_by]
    value_columns = [name for name in output_columns if name not in (*keys, *order_by)]
    first_rows = df.groupBy(*keys).agg(
        F.min(struct(*order_by, *value_columns)).alias("_first")
    )
    return first_rows.select(
        *(name if name in keys else f"_first.{name}" for name in output_columns)
    )


def first_non_null(column: str, order_by: Sequence[Column | str]) -> Column:
    """Build an aggregate that returns the first non-null ``column`` value, or null if none exists."""
    candidate = when(col(column).isNotNull(), struct(*order_by, column))
    return F.min(candidate)[column]
