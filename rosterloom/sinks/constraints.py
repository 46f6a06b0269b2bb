"""Validate table constraints in Spark, since Parquet does not enforce them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    make_date,
    size,
    struct,
    when,
)

from rosterloom.functions.text import sort_and_join, matching_condition_names
from rosterloom.functions.times import timestamp_literal
from rosterloom.functions.validity import parse_year
from rosterloom.schema import AUDIT_COLUMNS, Table


class ConstraintError(ValueError):
    """Raised when an entire batch is rejected. ``violations`` lists every constraint violation."""

    def __init__(self, message: str, violations: DataFrame) -> None:
        super().__init__(message)
        self.violations = violations


def with_audit_times(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Set ``created_at`` and ``updated_at`` to the load time, which defaults to now."""
    return df.withColumns(dict.fromkeys(AUDIT_COLUMNS, timestamp_literal(run_time)))


def add_audit_times_to_batches(
    batches: Mapping[Table, DataFrame], run_time: datetime | None = None
) -> dict[Table, DataFrame]:
    """Add the same audit timestamps to every batch in a load."""
    run_time = run_time or datetime.now(timezone.utc)
    return {table: with_audit_times(df, run_time) for table, df in batches.items()}


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Convert dates and flag type and length violations without truncating values or dropping rows.

    Date columns arrive as years and are stored as January 1 of that year, with the original text in
    ``<column>_text``. ``violation`` lists the constraints a row fails and is null for valid rows.
    """
    date_columns = [name for name, dtype in table.columns.items() if dtype == "date"]
    checks = _too_long(df, table)
    converted = {}
    for name in date_columns:
        year = parse_year(name)
        checks[f"bad_{name}"] = col(name).isNotNull() & year.isNull()
        converted |= {f"{name}_text": col(name), name: make_date(year, lit(1), lit(1))}
    return df.withColumns(
        converted
        | {"violation": sort_and_join(matching_condition_names(**checks), ",")}
    )


def split_valid_and_rejected(conformed_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split conformed rows into valid and rejected DataFrames."""
    return conformed_df.filter("violation IS NULL"), conformed_df.filter(
        "violation IS NOT NULL"
    )


def find_violations(
    batch_df: DataFrame, table: Table, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per key and violated constraint, with the key's row count in ``batch_rows``.

    If ``existing_df`` is given, keys already present in it also count as violations.
    """
    results_df = _evaluate_constraints(batch_df, table, existing_df)
    return results_df.select(
        table.key, explode("violations").alias("violation"), "batch_rows"
    )


def require_valid(
    batch_df: DataFrame, table: Table, existing_df: DataFrame | None = None
) -> int:
    """Return the batch's row count, or raise ``ConstraintError`` if any constraint is violated."""
    is_invalid = size("violations") > 0
    summary_df = _evaluate_constraints(batch_df, table, existing_df).agg(
        F.sum("batch_rows"),
        count_if(is_invalid),
        F.min(when(is_invalid, struct(table.key, "violations"))),
    )
    row_count, invalid_key_count, example = summary_df.first()
    if invalid_key_count:
        key, violations = example
        raise ConstraintError(
            f"{table.name}: {invalid_key_count} key(s) break a rule, such as {key}: {', '.join(violations)}",
            find_violations(batch_df, table, existing_df),
        )
    return row_count or 0


def _too_long(df: DataFrame, table: Table) -> dict[str, Column]:
    limits = {
        name: limit for name, limit in table.max_lengths.items() if name in df.columns
    }
    return {f"{name}_too_long": length(name) > limit for name, limit in limits.items()}


def _evaluate_constraints(
    batch_df: DataFrame, table: Table, existing_df: DataFrame | None
) -> DataFrame:
    row_checks = {f"null_{name}": col(name).isNull() for name in table.required}
    row_checks |= _too_long(batch_df, table)
    keys_df = batch_df.groupBy(table.key).agg(
        count("*").alias("batch_rows"),
        *(bool_or(is_violated).alias(name) for name, is_violated in row_checks.items()),
    )
    checks = {name: col(name) for name in row_checks}
    checks |= {
        "null_key": col(table.key).isNull(),
        "repeated_key": col("batch_rows") > 1,
    }
    if existing_df is not None:
        existing_keys_df = existing_df.select(table.key, lit(True).alias("key_exists"))
        keys_df = keys_df.join(existing_keys_df, table.key, "left")
        checks["key_exists"] = col("key_exists")
    return keys_df.select(
        table.key, "batch_rows", matching_condition_names(**checks).alias("violations")
    )
