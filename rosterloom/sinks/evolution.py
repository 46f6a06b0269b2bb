"""Schema evolution rules: a batch may add or omit columns, but may not change their types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rosterloom.schema import AUDIT_COLUMNS, Table

# Maps each type to those that upcast to it losslessly. An all-null (void) column fits any type.
_NARROWER_TYPES = {
    "bigint": ("int", "smallint", "tinyint"),
    "int": ("smallint", "tinyint"),
    "double": ("float",),
}


class SchemaError(ValueError):
    """Raised when an entire batch is rejected because its schema is incompatible with the table."""


def align_batch_schema(
    table: Table, columns: Mapping[str, str], batch_df: DataFrame
) -> DataFrame:
    """Select the table's ``columns`` present in the batch and cast them to their stored types.

    The batch must include the key, the required columns and the audit timestamps.
    """
    dtypes = {name.lower(): dtype for name, dtype in batch_df.dtypes}
    batch_types = {
        name: dtypes[name.lower()] for name in columns if name.lower() in dtypes
    }
    required = (table.key, *table.required, *AUDIT_COLUMNS)
    if missing := [
        name for name in columns if name in required and name not in batch_types
    ]:
        raise SchemaError(f"{table.name}: the batch lacks {', '.join(missing)}")
    require_same_types(table, columns, batch_types)
    return batch_df.selectExpr(
        *(f"CAST({name} AS {columns[name]}) AS {name}" for name in batch_types)
    )


def require_same_types(
    table: Table, stored_types: Mapping[str, str], batch_types: Mapping[str, str]
) -> None:
    """Raise ``SchemaError`` unless each batch type matches or safely upcasts to its stored type."""
    mismatches = [
        f"column {name} is stored as {dtype}, but the batch has {batch_types[name]}"
        for name, dtype in stored_types.items()
        if batch_types.get(name, dtype)
        not in (dtype, "void", *_NARROWER_TYPES.get(dtype, ()))
    ]
    if mismatches:
        raise SchemaError(f"{table.name}: {'; '.join(mismatches)}")
