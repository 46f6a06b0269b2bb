"""Row digests and table checksums to verify that maintenance or copying changed no values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    lit,
    sha2,
    substring,
)

from rosterloom.operators.rows import union_all
from rosterloom.schema import Table

# This many hex digits always fit in a signed 64-bit integer without overflow.
_CHECKSUM_DIGITS = 15


def row_digest(table: Table) -> Column:
    """Return the SHA-256 of the key and value columns in name order, excluding audit timestamps."""
    column_names = sorted([table.key, *table.values])
    string_values = (
        coalesce(col(name).cast("string"), lit("<null>")) for name in column_names
    )
    return sha2(concat_ws("|", *string_values), 256)


def compute_table_checksums(tables: Mapping[Table, DataFrame]) -> DataFrame:
    """Compute each table's ``row_count``, ``last_updated_at`` and order-independent ``checksum``."""

    def summarize_table(table: Table, df: DataFrame) -> DataFrame:
        row_hash = conv(substring(row_digest(table), 1, _CHECKSUM_DIGITS), 16, 10).cast(
            "bigint"
        )
        return df.agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            F.max("updated_at").alias("last_updated_at"),
            coalesce(bit_xor(row_hash), lit(0)).alias("checksum"),
        )

    return union_all(summarize_table(table, df) for table, df in tables.items())
