"""Data quality audits of input files and raw rows, to run before a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    length,
    lit,
    struct,
    unhex,
    when,
)

from rosterloom.functions.keys import fingerprint
from rosterloom.functions.text import normalize_integer_text, sort_and_join, strip
from rosterloom.functions.validity import is_email, valid_npi, parse_year
from rosterloom.operators.rows import normalize_text_columns
from rosterloom.plans.staging import conform_cells, drop_blank_rows
from rosterloom.schema import CELL_NAMES, POSITION_COLUMNS, RAW_CELLS, STAGED_CELLS
from rosterloom.sources.workbooks import UnpackedSheets


def audit_workbook_headers(sheets: UnpackedSheets) -> DataFrame:
    """Report each file's sheet and row counts and any missing or unknown headers."""
    expected_headers = lit(list(CELL_NAMES))
    is_readable = col("error").isNull()
    row_counts = sheets.rows.groupBy("file_path").count()
    return sheets.layouts.join(row_counts, "file_path", "left").select(
        "file_path",
        is_readable.alias("readable"),
        "sheet_count",
        when(is_readable, coalesce("count", lit(0))).alias("data_rows"),
        sort_and_join(array_except(expected_headers, "headers")).alias(
            "missing_headers"
        ),
        sort_and_join(array_except("headers", expected_headers)).alias(
            "unknown_headers"
        ),
    )


def file_row_accounting(raw: DataFrame) -> DataFrame:
    """Count each file's rows by staging outcome: blank, duplicate, missing a name or accepted.

    Rows are not joined back to their first occurrence, because heavily duplicated rows would skew
    the join. Instead, each distinct row is attributed to the first file that contains it, and a
    file's remaining non-blank rows are counted as duplicates of rows in other files.
    """
    conformed = conform_cells(raw)
    row_counts = conformed.groupBy("file_path").agg(
        count("*").alias("total_rows"),
        count_if(coalesce(*STAGED_CELLS).isNull()).alias("blank_rows"),
    )
    first_occurrences = (
        drop_blank_rows(conformed)
        .groupBy(
            unhex(fingerprint(*STAGED_CELLS)).alias("content"),
            col("hcp_full_name").isNull().alias("nameless"),
            "file_path",
        )
        .agg(count("*").alias("copies"))
        .groupBy("content", "nameless")
        .agg(F.min(struct("file_path", "copies")).alias("first"))
    )
    attributed_counts = first_occurrences.groupBy("first.file_path").agg(
        F.sum(col("first.copies") - 1).alias("repeated_in_file"),
        count_if("nameless").alias("nameless_rows"),
        count_if(~col("nameless")).alias("accepted_rows"),
        F.sum("first.copies").alias("own_rows"),
    )
    cross_file_duplicates = col("total_rows") - col("blank_rows") - col("own_rows")
    return (
        row_counts.join(attributed_counts, "file_path", "left")
        .fillna(0)
        .select(
            "file_path",
            "total_rows",
            "blank_rows",
            "repeated_in_file",
            cross_file_duplicates.alias("repeated_elsewhere"),
            "nameless_rows",
            "accepted_rows",
        )
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Compute exact statistics for each of the 23 raw columns in a single scan."""
    value, row_count = col("value"), col("count")
    value_counts = (
        normalize_text_columns(raw, RAW_CELLS)
        .unpivot([], list(RAW_CELLS), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .withColumn("core", strip(value))
    )
    column_stats = value_counts.groupBy("column_name").agg(
        F.sum(when(value.isNull(), row_count)).alias("missing_rows"),
        F.sum(when(col("core") == "", row_count)).alias("blank_rows"),
        F.sum(when((col("core") != "") & (col("core") != value), row_count)).alias(
            "padded_rows"
        ),
        count(value).alias("distinct_values"),
        F.max(length(value)).alias("max_length"),
        F.min(when(value.isNotNull(), struct(-row_count, value))).value.alias(
            "top_value"
        ),
        F.max(when(value.isNotNull(), row_count)).alias("top_rows"),
    )
    # Empty input produces no groups, but every column must still appear in the result.
    column_names = explode(lit(list(RAW_CELLS))).alias("column_name")
    all_columns = raw.sparkSession.range(1).select(column_names)
    count_columns = [
        "missing_rows",
        "blank_rows",
        "padded_rows",
        "distinct_values",
        "top_rows",
    ]
    return all_columns.join(column_stats, "column_name", "left").fillna(
        0, count_columns
    )


def invalid_cells(raw: DataFrame) -> DataFrame:
    """Return each malformed NPI, email and year, with its source position and who entered it."""
    malformed_conditions = {
        "npi": valid_npi("npi").isNull(),
        "email": ~is_email("email"),
        "year": parse_year(normalize_integer_text("year")).isNull(),
    }
    violations = [
        when(
            (col(name) != "") & is_malformed,
            struct(lit(name).alias("column_name"), col(name).alias("cell_value")),
        )
        for name, is_malformed in malformed_conditions.items()
    ]
    return raw.select(
        *POSITION_COLUMNS, inline(array_compact(array(*violations))), "completed_by"
    )
