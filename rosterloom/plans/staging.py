"""Stage raw sheet rows and identify the person in each row.

``stage_rows`` followed by ``identify_people`` produces the staged table that curators review.
Loads and reports use ``roster_entries`` instead, which does not deduplicate. Each table keeps the
first row per key, so duplicates cannot affect the result. Skipping deduplication avoids the only
shuffle of all columns and lets each builder read just the columns it needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, coalesce, col, explode, lit, unhex

from rosterloom.functions.keys import fingerprint, person_key
from rosterloom.functions.text import normalize_integer_text, normalize_name, split_name
from rosterloom.operators.rows import normalize_text_columns, deduplicate_rows
from rosterloom.schema import (
    CELL_NAMES,
    CURATION_HEADERS,
    NAME_PARTS,
    POSITION_COLUMNS,
    STAGED_CELLS,
    STAGED_NAMES,
)


@dataclass(frozen=True)
class Settings:
    """The source name and therapeutic area of a delivery. Both are used to compute keys.

    Either may be a column of the raw rows, so a single pass can process multiple deliveries.
    """

    source_name: str | Column = "cme"
    therapeutic_area: str | Column = "oncology"


DEFAULT_SETTINGS = Settings()


def map_headers(raw: DataFrame) -> DataFrame:
    """Rename data columns from their sheet headers or raw column names to their staged names."""
    staged_names = STAGED_NAMES | {
        CELL_NAMES[header]: staged_name for header, staged_name in STAGED_NAMES.items()
    }
    return raw.toDF(*(staged_names.get(name, name) for name in raw.columns))


def drop_curation_columns(raw: DataFrame) -> DataFrame:
    """Drop any curation metadata columns that are present."""
    return raw.drop(
        *CURATION_HEADERS, *(CELL_NAMES[header] for header in CURATION_HEADERS)
    )


def conform_cells(raw: DataFrame) -> DataFrame:
    """Rename the 19 staged columns, cast them to strings and drop only the curation columns."""
    return normalize_text_columns(map_headers(drop_curation_columns(raw)), STAGED_CELLS)


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop conformed rows in which every staged column is null."""
    # Use explode instead of a filter: Catalyst's constraint propagation expands a predicate for
    # every combination of downstream aliases, which for 19 columns takes longer than the job.
    repeat_count = coalesce(*STAGED_CELLS).isNotNull().cast("int")
    return df.withColumn("_copy", explode(array_repeat(lit(0), repeat_count))).drop(
        "_copy"
    )


def stage_rows(raw: DataFrame) -> DataFrame:
    """Conform and deduplicate non-blank rows, keeping the position of each first occurrence."""
    non_blank = drop_blank_rows(conform_cells(raw))
    return deduplicate_rows(
        non_blank.select(*POSITION_COLUMNS, *STAGED_CELLS), POSITION_COLUMNS
    )


def nameless_rows(raw: DataFrame) -> DataFrame:
    """Return the conformed, non-blank rows that have no person name."""
    return drop_blank_rows(conform_cells(raw).filter(col("hcp_full_name").isNull()))


@cache
def _cleaned_identity_columns() -> dict[str, Column]:
    integer_columns = {
        name: normalize_integer_text(name) for name in ("dedup_id", "year")
    }
    return integer_columns | dict(
        zip(NAME_PARTS, map(normalize_name, split_name("hcp_full_name")))
    )


def identify_people(df: DataFrame, source_name: str | Column) -> DataFrame:
    """Keep conformed rows with a name and add cleaned name parts, ``source`` and ``source_id``."""
    return (
        df.dropna(subset="hcp_full_name")
        .withColumns(_cleaned_identity_columns())
        .withColumns({"source": lit(source_name), "source_id": person_key()})
    )


def roster_entries(raw: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return the raw rows that have a name, with a person ID and the delivery's settings added.

    This needs no shuffle and also supports streaming DataFrames. Two rows share a
    ``row_fingerprint`` exactly when staging would deduplicate them. It is only computed if selected.
    """
    metadata_columns = {
        "row_fingerprint": fingerprint(*STAGED_CELLS),
        "therapeutic_area": lit(settings.therapeutic_area),
    }
    # Filter before casting so the predicate can be pushed down to the scan.
    named_rows = map_headers(raw).filter(col("hcp_full_name").isNotNull())
    return identify_people(
        conform_cells(named_rows).withColumns(metadata_columns), settings.source_name
    )


def deduplicate_entries(
    entries: DataFrame, columns: Sequence[Column | str], with_position: bool = False
) -> DataFrame:
    """Select ``columns`` with one row per distinct staged row, for jobs that count rows.

    Deduplicating by fingerprint keeps long text columns out of the shuffle.
    """
    projection = [unhex("row_fingerprint").alias("_row"), *columns]
    if with_position:
        return deduplicate_rows(
            entries.select(*POSITION_COLUMNS, *projection), POSITION_COLUMNS
        ).drop("_row")
    return entries.select(*projection).distinct().drop("_row")
