"""The storage interface that loads use to read and write tables."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from enum import Enum, auto
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rosterloom.operators.rows import union_all
from rosterloom.operators.skew import hint_hash_join, get_shuffle_partitions
from rosterloom.schema import TABLES, Table
from rosterloom.sinks.constraints import require_valid
from rosterloom.sinks.evolution import align_batch_schema
from rosterloom.workspace import cached

# Target number of rows that one task sorts from each side when joining two key listings.
LISTED_ROWS_PER_TASK = 500_000


def build_key_listing(
    tables: Mapping[Table, DataFrame], *columns: Column | str
) -> DataFrame:
    """Union tables into ``table_name``, ``row_key`` and ``columns``. Missing columns are null."""
    combined_df = union_all(
        df.withColumns({"table_name": lit(table.name), "row_key": col(table.key)})
        for table, df in tables.items()
    )
    return combined_df.select("table_name", "row_key", *columns)


def join_listings(left_df: DataFrame, right_df: DataFrame, max_rows: int) -> DataFrame:
    """Left join two key listings on ``table_name`` and ``row_key``.

    A listing spans all tables, so it quickly outgrows a partition count tuned for a single table.
    The count therefore scales with ``max_rows``, the row count of the larger listing.
    """
    join_keys = ["table_name", "row_key"]
    num_partitions = math.ceil(max_rows / LISTED_ROWS_PER_TASK)
    if num_partitions > get_shuffle_partitions(left_df.sparkSession):
        left_df = left_df.repartition(num_partitions, *join_keys)
        right_df = right_df.repartition(num_partitions, *join_keys)
    return left_df.join(right_df, join_keys, "left")


class TableSummary(NamedTuple):
    """A table's row count and latest ``updated_at``, if any."""

    stored_rows: int
    last_updated_at: datetime | None


class WriteResult(NamedTuple):
    """The number of rows in a batch, and how many were inserted and updated."""

    batch_rows: int = 0
    inserted_rows: int = 0
    updated_rows: int = 0


class OnConflict(Enum):
    """How a write handles keys that already exist in the table."""

    REFUSE = auto()
    SKIP = auto()
    UPDATE = auto()


@dataclass(frozen=True)
class Batch:
    """Rows that satisfy their table's constraints, along with their write options."""

    rows: DataFrame
    row_count: int
    known_keys: OnConflict
    load_id: str | None

    @property
    def columns(self) -> dict[str, str]:
        return dict(self.rows.dtypes)


class Store(ABC):
    """Base class for stores of tables with primary keys.

    Writes match batch columns to the table by name. If the batch lacks a column, existing rows keep
    their value and new rows get null. Writes are atomic: an invalid batch is rejected before
    anything is written, with ``SchemaError`` if it would change a column's type and with
    ``ConstraintError`` if it violates a table constraint. Writes never delete rows.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table's current rows."""

    @abstractmethod
    def summary(self, table: Table) -> TableSummary:
        """Return the table statistics that a load reports, without fetching the rows."""

    def columns(self, table: Table) -> Mapping[str, str]:
        """Return the names and types of the columns that ``read`` produces."""
        return table.columns

    def lookup(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, a one-column DataFrame that is evaluated repeatedly."""
        hinted_keys = hint_hash_join(keys.toDF(table.key), keys.count())
        return self.read(table).join(hinted_keys, table.key, "left_semi")

    def inventory(self, *columns: Column | str) -> DataFrame:
        """Return ``table_name``, ``row_key`` and ``columns`` for every row in all nine tables."""
        return build_key_listing(
            {table: self.read(table) for table in TABLES}, *columns
        )

    def append(self, table: Table, batch: DataFrame) -> int:
        """Insert the batch and return its row count. Reject it if any key already exists."""
        return self._write(table, batch, OnConflict.REFUSE).batch_rows

    def insert_absent(self, table: Table, batch: DataFrame) -> int:
        """Insert rows with new keys, skip existing keys, and return the batch's row count."""
        return self._write(table, batch, OnConflict.SKIP).batch_rows

    def upsert(self, table: Table, batch: DataFrame) -> int:
        """Upsert the batch and return its row count. Existing rows keep their ``created_at``."""
        return self._write(table, batch, OnConflict.UPDATE).batch_rows

    def load(
        self,
        table: Table,
        batch: DataFrame,
        wait: Callable[[], None] | None = None,
        load_id: str | None = None,
    ) -> WriteResult:
        """Insert new keys if the table is insert-only, otherwise upsert. Reruns add no rows.

        ``wait`` is called once the batch is computed and validated, and blocks the write until it
        returns. Stores that keep history record ``load_id`` so that the write can be rolled back.
        """
        on_conflict = OnConflict.SKIP if table.insert_only else OnConflict.UPDATE
        return self._write(table, batch, on_conflict, wait, load_id)

    def _write(
        self,
        table: Table,
        batch: DataFrame,
        on_conflict: OnConflict,
        wait: Callable[[], None] | None = None,
        load_id: str | None = None,
    ) -> WriteResult:
        with cached(
            align_batch_schema(table, self.columns(table), batch)
        ) as aligned_df:
            row_count = require_valid(aligned_df, table)
            if wait:
                wait()
            if not row_count and not self._gains_columns(table):
                return WriteResult()
            return self._merge(
                table, Batch(aligned_df, row_count, on_conflict, load_id)
            )

    def _gains_columns(self, table: Table) -> bool:
        """Return whether a write, even of an empty batch, would add columns to the stored table."""
        return False

    @abstractmethod
    def _merge(self, table: Table, batch: Batch) -> WriteResult:
        """Atomically merge a validated batch into the table."""
