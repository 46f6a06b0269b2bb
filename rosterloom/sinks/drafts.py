"""Staged writes, whose rows have been written but not yet published.

If a concurrent writer commits first, the staged data is kept. The concurrently committed keys are
looked up in the staged rows, and a small extra part resolves any conflicts. Rebasing therefore
costs about as much as the concurrent writes did, so an hour-long load can still commit alongside a
stream that commits every minute.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, unix_micros, when

from rosterloom.schema import Table
from rosterloom.sinks.constraints import require_valid
from rosterloom.sinks.evolution import require_same_types
from rosterloom.sinks.history import Part, State
from rosterloom.sinks.parts import MAX_BUCKETS, Parts, hint_lookup_join
from rosterloom.sinks.store import Batch, OnConflict, TableSummary, WriteResult
from rosterloom.workspace import materialize_with_metrics, scratch_scope

INSERTED = "inserted"
UPDATED = "updated"
UNTOUCHED = "untouched"

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def summarize(df: DataFrame) -> TableSummary:
    """Scan a DataFrame to compute its row count and latest ``updated_at``."""
    row_count, latest_micros = df.agg(
        count("*"), F.max(_updated_at_micros(df.columns))
    ).first()
    return TableSummary(row_count, _micros_to_datetime(latest_micros))


class StagedWrite:
    """The parts a batch adds to the base state ``before``, and the resulting state ``after``.

    The constructor writes the rows, but they are invisible to readers until ``after`` is published.
    """

    def __init__(self, table: Table, parts: Parts, batch: Batch, before: State) -> None:
        require_same_types(table, before.columns, batch.columns)
        self._table = table
        self._parts = parts
        self._batch = batch
        self._id = uuid.uuid4().hex
        self._own = []
        self.before = before

        versions_df = self._new_versions(batch.rows, batch.row_count)
        row_count, insert_count, self._newest, replaced_ts = self._add(
            versions_df, batch.row_count
        )
        self.written = WriteResult(
            batch.row_count, insert_count, row_count - insert_count
        )
        latest_ts = _max_timestamp(before.summary.last_updated_at, self._newest)
        # Recompute if a backdated batch replaced rows with the latest timestamp, which others may share.
        self.after = self._next_state(
            latest_ts, is_in_doubt=replaced_ts == latest_ts != self._newest
        )

    def catch_up(self, current_state: State, concurrent_parts: Sequence[Part]) -> bool:
        """Rebase onto ``current_state``, which has gained ``concurrent_parts`` since ``before``.

        Return False on a column type conflict, or on a key conflict under ``OnConflict.REFUSE``.
        """
        columns = current_state.columns_with(self._table)
        if not self.after.columns.items() <= columns.items():
            return False
        self.before, expected_ts = current_state, self.after.summary.last_updated_at
        if not concurrent_parts:
            self.after = self._next_state(expected_ts)
            return True

        concurrent_df = self._parts.rows(columns, concurrent_parts)
        keys_df = concurrent_df.select(self._table.key)
        key_count = sum(part.rows for part in concurrent_parts)
        with scratch_scope(concurrent_df.sparkSession):
            conflicts_df, metrics = materialize_with_metrics(
                self._parts.find(columns, self._own, keys_df, key_count),
                rows=count("*"),
                inserted=self._own_inserts(),
                latest=F.max(_updated_at_micros(columns)),
            )
            if metrics["rows"]:
                if self._batch.known_keys is OnConflict.REFUSE:
                    return False
                self._amend(
                    conflicts_df,
                    metrics["rows"],
                    metrics["inserted"],
                    _micros_to_datetime(metrics["latest"]),
                )
            conflict_keys_df = hint_lookup_join(
                conflicts_df.select(self._table.key), metrics["rows"], key_count
            )
            unaffected_summary = summarize(
                concurrent_df.join(conflict_keys_df, self._table.key, "left_anti")
            )

        # Only concurrent and conflicting rows changed; no other row is later than ``expected_ts``.
        latest_ts = _max_timestamp(self._newest, unaffected_summary.last_updated_at)
        self.after = self._next_state(
            latest_ts, is_in_doubt=latest_ts != _max_timestamp(latest_ts, expected_ts)
        )
        return True

    def discard(self) -> None:
        """Delete the folders of a staged write that will never be published."""
        self._parts.remove(name for part in self._own for name in part.folders)

    @property
    def _columns(self) -> dict[str, str]:
        return self.before.columns_with(self._table)

    def _amend(
        self,
        conflicts_df: DataFrame,
        row_count: int,
        insert_count: int,
        latest_ts: datetime | None,
    ) -> None:
        """Resolve conflicts by writing versions that supersede both staged and concurrent rows."""
        is_upsert = self._batch.known_keys is OnConflict.UPDATE
        if is_upsert:
            resolved_df = self._new_versions(
                conflicts_df.select(*self._batch.columns), row_count
            )
        else:
            keys_df = conflicts_df.select(self._table.key)
            resolved_df = self._parts.find(
                self._columns, self.before.parts, keys_df, row_count
            )
            resolved_df = resolved_df.withColumn(
                "_replaced_time", lit(None).cast("bigint")
            )
        _, _, resolved_ts, _ = self._add(resolved_df, row_count)
        self._newest = _max_timestamp(
            resolved_ts, None if self._newest == latest_ts else self._newest
        )
        self.written = self.written._replace(
            inserted_rows=self.written.inserted_rows - insert_count,
            updated_rows=self.written.updated_rows + insert_count * is_upsert,
        )

    def _add(
        self, df: DataFrame, max_rows: int
    ) -> tuple[int, int, datetime | None, datetime | None]:
        """Write one part.

        Return its row count, its insert count, and the latest timestamps written and replaced.
        """
        buckets = min(self._parts.slots_for(max_rows), MAX_BUCKETS)
        state_number = self.before.number + 1
        df = df.withColumn("_state", lit(state_number).cast("bigint"))
        part, metrics = self._parts.write(
            self._parts.place(df, max_rows, buckets),
            self._columns,
            f"{state_number:08}",
            max_rows,
            buckets,
            inserted=self._own_inserts(),
            latest=F.max(_updated_at_micros(self._columns)),
            replaced=F.max("_replaced_time"),
        )
        if part.rows:
            self._own.append(part)
        else:
            self._parts.remove(part.folders)
        return (
            part.rows,
            metrics["inserted"],
            _micros_to_datetime(metrics["latest"]),
            _micros_to_datetime(metrics["replaced"]),
        )

    def _own_inserts(self) -> Column:
        return count_if((col("_outcome") == INSERTED) & (col("_write") == self._id))

    def _next_state(
        self, latest_ts: datetime | None, is_in_doubt: bool = False
    ) -> State:
        before, columns = self.before, self._columns
        parts = (*before.parts, *self._own)
        incremental_summary = TableSummary(
            before.summary.stored_rows + self.written.inserted_rows, latest_ts
        )
        return replace(
            before,
            parts=parts,
            summary=(
                summarize(self._parts.rows(columns, parts))
                if is_in_doubt
                else incremental_summary
            ),
            columns=columns,
            schema_version=before.schema_version + (columns != before.columns),
            load_id=self._batch.load_id,
            write_id=self._id,
            previous=before.number,
        )

    def _new_versions(self, df: DataFrame, max_rows: int) -> DataFrame:
        """Build the rows to write, preserving stored ``created_at`` and columns the batch omits."""
        batch = self._batch
        before = self.before
        columns = self._columns
        key = self._table.key
        preserved_columns = [
            name
            for name in columns
            if name == "created_at" or name not in batch.columns
        ]
        stored_struct = struct(
            _updated_at_micros(columns).alias("_time"), *preserved_columns
        ).alias("_stored")
        # Prefiltering by key costs an extra join, so only do it if the table is larger than the batch.
        if before.summary.stored_rows > max_rows:
            existing_df = self._parts.find(
                columns, before.parts, df.select(key), max_rows
            )
        else:
            existing_df = self._parts.find_all(columns, before.parts)
        if batch.known_keys is OnConflict.REFUSE:
            require_valid(df, self._table, existing_df)
            existing_df = existing_df.limit(0)
        existing_df = existing_df.select(key, stored_struct)
        if set(preserved_columns) <= {"created_at"}:
            existing_df = hint_lookup_join(
                existing_df, min(max_rows, before.summary.stored_rows), max_rows
            )
        joined_df = df.join(existing_df, key, "left")
        key_exists = col("_stored").isNotNull()
        if batch.known_keys is OnConflict.SKIP:
            joined_df = joined_df.filter(~key_exists)

        def preserve_stored_value(name: str) -> Column:
            incoming_value = col(name) if name in batch.columns else None
            return when(key_exists, col("_stored")[name]).otherwise(incoming_value)

        return joined_df.withColumns(
            {name: preserve_stored_value(name) for name in preserved_columns}
            | {
                "_outcome": when(key_exists, UPDATED).otherwise(INSERTED),
                "_write": lit(self._id),
                "_replaced_time": col("_stored._time"),
            }
        )


def _updated_at_micros(columns: Mapping[str, str] | Sequence[str]) -> Column:
    return (
        unix_micros("updated_at")
        if "updated_at" in columns
        else lit(None).cast("bigint")
    )


def _micros_to_datetime(microseconds: int | None) -> datetime | None:
    return (
        None if microseconds is None else _EPOCH + timedelta(microseconds=microseconds)
    )


def _max_timestamp(*timestamps: datetime | None) -> datetime | None:
    return max(filter(None, timestamps), default=None)
