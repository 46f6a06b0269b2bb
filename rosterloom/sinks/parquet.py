"""A store backed by plain Parquet folders, for clusters without a table format that supports MERGE.

A table is a list of parts, merged on read: a newer row supersedes older rows with the same key. A
write adds one part containing only its own rows, then commits the new list atomically. Readers see
a consistent snapshot (a ``State``), and a failed write leaves nothing visible. When two writers
conflict, the later one rebases its staged write onto the other's commit.

Writes never rewrite existing parts. ``compaction`` merges them in a separate step.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit, when

from rosterloom import files
from rosterloom.operators.skew import fits_broadcast, lookup
from rosterloom.schema import Table, text_columns
from rosterloom.sinks.drafts import UNTOUCHED, StagedWrite, summarize
from rosterloom.sinks.history import (
    ConcurrentWriteError,
    DiscardedStateError,
    History,
    Part,
    State,
)
from rosterloom.sinks.parts import ROWS_PER_BUCKET, Parts
from rosterloom.sinks.store import Batch, Store, TableSummary, WriteResult

# People who requested erasure. Their rows are dropped from writes to any table with this column.
ERASED_PEOPLE = Table("erased_people", text_columns("source_id"))


class ParquetStore(Store):
    """Parquet tables under ``root``, with support for concurrent readers and writers.

    ``initial`` maps tables to existing Parquet paths that seed a new store. They are read in place
    and never modified, so a trial load does not need a copy of the store. The paths are recorded
    on first use, after which the store can be opened with ``root`` alone.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Mapping[Table, str] | None = None,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ) -> None:
        super().__init__(spark)
        self.root = root
        self._adoptions = {
            table.name: partial(self._adopted, table, path)
            for table, path in (initial or {}).items()
        }
        self._rows_per_bucket = rows_per_bucket
        self._histories: dict[str, History] = {}
        self._parts: dict[str, Parts] = {}

    def history(self, table: Table) -> History:
        """Return the table's commit history."""
        return self._history(table.name)

    def parts(self, table: Table) -> Parts:
        """Return the reader and writer for the table's data folders."""
        path = f"{self.root}/{table.name}/parts"
        parts = Parts(self.spark, path, table.key, self._rows_per_bucket)
        return self._parts.setdefault(table.name, parts)

    def tables(self) -> list[Table]:
        """List every table recorded in the store, with its current schema."""
        names = {
            path.split("/")[-2]
            for path in files.matching(self.spark, self.root, "*/states")
        }
        names |= self._adoptions.keys()
        states = {name: self._history(name).current() for name in sorted(names)}
        return [
            Table(name, state.columns)
            for name, state in states.items()
            if state.columns
        ]

    def columns(self, table: Table) -> dict[str, str]:
        return self.history(table).current().columns_with(table)

    def summary(self, table: Table) -> TableSummary:
        return self.history(table).current().summary

    def read(self, table: Table) -> DataFrame:
        state = self.history(table).current()
        columns = state.columns_with(table)
        return self.parts(table).rows(columns, state.parts).select(*columns)

    def read_state(self, table: Table, version: int) -> DataFrame:
        """Read the table as of an earlier version, using the schema it had then."""
        state = self.history(table).kept(version)
        columns = state.columns or table.columns
        return self.parts(table).rows(columns, state.parts).select(*columns)

    def lookup(self, table: Table, keys: DataFrame) -> DataFrame:
        state = self.history(table).current()
        columns = state.columns_with(table)
        matched_df = self.parts(table).find(
            columns, state.parts, keys.toDF(table.key), keys.count()
        )
        return matched_df.select(*columns)

    def read_outcomes(self, table: Table, load_id: str) -> DataFrame:
        """Read the table as of a load, with that load's ``outcome`` for each row.

        If the load is not in the table's history, return the current rows, all marked untouched.
        """
        history = self.history(table)
        load_state = next(
            (state for state in history.writes() if state.load_id == load_id), None
        )
        state = load_state or history.current()
        columns = state.columns_with(table)
        is_written = (col("_write") == state.write_id) & (load_state is not None)
        outcome = coalesce(when(is_written, col("_outcome")), lit(UNTOUCHED))
        df = self.parts(table).rows(columns, state.parts)
        return df.select(*columns, outcome.alias("outcome"))

    def state_before(self, table: Table, load_id: str) -> State | None:
        """Return the rollback state for a load, or ``None`` if the load is not in the history.

        Raises ``ValueError`` if later writes build on the load.
        """
        writes = self.history(table).writes()
        current = next(writes)
        if current.load_id != load_id:
            if any(state.load_id == load_id for state in writes):
                raise ValueError(f"{table.name} has been written since load {load_id}")
            return None
        for state in writes:
            if state.load_id != load_id:
                return (
                    state
                    if state.cleaned == current.cleaned
                    else self.recount(table, state)
                )
        raise DiscardedStateError(
            f"the state of {table.name} before {load_id} has been discarded"
        )

    def undo(self, table: Table, load_id: str) -> None:
        """Roll the table back to its state before a load. No rows are written."""
        for current in self.history(table).attempts():
            if not (previous := self.state_before(table, load_id)):
                return
            restored = replace(previous, oldest=current.oldest, cleaned=current.cleaned)
            if self.publish(table, current, restored):
                return

    def publish(self, table: Table, before: State, after: State) -> bool:
        """Commit ``after`` as the table's state, unless another writer has replaced ``before``."""
        return self.history(table).publish(before, after)

    def recount(self, table: Table, state: State) -> State:
        """Return the state with its summary recomputed from the data."""
        df = self.parts(table).rows(state.columns or table.columns, state.parts)
        return replace(state, summary=summarize(df))

    def rows_of_erased(self, df: DataFrame, how: str) -> DataFrame:
        """Keep (``left_semi``) or drop (``left_anti``) the rows that belong to erased people."""
        erased_df = self.read(ERASED_PEOPLE)
        if fits_broadcast(self.summary(ERASED_PEOPLE).stored_rows):
            return df.join(broadcast(erased_df), ERASED_PEOPLE.key, how)
        return lookup(df, erased_df, [ERASED_PEOPLE.key], how)

    def unused_folders(self, table: Table, cutoff_version: int) -> list[str]:
        """List the folders that no retained state or pending compaction references.

        Only folders from writes that started before ``cutoff_version`` are included.
        """
        history = self.history(table)
        state = history.current()
        referenced = {
            name for part in history.kept_parts(state) for name in part.folders
        }
        plan = history.open_compaction(state)
        return [
            name
            for name in self.parts(table).folders()
            if name not in referenced
            and int(name.partition("-")[0]) <= cutoff_version
            and not (plan and name.startswith(plan.label))
        ]

    def discard_superseded(
        self, table: Table, keep_from: int | None = None
    ) -> list[str]:
        """Expire the states before ``keep_from`` (default: the current state) and their folders.

        Only folders written by this instance are deleted. Paths from earlier runs are returned,
        so that an operator can delete them once their last readers have finished.
        """
        for state in self.history(table).attempts():
            oldest = max(state.number if keep_from is None else keep_from, state.oldest)
            if oldest == state.oldest and not self.unused_folders(table, state.number):
                return []
            # Commit even an unchanged state, so that no staged write keeps using those folders.
            if self.publish(table, state, replace(state, oldest=oldest)):
                return self.parts(table).remove(
                    self.unused_folders(table, state.number)
                )

    def _gains_columns(self, table: Table) -> bool:
        stored_columns = self.history(table).current().columns
        return bool(stored_columns and table.columns.keys() - stored_columns.keys())

    def _merge(self, table: Table, batch: Batch) -> WriteResult:
        staged = None
        try:
            for current in self.history(table).attempts():
                staged = self._draft_on(current, table, batch, staged)
                if self.publish(table, current, staged.after):
                    return staged.written
        except ConcurrentWriteError:
            staged.discard()
            raise

    def _draft_on(
        self, state: State, table: Table, batch: Batch, stale_write: StagedWrite | None
    ) -> StagedWrite:
        """Stage the batch on top of ``state``, reusing ``stale_write`` if it can be rebased."""
        if stale_write:
            concurrent_parts = self.history(table).parts_added(
                stale_write.before, state
            )
            if concurrent_parts is not None and stale_write.catch_up(
                state, concurrent_parts
            ):
                return stale_write
            stale_write.discard()
        # The erasure list is read after the state, so a concurrent erasure is either visible here
        # or causes a commit conflict for this write.
        if (
            ERASED_PEOPLE.key in batch.columns
            and self.summary(ERASED_PEOPLE).stored_rows
        ):
            batch = replace(batch, rows=self.rows_of_erased(batch.rows, "left_anti"))
        return StagedWrite(table, self.parts(table), batch, state)

    def _history(self, name: str) -> History:
        history = History(self.spark, f"{self.root}/{name}", self._adoptions.get(name))
        return self._histories.setdefault(name, history)

    def _adopted(self, table: Table, path: str) -> State:
        part = Part((files.qualify_path(self.spark, path),), rows=0)
        state = self.recount(
            table, State(0, (part,), columns=table.columns, schema_version=1)
        )
        return replace(state, parts=(part._replace(rows=state.summary.stored_rows),))
