"""Load a delivery: build the nine tables, quarantine invalid records and write the rest."""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession

from rosterloom.plans.staging import (
    DEFAULT_SETTINGS,
    Settings,
    nameless_rows,
    roster_entries,
)
from rosterloom.plans.tables import build_tables, build_events_with_position
from rosterloom.schema import EVENTS, TABLES, Table
from rosterloom.sinks.constraints import (
    conform,
    split_valid_and_rejected,
    add_audit_times_to_batches,
)
from rosterloom.sinks.journal import FAILED, SKIPPED, SUCCESS, WAIVED, Journal, Outcome
from rosterloom.sinks.ledger import FileLedger
from rosterloom.sinks.parquet import ParquetStore
from rosterloom.sinks.quarantine import Quarantine
from rosterloom.sinks.snapshots import Snapshots
from rosterloom.sinks.store import Store, WriteResult
from rosterloom.sources.workbooks import UnpackedSheets, read_files
from rosterloom.workspace import cached, scratch_scope, run_concurrently

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Target:
    """The destination of a load: its table store, quarantine, journal and file ledger."""

    store: Store
    quarantine: Quarantine
    journal: Journal
    ledger: FileLedger

    @classmethod
    def at(
        cls, spark: SparkSession, base_dir: str, store: Store | None = None
    ) -> Target:
        """Create a target under ``base_dir``. If ``store`` is given, tables are written there instead."""
        return cls(
            store or ParquetStore(spark, f"{base_dir}/tables"),
            Quarantine(spark, f"{base_dir}/quarantine"),
            Journal(spark, f"{base_dir}/journal"),
            FileLedger(spark, f"{base_dir}/ledger"),
        )

    def publish_snapshot(self) -> None:
        """Make finished loads visible to snapshot readers, if the store supports snapshots."""
        if isinstance(self.store, ParquetStore):
            Snapshots(self.store).advance(self.journal.is_finished)

    def unfinished_loads(self) -> set[str]:
        """Return the IDs of the running or failed loads that block the next snapshot."""
        if not isinstance(self.store, ParquetStore):
            return set()
        return set(
            filterfalse(self.journal.is_finished, Snapshots(self.store).waiting_loads())
        )

    def waive(self, load_id: str) -> None:
        """Mark a load as finished even though it has not written all tables."""
        finished_tables = self.journal.finished_tables(load_id)
        for table in TABLES:
            if table.name not in finished_tables:
                self.journal.record(Outcome(load_id, table.name, WAIVED))
        self.publish_snapshot()


def load_workbooks(
    path: str,
    target: Target,
    settings: Settings = DEFAULT_SETTINGS,
    run_time: datetime | None = None,
    load_id: str | None = None,
) -> list[Outcome]:
    """Load a folder of workbooks, or a table of packed workbooks, using ``load_rows``.

    Unreadable files are quarantined and the load continues without them.
    """
    spark = target.store.spark
    with scratch_scope(spark):
        raw = read_or_quarantine_workbooks(read_files(spark, path), target)
        return load_rows(raw, target, settings, run_time, load_id)


def read_or_quarantine_workbooks(
    workbook_files: DataFrame, target: Target
) -> DataFrame:
    """Return the raw rows of readable workbooks and quarantine the unreadable files."""
    sheets = UnpackedSheets.unpack(workbook_files)
    target.quarantine.add_unreadable_files(sheets.unreadable)
    return sheets.rows


def load_rows(
    raw: DataFrame,
    target: Target,
    settings: Settings = DEFAULT_SETTINGS,
    run_time: datetime | None = None,
    load_id: str | None = None,
) -> list[Outcome]:
    """Load raw rows into the nine tables and return the outcome for each table.

    New events are inserted and the other tables are upserted, so reloading the same input adds
    no rows. Rows without a name and events that violate table constraints are quarantined.
    Loads may run concurrently; within each table, they are ordered by commit.

    Args:
        raw: Sheet rows with ``file_path`` and ``row_no``.
        target: The destination of the load.
        settings: The source name and therapeutic area of the delivery.
        run_time: The audit timestamp for written rows. Defaults to the current time.
        load_id: An identifier for this load. Reusing an ID resumes the load, writing the
            unfinished tables and skipping the others.
    """
    entries = roster_entries(raw, settings)
    batches = build_tables(entries)
    with cached(conform(build_events_with_position(entries), EVENTS)) as events:
        batches[EVENTS], refused_events = split_valid_and_rejected(events)
        return store_delivery(
            target,
            raw,
            add_audit_times_to_batches(batches, run_time),
            refused_events,
            load_id,
        )


def store_delivery(
    target: Target,
    raw: DataFrame,
    batches: Mapping[Table, DataFrame],
    refused_events: DataFrame,
    load_id: str | None = None,
) -> list[Outcome]:
    """Write the batches built from ``raw``, and quarantine nameless rows and rejected events."""
    _, outcomes = run_concurrently(
        raw.sparkSession,
        lambda step: step(),
        [
            partial(target.quarantine.add_nameless_rows, nameless_rows(raw)),
            partial(store_batches, target, batches, refused_events, load_id),
        ],
    )
    return outcomes


def store_batches(
    target: Target,
    batches: Mapping[Table, DataFrame],
    refused_events: DataFrame | None = None,
    load_id: str | None = None,
) -> list[Outcome]:
    """Write prepared batches and record each outcome in the journal.

    Batches are computed and validated concurrently, but all parent tables are written before any
    child table. A failed table keeps its existing rows and does not stop the others. The load
    becomes visible in snapshots once all nine tables have committed it.
    """
    target.publish_snapshot()
    load_id = load_id or uuid.uuid4().hex
    finished_tables = target.journal.finished_tables(load_id)
    log.info(
        "load %s: %d of %d tables are already done",
        load_id,
        len(finished_tables),
        len(batches),
    )
    done_signals = {table: threading.Event() for table in batches}

    def await_parents(table: Table) -> None:
        for other in batches:
            if table.parents and not other.parents:
                done_signals[other].wait()

    def write_table(table: Table, initial_outcome: Outcome) -> Outcome:
        rejected_count = 0
        if table is EVENTS and refused_events is not None:
            rejected_count = target.quarantine.add_refused_events(refused_events)
        write_result = target.store.load(
            table, batches[table], partial(await_parents, table), load_id
        )
        updated_outcome = replace(
            initial_outcome, **target.store.summary(table)._asdict()
        )
        return _build_success_outcome(
            table, updated_outcome, write_result, rejected_count
        )

    def try_write_table(table: Table) -> Outcome:
        outcome = Outcome(load_id, table.name, SKIPPED)
        try:
            outcome = replace(outcome, **target.store.summary(table)._asdict())
            if table.name not in finished_tables:
                outcome = write_table(table, outcome)
        except Exception as error:
            log.exception("could not load %s", table.name)
            outcome = replace(
                outcome, status=FAILED, error=f"{type(error).__name__}: {error}"
            )
        finally:
            done_signals[table].set()
        target.journal.record(outcome)
        log.info(
            "%s: %s, %s rows stored", table.name, outcome.status, outcome.stored_rows
        )
        return outcome

    outcomes = run_concurrently(target.store.spark, try_write_table, batches)
    target.publish_snapshot()
    return outcomes


def _build_success_outcome(
    table: Table, outcome: Outcome, write_result: WriteResult, rejected_count: int
) -> Outcome:
    unwritten_count = (
        write_result.batch_rows - write_result.inserted_rows - write_result.updated_rows
    )
    return replace(
        outcome,
        status=SUCCESS,
        built_rows=write_result.batch_rows + rejected_count,
        inserted_rows=write_result.inserted_rows,
        updated_rows=write_result.updated_rows,
        skipped_rows=unwritten_count if table.insert_only else 0,
        refused_rows=rejected_count,
        withheld_rows=0 if table.insert_only else unwritten_count,
    )
