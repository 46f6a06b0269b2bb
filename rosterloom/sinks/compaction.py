"""Compact a table's accumulated parts into a single part, deduplicated by key.

Large tables are compacted in chunks (``pieces``), each covering a range of key hashes. Completed
chunks are checkpointed in the store so another run can resume, and no job shuffles more than one
chunk. Readers use the old parts until the last chunk is done. Loads can run concurrently: their
parts take precedence over the compacted one.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import floor

from rosterloom import files
from rosterloom.schema import Table
from rosterloom.sinks.buckets import compute_bucket_id
from rosterloom.sinks.history import CompactionPlan, Part, State
from rosterloom.sinks.parquet import ParquetStore
from rosterloom.sinks.parts import MAX_BUCKETS, is_own
from rosterloom.sinks.store import Store
from rosterloom.workspace import run_concurrently

# ``run_minor_compaction`` merges a table's newest parts once the part count exceeds this threshold.
LOOSE_PARTS = 8


@dataclass(frozen=True)
class ChunkSizes:
    """Chunk sizing for a compaction. Both values must be powers of two.

    Each chunk has ``buckets`` buckets, or more if the chunk count would exceed ``most_pieces``.
    """

    buckets: int = 256
    most_pieces: int = 64

    def __post_init__(self) -> None:
        if any(
            size < 1 or size.bit_count() > 1
            for size in (self.buckets, self.most_pieces)
        ):
            raise ValueError("the sizes of pieces must be powers of two")


class CompactionProgress(NamedTuple):
    """A table's progress after one call. An already compacted table reports zero chunks."""

    table_name: str
    pieces: int = 0
    resumed_pieces: int = 0
    finished_pieces: int = 0
    is_complete: bool = True


def compact_store(
    store: ParquetStore,
    tables: Collection[Table] | None = None,
    sizes: ChunkSizes = ChunkSizes(),
    piece_budget: int | None = None,
) -> list[CompactionProgress]:
    """Compact the given tables concurrently, defaulting to all tables in the store."""
    compact = partial(compact_table, store, sizes=sizes, piece_budget=piece_budget)
    return run_concurrently(
        store.spark, compact, store.tables() if tables is None else tables
    )


def compact_table(
    store: ParquetStore,
    table: Table,
    sizes: ChunkSizes = ChunkSizes(),
    piece_budget: int | None = None,
) -> CompactionProgress:
    """Resume the table's in-progress compaction or start a new one. Row values are unchanged.

    ``piece_budget`` limits the number of chunks written per call, to fit a maintenance window. The
    result is also incomplete if a concurrent rollback or erasure removed one of the source parts;
    the next call then starts over.
    """
    history = store.history(table)
    state = history.current()
    if not (plan := history.open_compaction(state)):
        slots = store.parts(table).slots_for(state.summary.stored_rows)
        if _is_compact(state, slots):
            return CompactionProgress(table.name)
        num_chunks = min(max(slots // sizes.buckets, 1), sizes.most_pieces)
        label = f"{state.number + 1:08}-compact-{uuid.uuid4().hex[:8]}"
        plan = CompactionPlan(
            label, state.parts, num_chunks, min(slots // num_chunks, MAX_BUCKETS)
        )
        history.begin_compaction(plan)
    return _CompactionRun(store, table, state, plan).run(piece_budget)


def run_minor_compaction(store: Store, *tables: Table) -> None:
    """Merge the newest parts of each given table (default: all) that has too many parts.

    Long-running jobs call this between batches. A part is merged once the newer parts together
    hold at least as many rows as it does, so both the part count and write amplification grow
    only logarithmically with table size.
    """
    if isinstance(store, ParquetStore):
        run_concurrently(
            store.spark, partial(_compact_newest_parts, store), tables or store.tables()
        )


def _compact_newest_parts(store: ParquetStore, table: Table) -> None:
    history = store.history(table)
    parts = store.parts(table)
    state = history.current()
    if len(state.parts) <= LOOSE_PARTS:
        return
    plan = history.open_compaction(state)
    sizes = [part.rows for part in state.parts]
    candidates = range(len(plan.sources) if plan else 0, len(sizes) - 1)
    start = next(
        (index for index in candidates if sizes[index] <= sum(sizes[index + 1 :])), None
    )
    if start is None:
        return
    max_rows = min(sum(sizes[start:]), state.summary.stored_rows)
    buckets = min(parts.slots_for(max_rows), MAX_BUCKETS)
    versions_df = parts.scan_parts(state.columns, state.parts[start:]).repartition(
        buckets, table.key
    )
    label = f"{state.number + 1:08}"
    merged_part, _ = parts.write(
        parts.newest(versions_df), state.columns, label, max_rows, buckets
    )
    if not store.publish(
        table, state, replace(state, parts=(*state.parts[:start], merged_part))
    ):
        parts.remove(merged_part.folders)


def _is_compact(state: State, slots: int) -> bool:
    return len(state.parts) <= 1 and all(
        is_own(part.folders[0]) and part.slots >= slots for part in state.parts
    )


class _CompactionRun:
    """A single run of a compaction plan, resuming from any existing checkpoints."""

    def __init__(
        self, store: ParquetStore, table: Table, state: State, plan: CompactionPlan
    ):
        self._store = store
        self._table = table
        self._plan = plan
        self._parts = store.parts(table)
        self._columns = state.columns
        self._steps = store.history(table).compaction_steps(plan)
        self._piece_rows = math.ceil(state.summary.stored_rows / plan.pieces)
        # A previously compacted part with the same layout can be read in place, chunk by chunk.
        oldest, *newer = plan.sources
        same_layout = (len(oldest.folders), oldest.buckets) == (
            plan.pieces,
            plan.buckets,
        )
        self._base, self._loose = (
            (oldest, newer) if same_layout else (None, plan.sources)
        )

    def run(self, max_chunks: int | None) -> CompactionProgress:
        chunk_ids = range(self._plan.pieces)
        pending = [chunk_id for chunk_id in chunk_ids if not self._steps.read(chunk_id)]
        for chunk_id in pending[:max_chunks]:
            self._once(chunk_id, partial(self._write_piece, chunk_id))
        resumed = len(chunk_ids) - len(pending)
        finished = resumed + len(pending[:max_chunks])
        is_complete = finished == len(chunk_ids) and self._publish()
        return CompactionProgress(
            self._table.name, len(chunk_ids), resumed, finished, is_complete
        )

    def _once(self, step: int | str, run_step: Callable[[], str]) -> str:
        """Run a step unless any run has already checkpointed it, and return its output folder."""
        if not self._steps.read(step):
            self._steps.claim(step, {"folder": run_step()})
        return self._steps.read(step)["folder"]

    @cached_property
    def _dealt(self) -> str:
        """Staging path of the non-base rows, partitioned so each chunk scans only its own rows."""

        def partition_by_chunk() -> str:
            _, _, num_chunks, buckets = self._plan
            chunk_id = floor(
                compute_bucket_id(self._table.key, num_chunks * buckets) / buckets
            )
            df = self._parts.scan_parts(self._columns, self._loose).withColumn(
                "_piece", chunk_id
            )
            # Each task sorts its rows by chunk, so limit it to about one bucket's worth of rows.
            num_tasks = self._parts.slots_for(sum(part.rows for part in self._loose))
            with self._parts.new_folder(self._plan.label) as folder:
                df.coalesce(num_tasks).write.partitionBy("_piece").parquet(folder.path)
            return folder.name

        return self._parts.path_of(self._once("dealt", partition_by_chunk))

    def _loose_rows(self, number: int) -> DataFrame | None:
        if self._plan.pieces == 1:
            return self._parts.scan_parts(self._columns, self._loose)
        paths = files.matching(self._store.spark, self._dealt, f"_piece={number}")
        return self._parts.scan(self._columns, paths) if paths else None

    def _write_piece(self, number: int) -> str:
        parts = self._parts
        key = self._table.key
        buckets = self._plan.buckets
        versions_df = self._loose_rows(number)
        if self._base:
            base_chunk = self._base._replace(folders=(self._base.folders[number],))
            if versions_df is None:
                return base_chunk.folders[0]
            # Match the base chunk's bucketing so Spark does not shuffle either side again.
            versions_df = versions_df.repartition(buckets, key)
            versions_df = parts.scan_parts(self._columns, [base_chunk]).unionByName(
                versions_df
            )
        elif versions_df is None:
            versions_df = parts.scan(self._columns, [])
        latest_df = parts.newest(versions_df.repartition(buckets, key))
        chunk, _ = parts.write(
            latest_df, self._columns, self._plan.label, self._piece_rows, buckets
        )
        return chunk.folders[0]

    def _publish(self) -> bool:
        plan = self._plan
        folders = tuple(
            self._steps.read(chunk_id)["folder"] for chunk_id in range(plan.pieces)
        )
        for state in self._store.history(self._table).attempts():
            if not plan.applies_to(state):
                return any(part.folders == folders for part in state.parts)
            max_rows = min(
                sum(part.rows for part in plan.sources), state.summary.stored_rows
            )
            parts = (
                Part(folders, max_rows, plan.buckets),
                *state.parts[len(plan.sources) :],
            )
            if self._store.publish(self._table, state, replace(state, parts=parts)):
                if staging_step := self._steps.read("dealt"):
                    self._parts.remove([staging_step["folder"]])
                return True
