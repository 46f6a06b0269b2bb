"""Incrementally ingest workbooks from a folder without data loss or redundant reads."""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from rosterloom import files
from rosterloom.functions.times import timestamp_literal
from rosterloom.plans.load import Target, load_rows
from rosterloom.plans.staging import DEFAULT_SETTINGS, Settings, roster_entries
from rosterloom.sinks.compaction import run_minor_compaction
from rosterloom.sinks.journal import require_success
from rosterloom.sinks.ledger import LOADED, PENDING, UNREADABLE, file_location_key
from rosterloom.sources.arrivals import requeue_files, watch_folder
from rosterloom.sources.folders import read_once
from rosterloom.sources.workbooks import UnpackedSheets, fetch_files
from rosterloom.streaming.running import Schedule
from rosterloom.workspace import (
    materialize_with_metrics,
    scratch_scope,
    run_concurrently,
)

_LOAD_PREFIX = "intake-"

# Without this setting, an availableNow query on a Python source stops after the first micro-batch,
# which may only be the replay of an interrupted one. Spark reads it after the query starts.
_AVAILABLE_NOW_WRAPPER_SETTING = (
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled"
)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry failed reads with a delay of ``after``, failing permanently once ``patience`` elapses."""

    after: timedelta = timedelta(minutes=1)
    patience: timedelta = timedelta(days=7)


def load_arriving_workbooks(
    folder: str,
    target: Target,
    stream_config: Schedule,
    settings: Settings = DEFAULT_SETTINGS,
    files_per_batch: int | None = None,
    retry_policy: RetryPolicy = RetryPolicy(),
) -> StreamingQuery:
    """Load new files from ``folder``, all at once or in batches of about ``files_per_batch``.

    The target's ledger tracks every file. Files that cannot be fetched stay pending and are retried
    without blocking the others. Invalid workbooks are quarantined. If one table fails, the others
    still load, and the stream stops with the files pending; a restart then loads the remaining
    tables.

    A loaded or quarantined file name is never read again, so move a workbook into the folder only
    after it is fully written.
    """
    return WorkbookIntake(
        folder, target, stream_config, settings, files_per_batch, retry_policy
    ).start()


@dataclass(frozen=True)
class WorkbookIntake:
    """The streaming ingestion job started by ``load_arriving_workbooks``."""

    folder: str
    target: Target
    schedule: Schedule
    settings: Settings = DEFAULT_SETTINGS
    files_per_batch: int | None = None
    retries: RetryPolicy = RetryPolicy()

    def start(self) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""
        spark = self.target.store.spark
        writer = watch_folder(spark, self.folder, self._log).writeStream.foreachBatch(
            self._take_in
        )
        spark.conf.set(_AVAILABLE_NOW_WRAPPER_SETTING, True)
        return self.schedule.start("workbooks", writer)

    def fetch(self, pending_df: DataFrame) -> DataFrame:
        """Make a single attempt to fetch each file that has no final status in the ledger."""
        return fetch_files(pending_df, self.folder, read_once)

    @property
    def _log(self) -> str:
        return f"{self.schedule.checkpoint}/workbook_names"

    def _take_in(self, batch_df: DataFrame, _: int) -> None:
        target = self.target
        spark = self.target.store.spark
        with scratch_scope(spark):
            locations_df = self._located(batch_df.distinct())
            paths_df, metrics = materialize_with_metrics(locations_df, files=count("*"))
            num_batches = math.ceil(
                metrics["files"] / (self.files_per_batch or max(metrics["files"], 1))
            )
            for batch_index in range(num_batches):
                in_batch = pmod(xxhash64("file_path"), lit(num_batches)) == batch_index
                self._load(target.ledger.unsettled(paths_df.filter(in_batch)))
        self._close_replaced_loads()
        for store in (target.store, target.quarantine, target.ledger):
            run_minor_compaction(store)

    def _located(self, df: DataFrame) -> DataFrame:
        return df.select(
            "*", file_location_key(files.qualify_path(df.sparkSession, self.folder))
        )

    def _load(self, paths_df: DataFrame) -> None:
        pending_df, metrics = materialize_with_metrics(paths_df, files=count("*"))
        if not metrics["files"]:
            return
        target = self.target
        sheets = UnpackedSheets.unpack(self.fetch(pending_df))
        is_readable = col("reason").isNull()
        should_quarantine = col("status") == UNREADABLE
        should_retry = ~is_readable & ~should_quarantine
        entries_df, metrics = materialize_with_metrics(
            self._entries(pending_df, sheets),
            set_aside=count_if(should_quarantine),
            waiting=count_if(should_retry),
            rows=F.sum("data_rows"),
            digest=bit_xor(when(is_readable, xxhash64("location", "content_hash"))),
        )
        # The load ID is derived from the files, so only a rerun of the same set skips completed tables.
        load_id = f"{_LOAD_PREFIX}{(metrics['digest'] or 0) % 2**64:016x}"
        file_load_id = when(is_readable, load_id).otherwise(col("earlier_load_id"))
        entries_df = entries_df.withColumn("load_id", file_load_id)

        if metrics["set_aside"]:
            target.quarantine.add_unreadable_files(entries_df.filter(should_quarantine))
        target.ledger.enter(entries_df)
        if metrics["waiting"]:
            requeue_files(
                entries_df.filter(should_retry), self._log, self.retries.after
            )
        if metrics["rows"]:
            self._store_rows(sheets.rows, load_id)
        target.ledger.enter(
            entries_df.filter(is_readable).withColumn("status", lit(LOADED))
        )

    def _entries(self, pending_df: DataFrame, sheets: UnpackedSheets) -> DataFrame:
        """Build a ledger entry for each file from this read attempt. None is marked as loaded yet."""
        read_failed = col("byte_count").isNull()
        error = col("error")
        retry_cutoff = timestamp_literal(
            datetime.now(timezone.utc) - self.retries.patience
        )
        is_permanent_failure = when(
            read_failed, col("first_try") < retry_cutoff
        ).otherwise(error.isNotNull())
        return (
            pending_df.join(sheets.layouts, "file_path")
            .join(sheets.rows.groupBy("file_path").count(), "file_path", "left")
            .withColumns(
                {
                    "status": when(is_permanent_failure, UNREADABLE).otherwise(PENDING),
                    "reason": error,
                    "failed_reads": col("failed_reads") + read_failed.cast("int"),
                    "data_rows": when(error.isNull(), coalesce("count", lit(0))),
                }
            )
        )

    def _store_rows(self, raw_df: DataFrame, load_id: str) -> None:
        steps = [
            partial(load_rows, raw_df, self.target, self.settings, load_id=load_id),
            partial(
                self.target.ledger.enter_people, self._located(roster_entries(raw_df))
            ),
        ]
        outcomes, _ = run_concurrently(raw_df.sparkSession, lambda step: step(), steps)
        require_success(outcomes)

    def _close_replaced_loads(self) -> None:
        """Close failed loads whose files were stored by other loads, so they don't block snapshots."""
        unfinished_ids = {
            name
            for name in self.target.unfinished_loads()
            if name.startswith(_LOAD_PREFIX)
        }
        for load_id in (
            unfinished_ids and unfinished_ids - self.target.ledger.awaited_loads()
        ):
            self.target.waive(load_id)
