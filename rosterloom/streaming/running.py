"""Triggers, sinks and deduplication shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rosterloom.schema import Table
from rosterloom.sinks.compaction import run_minor_compaction
from rosterloom.sinks.store import Store


@dataclass(frozen=True)
class Schedule:
    """Checkpoint and trigger configuration for streaming queries.

    Attributes:
        checkpoint: A shared folder that outlives the application. Each job has its own subfolder.
        every: A trigger interval such as ``"5 minutes"``. If unset, the query processes all
            available data and then stops.
    """

    checkpoint: str
    every: str | None = None

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start or resume the named stream."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{self.checkpoint}/{name}"
        )

    def append_to(self, name: str, df: DataFrame, path: str) -> StreamingQuery:
        """Append a stream to a Parquet table with exactly-once semantics."""
        return self.start(name, df.writeStream.format("parquet").option("path", path))

    def upsert_into(
        self, aggregated_df: DataFrame, store: Store, table: Table
    ) -> StreamingQuery:
        """Upsert a streaming aggregation into a table, writing only the updated rows."""

        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            store.upsert(table, batch_df)
            run_minor_compaction(store, table)

        writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
            upsert_batch
        )
        return self.start(table.name, writer)


def deduplicate_stream(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Emit one row per key when that key first arrives, storing one state entry per key.

    Streaming deduplication has no map-side combine, so all duplicates of a key would be shuffled
    to one task. Each task therefore deduplicates its own Arrow batches before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_table = pa.table(batch).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed_table.group_by(
                key_columns, use_threads=False
            ).aggregate([("_row", "min")])
            yield batch.take(first_rows["_row_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(
        list(key_columns)
    )
