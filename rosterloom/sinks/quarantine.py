"""Quarantine tables that store rejected input with the reason, so curators can correct it."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, struct, translate

from rosterloom.functions.keys import fingerprint
from rosterloom.operators.rows import union_all
from rosterloom.schema import POSITION_COLUMNS, STAGED_CELLS, Table, text_columns
from rosterloom.sinks.parquet import ParquetStore

log = logging.getLogger(__name__)

UNREADABLE_FILES = Table("unreadable_files", text_columns("file_path", "reason"))
NAMELESS_ROWS = Table(
    "nameless_rows",
    text_columns("row_id", "reason", "file_path")
    | {"row_no": "bigint"}
    | text_columns(*STAGED_CELLS),
)
REJECTED_EVENTS = Table(
    "refused_events",
    text_columns(
        "transaction_id", "reason", "therapeutic_area", "sponsor", "cme_name", "topic"
    )
    | text_columns("year_text", "cme_url", "file_path")
    | {"row_no": "bigint"},
)

_REPORTED_CELLS = ("cme_name", "sponsor", "year")


class Quarantine(ParquetStore):
    """Three quarantine tables, keyed so that a rerun or resumed load adds no duplicates.

    Each ``add_*`` method returns the number of items in its batch.
    """

    def add_unreadable_files(self, unreadable_df: DataFrame) -> int:
        """Record the ``file_path`` and ``reason`` of files that cannot be read as workbooks."""
        return self._add(UNREADABLE_FILES, unreadable_df)

    def add_nameless_rows(self, df: DataFrame) -> int:
        """Quarantine each distinct conformed row missing a name, with its first source position."""
        first_occurrence = F.min(struct(*POSITION_COLUMNS, *STAGED_CELLS)).alias(
            "first"
        )
        distinct_df = df.groupBy(fingerprint(*STAGED_CELLS).alias("row_id")).agg(
            first_occurrence
        )
        reason = lit("missing_name").alias("reason")
        return self._add(NAMELESS_ROWS, distinct_df.select("row_id", reason, "first.*"))

    def add_refused_events(self, events_df: DataFrame) -> int:
        """Quarantine conformed events with a ``violation``, each with its first source position."""
        return self._add(
            REJECTED_EVENTS, events_df.withColumnRenamed("violation", "reason")
        )

    def report(self) -> DataFrame:
        """Return all quarantined files, rows and events with position, reason and suggested fix."""

        def read_items(item_kind: str, table: Table, **columns: Column) -> DataFrame:
            return self.read(table).withColumns(
                {"item_kind": lit(item_kind), **columns}
            )

        reason = col("reason")
        return union_all(
            [
                read_items(
                    "file",
                    UNREADABLE_FILES,
                    reason=lit("unreadable"),
                    detail=format_string(
                        "Send the file again as a workbook (%s).", reason
                    ),
                ),
                read_items(
                    "row",
                    NAMELESS_ROWS,
                    reason=lit("no_name"),
                    detail=lit("Fill in HCP Full Name; the row is about nobody."),
                ),
                read_items(
                    "event",
                    REJECTED_EVENTS,
                    row_key=col("transaction_id"),
                    year=col("year_text"),
                    detail=format_string(
                        "Correct the event: %s.", translate(reason, "_", " ")
                    ),
                ),
            ]
        ).select(
            "item_kind",
            *POSITION_COLUMNS,
            "reason",
            "row_key",
            *_REPORTED_CELLS,
            "detail",
        )

    def _add(self, table: Table, items_df: DataFrame) -> int:
        if item_count := self.insert_absent(table, items_df):
            log.warning(
                "set aside %d item(s) in %s/%s", item_count, self.root, table.name
            )
        return item_count
