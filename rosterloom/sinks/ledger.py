"""Persistent ingestion status of every file that has arrived in a watched folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from rosterloom.functions.keys import fingerprint
from rosterloom.operators.skew import lookup
from rosterloom.schema import AUDIT_COLUMNS, Table, text_columns
from rosterloom.sinks.constraints import with_audit_times
from rosterloom.sinks.parquet import ParquetStore

PENDING = "pending"
LOADED = "loaded"
UNREADABLE = "unreadable"

# ``created_at`` is the time of the first read attempt, and ``reason`` is the most recent error.
FILES = Table(
    "files",
    text_columns("location", "file_path", "status", "reason", "load_id", "content_hash")
    | dict.fromkeys(["byte_count", "data_rows", "failed_reads"], "bigint")
    | AUDIT_COLUMNS,
)

# The people referenced by each loaded file, so the store can be reconciled without rereading files.
FILE_PEOPLE = Table("file_people", text_columns("mention_id", "location", "source_id"))


def file_location_key(folder: str) -> Column:
    """Build the ledger key from ``file_path`` and a folder qualified by ``files.qualify_path``."""
    return concat(lit(f"{folder}/"), "file_path").alias(FILES.key)


class FileLedger(ParquetStore):
    """Tracks file ingestion. A file is pending until it is loaded or fails permanently."""

    def unsettled(self, incoming_df: DataFrame) -> DataFrame:
        """Filter incoming files (``location``, ``file_path``) to those that are new or pending.

        Add each file's ``failed_reads``, ``first_try`` timestamp and ``earlier_load_id``, if any.
        """
        existing_df = self.lookup(FILES, incoming_df.select(FILES.key)).drop(
            "file_path"
        )
        return (
            incoming_df.join(existing_df, FILES.key, "left")
            .filter(coalesce("status", lit(PENDING)) == PENDING)
            .select(
                *incoming_df.columns,
                coalesce("failed_reads", lit(0)).alias("failed_reads"),
                col("created_at").alias("first_try"),
                col("load_id").alias("earlier_load_id"),
            )
        )

    def enter(self, files_df: DataFrame) -> None:
        """Upsert file entries into the ledger."""
        self.upsert(FILES, with_audit_times(files_df))

    def enter_people(self, mentions_df: DataFrame) -> None:
        """Insert each distinct (``location``, ``source_id``) pair that is not already recorded."""
        distinct_df = mentions_df.select(FILES.key, "source_id").distinct()
        keyed_df = distinct_df.withColumn(
            FILE_PEOPLE.key, fingerprint(FILES.key, "source_id")
        )
        self.insert_absent(FILE_PEOPLE, keyed_df)

    def awaited_loads(self) -> set[str]:
        """Return the IDs of loads that started ingesting a file that is still pending."""
        pending_df = self.read(FILES).filter(col("status") == PENDING)
        return {
            load_id
            for (load_id,) in pending_df.select("load_id").dropna().distinct().collect()
        }

    def report(self, profiles_df: DataFrame) -> DataFrame:
        """Report each file's status and, if it is loaded, how many of its people are stored."""
        mentions_df = self.read(FILE_PEOPLE)
        people_df = profiles_df.select("source_id")
        matched_df = lookup(mentions_df, people_df, ["source_id"], "left_semi")
        is_loaded = col("status") == LOADED
        return (
            self.read(FILES)
            .join(matched_df.groupBy(FILES.key).count(), FILES.key, "left")
            .select(
                "file_path",
                "status",
                (col("failed_reads") > 0).alias("was_retried"),
                "byte_count",
                "content_hash",
                "data_rows",
                when(is_loaded, coalesce("count", lit(0))).alias("stored_people"),
                "reason",
                FILES.key,
            )
        )
