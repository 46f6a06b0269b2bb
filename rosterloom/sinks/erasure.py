"""Permanently erase people from every table and every retained state of a store.

Their IDs are first added to the store's erasure list, so later writes exclude their rows. Each
folder containing such rows is then copied without them, and a single new state points the table,
its snapshots and its rollback history at the copies. Other folders are left untouched.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, element_at, lit, split

from rosterloom.operators.rows import union_all
from rosterloom.operators.skew import hint_hash_join
from rosterloom.schema import TABLES, Table
from rosterloom.sinks.history import Part
from rosterloom.sinks.parquet import ERASED_PEOPLE, ParquetStore
from rosterloom.sinks.parts import is_own
from rosterloom.workspace import (
    materialize_with_metrics,
    scratch_scope,
    run_concurrently,
)

PERSON_KEY = ERASED_PEOPLE.key


class ErasureResult(NamedTuple):
    """The number of current rows erased from a table, and the folders still to be deleted."""

    table_name: str
    erased_rows: int
    folders_to_remove: list[str]


def erase_people(store: ParquetStore, people_df: DataFrame) -> list[ErasureResult]:
    """Erase each ``source_id`` in ``people_df`` from every table in the store with that column.

    Unknown IDs are also added to the erasure list, nulls are ignored, and no other input column is
    stored. Remaining rows are unchanged. The call is idempotent and resumes an interrupted erasure.

    Old folders written by this store instance are deleted immediately. Those from earlier runs are
    returned, and the erasure is only complete once the storage operator has deleted them. Adopted
    external tables are not modified, but the store stops reading any that contain an erased row.
    """
    store.insert_absent(ERASED_PEOPLE, people_df.select(PERSON_KEY).dropna().distinct())
    for table in TABLES:
        # Force a commit conflict for any in-flight first write, which the store has no record of yet.
        if (
            PERSON_KEY in table.columns
            and not (state := store.history(table).current()).columns
        ):
            store.publish(table, state, state)
    tables = [table for table in store.tables() if table.name != ERASED_PEOPLE.name]
    person_tables = [table for table in tables if PERSON_KEY in table.columns]
    with scratch_scope(store.spark):
        return run_concurrently(
            store.spark, partial(_erase_from_table, store), person_tables
        )


class _Folder(NamedTuple):
    """A single folder wrapped as a ``Part``, with the columns it may contain."""

    part: Part
    columns: Mapping[str, str]


def _erase_from_table(store: ParquetStore, table: Table) -> ErasureResult:
    history = store.history(table)
    parts = store.parts(table)
    # Delete all older versions of these keys regardless of ``source_id``, or they would reappear.
    erased_keys_df = store.rows_of_erased(store.read(table), "left_semi").select(
        table.key
    )
    keys_df, metrics = materialize_with_metrics(erased_keys_df, rows=count("*"))
    keys_df = hint_hash_join(keys_df, metrics["rows"])

    scanned_folders, copies = set(), {}
    for before in history.attempts():
        folders = {
            name: _Folder(
                Part((name,), part.rows // len(part.folders), part.buckets), columns
            )
            for part, columns in history.kept_parts(before).items()
            for name in part.folders
            if name not in scanned_folders
        }
        for name in _find_folders_with_erased_rows(store, table, folders, keys_df):
            copies[name] = _copy_without_erased_rows(
                store, table, folders[name], keys_df, before.number + 1
            )
        scanned_folders |= folders.keys()

        cleaned = {
            old: copies.get(new, new) for old, new in before.cleaned.items()
        } | copies
        after = replace(before.with_copies(copies), cleaned=cleaned)
        if after.parts != before.parts:
            after = store.recount(table, after)
        # Publish even if unchanged, to force a commit conflict for writes using a stale erasure list.
        if store.publish(table, before, after):
            remaining_folders = parts.remove(
                store.unused_folders(table, before.number + 1)
            )
            return ErasureResult(
                table.name,
                before.summary.stored_rows - after.summary.stored_rows,
                remaining_folders,
            )


def _find_folders_with_erased_rows(
    store: ParquetStore, table: Table, folders: Collection[str], keys_df: DataFrame
) -> list[str]:
    if not folders:
        return []
    parts = store.parts(table)
    columns = {name: table.columns[name] for name in (table.key, PERSON_KEY)}
    external_paths = [name for name in folders if not is_own(name)]
    scans = [
        parts.scan(columns, [path]).withColumn("_folder", lit(path))
        for path in external_paths
    ]
    if managed_paths := [parts.path_of(name) for name in folders if is_own(name)]:
        folder_name = element_at(split("_metadata.file_path", "/"), -2)
        scans.append(
            parts.scan(columns, managed_paths).withColumn("_folder", folder_name)
        )
    df = union_all(scans)
    matches = [
        store.rows_of_erased(df, "left_semi"),
        df.join(keys_df, table.key, "left_semi"),
    ]
    return [
        name for (name,) in union_all(matches).select("_folder").distinct().collect()
    ]


def _copy_without_erased_rows(
    store: ParquetStore,
    table: Table,
    folder: _Folder,
    keys_df: DataFrame,
    state_number: int,
) -> str:
    parts, (_, row_count, buckets) = store.parts(table), folder.part
    retained_df = parts.scan_parts(folder.columns, [folder.part]).join(
        keys_df, table.key, "left_anti"
    )
    retained_df = store.rows_of_erased(retained_df, "left_anti")
    if buckets > 1:
        # Spark skips this shuffle if the joins preserved the bucket partitioning.
        retained_df = retained_df.repartition(buckets, table.key)
    else:
        retained_df = parts.place(retained_df, row_count, buckets)
    new_part, _ = parts.write(
        retained_df, folder.columns, f"{state_number:08}", row_count, buckets
    )
    return new_part.folders[0]
