"""Tests for erasing people from tables, earlier snapshots and files. All names are fictional."""

import pyarrow.parquet as pq
import pytest

from rosterloom import ParquetStore, schema
from rosterloom.operators import skew
from rosterloom.plans import upkeep_queries
from rosterloom.sinks.compaction import ChunkSizes, compact_table
from rosterloom.sinks.constraints import with_audit_times
from rosterloom.sinks.erasure import erase_people
from rosterloom.sinks.parquet import ERASED_PEOPLE
from rosterloom.statements import load_statement
from tests.support.compare import assert_matches_sql, tuples
from tests.support.rosters import frame
from tests.support.stores import MONDAY, TUESDAY, ConcurrentWriteStore, list_data_files

NOTES = schema.Table(
    "notes", schema.text_columns("id", "source_id") | schema.AUDIT_COLUMNS
)


def notes(spark, run_time, *rows):
    return with_audit_times(frame(spark, "id source_id", rows), run_time)


def people(spark, *source_ids):
    return frame(
        spark,
        "source_id name",
        [(source_id, "to be dropped") for source_id in source_ids],
    )


def read_source_ids_from_files(folder):
    files = map(pq.ParquetFile, list_data_files(folder))
    return {
        source_id
        for file in files
        for source_id in file.read(["source_id"])[0].to_pylist()
    }


@pytest.mark.parametrize("broadcast_keys", [skew.MAX_BROADCAST_KEYS, 0])
def test_erasure_removes_rows_from_all_snapshots_and_files(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_keys)
    seed_dir = tmp_path / "given"
    root = tmp_path / "store [1]"
    other_rows = [(f"other {i}", "bo") for i in range(20)]
    rows = [
        ("1", "ann"),
        ("nobody", None),
        ("renamed", "ann"),
        ("stale", None),
        *other_rows,
    ]
    notes(spark, MONDAY, *rows).write.parquet(str(seed_dir))
    store = ParquetStore(spark, str(root), {NOTES: str(seed_dir)}, rows_per_bucket=4)
    compact_table(store, NOTES, ChunkSizes(buckets=2))
    (compacted,) = store.history(NOTES).current().parts
    store.load(
        NOTES,
        notes(spark, TUESDAY, ("stale", "ann"), ("renamed", "cy")),
        load_id="late",
    )
    compact_table(store, NOTES, ChunkSizes(buckets=2), piece_budget=3)
    retained_rows = tuples(store.read(NOTES).filter("NOT source_id <=> 'ann'"))

    assert erase_people(store, people(spark, "ann", "ann", "unknown", None)) == [
        ("notes", 2, [])
    ]
    assert tuples(store.read(NOTES)) == retained_rows and store.summary(NOTES) == (
        22,
        TUESDAY,
    )
    assert read_source_ids_from_files(root / "notes") == {
        "bo",
        "cy",
        None,
    } and "ann" in read_source_ids_from_files(seed_dir)
    assert set(store.history(NOTES).current().parts[0].folders) & set(compacted.folders)
    assert tuples(store.read(ERASED_PEOPLE)) == [("ann",), ("unknown",)]

    files_before = list_data_files(root)
    assert erase_people(store, people(spark, "ann")) == [("notes", 0, [])]
    assert list_data_files(root) == files_before

    reopened = ParquetStore(spark, str(root))
    reopened.undo(NOTES, "late")
    assert tuples(reopened.read(NOTES)) == tuples(reopened.read_state(NOTES, 0))
    assert (
        reopened.summary(NOTES) == (21, MONDAY) and reopened.read(NOTES).count() == 21
    )
    new_batch_df = notes(spark, TUESDAY, ("1", "ann"), ("2", "unknown"), ("3", None))
    assert reopened.load(NOTES, new_batch_df) == (3, 1, 0)


def test_in_flight_write_cannot_restore_erased_people(spark, tmp_path):
    erasing_store = ParquetStore(spark, str(tmp_path))
    erasing_store.upsert(NOTES, notes(spark, MONDAY, ("1", "bo")))
    slow_writer = ConcurrentWriteStore(
        spark,
        erasing_store.root,
        NOTES,
        lambda: erase_people(erasing_store, people(spark, "ann")),
    )
    slow_writer.upsert(NOTES, notes(spark, TUESDAY, ("2", "ann"), ("3", "cy")))
    assert read_source_ids_from_files(tmp_path / "notes") == {"bo", "cy"}


def test_first_write_to_table_respects_concurrent_erasure(spark, tmp_path):
    def erase_concurrently():
        erase_people(ParquetStore(spark, str(tmp_path)), people(spark, "ann"))

    slow_writer = ConcurrentWriteStore(
        spark, str(tmp_path), schema.CONTACTS, erase_concurrently
    )
    contacts_df = notes(spark, MONDAY, ("1", "ann"), ("2", "bo")).withColumnRenamed(
        "id", "transaction_id"
    )
    slow_writer.upsert(schema.CONTACTS, contacts_df)
    assert read_source_ids_from_files(tmp_path / schema.CONTACTS.name) == {"bo"}


def test_erasure_also_purges_concurrently_committed_files(spark, tmp_path):
    concurrent_writes = [
        lambda: None,
        lambda: None,
        lambda: compact_table(store, NOTES),
    ]
    store = ConcurrentWriteStore(spark, str(tmp_path), NOTES, *concurrent_writes)
    for row in (("1", "ann"), ("2", "bo")):
        store.upsert(NOTES, notes(spark, MONDAY, row))
    assert erase_people(store, people(spark, "ann")) == [("notes", 1, [])]
    assert read_source_ids_from_files(tmp_path / "notes") == {"bo"}


def test_erase_people_query_erases_and_suppresses_only_listed_people(
    spark, data_dir, with_unpacked
):
    result_df = upkeep_queries.erase_people(spark, data_dir)
    assert_matches_sql(
        result_df, with_unpacked(data_dir), load_statement("erasure_outcomes")
    )
