"""Tests for compaction: chunked, resumed, concurrent with loads, and between micro-batches."""

import pyarrow.parquet as pq
import pytest

from rosterloom import ParquetStore
from rosterloom.plans.upkeep_queries import compact_store
from rosterloom.sinks import compaction
from rosterloom.sinks.compaction import ChunkSizes, compact_table, run_minor_compaction
from rosterloom.statements import load_statement
from tests.support.compare import (
    assert_matches_sql,
    find_folders_shuffled_before_join,
    tuples,
)
from tests.support.stores import (
    MONDAY,
    PAGES,
    TUESDAY,
    ConcurrentWriteStore,
    make_numbered_pages,
    pages,
)

# These settings split a 200-row table into four chunks of two buckets each.
SMALL_BUCKETS = {"rows_per_bucket": 30}
SMALL_PIECES = ChunkSizes(buckets=2)


@pytest.fixture
def reopen(spark, tmp_path):
    """Return a function that reopens a store seeded with 180 pages plus 30 rows from two loads."""
    make_numbered_pages(spark, MONDAY, range(180), "given").write.parquet(
        str(tmp_path / "given")
    )
    root = str(tmp_path / "it's [1]")
    store = ParquetStore(spark, root, {PAGES: str(tmp_path / "given")}, **SMALL_BUCKETS)
    for load_id, page_ids in {
        "first": range(170, 190),
        "second": range(185, 195),
    }.items():
        store.load(
            PAGES,
            make_numbered_pages(spark, TUESDAY, page_ids, load_id),
            load_id=load_id,
        )
    return lambda: ParquetStore(spark, root, **SMALL_BUCKETS)


def read_current_file_keys(store):
    parts = store.history(PAGES).current().parts
    paths = (
        store.parts(PAGES).path_of(name) for part in parts for name in part.folders
    )
    return sorted(
        key for path in paths for key in pq.read_table(path)["id"].to_pylist()
    )


def test_interrupted_compaction_resumes_without_affecting_readers(reopen, monkeypatch):
    store = reopen()
    rows_before = tuples(reopen().read(PAGES))
    original_write = store.parts(PAGES).write
    chunks = []

    def fail_on_third_chunk(*args):
        chunks.append(original_write(*args))
        if len(chunks) > 2:
            raise OSError("the application was lost before it could record the piece")
        return chunks[-1]

    monkeypatch.setattr(store.parts(PAGES), "write", fail_on_third_chunk)
    with pytest.raises(OSError):
        compact_table(store, PAGES, SMALL_PIECES)
    assert tuples(reopen().read(PAGES)) == rows_before
    assert reopen().discard_superseded(PAGES) == []

    assert compact_table(reopen(), PAGES, piece_budget=1) == ("pages", 4, 2, 3, False)
    assert compact_table(reopen(), PAGES) == ("pages", 4, 3, 4, True)
    (part,) = reopen().history(PAGES).current().parts
    assert part.folders[:2] == tuple(chunk.folders[0] for chunk, _ in chunks[:2])
    assert tuples(reopen().read(PAGES)) == rows_before
    assert read_current_file_keys(reopen()) == [row[0] for row in rows_before]
    assert compact_table(reopen(), PAGES).pieces == 0


def test_load_during_compaction_takes_precedence_and_can_be_rolled_back(spark, reopen):
    def load_concurrently():
        reopen().load(
            PAGES, pages(spark, TUESDAY, ("0", "late"), ("new", "late")), load_id="late"
        )

    rows_before = tuples(reopen().read(PAGES))
    store = ConcurrentWriteStore(
        spark, reopen().root, PAGES, load_concurrently, **SMALL_BUCKETS
    )
    assert compact_table(store, PAGES, SMALL_PIECES).is_complete
    late_rows = [("0", "late", MONDAY, TUESDAY), ("new", "late", TUESDAY, TUESDAY)]
    assert tuples(store.read(PAGES)) == sorted(rows_before[1:] + late_rows)
    matched_df = store.lookup(
        PAGES, pages(spark, MONDAY, ("0", None), ("194", None)).select("id")
    )
    assert tuples(matched_df.select("url")) == [("late",), ("second",)]
    assert (
        sum("compact" in path.split("/")[-2] for path in matched_df.inputFiles()) <= 2
    )
    store.undo(PAGES, "late")
    assert tuples(store.read(PAGES)) == rows_before


def test_compaction_does_not_restore_concurrently_rolled_back_load(spark, reopen):
    def roll_back_concurrently():
        reopen().undo(PAGES, "second")

    store = ConcurrentWriteStore(spark, reopen().root, PAGES, roll_back_concurrently)
    assert not compact_table(store, PAGES).is_complete
    assert compact_table(store, PAGES).is_complete
    assert tuples(store.read(PAGES).groupBy("url").count()) == [
        ("first", 20),
        ("given", 170),
    ]


@pytest.mark.usefixtures("hostile_session")
def test_recompaction_rewrites_only_changed_chunks_without_shuffling_them(
    spark, reopen, monkeypatch
):
    store = reopen()
    compact_table(store, PAGES, SMALL_PIECES)
    (compacted,) = store.history(PAGES).current().parts
    store.upsert(PAGES, pages(spark, TUESDAY, ("7", "changed")))
    rows_before = tuples(store.read(PAGES))
    original_write = store.parts(PAGES).write
    shuffled_folders = set()

    def write_and_record_shuffles(df, *args):
        shuffled_folders.update(find_folders_shuffled_before_join(df))
        return original_write(df, *args)

    monkeypatch.setattr(store.parts(PAGES), "write", write_and_record_shuffles)
    compact_table(store, PAGES, SMALL_PIECES)
    (recompacted,) = store.history(PAGES).current().parts
    assert len(set(recompacted.folders) - set(compacted.folders)) == 1
    assert shuffled_folders and shuffled_folders.isdisjoint(compacted.folders)
    assert tuples(store.read(PAGES)) == rows_before


def test_minor_compaction_bounds_part_count_and_skips_large_part(
    spark, reopen, monkeypatch
):
    monkeypatch.setattr(compaction, "LOOSE_PARTS", 3)
    store = reopen()
    base_part = store.history(PAGES).current().parts[0]
    expected = tuples(store.read(PAGES))
    for step in range(7):
        store.upsert(
            PAGES, pages(spark, TUESDAY, ("0", f"{step}"), (f"new {step}", None))
        )
        run_minor_compaction(store)
        expected.append((f"new {step}", None, TUESDAY, TUESDAY))
    parts = store.history(PAGES).current().parts
    assert len(parts) <= 5 and parts[0] == base_part
    assert tuples(store.read(PAGES)) == [("0", "6", MONDAY, TUESDAY), *expected[1:]]


def test_chunk_size_must_divide_bucket_count_evenly():
    with pytest.raises(ValueError):
        ChunkSizes(buckets=3)


def test_compact_store_query_matches_three_uncompacted_loads(
    spark, data_dir, with_unpacked
):
    result_df = compact_store(spark, data_dir)
    assert_matches_sql(
        result_df, with_unpacked(data_dir), load_statement("compacted_rows")
    )
