"""Tests that a conflicting write reuses its files and is rebased as if it had run last."""

from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import lit

from rosterloom import ParquetStore
from rosterloom.schema import Table
from rosterloom.sinks.compaction import compact_table
from tests.support.compare import tuples
from tests.support.stores import (
    MONDAY,
    PAGES,
    TUESDAY,
    ConcurrentWriteStore,
    make_numbered_pages,
    pages,
)

WEDNESDAY = TUESDAY + timedelta(days=1)


@pytest.fixture
def rival(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path))


def apply_reference_write(rows, method, page_ids, run_time, url):
    """Apply a write to the ``rows`` dict in place and return the outcome for each written key."""
    outcomes = {}
    for key in map(str, page_ids):
        if key not in rows:
            rows[key], outcomes[key] = (key, url, run_time, run_time), "inserted"
        elif method == "upsert":
            rows[key], outcomes[key] = (key, url, rows[key][2], run_time), "updated"
    return outcomes


@pytest.mark.parametrize("insert_only", [False, True])
@pytest.mark.parametrize("rival_time", [MONDAY, WEDNESDAY])
def test_rebased_write_is_equivalent_to_writing_last(
    spark, rival, insert_only, rival_time
):
    expected = {}

    def write(page_ids, run_time, url):
        apply_reference_write(expected, "upsert", page_ids, run_time, url)
        rival.upsert(PAGES, make_numbered_pages(spark, run_time, page_ids, url))

    write(range(5), MONDAY, "stored")
    concurrent_writes = (
        partial(write, [0, 3, 6, 7, 50], MONDAY, "first rival"),
        partial(write, [7, 8], rival_time, "second rival"),
    )
    store = ConcurrentWriteStore(
        spark, rival.root, PAGES, *concurrent_writes, rows_per_bucket=8
    )
    table = Table(PAGES.name, PAGES.columns, insert_only=insert_only)
    counts = store.load(
        table, make_numbered_pages(spark, TUESDAY, range(3, 23), "own"), load_id="own"
    )

    method = "insert" if insert_only else "upsert"
    outcomes = apply_reference_write(expected, method, range(3, 23), TUESDAY, "own")
    assert counts == (20, *map(list(outcomes.values()).count, ("inserted", "updated")))
    assert rival.summary(PAGES) == (
        len(expected),
        max(row[3] for row in expected.values()),
    )
    expected_outcomes = {
        (*row, outcomes.get(key, "untouched")) for key, row in expected.items()
    }
    assert sorted(tuples(rival.read_outcomes(PAGES, "own"))) == sorted(
        expected_outcomes
    )
    compact_table(rival, PAGES)
    assert sorted(tuples(rival.read_outcomes(PAGES, "own"))) == sorted(
        expected_outcomes
    )


def test_large_write_during_streaming_rewrites_only_conflicting_rows(spark, rival):
    def write_micro_batch(*page_ids):
        rival.upsert(PAGES, make_numbered_pages(spark, WEDNESDAY, page_ids, "stream"))

    concurrent_writes = (
        partial(write_micro_batch, 7, -1),
        partial(write_micro_batch, -2),
        partial(compact_table, rival, PAGES),
    )
    store = ConcurrentWriteStore(spark, rival.root, PAGES, *concurrent_writes)
    batch_df = make_numbered_pages(spark, TUESDAY, range(500), "load")
    assert store.load(PAGES, batch_df, load_id="large") == (500, 499, 1)
    _, original_part, rebase_part = store.history(PAGES).current().parts
    assert original_part.folders[0].startswith("00000001") and rebase_part.rows == 1
    assert store.summary(PAGES) == (502, WEDNESDAY)

    store.undo(PAGES, "large")
    assert {row[0] for row in tuples(store.read(PAGES))} == {"-1", "-2", "7"}


def test_concurrently_added_column_keeps_its_values(spark, rival):
    visits_df = pages(spark, MONDAY, ("a", "rival")).withColumn("visits", lit(3))
    add_visits = partial(rival.upsert, PAGES.with_columns(visits="int"), visits_df)
    store = ConcurrentWriteStore(spark, rival.root, PAGES, add_visits)
    store.upsert(PAGES, pages(spark, TUESDAY, ("a", "own"), ("b", "own")))
    stored_df = store.read(PAGES).select("id", "url", "visits")
    assert tuples(stored_df) == [("a", "own", 3), ("b", "own", None)]


def test_no_op_write_is_also_rebased(spark, rival):
    rival.upsert(PAGES, pages(spark, MONDAY, ("a", "stored")))
    update = partial(rival.upsert, PAGES, pages(spark, WEDNESDAY, ("a", "rival")))
    store = ConcurrentWriteStore(spark, rival.root, PAGES, update)
    store.insert_absent(PAGES, pages(spark, TUESDAY, ("a", "own")))
    assert tuples(store.read(PAGES)) == [("a", "rival", MONDAY, WEDNESDAY)]
    assert store.summary(PAGES) == (1, WEDNESDAY)


def test_write_restarts_after_concurrent_rollback(spark, rival):
    rival.load(PAGES, pages(spark, MONDAY, ("a", "wrong")), load_id="wrong")
    store = ConcurrentWriteStore(
        spark, rival.root, PAGES, partial(rival.undo, PAGES, "wrong")
    )
    assert store.load(PAGES, pages(spark, TUESDAY, ("a", "right"))) == (1, 1, 0)
    assert tuples(store.read(PAGES)) == [("a", "right", TUESDAY, TUESDAY)]


def test_folder_marked_unused_is_never_committed(spark, rival):
    unused_paths = []

    def write_and_discard():
        rival.upsert(PAGES, pages(spark, MONDAY, ("a", "rival")))
        unused_paths.extend(rival.discard_superseded(PAGES, keep_from=0))

    store = ConcurrentWriteStore(spark, rival.root, PAGES, write_and_discard)
    store.upsert(PAGES, pages(spark, TUESDAY, ("b", "own")))
    committed_parts = store.history(PAGES).current().parts
    assert len(unused_paths) == 1 and len(committed_parts) == 2
    assert unused_paths[0] not in [
        store.parts(PAGES).path_of(part.folders[0]) for part in committed_parts
    ]
