"""Tests for concurrent writers that coordinate only through the store's folder."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql.functions import lit

from rosterloom import ParquetStore
from rosterloom.sinks.constraints import ConstraintError
from rosterloom.sinks.evolution import SchemaError
from rosterloom.sinks.records import RecordStore
from tests.support.compare import tuples
from tests.support.stores import MONDAY, PAGES, TUESDAY, ConcurrentWriteStore, pages


@pytest.fixture
def rival(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path))


def test_exactly_one_concurrent_writer_claims_each_version(spark, tmp_path):
    writers, versions = range(8), range(1, 12)
    barrier = Barrier(len(writers))

    def claim_versions(writer):
        records = RecordStore(spark, str(tmp_path))
        return [
            v
            for v in versions
            if barrier.wait() >= 0 and records.claim(v, {"writer": writer})
        ]

    with ThreadPoolExecutor(len(writers)) as pool:
        claims = sorted(
            (v, writer)
            for writer, claimed in enumerate(pool.map(claim_versions, writers))
            for v in claimed
        )
    reader = RecordStore(spark, str(tmp_path))
    assert claims == [(version, reader.read(version)["writer"]) for version in versions]
    assert reader.latest() == len(versions) == len(list(tmp_path.iterdir()))


def test_conflicting_write_commits_on_latest_snapshot(spark, tmp_path, rival):
    observed_counts = []

    def write_concurrently():
        observed_counts.append(rival.read(PAGES).count())
        rival.upsert(PAGES, pages(spark, MONDAY, ("a", "first"), ("both", "first")))

    store = ConcurrentWriteStore(spark, rival.root, PAGES, write_concurrently)
    assert store.load(
        PAGES, pages(spark, TUESDAY, ("b", "second"), ("both", None))
    ) == (2, 1, 1)
    assert tuples(rival.read(PAGES)) == [
        ("a", "first", MONDAY, MONDAY),
        ("b", "second", TUESDAY, TUESDAY),
        ("both", None, MONDAY, TUESDAY),
    ]
    assert observed_counts == [0] and rival.summary(PAGES) == (3, TUESDAY)
    assert [part.rows for part in rival.history(PAGES).current().parts] == [2, 2, 1]
    assert len(list(tmp_path.glob("pages/parts/*"))) == 3


def test_append_fails_if_key_was_inserted_concurrently(spark, rival):
    first_df, second_df = (
        pages(spark, MONDAY, ("a", url)) for url in ("first", "second")
    )
    store = ConcurrentWriteStore(
        spark, rival.root, PAGES, lambda: rival.append(PAGES, first_df)
    )
    with pytest.raises(ConstraintError, match="key_exists"):
        store.append(PAGES, second_df)
    assert tuples(store.read(PAGES)) == tuples(first_df)


def test_concurrent_writers_cannot_add_same_column_with_different_types(spark, rival):
    def add_visits(store, data_type):
        batch_df = pages(spark, MONDAY, (data_type, None)).withColumn(
            "visits", lit(1).cast(data_type)
        )
        store.upsert(PAGES.with_columns(visits=data_type), batch_df)

    store = ConcurrentWriteStore(
        spark, rival.root, PAGES, lambda: add_visits(rival, "bigint")
    )
    with pytest.raises(SchemaError, match="visits is stored as bigint"):
        add_visits(store, "string")
    assert tuples(store.read(PAGES).select("id", "visits")) == [("bigint", 1)]


def test_concurrent_loads_lose_no_rows(spark, tmp_path, rival):
    def write(load_id):
        batch_df = pages(spark, MONDAY, (load_id, load_id), ("shared", load_id))
        return ParquetStore(spark, str(tmp_path)).load(PAGES, batch_df, load_id=load_id)

    with ThreadPoolExecutor(4) as pool:
        results = list(pool.map(write, "abcd"))
    last_load_id = rival.history(PAGES).current().load_id
    assert tuples(rival.read(PAGES).select("id", "url")) == [
        *zip("abcd", "abcd"),
        ("shared", last_load_id),
    ]
    assert (
        sum(counts.inserted_rows for counts in results)
        == rival.summary(PAGES).stored_rows
        == 5
    )
