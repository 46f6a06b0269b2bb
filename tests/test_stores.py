"""Tests for the contract shared by both stores and for store-specific behavior."""

import random
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

from rosterloom import ParquetStore
from rosterloom.operators import skew
from rosterloom.schema import EVENTS
from rosterloom.sinks import parts
from rosterloom.sinks.constraints import ConstraintError, conform, with_audit_times
from rosterloom.sinks.evolution import SchemaError
from tests.support.compare import (
    records,
    count_scanned_rows,
    find_folders_shuffled_before_join,
    tuples,
)
from tests.support.rosters import frame, utc
from tests.support.stores import (
    MONDAY,
    PAGES,
    TUESDAY,
    list_data_files,
    make_numbered_pages,
    pages,
)


@pytest.fixture
def parquet_store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "store [1]"))


@pytest.fixture(params=["parquet_store", "jdbc_store"])
def store(request):
    return request.getfixturevalue(request.param)


def events(spark, *rows):
    full_rows = [
        dict.fromkeys(EVENTS.columns) | {"transaction_id": "e"} | row for row in rows
    ]
    return with_audit_times(
        spark.createDataFrame(pa.Table.from_pylist(full_rows)), MONDAY
    )


def test_conform_reports_all_violations_without_truncating(spark):
    events_df = frame(
        spark,
        "transaction_id therapeutic_area sponsor year",
        [("a", "x", "s" * 255, "2021"), ("b" * 256, "x" * 256, "s" * 256, "2021-22")],
    )
    all_violations = (
        "bad_year,sponsor_too_long,therapeutic_area_too_long,transaction_id_too_long"
    )
    assert tuples(
        conform(events_df, EVENTS).select(length("sponsor"), "year", "violation")
    ) == [
        (255, date(2021, 1, 1), None),
        (256, None, all_violations),
    ]


@pytest.mark.parametrize("rows_per_bucket", [30, parts.ROWS_PER_BUCKET])
def test_writes_persist_only_inserted_or_updated_rows(spark, tmp_path, rows_per_bucket):
    rng = random.Random(5)
    expected = {}
    rows_written = 0
    for step, size in enumerate([100, 12, 2, 5, 5, 1, 45]):
        store = ParquetStore(
            spark, str(tmp_path / "it's [1]"), rows_per_bucket=rows_per_bucket
        )
        now = utc(2026, 1, rng.randint(1, 28))
        is_upsert = step % 3 != 1
        ids = [
            f"{n}"
            for n in (rng.sample(range(94, 100 + size), size) if step else range(size))
        ]
        write = store.upsert if is_upsert else store.insert_absent
        write(PAGES, pages(spark, now, *((key, f"{step}") for key in ids)))
        for key in ids:
            if is_upsert or key not in expected:
                expected[key] = (
                    key,
                    f"{step}",
                    expected[key][2] if key in expected else now,
                    now,
                )
                rows_written += 1
        assert tuples(store.read(PAGES)) == sorted(expected.values())
        assert store.summary(PAGES) == (
            len(expected),
            max(row[3] for row in expected.values()),
        )
        assert (
            sum(pq.read_metadata(path).num_rows for path in list_data_files(tmp_path))
            == rows_written
        )


def test_upsert_above_broadcast_limit_does_not_rewrite_adopted_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 5)
    make_numbered_pages(spark, MONDAY, range(40), "old").write.parquet(
        str(tmp_path / "given")
    )
    root = tmp_path / "store"
    store = ParquetStore(spark, str(root), {PAGES: str(tmp_path / "given")})
    store.upsert(PAGES, make_numbered_pages(spark, TUESDAY, range(30, 90), "new"))
    assert sum(pq.read_metadata(path).num_rows for path in list_data_files(root)) == 60
    counts_df = (
        ParquetStore(spark, str(root)).read(PAGES).groupBy("url", "created_at").count()
    )
    assert tuples(counts_df) == [
        ("new", MONDAY, 10),
        ("new", TUESDAY, 50),
        ("old", MONDAY, 30),
    ]


@pytest.mark.usefixtures("hostile_session")
def test_reads_and_writes_do_not_shuffle_stored_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(parts, "MAX_LISTED_KEYS", 0)
    store = ParquetStore(spark, str(tmp_path), rows_per_bucket=30)
    store.upsert(PAGES, make_numbered_pages(spark, MONDAY, range(100), "old"))
    (base_part_dir,) = tmp_path.glob("pages/parts/*")
    original_write = store.parts(PAGES).write
    shuffled_dirs = set()

    def spy_write(df, *args, **kwargs):
        shuffled_dirs.update(find_folders_shuffled_before_join(df))
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(store.parts(PAGES), "write", spy_write)
    for ids in (range(95, 105), range(95, 99), range(50, 150)):
        store.upsert(PAGES, make_numbered_pages(spark, TUESDAY, ids, "new"))
        shuffled_dirs.update(find_folders_shuffled_before_join(store.read(PAGES)))
    assert shuffled_dirs and base_part_dir.name not in shuffled_dirs
    assert len(list(max(tmp_path.glob("pages/parts/*")).glob("part-*"))) == 4
    assert tuples(store.read(PAGES).groupBy("url").count()) == [
        ("new", 100),
        ("old", 50),
    ]


@pytest.mark.parametrize("listed_keys", [parts.MAX_LISTED_KEYS, 0])
def test_small_batch_opens_only_files_containing_its_keys(
    spark, tmp_path, monkeypatch, listed_keys
):
    monkeypatch.setattr(parts, "MAX_LISTED_KEYS", listed_keys)
    store = ParquetStore(spark, str(tmp_path), rows_per_bucket=50)
    ids = range(100, 110)
    store.upsert(PAGES, make_numbered_pages(spark, MONDAY, range(3_000), "old"))
    keys_by_file = {
        path: pq.read_table(path)["id"].to_pylist()
        for path in list_data_files(tmp_path)
    }
    assert len(keys_by_file) == 64 and all(
        keys == sorted(keys) for keys in keys_by_file.values()
    )
    for path, keys in keys_by_file.items():
        if set(keys).isdisjoint(map(str, ids)):
            path.write_bytes(b"damaged for the test, so that opening it fails")

    batch_df = make_numbered_pages(spark, TUESDAY, ids, "new")
    with pytest.raises(ConstraintError, match="10 key"):
        store.append(PAGES, batch_df)
    assert store.load(PAGES, batch_df) == (10, 0, 10)
    matched_df = store.lookup(PAGES, batch_df.select("id"))
    assert tuples(matched_df) == [(f"{n}", "new", MONDAY, TUESDAY) for n in ids]


def test_point_lookup_scans_at_most_one_parquet_page(spark, parquet_store):
    digests_df = spark.range(0, 100_000, 1, 1).selectExpr("sha2(string(id), 256) AS id")
    parquet_store.upsert(PAGES, with_audit_times(digests_df, MONDAY))
    hit_df = parquet_store.lookup(PAGES, frame(spark, "id", [digests_df.first()]))
    miss_df = parquet_store.lookup(PAGES, frame(spark, "id", [("8" * 64,)]))
    assert 0 < count_scanned_rows(hit_df) <= 20_000 and hit_df.count() == 1
    assert count_scanned_rows(miss_df) == 0


def test_write_counts_rows_without_rereading_output(spark, tmp_path, monkeypatch):
    store = ParquetStore(spark, str(tmp_path), rows_per_bucket=30)
    assert store.load(PAGES, make_numbered_pages(spark, MONDAY, range(50), "old")) == (
        50,
        50,
        0,
    )
    original_write = store.parts(PAGES).write

    def write_and_corrupt(*args, **kwargs):
        part, metrics = original_write(*args, **kwargs)
        for path in list_data_files(tmp_path / "pages" / "parts" / part.folders[0]):
            path.write_bytes(b"damaged for the test, so that opening it fails")
        return part, metrics

    monkeypatch.setattr(store.parts(PAGES), "write", write_and_corrupt)
    assert store.load(
        PAGES, make_numbered_pages(spark, TUESDAY, range(40, 110), "new")
    ) == (70, 60, 10)
    assert store.summary(PAGES) == (110, TUESDAY)


def test_reads_are_isolated_from_later_and_uncommitted_writes(
    spark, parquet_store, tmp_path
):
    parquet_store.upsert(PAGES, pages(spark, MONDAY, ("a", "1")))
    snapshot_df = parquet_store.read(PAGES)
    parquet_store.upsert(PAGES, pages(spark, TUESDAY, ("a", "2")))
    assert snapshot_df.first().url == "1"

    max(tmp_path.glob("*/pages/states/0*.json")).unlink()
    recovered_store = ParquetStore(spark, parquet_store.root)
    assert recovered_store.read(PAGES).first().url == "1"
    recovered_store.upsert(PAGES, pages(spark, TUESDAY, ("a", "3")))
    assert tuples(recovered_store.read(PAGES)) == [("a", "3", MONDAY, TUESDAY)]


def test_schema_evolution_adds_columns_but_preserves_types(
    spark, parquet_store, tmp_path
):
    def with_visits(data_type):
        batch_df = pages(spark, TUESDAY, ("a", "3")).withColumn(
            "visits", lit(7).cast(data_type)
        )
        return PAGES.with_columns(visits=data_type), batch_df

    parquet_store.upsert(PAGES, pages(spark, MONDAY, ("a", "1"), ("b", "2")))
    parquet_store.load(*with_visits("bigint"), load_id="wider")
    store = ParquetStore(spark, parquet_store.root)
    files_before = list_data_files(tmp_path)
    assert sum(pq.read_metadata(path).num_rows for path in files_before) == 3
    assert tuples(store.read(PAGES).select("id", "visits")) == [("a", 7), ("b", None)]

    with pytest.raises(
        SchemaError, match="visits is stored as bigint, but the batch has string"
    ):
        store.upsert(*with_visits("string"))
    assert list_data_files(tmp_path) == files_before
    store.load(*with_visits("int"), load_id="wider")
    assert [state.schema_version for state in store.history(PAGES).writes()] == [
        2,
        2,
        1,
        0,
    ]
    assert store.read_state(PAGES, 1).columns == list(PAGES.columns)
    assert store.read_state(PAGES, 3).dtypes[-1] == ("visits", "bigint")
    store.undo(PAGES, "wider")
    assert store.read(PAGES).columns == list(PAGES.columns)


def test_empty_batch_still_evolves_schema(spark, parquet_store):
    parquet_store.upsert(PAGES, pages(spark, MONDAY, ("a", "1")))
    empty_df = pages(spark, TUESDAY, ("b", "2")).limit(0).withColumn("visits", lit(7))
    parquet_store.upsert(PAGES.with_columns(visits="int"), empty_df)
    assert tuples(parquet_store.read(PAGES)) == [("a", "1", MONDAY, MONDAY, None)]
