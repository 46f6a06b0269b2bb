"""Tests for the volume of data that large jobs shuffle and write to scratch tables."""

import random
from string import ascii_lowercase

import pytest

from rosterloom import ParquetStore, roster_entries, schema, workspace
from rosterloom.matching import merge
from rosterloom.models.term_votes import predict_labels
from rosterloom.operators import skew
from rosterloom.operators.digests import pack, unpack
from rosterloom.operators.edit_distance import find_similar_pairs
from rosterloom.plans import series, tables
from rosterloom.plans.folding import LOAD_COLUMNS, merge_loads
from rosterloom.quality.provenance import build_row_lineage
from tests.support import brute_force
from tests.support.compare import tuples
from tests.support.plans import get_shuffle_schemas
from tests.support.rosters import GOLDEN_ROWS, frame, make_raw_df
from tests.support.stores import list_data_files

pytestmark = pytest.mark.usefixtures("hostile_session")


@pytest.fixture
def scratch(monkeypatch):
    """Capture each scratch table write as a (source, materialized) pair of DataFrames."""
    writes, original_write = [], workspace._written

    def spy_write(df, path):
        materialized_df = original_write(df, path)
        writes.append((df, materialized_df))
        return materialized_df

    monkeypatch.setattr(workspace, "_written", spy_write)
    return writes


def test_packing_halves_digest_size_and_round_trips_other_strings(spark):
    digest = "0f" * 32
    non_digests = [
        digest.upper(),
        f"{digest}\n",
        digest[1:],
        "ab",
        "",
        "\0",
        "é😀",
        None,
    ]
    df = frame(spark, "id", [(text,) for text in (digest, *non_digests)])
    assert len(pack(df, ["id"]).first().id) == 33
    assert tuples(unpack(pack(df, ["id"]).distinct(), ["id"])) == tuples(df)


def test_common_first_name_keeps_scratch_rows_per_name_bounded(spark, scratch):
    # The names are synthetic.
    rng = random.Random(0)
    names = ["maria " + "".join(rng.choices(ascii_lowercase, k=9)) for _ in range(150)]
    names += [name[:8] + name[9:] + "x" for name in names[:10]] + [
        name[1:] for name in names[:10]
    ]
    pairs_df = find_similar_pairs(
        frame(spark, "site name", [(0, name) for name in names]), "name", "site"
    )
    assert tuples(pairs_df.drop("block")) == sorted(brute_force.near_pairs(names))
    assert sum(df.count() for _, df in scratch) < 5 * len(names)


@pytest.mark.parametrize(("words", "most_passing"), [(1, 2_000), (1_000, 220)])
def test_bloom_filter_has_no_false_negatives(spark, monkeypatch, words, most_passing):
    monkeypatch.setattr(skew, "_SIEVE_WORDS", words)
    candidates, unmatched = map(
        tuples, skew.split_by_bloom_filter(spark.range(2_000), spark.range(200), ["id"])
    )
    assert sorted(candidates + unmatched) == [(n,) for n in range(2_000)]
    assert (
        candidates[:200] == [(n,) for n in range(200)]
        and len(candidates) <= most_passing
    )


def test_merge_shuffles_entries_only_to_build_each_table(spark, monkeypatch):
    monkeypatch.setattr(merge, "store_batches", lambda target, batches: batches)
    batches, memberships_df = merge.merge_people(
        roster_entries(make_raw_df(spark, GOLDEN_ROWS)), None
    )
    assert [
        len(get_shuffle_schemas(batches[table])) for table in schema.CHILD_TABLES
    ] == [1] * 6
    assert [
        "source_id:binary" in fields for fields in get_shuffle_schemas(memberships_df)
    ] == [True, True]


def test_terms_omit_string_keys_and_predictions_match_across_join_strategies(
    spark, scratch, monkeypatch
):
    # Each text has a common term, a unique term and a rare term that determines its label.
    rows = [
        (f"{n:064}", f"a{n % 2} {n} b{n % 20}", f"label {n % 20}") for n in range(60)
    ]
    examples_df = frame(spark, "id text label", rows)
    for broadcast_limit in (skew.MAX_BROADCAST_KEYS, 25):
        monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", broadcast_limit)
        predictions_df = predict_labels(
            examples_df.drop("label"), examples_df.drop("text")
        )
        assert tuples(predictions_df) == tuples(examples_df.drop("text"))
    term_schemas = [dict(df.dtypes) for _, df in scratch if "term" in df.columns]
    assert {dtypes.get("key") for dtypes in term_schemas} == {"bigint", None}


def test_folder_loads_store_intermediate_digests_as_binary(spark, scratch, monkeypatch):
    monkeypatch.setattr(
        series, "store_delivery", lambda target, raw_df, batches, *_: batches
    )
    raw_df = make_raw_df(spark, GOLDEN_ROWS)
    configs_df = frame(
        spark, " ".join(series.CONFIG_COLUMNS), [("raw", "cme", "oncology")]
    )
    batches, _ = series.load_folders(raw_df, configs_df, None)
    state_schemas = [df.dtypes for _, df in scratch if "load_count" in df.columns]
    id_fields = {
        field
        for dtypes in state_schemas
        for field in dtypes
        if field[0] in schema.ID_COLUMNS
    }
    assert id_fields == {
        (name, "binary") for name in schema.ID_COLUMNS if name != schema.PROFILE_ID
    }
    expected_df = tables.membership_table(roster_entries(raw_df))
    assert tuples(batches[schema.MEMBERSHIPS].select(*expected_df.columns)) == tuples(
        expected_df
    )


def test_backfill_does_not_shuffle_membership_digests_as_strings(spark, monkeypatch):
    monkeypatch.setattr(
        series, "store_delivery", lambda target, raw_df, batches, *_: batches
    )
    memberships_df = series.backfill(make_raw_df(spark, GOLDEN_ROWS), None)[
        schema.MEMBERSHIPS
    ]
    shuffle_schemas = " ".join(get_shuffle_schemas(memberships_df))
    assert shuffle_schemas and not any(
        f"{name}:string" in shuffle_schemas for name in schema.ID_COLUMNS
    )


def test_stored_digest_size_stays_close_to_32_bytes(spark, tmp_path):
    digests_df = spark.range(10_000).selectExpr("sha2(string(id), 256) AS id")
    ParquetStore(spark, str(tmp_path)).upsert(
        schema.Table("ids", {"id": "string"}), digests_df
    )
    assert sum(path.stat().st_size for path in list_data_files(tmp_path)) < 45 * 10_000


def test_lineage_shuffles_non_skewed_keys_once_as_binary(spark, scratch):
    lineage_df = build_row_lineage(roster_entries(make_raw_df(spark, GOLDEN_ROWS[:3])))
    step_dfs = [lineage_df, *(df for df, _ in scratch)]
    assert [
        "row_key:binary" in fields
        for df in step_dfs
        for fields in get_shuffle_schemas(df)
    ] == [True]


def test_backfill_builds_and_merges_each_table_in_one_shuffle(spark, monkeypatch):
    monkeypatch.setattr(
        series, "store_delivery", lambda target, raw_df, batches, *_: batches
    )
    batches = series.backfill(make_raw_df(spark, GOLDEN_ROWS), None)
    assert [len(get_shuffle_schemas(batches[table])) for table in schema.TABLES] == [
        1
    ] * 9


def test_merge_loads_uses_latest_load_values_even_if_null(spark):
    cleared_url_rows = [
        ("a", 1, 1, "old", "page"),
        ("a", 2, 2, "new", None),
        ("a", None, 0, "undated", "x"),
    ]
    late_url_rows = [
        ("b", 1, 1, "old", "page"),
        ("b", 3, 2, "new", None),
        ("b", 3, 3, "next", "later"),
    ]
    df = frame(spark, "id load row_no name url", cleared_url_rows + late_url_rows)
    merged_df = merge_loads(schema.PROFILES, df, ["id"], "load", ["row_no"], ["url"])
    assert tuples(merged_df.select("id", "name", "url", *LOAD_COLUMNS)) == [
        ("a", "new", None, 1, 2, 2),
        ("b", "new", "later", 1, 3, 2),
    ]
