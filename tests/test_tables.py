"""Tests for staging and the nine table builders: results on hand-written rows and query plans."""

import re

import pytest

from rosterloom import Settings, build_tables, roster_entries, schema
from rosterloom.plans import staging, tables
from rosterloom.plans.delivery import read_entries
from tests.support.compare import records, tuples
from tests.support.rosters import GOLDEN_ROWS, GOLDEN_ROW_COUNTS, JANE, make_raw_df

JANE_ID = "c1ba7f13efba549284e27cffd4a984d821c309d07348a37ac131fc61a1ffc27d"
NAMESAKE_ID = "561e0bfc98fc713e11c7de276fc5603828f8fc7d6f8ba6ac9d09a3857c16b2aa"

# Keys already persisted for the golden rows. Changing the key derivation would orphan them.
FIXED_KEYS = {
    schema.EVENTS: {
        "0bd4a02bcf74436e35d9eed196a0e34f64c548bf4e9c62bd667ffe1bba3a59e4",
        "1c1b15c264c95e8eea6924a685372fe88e11375b48422ba0e091ac9a11a3d1fe",
        "9fd9835c940fe4e9fae0844b81423f52dd6a655101660111fda041581c30ade2",
    },
    schema.INSTITUTIONS: {
        "fbb6c79080f619b29a1f83ec3caf2b93c191e1181a502b43a54f12139822115b",
        "866a82350c958ec7156393eb638f91c98e7c1188c72dcdd356467a83475bdca8",
    },
    schema.PROFILES: {
        "1ff08a33657a447eed928d56b47be282f2d17f14c72625b40858e499b5e95214"
    },
    schema.SPECIALIZATIONS: {
        "3751479e965e48257b2efa58382964b3c8ea916b074f193cd3d18f2478e916ad"
    },
    schema.CONTACTS: {
        "e9381b628b172c03b5e512dd2e4caffac88274e3be460c2da7d1f00eb3eb4d64"
    },
    schema.CREDENTIALS: {
        "dc4505f098e51e1b7024cd7dae1287f3f2c6d7bdf98a3b4f59c7d36a7f2b19f3"
    },
}


@pytest.fixture(scope="module")
def built(spark):
    entries_df = roster_entries(make_raw_df(spark, GOLDEN_ROWS).repartition(5))
    return {table: records(df) for table, df in build_tables(entries_df).items()}


def get_distinct_values(rows, column, **filters):
    return {row[column] for row in rows if filters.items() <= row.items()}


def test_staging_drops_blank_and_duplicate_rows_but_keeps_nameless_rows(spark):
    staged_df = staging.stage_rows(make_raw_df(spark, GOLDEN_ROWS))
    assert get_distinct_values(records(staged_df), "row_no") == {
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        10,
        11,
    }
    assert get_distinct_values(records(staging.nameless_rows(staged_df)), "row_no") == {
        10
    }


def test_staging_accepts_sheet_headers_without_curation_columns(spark):
    raw_df = make_raw_df(spark, GOLDEN_ROWS)
    renamed_df = raw_df.select(
        *schema.POSITION_COLUMNS,
        *(
            raw_df[schema.CELL_NAMES[header]].alias(header)
            for header in schema.STAGED_NAMES
        ),
    )
    assert tuples(staging.stage_rows(renamed_df)) == tuples(staging.stage_rows(raw_df))


def test_row_counts_and_unique_keys(built):
    assert {table.name: len(rows) for table, rows in built.items()} == GOLDEN_ROW_COUNTS
    assert all(
        len(get_distinct_values(rows, table.key)) == len(rows)
        for table, rows in built.items()
    )


@pytest.mark.parametrize("table", FIXED_KEYS, ids=lambda table: table.name)
def test_keys_are_stable(built, table):
    assert FIXED_KEYS[table] <= get_distinct_values(built[table], table.key)


def test_tables_have_valid_foreign_keys_and_no_empty_strings(built):
    for table, rows in built.items():
        assert all("" not in row.values() for row in rows)
        for column, parent in table.parents.items():
            assert get_distinct_values(rows, column) <= get_distinct_values(
                built[parent], parent.key
            ) | {None}


def test_deduplication_keeps_first_row_and_first_non_null_profile_url(built):
    assert get_distinct_values(built[schema.EVENTS], "cme_url") == {
        "https://example.org/e1"
    }
    spellings = get_distinct_values(
        built[schema.INSTITUTIONS], "affiliation", city="boston"
    )
    assert spellings == {"Lakeside Clinic"}
    source_urls = get_distinct_values(
        built[schema.PROFILES], "source_url", source_id=JANE_ID
    )
    assert source_urls == {"https://example.org/jane"}


def test_flagged_namesake_is_treated_as_distinct_person(built):
    specialties = get_distinct_values(
        built[schema.SPECIALIZATIONS], "specialization", source_id=NAMESAKE_ID
    )
    assert specialties == {"oncology", "hand surgery"}
    assert get_distinct_values(
        built[schema.AFFILIATIONS], "affiliation_id", source_id=NAMESAKE_ID
    ) == {None}
    assert not get_distinct_values(
        built[schema.MEMBERSHIPS], "member_of", source_id=NAMESAKE_ID
    )


def test_settings_capitalization_affects_only_attribute_keys(spark):
    raw_df = make_raw_df(
        spark, [JANE | {"email": "jane@example.org", "bio": "Leads trials"}]
    )
    default_keys, capitalized_keys = (
        {table: df.first()[table.key] for table, df in build_tables(entries_df).items()}
        for entries_df in (
            roster_entries(raw_df),
            roster_entries(raw_df, Settings("CME", "Oncology")),
        )
    )
    attribute_tables = {
        schema.SPECIALIZATIONS,
        schema.CONTACTS,
        schema.CREDENTIALS,
        schema.BIOGRAPHIES,
    }
    assert {
        table
        for table in default_keys
        if default_keys[table] != capitalized_keys[table]
    } == attribute_tables


@pytest.mark.parametrize("table", schema.TABLES, ids=lambda table: table.name)
def test_builder_plan_has_one_pruned_scan_and_one_shuffle(
    spark, medium_dir, capsys, table
):
    tables.BUILDERS[table](read_entries(spark, medium_dir)).explain("formatted")
    plan = capsys.readouterr().out
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)
    assert not re.search("Join|Window|Python|Arrow", " ".join(operators))
    assert "IsNotNull(hcp_full_name)" in plan
    assert ("bio:string" in re.split("[<,>]", plan)) == (table is schema.BIOGRAPHIES)
