"""Tests for audits and reports on a small dataset, checked against hand-computed results.

All names, addresses and provider numbers are synthetic.
"""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterloom import schema
from rosterloom.cli import get_builtin_queries
from rosterloom.schema import PROFILE_ID, RAW_CELLS
from rosterloom.sources.dataset import STORED_NAMES
from tests.support.compare import sort_rows, tuples
from tests.support.rosters import make_raw_table, utc


def key(text):
    return hashlib.sha256(text.encode()).hexdigest()


ANN = key("annaleenan")
BO = key("boNonelinan")
JOSE = key("josdecruznan")
FORUM = key("oncologyacmeforumlung2021")
SPACED_FORUM = key("oncologyacmefo rum lung2021")
TALK = key("oncologynantalknanTBD")
RIVE = key("riveparisnonefr")
LAKE = key("lakenonenonefr")
NOWHERE = key("hutnonenonenone")
NPI, OTHER_NPI = "1234567893", "9999999995"
EARLY, LATE = utc(2023, 1, 1), utc(2024, 1, 1)

_ANN = {"hcp_full_name": "Ann A Lee"}
_FORUM = {"cme_name": "Forum", "sponsor": "Acme", "topic": "Lung", "year": "2021"}
_RIVE = {"institution": "Rive", "city": "Paris", "country": "FR"}
_FIRST_ROW = (
    _ANN
    | _FORUM
    | _RIVE
    | {"role": "Speaker", "npi": NPI, "specialty": "Skin, and Lung"}
)

FILE_A_ROWS = [
    _FIRST_ROW,
    _FIRST_ROW | {"notes": "again"},
    {"notes": " ", "city": ""},
    _FORUM | {"email": "a@b", "completed_by": "kim"},
    _FORUM
    | _RIVE
    | {
        "hcp_full_name": "AN NA LEE",
        "institution": "RIVE",
        "role": "Host",
        "source_link": "late",
    }
    | {"npi": f" {OTHER_NPI}.0", "bio": "Bb", "credential": "MD"},
]
FILE_B_ROWS = [
    _FIRST_ROW,
    _ANN
    | {
        "cme_name": "Talk",
        "year": "TBD",
        "role": "Chair",
        "bio": "aa",
        "email": "a@b.c ",
    },
    _FIRST_ROW | {"hcp_full_name": "Bo Li", "role": "Co-Chair", "specialty": "lung"},
    {
        "hcp_full_name": "Bo Li",
        "institution": "Lake",
        "country": "fr",
        "npi": "1234567890",
    },
    _FORUM
    | {"hcp_full_name": "José de la Cruz", "cme_name": "Fo rum", "topic": " Lung"}
    | {"institution": "Hut"},
]


def stored(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


STORED_ROWS = {
    schema.EVENTS: stored(
        "transaction_id sponsor therapeutic_area cme_name topic year cme_url",
        (FORUM, "acme", "oncology", "FORUM", "lung", date(2021, 1, 1), "old"),
        ("e2", "Zeta"),
        ("e3", None),
    ),
    schema.PROFILES: stored(
        "transaction_id source source_id hcp_first_name created_at",
        ("p1", "web", ANN, "ann", LATE),
        ("p2", "CME", ANN, None, None),
        ("p3", "cme", ANN, None, EARLY),
        ("p4", None, BO, None, EARLY),
    ),
    schema.INSTITUTIONS: stored(
        "affiliation_id reference affiliation", (NOWHERE, "cme", "Hut")
    ),
    schema.MEMBERSHIPS: stored(
        f"transaction_id {PROFILE_ID} member_of year",
        ("m1", "p1", FORUM, "2020"),
        ("m2", "p1", "e2", "2022"),
        ("m3", "p1", "e3", "2022"),
        ("m4", "p2", FORUM, "2020"),
        ("m5", "gone", "lost", "2021 "),
        ("m6", None, "e2", "2019"),
    ),
    schema.AFFILIATIONS: stored(
        "transaction_id affiliation_id", ("a1", None), ("a2", RIVE)
    ),
    schema.CONTACTS: stored(
        f"transaction_id {PROFILE_ID} contact contact_type updated_at created_at",
        ("c1", "p1", "never@x", "email", None, LATE),
        ("c2", "p1", "new@x", "email", EARLY, None),
        ("c3", "p1", "NEW@x", "email", EARLY, EARLY),
        ("c4", "p1", "tied@x", "email", EARLY, EARLY),
        ("c5", "p2", "555", "phone", LATE, LATE),
    ),
}


def make_change_rows(table, change_type, *keys):
    return [(table.name, row_key, change_type, None) for row_key in keys]


EXPECTED_RESULTS = {
    "person_directory": [
        (ANN, "ann", "a", "lee", "lung|skin", "md", "a@b.c", "Rive", 2, 2021, "aa"),
        (BO, "bo", None, "li", "lung", None, None, "Lake|Rive", 1, 2021, None),
        (JOSE, "jos", "de", "cruz", None, None, None, "Hut", 0, None, None),
    ],
    "current_contacts": [("p1", "ann", None, "NEW@x", EARLY, 3)],
    "top_faculty_by_topic": [
        ("lung", 1, BO, "bo", "li", 1, 1),
        ("lung", 2, ANN, "ann", "lee", 1, 0),
    ],
    "institution_ranking": [
        (RIVE, "Rive", "paris", "fr", 2, 2, 1),
        (LAKE, "Lake", None, "fr", 1, 1, 2),
        (NOWHERE, "Hut", None, None, 1, 0, 1),
    ],
    "specialty_coverage": [
        ("fr", None, "lung", 2, 2, 1.0),
        ("fr", None, "skin", 1, 1, 0.5),
    ],
    "faculty_retention": [(2020, 0, 2, 2, 1.0), (2020, 2, 1, 2, 0.5)],
    "sponsor_overlap": [("Zeta", "acme", 1, 1, 2, 0.5)],
    "cross_source_people": [(ANN, "ann", "lee", "CME|web", LATE, True)],
    "duplicate_events": [
        (FORUM, "Forum", 3, FORUM, 2),
        (SPACED_FORUM, "Fo rum", 0, FORUM, 2),
    ],
    "person_clusters": [(ANN, min(ANN, BO), 2), (BO, min(ANN, BO), 2), (JOSE, JOSE, 1)],
    "file_row_accounting": [("a", 5, 1, 1, 0, 1, 2), ("b", 5, 0, 0, 1, 0, 4)],
    "invalid_cells": [
        ("a", 4, "email", "a@b", "kim"),
        ("b", 2, "year", "TBD", None),
        ("b", 4, "npi", "1234567890", None),
    ],
    "load_preview": [
        (schema.EVENTS.name, FORUM, "different", "cme_name,cme_url"),
        *make_change_rows(schema.EVENTS, "new", SPACED_FORUM),
        *make_change_rows(schema.EVENTS, "stored_only", "e2", "e3"),
        *make_change_rows(
            schema.PROFILES,
            "new",
            *(key(f"cme{person_id}") for person_id in (ANN, BO, JOSE)),
        ),
        *make_change_rows(schema.PROFILES, "stored_only", "p1", "p2", "p3", "p4"),
        *make_change_rows(schema.INSTITUTIONS, "new", RIVE, LAKE),
        *make_change_rows(schema.INSTITUTIONS, "same", NOWHERE),
        *make_change_rows(
            schema.MEMBERSHIPS, "new", key(f"cme{ANN}{FORUM}speaker2021")
        ),
        *make_change_rows(schema.MEMBERSHIPS, "new", key(f"cme{ANN}{FORUM}host2021")),
        *make_change_rows(schema.MEMBERSHIPS, "new", key(f"cme{ANN}{TALK}chairTBD")),
        *make_change_rows(
            schema.MEMBERSHIPS, "new", key(f"cme{BO}{FORUM}co-chair2021")
        ),
        *make_change_rows(
            schema.MEMBERSHIPS, "stored_only", "m1", "m2", "m3", "m4", "m5", "m6"
        ),
        *make_change_rows(
            schema.AFFILIATIONS, "new", key(f"cme{ANN}{RIVE}"), key(f"cme{ANN}nan")
        ),
        *make_change_rows(
            schema.AFFILIATIONS, "new", key(f"cme{BO}{RIVE}"), key(f"cme{BO}{LAKE}")
        ),
        *make_change_rows(schema.AFFILIATIONS, "new", key(f"cme{JOSE}{NOWHERE}")),
        *make_change_rows(schema.AFFILIATIONS, "stored_only", "a1", "a2"),
        *make_change_rows(schema.CONTACTS, "new", key(f"cme{ANN}emaila@b.c")),
        *make_change_rows(schema.CONTACTS, "stored_only", "c1", "c2", "c3", "c4", "c5"),
    ],
    "orphan_links": [
        ("stored_memberships", "m5", PROFILE_ID, "gone"),
        ("stored_memberships", "m5", "member_of", "lost"),
        ("stored_affiliations", "a2", "affiliation_id", RIVE),
    ],
    "key_collisions": [("person", ANN, 2, 3)],
    "discarded_values": [
        ("cme_url", FORUM, "late", None, 1),
        ("affiliation", RIVE, "RIVE", "Rive", 1),
    ],
    "namesake_conflicts": [
        (ANN, NPI, 1, 2, "a", 1, "Ann A Lee", "Rive"),
        (ANN, OTHER_NPI, 1, 2, "a", 5, "AN NA LEE", "RIVE"),
    ],
    "key_audit": [
        ("staged", 6, 24, 3),
        (schema.EVENTS.name, 3, 7, 3),
        (schema.PROFILES.name, 3, 7, 3),
        (schema.INSTITUTIONS.name, 3, 6, 3),
        (schema.MEMBERSHIPS.name, 4, 8, 4),
        (schema.AFFILIATIONS.name, 5, 6, 5),
        (schema.SPECIALIZATIONS.name, 3, 5, 3),
        (schema.CONTACTS.name, 1, 6, 1),
        (schema.CREDENTIALS.name, 1, 5, 1),
        (schema.BIOGRAPHIES.name, 2, 6, 2),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    tables = {
        "roster_rows": pa.concat_tables(
            [make_raw_table(FILE_B_ROWS, "b"), make_raw_table(FILE_A_ROWS, "a")]
        ),
        "legacy_rows": pa.table(
            {
                "session_title": ["Keynote", "", None],
                "year": [2016.0, float("nan"), 2.5],
                "file_path": ["old"] * 3,
                "row_no": [1, 2, 3],
            }
        ),
    }
    for table, name in STORED_NAMES.items():
        arrow_schema = to_arrow_schema(StructType.fromDDL(table.schema))
        tables[name] = pa.Table.from_pylist(STORED_ROWS[table], arrow_schema)
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return lambda name: get_builtin_queries()[name](spark, str(data_dir))


@pytest.fixture(scope="module")
def results(run):
    """Run the queries concurrently, since a single query leaves cores idle."""
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda name: tuples(run(name)), name)
            for name in EXPECTED_RESULTS
        }


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_returns_expected_result(results, name):
    assert results[name].result() == sort_rows(EXPECTED_RESULTS[name])


def test_column_profile_distinguishes_null_blank_and_padded_cells(run):
    profile = {name: tuple(stats) for name, *stats in tuples(run("column_profile"))}
    assert sorted(profile) == sorted(RAW_CELLS)
    assert profile["notes"] == (8, 1, 0, 2, 5, " ", 1)
    assert profile["topic"] == (3, 0, 1, 2, 5, "Lung", 6)
    assert profile["city"] == (5, 0, 0, 1, 5, "Paris", 5)
    assert profile["state"] == (10, 0, 0, 0, None, None, 0)


def test_union_batches_aligns_columns_by_name_and_converts_numbers_to_integer_strings(
    run,
):
    rows = tuples(
        run("union_batches").select("batch", "row_no", "year", "session_title", "city")
    )
    assert len(rows) == 13
    assert ("current", 3, None, None, None) in rows
    assert rows[10:] == [
        ("legacy", 1, "2016", "Keynote", None),
        ("legacy", 2, None, None, None),
        ("legacy", 3, None, None, None),
    ]


def test_normalize_name_keeps_only_three_tokens(run):
    assert tuples(run("normalize_name"))[-1] == (
        "b",
        5,
        "José de la Cruz",
        "jos",
        "de",
        "cruz",
    )
