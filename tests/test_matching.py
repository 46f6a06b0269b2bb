"""Tests for fuzzy matching against brute-force results, and for the tables written by a merge."""

from collections import Counter, defaultdict
from itertools import combinations

from rosterloom import Target, roster_entries, schema
from rosterloom.matching import queries
from rosterloom.matching.merge import SURVIVORS, merge_people
from rosterloom.plans.tables import BUILDERS
from tests.support import brute_force
from tests.support.compare import records, run_statement, tuples
from tests.support.rosters import JANE, make_raw_df


def test_similar_name_pairs_match_brute_force(spark, data_dir):
    names = {
        row["source_id"]: " ".join(filter(None, map(row.get, schema.NAME_PARTS)))
        for row in run_statement(data_dir, "profile_table")
    }
    affiliations = defaultdict(set)
    for link in run_statement(data_dir, "affiliation_table"):
        affiliations[link["source_id"]] |= {link["affiliation_id"]} - {None}
    expected = []
    for a, b in combinations(sorted(filter(names.get, names)), 2):
        if brute_force.is_within_two_edits(names[a], names[b]):
            distance = brute_force.edit_distance(names[a], names[b])
            shares_affiliation = bool(affiliations[a] & affiliations[b])
            expected.append((a, b, names[a], names[b], distance, shares_affiliation))
    assert tuples(queries.similar_name_pairs(spark, data_dir)) == expected


def test_institution_clusters_match_brute_force(spark, data_dir):
    institutions = {
        row["affiliation_id"]: row
        for row in run_statement(data_dir, "institution_table")
    }
    person_counts = Counter(
        link["affiliation_id"] for link in run_statement(data_dir, "affiliation_table")
    )
    edges = [
        (a, b)
        for a, b in combinations(institutions, 2)
        if all(
            institutions[a][column] == institutions[b][column]
            for column in schema.LOCATION_COLUMNS
        )
        and brute_force.is_within_two_edits(
            *(institutions[key]["affiliation"].lower().strip() for key in (a, b))
        )
    ]
    expected = []
    for cluster in brute_force.find_connected_components(institutions, edges):
        canonical_id = min(cluster, key=lambda key: (-person_counts[key], key))
        cluster_fields = (
            canonical_id,
            institutions[canonical_id]["affiliation"],
            len(cluster),
        )
        expected += [
            (key, institutions[key]["affiliation"], *cluster_fields) for key in cluster
        ]
    assert tuples(queries.institution_clusters(spark, data_dir)) == sorted(expected)


def test_merged_tables_match_tables_built_from_corrected_names(spark, tmp_path):
    # The NPI and the addresses are synthetic test data.
    npi = {"npi": "1234567893"}
    email = {"email": "doe@example.org"}
    rows = [
        JANE | npi,
        JANE | {"role": "Chair"},
        JANE | npi | email | {"hcp_full_name": "Jnae Doe", "bio": "Leads trials"},
        JANE
        | email
        | {"hcp_full_name": "J. Doe", "specialty": "Urology", "institution": None},
    ]
    colleague_rows = [JANE | email | {"hcp_full_name": "Sam Roe"}]
    corrected_rows = [row | {"hcp_full_name": "Jane Doe"} for row in rows]
    target = Target.at(spark, str(tmp_path))

    merged = merge_people(
        roster_entries(make_raw_df(spark, rows + colleague_rows)), target
    )

    assert sorted(row["merged_rows"] for row in records(merged.memberships)) == [
        1,
        1,
        3,
    ]
    survivor_counts = Counter(
        row["survivor_id"] for row in records(target.store.read(SURVIVORS))
    )
    assert sorted(survivor_counts.values()) == [1, 3]
    for table in (schema.PROFILES, *schema.CHILD_TABLES):
        expected_df = BUILDERS[table](
            roster_entries(make_raw_df(spark, corrected_rows + colleague_rows))
        )
        assert tuples(target.store.read(table).select(*expected_df.columns)) == tuples(
            expected_df
        )
