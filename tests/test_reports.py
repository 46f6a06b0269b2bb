"""Tests for reports on a small hand-written dataset with easily verified results."""

import pytest

from rosterloom import Target, load_rows, roster_entries, schema
from rosterloom.reports import events, people, sponsors
from tests.support.compare import tuples
from tests.support.rosters import JANE, make_raw_df

ROWS = [
    JANE | {"year": "2019", "disclosures": "Consultant: ACME, Zeta; Stock: Zeta, zeta"},
    JANE | {"year": "2019", "role": "Co-Chair"},
    JANE | {"year": "2020", "sponsor": " Omega ", "institution": "Rive Institute"},
    JANE | {"year": "2023", "disclosures": "stock:Zeta"},
    JANE | {"year": "2020", "sponsor": " Omega ", "hcp_full_name": "Bo Li"},
]


@pytest.fixture(scope="module")
def entries(spark):
    return roster_entries(make_raw_df(spark, ROWS))


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Return memberships and events read back from the store, where the event year is a date."""
    target = Target.at(spark, str(tmp_path_factory.mktemp("store")))
    load_rows(make_raw_df(spark, ROWS), target)
    return target.store.read(schema.MEMBERSHIPS), target.store.read(schema.EVENTS)


def test_rollup_counts_distinct_people_at_each_level(stored):
    assert tuples(sponsors.roll_up_sponsor_activity(*stored)) == [
        ("sponsor", "acme", None, 2, 3, 1),
        ("sponsor", "omega", None, 1, 2, 2),
        ("sponsor_year", "acme", 2019, 1, 2, 1),
        ("sponsor_year", "acme", 2023, 1, 1, 1),
        ("sponsor_year", "omega", 2020, 1, 2, 2),
        ("total", None, None, 3, 5, 2),
    ]


def test_topic_trends_do_not_compare_across_year_gaps(stored):
    assert tuples(events.compute_topic_trends(*stored).drop("topic", "year_share")) == [
        (2019, 1, 1, 1, 1),
        (2020, 1, 0, 2, 1),
        (2023, 1, 1, 1, 0),
    ]


def test_sponsor_conflicts_match_disclosures_from_any_year(stored, entries):
    assert tuples(
        sponsors.find_sponsor_conflicts(*stored, entries).drop("source_id")
    ) == [
        ("acme", 2, pytest.approx(2 / 3), "names_sponsor"),
        ("omega", 1, 1.0, "no_disclosure"),
        ("omega", 1, pytest.approx(1 / 3), "silent"),
    ]


def test_disclosure_relationships_are_counted_once_per_row(entries):
    assert tuples(
        sponsors.aggregate_disclosure_relationships(entries).drop("source_id")
    ) == [
        ("consultant", "acme", 1, 2019, 2019),
        ("consultant", "zeta", 1, 2019, 2019),
        ("stock", "zeta", 2, 2019, 2023),
    ]


def test_returning_to_institution_starts_new_affiliation_period(entries):
    history_df = people.build_affiliation_history(
        entries.filter("hcp_last_name = 'doe'")
    )
    first_period, second_period, third_period = tuples(history_df.drop("source_id"))
    assert first_period == (2019, 2019, third_period[2], None, False)
    assert second_period[:2] == (2020, 2020)
    assert third_period == (2023, 2023, first_period[2], second_period[2], True)
