"""Tests for the network analysis jobs on graphs with known structure."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from rosterloom.network import communities, distance, influence, overlap, queries
from rosterloom.network.edges import build_indexed_graph
from tests.support.compare import records, run_statement, tuples
from tests.support.rosters import frame


def make_edges_df(spark, faculty_by_event):
    rows = [
        (person, event)
        for event, people in faculty_by_event.items()
        for person in people
    ]
    return frame(spark, "person event", rows)


def test_wedge_count_stays_linear_with_high_degree_nodes(spark):
    people = [f"p{i}" for i in range(500)]
    faculty_by_event = {"congress": [*people, "tba"]} | {
        f"talk {name}": [name, "tba"] for name in people
    }
    edges_df = make_edges_df(spark, faculty_by_event)
    assert (
        overlap._find_ranked_wedges(build_indexed_graph(edges_df).edges).count()
        < 2 * edges_df.count()
    )
    expected = sorted((name, "tba", 2, 2, 501) for name in people)
    assert tuples(overlap.find_co_faculty_pairs(edges_df)) == expected


def test_co_faculty_pairs_count_each_shared_event_once(spark):
    members = [f"p{i:03}" for i in range(120)]
    edges_df = make_edges_df(spark, {f"meeting {i}": members for i in range(100)})
    expected = [(a, b, 100, 100, 100) for a, b in combinations(members, 2)]
    assert tuples(overlap.find_co_faculty_pairs(edges_df)) == expected


@pytest.mark.usefixtures("hostile_session")
def test_co_faculty_pairs_in_dense_graph_with_overlapping_person_and_event_ids(spark):
    rng = random.Random(6)
    ids = [f"{i:02}" for i in range(30)]
    faculty_by_event = {event: rng.sample(ids, rng.randint(1, 14)) for event in ids}
    events = {
        person: {key for key in ids if person in faculty_by_event[key]}
        for person in ids
    }
    expected = [
        (a, b, len(events[a] & events[b]), len(events[a]), len(events[b]))
        for a, b in combinations(ids, 2)
        if len(events[a] & events[b]) > 1
    ]
    assert (
        tuples(overlap.find_co_faculty_pairs(make_edges_df(spark, faculty_by_event)))
        == expected
    )


def test_person_and_event_with_same_id_are_distinct_nodes(spark):
    scores = tuples(
        influence.compute_influence(make_edges_df(spark, {"x": ["x", "y"]}), steps=1)
    )
    assert scores == [
        ("event", "x", 2, pytest.approx(1.85)),
        ("person", "x", 1, pytest.approx(0.575)),
        ("person", "y", 1, pytest.approx(0.575)),
    ]


def test_hop_distances_traverse_entire_chain(spark):
    chain = {f"e{step}": [f"p{step:02}", f"p{step + 1:02}"] for step in range(12)}
    edges_df = make_edges_df(
        spark, {"big": ["a", "b", "p00"], "tied": ["x", "y", "z"]} | chain
    )
    assert tuples(
        distance.compute_hop_distances(
            edges_df, distance.find_largest_faculty(edges_df)
        )
    ) == [
        *((name, 0, None) for name in ("a", "b", "p00")),
        *((f"p{step:02}", step, f"p{step - 1:02}") for step in range(1, 13)),
        *((name, None, None) for name in "xyz"),
    ]


def test_recovers_planted_communities_despite_high_degree_nodes(spark):
    rng = random.Random(7)
    planted_communities = [[f"{letter}{i}" for i in range(8)] for letter in "abcdef"]
    faculty_by_event = {"congress": sum(planted_communities, [])} | {
        f"{community[0]} talk {i}": [*rng.sample(community, 6), "tba"]
        for community in planted_communities
        for i in range(6)
    }
    members = defaultdict(set)
    for row in records(
        communities.assign_communities(make_edges_df(spark, faculty_by_event))
    ):
        members[row["community_id"]] |= {row["person"]} - {"tba"}
    assert sorted(map(sorted, filter(None, members.values()))) == planted_communities


def test_communities_merge_until_no_modularity_gain_and_use_member_event_as_id(
    spark, monkeypatch
):
    # Increasing edge weights make each event in the chain prefer merging with the next. A large
    # disconnected event raises the total volume so that all of those merges improve modularity.
    faculty_by_event = defaultdict(list, congress=[f"guest {i}" for i in range(3_000)])
    for step in range(9):
        for person in (f"p{step} {i}" for i in range(step + 1)):
            faculty_by_event[f"e{step}"].append(person)
            faculty_by_event[f"e{step + 1}"].append(person)
    relabel_calls = []
    original_rename_ends = communities.rename_ends
    monkeypatch.setattr(
        communities,
        "rename_ends",
        lambda *args: relabel_calls.append(1) or original_rename_ends(*args),
    )
    rows = records(
        communities.assign_communities(make_edges_df(spark, faculty_by_event))
    )
    assert len(relabel_calls) > 5

    community_by_event = {row["event"]: row["event_community"] for row in rows}
    assert all(
        community_by_event[row["community_id"]] == row["community_id"] for row in rows
    )
    community_edges = [(row["community_id"], row["event_community"]) for row in rows]
    volumes = Counter(sum(community_edges, ()))
    weights = Counter(map(frozenset, community_edges))
    for a, b in combinations(volumes, 2):
        assert weights[frozenset([a, b])] <= volumes[a] * volumes[b] / volumes.total()


def test_each_faculty_member_has_one_community_with_top_topics(spark, data_dir):
    result = records(queries.faculty_communities(spark, data_dir))
    edges = run_statement(data_dir, "teaching_edges")
    assert sorted(row["profile_id"] for row in result) == sorted(
        {edge["person"] for edge in edges}
    )

    community_by_person = {row["profile_id"]: row["community_id"] for row in result}
    stored_events = records(spark.read.parquet(f"{data_dir}/stored_events.parquet"))
    topic_by_event = {
        event["transaction_id"]: (event["topic"] or "").strip()
        for event in stored_events
    }
    topic_counts = defaultdict(Counter)
    for edge in edges:
        topic_counts[community_by_person[edge["person"]]].update(
            filter(None, [topic_by_event.get(edge["event"])])
        )
    community_sizes = Counter(community_by_person.values())
    for row in result:
        counts = topic_counts[row["community_id"]]
        top_topics = sorted(counts, key=lambda topic: (-counts[topic], topic))[:3]
        assert row["top_topics"] == ("|".join(top_topics) or None)
        assert row["community_size"] == community_sizes[row["community_id"]]
