"""Tests for generic operators against brute force, with thresholds lowered to cover every code path."""

import random
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, row_number

from rosterloom.operators import rows as row_operators
from rosterloom.operators.components import connected_components, link_by_shared_token
from rosterloom.operators.edit_distance import find_similar_pairs
from rosterloom.operators.ranking import with_row_number
from rosterloom.operators.reach import count_reachable_items
from rosterloom.operators.skew import ROWS_PER_SLICE_SETTING, HotKeys, skew_join, lookup
from rosterloom.operators.substrings import find_terms_in_texts
from tests.support import brute_force
from tests.support.compare import tuples
from tests.support.fixtures import session_settings
from tests.support.rosters import frame

pytestmark = pytest.mark.usefixtures("hostile_session")


@pytest.fixture
def skewed(spark):
    return frame(
        spark, "key id", [(("hot", None, f"k{n}")[n % 3], n) for n in range(300)]
    )


@pytest.fixture
def partners(spark):
    return frame(
        spark, "key label", [("hot", "a"), ("hot", "b"), ("k2", "c"), (None, "d")]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, partners, how):
    expected_df = skewed.join(partners, "key", how)
    assert tuples(lookup(skewed, partners, ["key"], how)) == tuples(expected_df)


def test_many_to_many_skew_join_preserves_all_pairs(skewed):
    right_df = skewed.withColumnRenamed("id", "other")
    assert tuples(skew_join(skewed, right_df, ["key"])) == tuples(
        skewed.join(right_df, "key")
    )


def test_salting_splits_hot_keys_into_small_buckets(skewed):
    hot_keys = HotKeys(skewed, ["key"])
    bucket_sizes_df = hot_keys.spread(skewed).groupBy("key", *hot_keys.salts).count()
    assert bucket_sizes_df.agg(F.max("count")).first()[0] <= 12


def test_lookup_rejects_full_outer_join(skewed, partners):
    with pytest.raises(ValueError, match="full"):
        lookup(skewed, partners, ["key"], "full")


def test_first_row_keeps_nulls_and_first_non_null_skips_them(spark):
    df = frame(
        spark, "key place value", [("k", 3, "late"), ("k", 1, None), ("k", 2, "next")]
    )
    assert tuples(row_operators.first_row_per_key(df, ["key"], ["place"])) == [
        ("k", None)
    ]
    assert tuples(df.agg(row_operators.first_non_null("value", ["place"]))) == [
        ("next",)
    ]


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = frame(
        spark, "team score", [("small" if n % 9 == 0 else "big", n) for n in range(400)]
    )
    expected = row_number().over(Window.partitionBy("team").orderBy(desc("score")))
    ranked_df = with_row_number(df, ["team"], [desc("score")])
    assert tuples(ranked_df) == tuples(df.withColumn("position", expected))


def compute_components(edges_df):
    members = defaultdict(set)
    for node, component in tuples(connected_components(edges_df)):
        members[component].add(node)
    return set(map(frozenset, members.values()))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, 1000 + n) for n in range(1, 200)]
    random_edges = [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(120)]
    edges = chain + star + random_edges + [(1, 0), (5, 5)]
    expected = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert compute_components(frame(spark, "a b", edges + [(7, None)])) == expected


def test_shared_token_produces_one_edge_per_node(spark):
    tokens_df = frame(
        spark, "id token", [(n, "shared") for n in range(100)] * 2 + [(100, None)]
    )
    edges_df = link_by_shared_token(tokens_df, "id", "token")
    assert edges_df.count() == 100
    assert compute_components(edges_df) == {frozenset(range(100))}


def apply_random_edits(rng, word, edit_count, alphabet):
    for _ in range(edit_count):
        position = rng.randrange(len(word) + 1)
        word = (
            word[:position]
            + rng.choice(["", *alphabet])
            + word[position + rng.randrange(2) :]
        )
    return word


def generate_sparse_texts():
    """Generate variants of unrelated words, which the three-segment filter alone can handle."""
    rng = random.Random(2)
    alphabet = "abcdefghijklmnopqrstuvwxyz é😀"
    base_words = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(7, 30), 90]
    ]
    return [
        apply_random_edits(rng, word, edits, alphabet)
        for word in base_words
        for edits in (0, 1, 2, 2, 2, 3)
    ]


def generate_skewed_texts():
    """Generate texts that share their segments with many others, including the empty string."""
    short_texts = [
        "".join(letters)
        for length in range(6)
        for letters in product("a😀", repeat=length)
    ]
    return short_texts + [f"faculty {i}" for i in range(0, 1500, 7)]


def generate_repetitive_texts():
    """Generate short texts sharing the empty deletion variant, and character runs with duplicate variants."""
    bigrams = ["".join(letters) for letters in product("abcdefghij", repeat=2)]
    return (
        bigrams
        + ["a" * 12 + suffix for suffix in bigrams]
        + ["a" * length for length in range(40)]
    )


@pytest.mark.parametrize(
    "texts",
    [generate_sparse_texts(), generate_skewed_texts(), generate_repetitive_texts()],
    ids=["sparse", "crowded", "repetitive"],
)
def test_similar_pairs_match_brute_force(spark, texts):
    blocks = {"all": texts, "some": texts[::3]}
    rows = [
        (block, text) for block, members in blocks.items() for text in [*members, None]
    ]
    expected = [
        (key, *pair) for key in blocks for pair in brute_force.near_pairs(blocks[key])
    ]
    assert tuples(
        find_similar_pairs(frame(spark, "site name", rows), "name", "site")
    ) == sorted(expected)


@pytest.mark.parametrize("rows_per_slice", ["1", "50", "5000"])
def test_finds_terms_by_direct_scan_or_substring_lookup(spark, rows_per_slice):
    rng = random.Random(3)

    def generate_rows(key, count, max_length):
        lengths = (rng.randint(1, max_length) for _ in range(count))
        return {(key, "".join(rng.choices("ab.é", k=length))) for length in lengths}

    terms = sorted(
        generate_rows("busy", 150, 9)
        | generate_rows("quiet", 5, 3)
        | generate_rows("silent", 3, 3)
    )
    texts = sorted(
        generate_rows("busy", 25, 40)
        | generate_rows("quiet", 2, 9)
        | {("busy", terms[20][1])}
    )
    with session_settings(spark, {ROWS_PER_SLICE_SETTING: rows_per_slice}):
        input_dfs = frame(spark, "who word", terms), frame(spark, "who text", texts)
        matches = tuples(find_terms_in_texts(*input_dfs))
    assert matches == [
        (key, term)
        for key, term in terms
        if any(term in text for text_key, text in texts if text_key == key)
    ]


@pytest.mark.parametrize("hub_count", [0, 3, 70])
def test_reachable_item_counts_are_exact_for_any_hub_count(spark, hub_count):
    rng = random.Random(4)
    degrees = [30] * hub_count + [2] * 80
    memberships = [
        (g, m)
        for m, degree in enumerate(degrees)
        for g in rng.sample(range(200), degree)
    ]
    member_items = [
        (m, i)
        for m, degree in enumerate(degrees)
        for i in rng.sample(range(400), degree)
    ]
    reachable = defaultdict(set)
    for group, member in memberships:
        reachable[group] |= {item for owner, item in member_items if owner == member}
    counts_df = count_reachable_items(
        frame(spark, "g m", memberships), frame(spark, "m i", member_items)
    )
    assert tuples(counts_df) == sorted(
        (group, len(items)) for group, items in reachable.items()
    )


@pytest.mark.usefixtures("hostile_session")
def test_all_hot_keys_are_salted_above_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("rosterloom.operators.skew.MAX_HOT_KEYS", 3)
    df = spark.range(400).selectExpr("id", "id % 10 AS key")
    hot_keys = HotKeys(df, ["key"])
    salt_counts_df = (
        hot_keys.spread(df).groupBy("key").agg(count_distinct(*hot_keys.salts))
    )
    assert min(count for _, count in tuples(salt_counts_df)) > 1
    assert hot_keys.join(df, spark.range(5).toDF("key")).count() == 200
