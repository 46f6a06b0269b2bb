"""Tests for near-duplicate grouping against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from rosterloom.llm import near_duplicates, queries
from rosterloom.llm.linking import link_groups
from rosterloom.llm.minhash import VALUE_TYPE, HammingIndex, shingle_sets
from rosterloom.llm.near_duplicates import (
    SimilarityConfig,
    TaskSizes,
    drop_near_duplicates,
    near_duplicate_groups,
)
from rosterloom.sources.dataset import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, generate_words
from tests.support.compare import tuples


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(rows, threshold_pct):
    doc_shingles = {doc_id: shingles(text) for doc_id, text in rows}

    def is_similar(left, right):
        if 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right), 1
        ):
            return False
        n_common = len(left & right)
        return 100 * n_common >= threshold_pct * (len(left) + len(right) - n_common)

    edges = [
        (a, b)
        for a, b in combinations(doc_shingles, 2)
        if is_similar(doc_shingles[a], doc_shingles[b])
    ]
    component_ids = reference_component_ids(doc_shingles, edges)
    return sorted(
        (doc, len(doc_shingles[doc]), component_ids[doc], component_ids[doc] == doc)
        for doc in doc_shingles
    )


def generate_corpus():
    rng = random.Random(0)
    base, chain, borderline = (
        generate_words(count, count) for count in (150, 260, 104)
    )
    variants = []
    for i in range(70):
        words = list(base)
        for pos in rng.sample(range(150), rng.choice([1, 1, 2, 3, 6])):
            words[pos] = f"changed{i % 4}"
        variants += [words, words[1:]] if i % 5 == 0 else [words]
    windows = [chain[start : start + 100] for start in range(0, 160, 6)]
    # The first 85 of 100 shingles exactly meet the similarity threshold; the last 84 just miss it.
    texts = [
        " ".join(words)
        for words in [*variants, *windows, borderline, borderline[:89], borderline[16:]]
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "One two",
        "one\tTWO ",
        "É",
        "é",
        *["a b c d e f"] * 30,
    ]
    rng.shuffle(texts)
    return [(3 * i - 40, text) for i, text in enumerate(texts)]


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbé\x00\u00a0 \t\n", max_size=60), min_size=2, max_size=2
    )
)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    left, right = shingle_sets(pa.array(texts, pa.string()), 5)
    assert [len(left), len(right)] == [len(shingles(text)) for text in texts]
    assert len(np.intersect1d(left, right)) == len(
        shingles(texts[0]) & shingles(texts[1])
    )


def test_hamming_join_finds_exactly_the_pairs_within_max_distance(spark):
    index = HammingIndex(chunks=4)
    rng = np.random.default_rng(0)
    signatures = rng.integers(
        1 << 16, size=(400, index.length), dtype=VALUE_TYPE
    ).repeat(2, 0)
    for pair in range(400):
        # Spread mismatches evenly across the chunks, which is the worst case.
        positions = np.array(
            [6 * chunk + rng.permutation(6) for chunk in rng.permutation(4)]
        )
        signatures[2 * pair, positions.T.ravel()[: pair % 10]] += 1
    df = spark.createDataFrame(
        list(enumerate(map(bytes, signatures))), ["node", "signature"]
    )
    halves = df.withColumn("half", explode(index.halves()))
    members = halves.withColumn("group", index.half_key(col("signature"), col("half")))
    edges = link_groups(members, lit(0.01), index.connect_near).drop("group").distinct()
    assert tuples(edges) == [
        (2 * n + 1, 2 * n) for n in range(400) if n % 10 <= index.max_distance
    ]


def test_similarity_outside_pigeonhole_bound_raises():
    with pytest.raises(ValueError):
        HammingIndex.for_similarity(60, 1e-3)


@pytest.mark.parametrize(
    "sizes",
    [
        TaskSizes(),
        TaskSizes(block_signatures=9, block_sets=12, block_shingles=1_500, links=100),
    ],
)
def test_groups_match_brute_force_regardless_of_task_sizes(spark, sizes):
    rows = generate_corpus()
    groups = near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(85, max_miss=1e-5), sizes
    )
    assert tuples(groups) == reference_duplicate_groups(rows, 85)


def test_verification_scales_near_linearly_with_chain_length(spark, monkeypatch):
    connect = near_duplicates.connect_similar
    verified_count = spark.sparkContext.accumulator(0)

    def spy_connect_similar(threshold_pct, batch, *args):
        verified_count.add(len(batch))
        connect(threshold_pct, batch, *args)

    def count_verified_sets(length):
        # Each revision matches only the next two, and a larger gap in the middle breaks the chain.
        words, verified_count.value = generate_words(3 * length + 110, 0), 0
        starts = [3 * n + 7 * (n >= length // 2) for n in range(length)]
        docs = documents(
            spark, [(start, " ".join(words[start : start + 100])) for start in starts]
        )
        groups = near_duplicate_groups(
            docs, SimilarityConfig(85, 5, 1e-5), TaskSizes(block_sets=128)
        )
        expected = [
            (component_id, length // 2) for component_id in starts[:: length // 2]
        ]
        assert tuples(groups.groupBy("component_id").count()) == expected
        return verified_count.value

    monkeypatch.setattr(near_duplicates, "connect_similar", spy_connect_similar)
    assert count_verified_sets(2_000) <= 5 * count_verified_sets(500)


def test_handles_long_texts_duplicate_rows_null_ids_and_extra_columns(spark):
    long_text = generate_text(300_000, 0)
    expected_rows = [
        (None, long_text),
        (1, long_text),
        (1, long_text),
        (1, "short"),
        (4, long_text[: len(long_text) // 2]),
    ]
    extra_columns = dict.fromkeys(["kept", "node", "group", "signature"], lit("other"))
    docs = documents(
        spark, [*expected_rows, (2, long_text + " more"), (3, long_text)]
    ).withColumns(extra_columns)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert tuples(deduplicated.select("doc_id")) == [
        (doc_id,) for doc_id, _ in expected_rows
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words_has_no_duplicates(spark, rows):
    assert tuples(
        near_duplicate_groups(documents(spark, rows))
    ) == reference_duplicate_groups(rows, 80)


def test_query_matches_brute_force(spark, medium_dir):
    rows = tuples(read_table(spark, medium_dir, "documents").select("doc_id", "text"))
    assert tuples(
        queries.minhash_near_dedup(spark, medium_dir)
    ) == reference_duplicate_groups(rows, 85)
