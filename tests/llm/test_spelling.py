"""Tests for spelling variants against brute-force and SQL references. All data is synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rosterloom.llm import acceptors
from rosterloom.llm.acceptors import Acceptor, encode_labels, find_one_edit_pairs
from rosterloom.llm.spelling import VariantRule, spelling_variants, variant_groups
from rosterloom.sources.dataset import read_table
from rosterloom.statements import load_statement
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import assert_matches_sql, records, tuples

WORD_LISTS = st.lists(
    st.sets(st.text("ab\0😀", max_size=5), min_size=1).map(sorted), min_size=1
)


def is_within_one_edit(left, right):
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def build_acceptor(word_lists):
    offsets = np.cumsum([0, *map(len, word_lists)])[:-1]
    return Acceptor.minimal(
        encode_labels([word for words in word_lists for word in words]), offsets
    )


@given(WORD_LISTS)
@settings(deadline=None)
def test_acceptor_has_one_state_per_suffix_set(word_lists):
    suffix_sets = {
        frozenset(
            other[prefix_len:] for other in words if other.startswith(word[:prefix_len])
        )
        for words in word_lists
        for word in words
        for prefix_len in range(len(word) + 1)
    }
    assert len(build_acceptor(word_lists).sizes) == len(suffix_sets) + 1


@given(WORD_LISTS, st.sampled_from([1, 1_000]))
@settings(deadline=None)
def test_composition_finds_each_one_edit_pair_once_per_list(
    word_lists, paths_per_batch
):
    entries = [
        (list_id, word) for list_id, words in enumerate(word_lists) for word in words
    ]
    expected = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(entries), 2)
        if left[0] == right[0] and is_within_one_edit(left[1], right[1])
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(acceptors, "_LOT_PATHS", paths_per_batch)
        pairs = [
            pair
            for batch in find_one_edit_pairs(build_acceptor(word_lists))
            for pair in zip(*batch)
        ]
    assert sorted(tuple(sorted(pair)) for pair in pairs) == expected


@pytest.mark.parametrize("state_words", [10_000, 12])
def test_groups_match_brute_force_regardless_of_state_partitioning(spark, state_words):
    rng, counts = random.Random(0), Counter()
    for _ in range(600):
        suffix = "".join(rng.choices("abé", k=rng.randint(0, 5)))
        word = rng.choice(["", "aab", "aabéab"]) + suffix
        counts[word] = rng.choice([1, 1, 1, 2, 2, 4, 8, 16, 32])
    neighbors = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            best if candidates and counts[best] >= 2 * counts[word] else None
        )

    def find_root(word):
        return word if corrections[word] is None else find_root(corrections[word])

    occurrences_df = spark.createDataFrame(
        pa.table({"word": [*counts.elements(), None]})
    )
    rule = VariantRule(min_length=0, min_count=1, ratio=2)
    assert tuples(variant_groups(occurrences_df, rule, state_words)) == [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections[word]),
        )
        for word, n in sorted(counts.items())
    ]


def test_handles_edge_case_rows_ties_variant_chains_and_long_words(spark):
    long_word = "x" * 5_000
    counts = {
        "Spelling": 200,
        "speling": 20,
        "spelink": 2,
        "aaaaaab": 20,
        "aaaaaac": 20,
    }
    counts |= {
        "aaaaaaa": 2,
        "ÉCLAIRS": 2,
        "éclairs": 19,
        "shorts": 9,
        long_word: 20,
        f"{long_word}y": 2,
    }
    half_count_rows = [
        (1, "-".join([word] * (count // 2))) for word, count in counts.items()
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *half_count_rows,
        *half_count_rows,
        (None, f"{generate_text(300, 1)} éclairs"),
    ]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["word", "n", "run"], lit("other"))
    )
    assert tuples(spelling_variants(docs)) == [
        ("aaaaaaa", "aaaaaab", "aaaaaab", 2, 2, 20),
        ("aaaaaab", None, "aaaaaab", 20, 2, None),
        ("aaaaaac", None, "aaaaaac", 20, 2, None),
        ("endoftext", None, "endoftext", 2, 0, None),
        ("speling", "spelling", "spelling", 20, 2, 200),
        ("spelink", "speling", "spelling", 2, 1, 20),
        ("spelling", None, "spelling", 200, 1, None),
        (long_word, None, long_word, 20, 1, None),
        (f"{long_word}y", long_word, long_word, 2, 1, 20),
        ("Éclairs", None, "Éclairs", 2, 1, None),
        ("éclairs", None, "éclairs", 19, 1, None),
    ]
    assert spelling_variants(docs.limit(0)).isEmpty()


def test_rejects_ratio_that_allows_cycles():
    with pytest.raises(ValueError):
        VariantRule(ratio=1)


def test_corpus_variants_match_sql(spark, medium_dir, tmp_path):
    docs = read_table(spark, medium_dir, "documents")
    words = (
        word
        for row in records(docs)
        for word in re.findall("[A-Za-zÀ-ÿ]+", row["text"])
    )
    occurrences = pa.table({"word": [word.encode().lower().decode() for word in words]})
    pq.write_table(occurrences, tmp_path / "occurrences.parquet")
    assert_matches_sql(
        spelling_variants(docs), tmp_path, load_statement("variant_groups")
    )
