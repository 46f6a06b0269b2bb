"""Tests for SimHash grouping against a brute-force reference. All data is synthetic."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from rosterloom.llm import queries, simhash, simhash_groups
from rosterloom.llm.simhash_groups import SimHashConfig
from rosterloom.sources.dataset import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support.compare import tuples


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in starts
    ]
    bits = (np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64)) & 1
    return sum(
        1 << bit
        for bit, count in enumerate(bits.sum(axis=0))
        if 2 * count > len(hashes)
    )


def reference_component_ids(fingerprints, max_distance=4):
    """Map each ID in ``fingerprints`` to the smallest ID in its connected component."""
    labels = np.array(list(fingerprints))
    bits = np.array(list(fingerprints.values()), np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    while (
        labels != (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = new_labels
    return dict(zip(fingerprints, labels.tolist()))


@pytest.mark.parametrize("words", [*range(6), 70_000])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(words):
    texts = [
        generate_text(words, words).title(),
        "a b c d " * words,
        *EDGE_CASE_TEXTS[words::6],
    ]
    for text in texts:
        assert simhash.fingerprint(
            text and text.encode(), 4
        ) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(("max_distance", "shard_rows"), [(4, 4_096), (4, 20), (2, 60)])
def test_connected_components_match_brute_force(
    spark, monkeypatch, max_distance, shard_rows
):
    rng = random.Random(0)
    fingerprints = [0, 0, 2**64 - 1]

    def flip_bits(value, bits):
        return value ^ sum(1 << bit for bit in bits)

    for byte_mask in range(256):
        # For every subset of bytes, add a pair that differs by one bit in each selected byte.
        base = rng.getrandbits(64)
        bits = (
            8 * byte + rng.randrange(8) for byte in range(8) if byte_mask >> byte & 1
        )
        fingerprints += [base, flip_bits(base, bits)]
    for _ in range(30):
        fingerprints.append(
            flip_bits(fingerprints[-1], rng.sample(range(64), max_distance))
        )
    fingerprints += [
        flip_bits(0, rng.sample(range(40), rng.randint(1, 7))) for _ in range(400)
    ]
    rng.shuffle(fingerprints)

    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    monkeypatch.setattr(simhash_groups, "fingerprints", lambda docs, words: docs)
    groups_df = simhash_groups.simhash_groups(
        df, SimHashConfig(max_distance), shard_rows
    )
    expected = reference_component_ids(dict(enumerate(fingerprints)), max_distance)
    assert dict(tuples(groups_df.select("doc_id", "component_id"))) == expected


def test_handles_edge_case_rows_long_texts_and_extra_columns(spark):
    long_text = generate_text(300_000, 1)
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, long_text, f"{long_text.upper()} and more"])
    )
    rows = [*texts.items(), (3, texts[3]), (None, long_text)]
    extra_columns = dict.fromkeys(["fingerprint", "node"], lit("other"))
    docs = documents(spark, rows).withColumns(extra_columns)
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    components = reference_component_ids(fingerprints)
    assert list(components.values()) == [0, 0, 0, 3, 4, 5, 6, 7, 8, 8]
    groups = tuples(simhash_groups.simhash_groups(docs))
    actual = [(doc_id, signed % 2**64, *rest) for doc_id, signed, *rest in groups]
    assert actual == [
        (n, fingerprints[n], components[n], components[n] == n) for n in texts
    ]
    assert simhash_groups.simhash_groups(docs.limit(0)).isEmpty()


def test_rejects_max_distance_that_guarantees_too_few_matching_bytes():
    with pytest.raises(ValueError):
        SimHashConfig(max_distance=6)


def test_near_dedup_query_matches_brute_force(spark, medium_dir):
    texts = tuples(read_table(spark, medium_dir, "documents").select("doc_id", "text"))
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    expected = [
        (n, f"{fingerprints[n]:016x}", component_id)
        for n, component_id in reference_component_ids(fingerprints).items()
    ]
    assert (
        tuples(queries.simhash_near_dedup(spark, medium_dir).drop("kept")) == expected
    )
