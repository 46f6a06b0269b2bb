"""Tests for splitting documents into pieces and packing them into sequences."""

import zlib
from collections import defaultdict
from itertools import accumulate, combinations, permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rosterloom.llm import packing, queries
from rosterloom.llm.tokens import resolve_tokenizer_path
from rosterloom.sources.dataset import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    documents,
    generate_text,
    plain_ids,
)
from tests.support.compare import records, tuples


def pack_into_bins(lengths, pack_fn, capacity):
    lengths = np.array(sorted(lengths, reverse=True))
    bins = defaultdict(list)
    for length, bin_id in zip(lengths.tolist(), pack_fn(lengths, capacity)):
        bins[bin_id].append(length)
    return list(bins.values())


def expected_pieces(rows, capacity):
    pieces = {}
    for doc_id, text in rows:
        ids = [*plain_ids(text), 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            pieces[doc_id, piece] = np.array(
                ids[start : start + capacity], "<u4"
            ).tobytes()
    return pieces


def build_contiguous_sequences(placements, capacity):
    sequences = defaultdict(list)
    for row in sorted(placements, key=lambda row: row["offset"]):
        sequences[row["sequence_id"]].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row["length"] for row in rows), initial=0)
        assert [row["offset"] for row in rows] == offsets and total <= capacity
    return sequences


def test_swaps_save_one_bin_over_best_fit():
    lengths = [5, 4, 4, 3, 2, 2]
    assert len(pack_into_bins(lengths, packing.best_fit, 10)) == 3
    assert len(pack_into_bins(lengths, packing.pack, 10)) == 2


def test_swaps_halve_optimality_gap_for_pieces_near_one_third_capacity():
    lengths = np.random.default_rng(0).integers(1_000, 1_800, 900).tolist()
    lower_bound = sum(lengths) / 4096
    gaps = [
        len(pack_into_bins(lengths, pack_fn, 4096)) - lower_bound
        for pack_fn in (packing.best_fit, packing.pack)
    ]
    assert gaps[1] < gaps[0] / 2


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=25))
def test_packing_is_minimal_or_locally_optimal(lengths):
    bins = pack_into_bins(lengths, packing.pack, 30)
    assert max(map(sum, bins)) <= 30
    assert len(bins) <= len(pack_into_bins(lengths, packing.best_fit, 30))
    if len(bins) > -(-sum(lengths) // 30):
        for bin_a, bin_b in permutations(bins, 2):
            subset_sums = [
                sum(subset) for size in range(3) for subset in combinations(bin_a, size)
            ]
            for delta in (
                piece - subset_sum for piece in bin_b for subset_sum in subset_sums
            ):
                a, b = sum(bin_a) + delta, sum(bin_b) - delta
                assert (
                    max(a, b) > 30 or a * a + b * b <= sum(bin_a) ** 2 + sum(bin_b) ** 2
                )


@pytest.mark.parametrize("length", [0, 11])
def test_out_of_range_piece_length_raises(length):
    with pytest.raises(ValueError):
        packing.pack(np.array([length]), 10)


def test_sequences_contain_each_piece_exactly_once(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(generate_text(3 * n, n) for n in range(60)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    conflicting_columns = dict.fromkeys(
        ["piece", "length", "offset", "sequence_id"], lit("x")
    )
    docs = documents(spark, rows).withColumns(conflicting_columns)
    pieces = packing.tokenize_into_pieces(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=1, capacity=64
    )
    placements = packing.pack_pieces(pieces.drop("ids"), 64, lot_pieces=100)

    expected = expected_pieces(rows, 64)
    placement_rows = records(placements)
    assert len(placement_rows) == len(expected)
    sequences = build_contiguous_sequences(placement_rows, 64)
    assembled = records(packing.assemble_sequences(pieces, placements))
    assert {row["sequence_id"]: row["ids"] for row in assembled} == {
        sequence_id: b"".join(
            expected[row["doc_id"], row["piece"]] for row in sequence_rows
        )
        for sequence_id, sequence_rows in sequences.items()
    }
    repacked = packing.pack_pieces(pieces.drop("ids").coalesce(1), 64, lot_pieces=100)
    assert tuples(repacked) == tuples(placements)


def test_distinct_texts_with_same_id_each_keep_shared_piece(spark):
    texts = ["word " * 5_000 + suffix for suffix in ("one", "other", "other")]
    placement_rows = records(
        queries.packed_pieces(documents(spark, [(1, text) for text in texts]))
    )
    assert sum(row["length"] for row in placement_rows) == sum(
        len(plain_ids(t)) + 1 for t in set(texts)
    )


def test_empty_input_returns_no_sequences(spark):
    assert queries.packed_pieces(documents(spark, [])).isEmpty()


def test_query_uses_minimum_number_of_sequences(spark, medium_dir):
    rows = tuples(read_table(spark, medium_dir, "documents").select("doc_id", "text"))
    placement_rows = records(queries.best_fit_packing(spark, medium_dir))
    assert sorted(tuple(row.values())[:5] for row in placement_rows) == [
        (doc_id, piece, 4096 * piece, len(ids) // 4, zlib.crc32(ids))
        for (doc_id, piece), ids in expected_pieces(rows, 4096).items()
    ]
    lower_bound = -(-sum(row["length"] for row in placement_rows) // 4096)
    assert len(build_contiguous_sequences(placement_rows, 4096)) == lower_bound
