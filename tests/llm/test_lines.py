"""Tests for line deduplication against a brute-force pairwise reference."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, col, format_string, lit

from rosterloom.llm import edit_join, lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    get_physical_plan,
)
from tests.support.brute_force import edit_distance
from tests.support.compare import sort_rows, records, tuples

SYMBOLS = "ab é😀"


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.choice(
            [0, len(text), rng.randint(0, len(text)), rng.randint(0, len(text))]
        )
        text = (
            text[:pos]
            + rng.choice(["", "", *SYMBOLS])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def reference_clean_lines(rows, max_edits, min_length):
    def is_near_duplicate(line, other):
        long_enough = min(len(line), len(other)) >= min_length
        comparable = long_enough and abs(len(line) - len(other)) <= max_edits
        return comparable and edit_distance(line, other) <= max_edits

    seen, cleaned = set(), []
    for doc_id, text in sort_rows(rows):
        doc_lines = text.split("\n") if text else []
        kept_lines = []
        n_exact = 0
        for line in doc_lines:
            n_exact += line in seen
            if not line.strip(" \t\v\f\r"):
                kept_lines.append(line)
            elif line not in seen:
                kept_lines += (
                    []
                    if any(is_near_duplicate(line, other) for other in seen)
                    else [line]
                )
                seen.add(line)
        n_removed = len(doc_lines) - len(kept_lines)
        cleaned.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(doc_lines),
                n_exact,
                n_removed - n_exact,
            )
        )
    return cleaned


def generate_corpus(seed):
    rng = random.Random(seed)
    base_lines = [
        "".join(rng.choices(SYMBOLS, k=length))
        for length in (3, 11, 23, 24, 35, 36, 48, 61)
    ]

    def generate_line():
        return apply_random_edits(rng.choice(base_lines), rng.randint(0, 5), rng)

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(50)
    ]
    return list(enumerate([*texts, *EDGE_CASE_TEXTS, "\n\nx\n \nx\n"]))


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_bounded_distance_join_keys_and_sketch_agree_with_edit_distance(
    spark, max_edits
):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices(SYMBOLS, k=rng.randint(0, 75))) for _ in range(600)]
    pairs = [
        sorted([text, apply_random_edits(text, rng.randint(0, 7), rng)], key=len)
        for text in texts
    ]
    short, long = col("short"), col("long")
    index_keys = edit_join.index_keys(short, max_edits)
    probe_keys = edit_join.probe_keys(long, max_edits)
    df = spark.createDataFrame(pairs, "short string, long string").select(
        short,
        long,
        edit_join.bounded_distance(short, long, max_edits),
        edit_join.bounded_distance(long, short, max_edits),
        arrays_overlap(index_keys, probe_keys),
        edit_join.may_be_within(
            *map(edit_join.bigram_parity, [short, long]), max_edits
        ),
    )
    for left, right, distance, reverse_distance, *filters in df.collect():
        assert (
            distance
            == reverse_distance
            == min(edit_distance(left, right), max_edits + 1)
        )
        assert distance > max_edits or all(filters)


@pytest.mark.parametrize(("max_edits", "min_length"), [(2, 24), (3, 1)])
def test_deduplication_matches_brute_force(hostile_session, max_edits, min_length):
    rows = generate_corpus(max_edits)
    cleaned = lines.remove_duplicate_lines(
        documents(hostile_session, rows), max_edits, min_length
    )
    assert tuples(cleaned) == reference_clean_lines(rows, max_edits, min_length)


def test_templated_line_deduplication_matches_brute_force(spark):
    rng = random.Random(0)
    values = (
        "".join(rng.choices("0123456789 o😀", k=rng.randint(0, 6))) for _ in range(260)
    )
    rows = list(enumerate(f"This is our page {value} of many" for value in values))
    rows.append((260, rows[0][1].replace("many", "meny")))
    cleaned = lines.remove_duplicate_lines(documents(spark, rows))
    assert tuples(cleaned) == reference_clean_lines(
        rows, lines.MAX_EDITS, lines.MIN_LENGTH
    )


def test_high_cardinality_template_does_not_skew_buckets(spark, monkeypatch):
    max_bucket_sizes, tiles = [], lines.tiles

    def spy_tiles(entries, *args):
        max_bucket_sizes.append(
            entries.groupBy("key").count().agg(F.max("count")).first()[0]
        )
        return tiles(entries, *args)

    monkeypatch.setattr(lines, "tiles", spy_tiles)
    text = format_string("This is page %04d of the catalogue", "id").alias("text")
    docs = spark.range(4_000).select(col("id").alias("doc_id"), text)
    cleaned = lines.remove_duplicate_lines(docs)
    assert tuples(cleaned.filter("n_near = 0").select("doc_id")) == [(0,)]
    assert max(max_bucket_sizes) < 600


@pytest.mark.parametrize("filling_length", [32, 200])
def test_long_template_values_are_resegmented(spark, monkeypatch, filling_length):
    rng = random.Random(0)
    bucket_sizes = []
    tiles = lines.tiles

    def spy_tiles(entries, *args):
        bucket_sizes.extend(
            count for _, count in entries.groupBy("key").count().collect()
        )
        return tiles(entries, *args)

    # Random values are many edits apart, so a variant can only be a near-duplicate of its original.
    prefix, count = generate_text(80, 0), 1_000
    originals = [
        "".join(rng.choices("0123456789abcdef", k=filling_length)) for _ in range(count)
    ]
    variants = [
        apply_random_edits(value, rng.randint(1, 5), rng) for value in originals[:100]
    ]
    monkeypatch.setattr(lines, "tiles", spy_tiles)
    docs = documents(
        spark, enumerate(f"{prefix} {value}." for value in originals + variants)
    )
    expected = [
        (count + n,)
        for n, variant in enumerate(variants)
        if edit_distance(variant, originals[n]) <= 2
    ]
    assert (
        tuples(lines.remove_duplicate_lines(docs).filter("text = ''").select("doc_id"))
        == expected
    )
    assert sum(bucket_sizes) < 24 * count and max(bucket_sizes) <= 100


def test_finds_all_similar_pairs_of_distinct_lines(spark):
    rows = generate_corpus(7)
    all_lines = (line for _, text in rows for line in (text or "").split("\n"))
    distinct = [line for line in dict.fromkeys(all_lines) if len(line) >= 24]
    candidates = (
        pair
        for pair in combinations(distinct, 2)
        if abs(len(pair[0]) - len(pair[1])) <= 2
    )
    expected = [
        (*pair, edits) for pair in candidates if (edits := edit_distance(*pair)) <= 2
    ]
    assert tuples(lines.find_similar_lines(documents(spark, rows))) == sorted(expected)


def test_handles_long_texts_duplicate_rows_null_ids_and_extra_columns(spark):
    long_text = generate_text(15_000, 0)
    rows = [
        (None, "first"),
        *[(1, f"first\n{long_text}")] * 2,
        (2, f"X{long_text}X\nown"),
        (3, "same\n" * 50_000),
    ]
    extra_columns = dict.fromkeys(
        ["line", "document", "numbers", "n_near"], lit("other")
    )
    cleaned = lines.remove_duplicate_lines(
        documents(spark, rows).withColumns(extra_columns)
    )
    assert tuples(cleaned.drop("line", "document", "numbers")) == [
        (None, "first", 1, 0, 0),
        *[(1, long_text, 2, 1, 0)] * 2,
        (2, "own", 2, 0, 1),
        (3, "same\n", 50_001, 49_999, 0),
    ]
    assert {row["document"] for row in records(cleaned.select("document"))} == {"other"}
    assert not any(
        word in get_physical_plan(cleaned) for word in ("Python", "Arrow", "Cartesian")
    )


def test_empty_input_returns_no_rows(spark):
    assert lines.remove_duplicate_lines(documents(spark, [])).isEmpty()
