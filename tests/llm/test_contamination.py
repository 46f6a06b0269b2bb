"""Tests for benchmark decontamination, using synthetic items and contaminated documents."""

import random
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from rosterloom.llm import contamination, queries, shard_routing
from rosterloom.llm.arrays import Ragged
from rosterloom.llm.item_index import OverlapRule
from rosterloom.llm.wand import InvertedIndex
from rosterloom.llm.words import tokenize_alphanumeric
from rosterloom.sources.dataset import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, generate_words
from tests.support.compare import records, tuples

ITEMS_SCHEMA = "item_id long, question string, answer string"


def extract_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def reference_is_contaminated(words, question, answer, ngram_item_counts):
    """Apply the default overlap rule, assuming any excerpt an item needs spans the whole item."""

    def get_covered_positions(predicate):
        starts = [
            pos for pos, ngram in enumerate(extract_ngrams(item, 4)) if predicate(ngram)
        ]
        return {start + offset for start in starts for offset in range(4)}

    item = question + answer
    distinctive_positions = set(range(len(item))) - get_covered_positions(
        lambda ngram: ngram_item_counts[ngram] >= 4
    )
    question_positions = distinctive_positions & set(range(len(question)))
    boundary_start = max(min(len(question) - 32, len(item) - 64), 0)
    boundary_positions = distinctive_positions & set(
        range(boundary_start, boundary_start + 64)
    )
    question_ngrams = {
        ngram
        for pos, ngram in enumerate(extract_ngrams(item, 13))
        if question_positions >= set(range(pos, pos + 13))
    }
    for start in range(0, max(len(words) - 64, 1), 64):
        passage = words[start : start + 128]
        covered = get_covered_positions(set(extract_ngrams(passage, 4)).__contains__)
        parts = (
            boundary_positions & question_positions,
            boundary_positions - question_positions,
            question_positions,
        )
        meets_threshold = [10 * len(covered & part) >= 7 * len(part) for part in parts]
        if len(boundary_positions) >= 8 and boundary_positions & question_positions:
            matches_with_answer = (
                meets_threshold[0]
                and meets_threshold[1]
                and len(covered & boundary_positions) >= 8
            )
        else:
            matches_with_answer = tuple(item) in extract_ngrams(passage, len(item))
        if matches_with_answer or (
            meets_threshold[2] and len(covered & question_positions) >= 13
        ):
            return True
        if question_ngrams & set(extract_ngrams(passage, 13)):
            return True
    return False


@pytest.mark.parametrize("seed", range(5))
def test_block_max_wand_matches_exhaustive_scoring(seed):
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 9, (60, 150)) ** 2 * (
        rng.random((60, 150)) < rng.random((60, 1))
    )
    thresholds = 2.0 ** rng.integers(6, 9, 150)
    query_mask = rng.random((200, 70)) < 0.3 * rng.random((200, 1))
    terms, items = np.nonzero(weights)
    index = InvertedIndex(terms, items, weights[terms, items], thresholds)
    duplicated_terms = Ragged.of_lengths(
        np.repeat(np.nonzero(query_mask)[1], 2), 2 * query_mask.sum(axis=1)
    )

    scores = query_mask[:, :60] @ weights
    expected = [(*hit, scores[hit]) for hit in zip(*np.nonzero(scores >= thresholds))]
    hits = [hit for batch in index.retrieve(duplicated_terms) for hit in zip(*batch)]
    assert expected and sorted(hits) == expected


def test_tokenization_ignores_unicode_case_and_punctuation():
    left, right = tokenize_alphanumeric(
        pa.array(["“Él dijo”:\u00a0ÄB-c… 42!", "él dijo äb c 42"])
    )
    assert len(left) == 5 and left.tolist() == right.tolist()


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = ["One. Why so? It is 4.5 m.\n", "Just one sentence.", None]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    assert tuples(contamination.split_items(items)) == [
        (0, "One. Why so? ", "It is 4.5 m.\n"),
        (1, "Just one sentence.", ""),
        (2, None, None),
    ]


def test_ngram_longer_than_passage_overlap_raises():
    with pytest.raises(ValueError):
        OverlapRule(passage_words=20)


@pytest.mark.parametrize("shard_words", [contamination.SHARD_WORDS, 1_000, 500, 200])
def test_find_leaks_matches_brute_force(spark, shard_words):
    rng = random.Random(0)
    vocabulary = generate_words(12, 0)

    def sample_words(*counts):
        return rng.choices(vocabulary, k=rng.choice(counts))

    items = [
        (sample_words(1, 4, 9, 20, 150), sample_words(0, 2, 12)) for _ in range(30)
    ]
    instruction = sample_words(14)
    items += [
        (instruction + sample_words(2, 9, 20), sample_words(2, 12)) for _ in range(8)
    ]
    ngram_item_counts = Counter(
        ngram
        for question, answer in items
        for ngram in set(extract_ngrams(question + answer, 4))
    )
    texts = []
    for _ in range(120):
        question, answer = rng.choice(items)
        copied = rng.choice(
            [question, answer, question + answer, question[3:16], question[3:15]]
        )
        perturbed = [word if rng.random() < 0.93 else "other" for word in copied]
        texts.append(sample_words(0, 60, 120) + perturbed + sample_words(0, 200))
    rows = [(item_id, *map(" ".join, item)) for item_id, item in enumerate(items)]
    docs = documents(spark, enumerate(map(" ".join, texts)))

    benchmark = spark.createDataFrame(rows, ITEMS_SCHEMA)
    leaks = contamination.find_leaks(docs, benchmark, shard_words=shard_words)
    expected = [
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if items.index(item) == item_id
        and reference_is_contaminated(text, *item, ngram_item_counts)
    ]
    assert 20 < sum(len(sum(items[item_id], [])) >= 4 for _, item_id in expected) < 100
    assert tuples(leaks.select("doc_id", "item_id")) == expected


@pytest.mark.parametrize("shard_words", [contamination.SHARD_WORDS, 10])
def test_handles_edge_case_rows_long_texts_and_extra_columns(spark, shard_words):
    question = generate_text(20, 1)
    answer = generate_text(10, 2)
    item_rows = [
        *[(1, question, answer)] * 2,
        (None, None, answer),
        (3, None, None),
        (4, "x", ""),
    ]
    items = spark.createDataFrame(item_rows, ITEMS_SCHEMA).withColumn("words", lit(0))
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(20, question.upper())] * 2, (None, answer)]
    rows.append((21, f"{generate_text(400_000, 3)} {question}? {answer}."))
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["score", "item_id"], lit("other"))
    )

    find_leaks = partial(contamination.find_leaks, shard_words=shard_words)
    leaks = find_leaks(docs.withColumn("shard", lit("other")), items)
    assert tuples(contamination.flag_documents(docs, leaks).drop("score")) == [
        (None, True, 1, 0, 1),
        *(
            (doc_id, *[text == "x"] * 3, 0)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (20, True, 1, 1, 0),
        (21, True, 2, 1, 1),
    ]
    clean = contamination.drop_contaminated(docs, leaks)
    assert tuples(clean) == [
        (*row, "other", "other") for row in rows[:8] if row[1] != "x"
    ]
    assert find_leaks(docs, items.limit(0)).isEmpty()
    assert find_leaks(docs.limit(0), items).isEmpty()


def test_detects_short_and_unspaced_items_but_ignores_answer_only_matches(spark):
    last_sentence = "Which of the following statements is the correct one?"
    items = [
        "Name three noble",
        "中国的首都是哪座城市？答案是北京。",
        f"{generate_text(30, 1)}. {last_sentence}",
    ]
    texts = [
        "So: name three noble gases.",
        f"他问道{items[1]}然后走了",
        f"Roses need sun. {last_sentence}",
    ]
    texts += [
        "Name three friends and three noble deeds.",
        "中国的首都很大，北京是座城市。",
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    docs = documents(spark, enumerate(texts))
    leaks = contamination.find_leaks(docs, contamination.split_items(benchmark))
    assert tuples(leaks.select("doc_id", "item_id")) == [(0, 0), (1, 1)]


def test_shared_instruction_is_not_flagged_as_leak(spark):
    instruction, count = generate_text(90, -1), 5_000
    items = [
        (n, f"{instruction} {generate_text(3 + n % 20, n + 2)}", "yes")
        for n in range(count)
    ]
    texts = [
        (n, f"{instruction} {generate_text(30, 2 * count + n)} yes")
        for n in range(count)
    ]
    texts += [(count + n, f"{items[n][1]}? Yes.") for n in (0, 19)]
    leaks = contamination.find_leaks(
        documents(spark, texts), spark.createDataFrame(items, ITEMS_SCHEMA)
    )
    assert tuples(leaks.select("doc_id", "item_id")) == [(count, 0), (count + 19, 19)]


@pytest.mark.parametrize("filter_blocks", [shard_routing.MOST_FILTER_BLOCKS, 1])
def test_each_shard_searches_only_its_candidate_documents(
    spark, monkeypatch, filter_blocks
):
    def spy_query_shard(docs, *args):
        doc_counts.append(docs.count())
        return query_shard(docs, *args)

    doc_counts = []
    query_shard = contamination._query_shard
    monkeypatch.setattr(contamination, "_query_shard", spy_query_shard)
    monkeypatch.setattr(shard_routing, "MOST_FILTER_BLOCKS", filter_blocks)
    instruction = generate_text(20, -1)
    leaked_ids = range(0, 200, 10)
    items = [(n, f"{instruction} {generate_text(19, n)}", "yes") for n in range(200)]
    texts = [
        (n, f"{instruction} {generate_text(50, n)} yes") for n in range(200, 1_200)
    ]
    texts += [(n, f"{items[n][1]}? Yes.") for n in leaked_ids]

    benchmark = spark.createDataFrame(items, ITEMS_SCHEMA)
    leaks = contamination.find_leaks(
        documents(spark, texts), benchmark, shard_words=1_000
    )
    assert tuples(leaks.select("doc_id", "item_id")) == [(n, n) for n in leaked_ids]
    assert len(doc_counts) == 8 and sum(doc_counts) == len(leaked_ids)


def test_query_flags_only_documents_containing_an_item(spark, medium_dir):
    items = [row["text"] for row in records(read_table(spark, medium_dir, "benchmark"))]
    rows = tuples(read_table(spark, medium_dir, "documents").select("doc_id", "text"))
    flags = queries.benchmark_decontamination(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert tuples(flags) == [
        (doc_id, any(item in text for item in items)) for doc_id, text in rows
    ]
