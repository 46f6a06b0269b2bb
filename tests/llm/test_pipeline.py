"""Tests for the corpus pipeline, using synthetic data that triggers every filter stage."""

import numpy as np
import pytest

import corpus_pipeline
from rosterloom.sources.dataset import read_table
from rosterloom.workspace import materialize
from tests.llm.support import generate_text, plain_ids
from tests.support.compare import records, tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score int, row int"
ALPHABETS = {"aa": "aeiklmnu", "bb": "aeobdgrz"}


def line(seed, num_words=60, lang="aa"):
    return generate_text(num_words, seed, ALPHABETS[lang])


def write_data_folder(spark, folder, doc_rows, benchmark_texts):
    rows = [(doc_id, text, lang, None, None, 7, 8) for doc_id, text, lang in doc_rows]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        list(enumerate(benchmark_texts)), "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, line(n, lang=lang), lang) for n, lang in enumerate([*ALPHABETS] * 15)
    ]
    benchmark_text = line(500, 25)
    doc_rows = [
        *clean_rows,
        clean_rows[5],
        *((100 + n, text, "aa") for n, text in enumerate([None, "", "12 34"])),
        (110, line(0), "aa"),
        (111, f"{line(111, 9_000)}\n{line(2)}!", None),
        (112, f"{line(6)}\n{line(112, 5)}", "aa"),
        (120, f"{line(4)} {line(120, 2)}", "aa"),
        (130, f"{line(130)} {benchmark_text}", "aa"),
    ]
    folder = write_data_folder(spark, tmp_path, doc_rows, [benchmark_text, None])
    docs = read_table(spark, folder, "documents")

    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, folder))
        assert filtered_df.dtypes == docs.dtypes
        ids_before, ids_after = (
            {row["doc_id"] for row in records(df)} for df in (docs, filtered_df)
        )
        removed_ids.append(ids_before - ids_after)
        docs = filtered_df
    assert removed_ids == [{100, 101, 102}, {110, 112}, {120}, {130}]

    rows_by_id = {row["doc_id"]: row for row in records(docs)}
    long_text = line(111, 9_000)
    assert tuple(rows_by_id[111].values()) == (
        111,
        long_text,
        "aa",
        None,
        len(long_text),
        7,
        8,
    )
    segments = records(corpus_pipeline.pack_sequences(spark, docs, folder))
    expected_token_count = sum(
        len(plain_ids(row["text"])) + 1 for row in rows_by_id.values()
    )
    assert sum(segment["length"] for segment in segments) == expected_token_count


def test_line_dedup_keeps_short_documents_with_long_shared_footer(spark):
    footer = line(0, 30)
    bodies = {1: line(1, 200), 2: line(2, 3), 3: line(3, 18), 4: line(4, 19)}
    rows = [
        *((doc_id, f"{text}\n{footer}") for doc_id, text in bodies.items()),
        (5, footer),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    deduped_df = corpus_pipeline.remove_repeated_lines(spark, docs, "unused").select(
        "doc_id", "text"
    )
    assert tuples(deduped_df) == [rows[0], (2, bodies[2]), (3, bodies[3])]


def test_line_dedup_keeps_repetitive_document_and_drops_its_copy(spark):
    refrain, verse = line(0, 30), line(1, 30)
    song = "\n".join([verse, *[refrain] * 9])
    docs = spark.createDataFrame(
        [(1, song), (2, f"{song}\n{line(2, 5)}")], "doc_id long, text string"
    )
    deduped_df = corpus_pipeline.remove_repeated_lines(spark, docs, "unused").select(
        "doc_id", "text"
    )
    assert tuples(deduped_df) == [(1, f"{verse}\n{refrain}")]


def test_downstream_stages_handle_null_empty_and_duplicate_rows(spark, tmp_path):
    doc_rows = [(1, None, None), (2, "", "aa"), *[(3, line(3), "aa")] * 2]
    folder = write_data_folder(spark, tmp_path, doc_rows, [line(500, 25)])
    docs = read_table(spark, folder, "documents")
    for _, stage in corpus_pipeline.STAGES[1:-1]:
        assert (
            tuples(stage(spark, docs, folder).select("doc_id", "text", "lang"))
            == doc_rows
        )
    lengths_df = corpus_pipeline.pack_sequences(spark, docs, folder).select(
        "doc_id", "length"
    )
    assert tuples(lengths_df) == [(1, 1), (2, 1), (3, len(plain_ids(line(3))) + 1)]


def test_written_sequences_contain_token_ids_of_all_retained_documents(spark, tmp_path):
    doc_rows = [(n, line(n, 200 + 40 * n), "aa") for n in range(10)]
    folder = write_data_folder(
        spark, tmp_path, [*doc_rows, (10, doc_rows[0][1], "aa")], [line(500, 25)]
    )
    corpus_pipeline.write_sequences(spark, folder, f"{folder}/sequences")
    tokens_by_doc = {}
    for row in records(spark.read.parquet(f"{folder}/sequences")):
        segments = np.split(np.frombuffer(row["ids"], "<u4"), row["offsets"][1:])
        tokens_by_doc |= {
            doc_id: ids.tolist() for doc_id, ids in zip(row["doc_ids"], segments)
        }
    assert tokens_by_doc == {
        doc_id: [*plain_ids(text), 1] for doc_id, text, _ in doc_rows
    }


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_data_folder(spark, tmp_path, [], [line(0)])
    ).isEmpty()


@pytest.mark.parametrize("languages", [[None, None], ["aa", "bb"]])
def test_language_filter_keeps_clean_documents_with_few_or_no_labels(spark, languages):
    rows = [
        (n, line(n, lang=lang), label)
        for n, (lang, label) in enumerate(zip(ALPHABETS, languages))
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert tuples(corpus_pipeline.keep_known_languages(spark, docs, "unused")) == rows
