"""Tests for tokenization, the token file format, and reading and writing a tokenized corpus."""

import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rosterloom.llm import queries, seekable, tokens
from rosterloom.llm.token_files import read_token_files, write_token_files
from rosterloom.sources.dataset import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    documents,
    generate_text,
    plain_ids,
)
from tests.support.compare import tuples

CHARACTERS = st.sampled_from(" \t\n'sAΣ.\u0301\x85\x01") | st.characters(codec="utf-8")


def encode_texts(texts, tokenizer_name=WORD_TOKENIZER):
    encoder = tokens.encoder(
        Path(tokens.resolve_tokenizer_path(tokenizer_name)).read_text(encoding="utf-8")
    )
    return [ids.tolist() for ids in encoder.encode(pa.array(texts, pa.string()))]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize(
    "texts", [EDGE_CASE_TEXTS, [None], [""], [generate_text(5_000, 1)] * 2]
)
def test_token_ids_match_reference_tokenizer(name, texts):
    assert encode_texts(texts, name) == [plain_ids(text, name) for text in texts]


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text(CHARACTERS), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(texts):
    assert encode_texts(texts) == list(map(plain_ids, texts))


def test_word_cache_overflow_does_not_change_token_ids():
    tokenizer_json = Path(tokens.resolve_tokenizer_path(WORD_TOKENIZER)).read_text(
        "utf-8"
    )
    encoder = tokens.Encoder(tokenizer_json, remembered_bytes=32)
    for text in (generate_text(100, seed % 3) for seed in range(8)):
        assert encoder.encode(pa.array([text]))[0].tolist() == plain_ids(text)


class CountingStream(io.BytesIO):
    bytes_read = 0

    def read(self, size):
        self.bytes_read += size
        return super().read(size)


@pytest.fixture
def token_file():
    rng = np.random.default_rng(0)
    token_arrays = [
        rng.integers(70_000, size=size) for size in [1, 40, 3_000, 0, 256, *[100] * 300]
    ]
    stream = io.BytesIO()
    writer = seekable.Writer(stream, id_bytes=4, frame_bytes=1_024, level=1)
    for doc_id, ids in enumerate(token_arrays):
        writer.add(doc_id, ids)
    writer.finish()
    return token_arrays, stream.getvalue()


def test_token_file_round_trips_all_documents(token_file):
    token_arrays, content = token_file
    actual = seekable.Reader(io.BytesIO(content)).documents(range(len(token_arrays)))
    assert [ids.tolist() for ids in actual] == [ids.tolist() for ids in token_arrays]


def test_token_file_is_valid_zstandard(token_file):
    token_arrays, content = token_file
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert decompressed == np.concatenate(token_arrays).astype("<u4").tobytes()


def test_single_document_lookup_reads_one_frame(token_file):
    token_arrays, content = token_file
    stream = CountingStream(content)
    reader = seekable.Reader(stream)
    stream.bytes_read = 0
    assert next(reader.documents([200])).tolist() == token_arrays[200].tolist()
    assert stream.bytes_read < 1_100


@pytest.mark.parametrize("place", [30, 50_000, -2_000, -1])
def test_reader_detects_corruption(token_file, place):
    token_arrays, content = token_file
    # One byte is corrupted on purpose.
    corrupted = bytearray(content)
    corrupted[place] ^= 1
    with pytest.raises(seekable.CorruptFileError):
        list(seekable.Reader(io.BytesIO(corrupted)).documents(range(len(token_arrays))))


def expected_documents(rows):
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    token_arrays = [np.array([*plain_ids(text), 2], "<u4") for _, text in sorted_rows]
    offsets = accumulate(map(len, token_arrays), initial=0)
    return [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(sorted_rows, offsets, token_arrays)
    ]


def test_corpus_round_trips_and_supports_lookup_by_doc_id(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(20_000, 0),
        *(generate_text(30, n) for n in range(40)),
    ]
    rows = [(7 * n - 50, text) for n, text in enumerate(texts)]
    rows += [rows[20], (rows[21][0], "a second text"), (None, "no id")]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(["rank", "start", "ids"], lit(0))
    )
    folder = str(tmp_path / "odd 100% [name]")
    tokenizer_path = tokens.resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_files(
        docs, folder, tokenizer_path, end_id=2, frame_bytes=512, file_tokens=500
    )
    Path(folder, "tokens-of-a-lost-task.zst").write_bytes(b"half a file")

    expected = expected_documents(rows)
    assert tuples(read_token_files(spark, folder)) == expected
    lookup_ids = [-50, 6, rows[20][0], rows[20][0], 1, 10**9, None]
    lookup_df = spark.createDataFrame(
        [(doc_id,) for doc_id in lookup_ids], "doc_id long"
    )
    assert tuples(read_token_files(spark, folder, lookup_df)) == [
        row for row in expected if row[0] in lookup_ids
    ]


@pytest.mark.parametrize("file_tokens", [1, 60, 10_000])
def test_lookup_finds_documents_across_full_id_range(
    hostile_session, tmp_path, file_tokens
):
    spark = hostile_session
    tokenizer_path = tokens.resolve_tokenizer_path(WORD_TOKENIZER)
    doc_ids = [
        -(2**63),
        2**63 - 1,
        *range(-3, 4),
        *((-3) ** power for power in range(2, 39, 3)),
    ]
    rows = [
        (doc_id, generate_text(5, n)) for n, doc_id in enumerate(doc_ids + [2] * 12)
    ]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        tokenizer_path,
        2,
        file_tokens=file_tokens,
    )

    lookup_ids = [*doc_ids[:2], *doc_ids[3::2], 5, -(2**40)]
    lookup_df = spark.createDataFrame(
        [(doc_id,) for doc_id in lookup_ids], "doc_id long"
    )
    expected = [row for row in expected_documents(rows) if row[0] in lookup_ids]
    assert sum(row[0] == 2 for row in expected) == 13
    assert tuples(read_token_files(spark, str(tmp_path), lookup_df)) == expected


def test_empty_corpus_has_no_documents(spark, tmp_path):
    tokenizer_path = tokens.resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_path, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert read_token_files(
        spark, str(tmp_path), documents(spark, [(1, None)])
    ).isEmpty()


def test_query_returns_offset_length_and_checksum_per_document(spark, medium_dir):
    rows = tuples(read_table(spark, medium_dir, "documents").select("doc_id", "text"))
    expected = [(*row[:3], zlib.crc32(row[3])) for row in expected_documents(rows)]
    assert tuples(queries.token_id_files(spark, medium_dir)) == expected
