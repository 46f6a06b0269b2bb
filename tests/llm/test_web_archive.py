"""Tests for WARC records, WARC files and the content-addressed archive. All pages are synthetic."""

import gzip
import hashlib
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit

from rosterloom.llm import queries, warc
from rosterloom.llm.warc_files import read_warc_files, write_warc_files
from rosterloom.llm.web_archive import archive_pages, archive_records, read_archive
from tests.llm.support import EDGE_CASE_TEXTS, get_physical_plan
from tests.support.compare import tuples

PAGES_SCHEMA = "page_id long, url string, html string"
FETCHED_AT = datetime(2026, 1, 2, 3, 4, 5, tzinfo=timezone.utc)


def record(headers, block):
    return b"WARC/1.0\r\n%b\r\ncontent-length: %d\r\n\r\n%b\r\n\r\n" % (
        headers,
        len(block),
        block,
    )


def make_records_df(spark, records):
    return spark.createDataFrame([(record,) for record in records], "record binary")


def test_archives_all_pages_with_duplicate_payloads_as_revisits(
    hostile_session, tmp_path
):
    warc_like_html = (
        "é" * 30 + "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n" + "." * 4
    )
    assert len(warc_like_html.encode()) == 100
    htmls = [
        *EDGE_CASE_TEXTS,
        *[warc_like_html] * 20,
        *[warc_like_html[:-1]] * 20,
        *["long " * 500_000] * 2,
    ]
    urls = [
        None,
        "http://a.example/é b",
        "http://b.example/\r\nWARC-Refers-To: <urn:page:1>",
    ]
    rows = [(i - 12, urls[i % 3], html) for i, html in enumerate(htmls)]
    pages_df = hostile_session.createDataFrame(
        [*rows, rows[9], (None, None, warc_like_html)], PAGES_SCHEMA
    )
    pages_df.withColumn("digest", lit("other")).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    expected, first_id_by_payload = [], {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref)
        )
    archived_df = queries.warc_archive(hostile_session, str(tmp_path))
    assert tuples(archived_df.drop("record_crc32")) == expected


def test_page_with_two_urls_is_not_a_revisit_of_itself(spark, tmp_path):
    rows = [
        (1, "http://a.example/"),
        (1, "http://b.example/"),
        (2, "http://c.example/"),
    ]
    pages_df = spark.createDataFrame(
        [(*row, "same " * 30) for row in rows], PAGES_SCHEMA
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    archived_df = queries.warc_archive(spark, str(tmp_path)).select(
        "page_id", "refers_to"
    )
    assert tuples(archived_df) == [(1, None), (1, None), (2, 1)]


def test_archive_restores_exact_record_and_deduplicates_payload(
    hostile_session, tmp_path
):
    pages_df = hostile_session.createDataFrame(
        [(n, "http://a.example/", "hi") for n in (1, 2)], PAGES_SCHEMA
    )
    archive_pages(pages_df, str(tmp_path), FETCHED_AT)
    restored_df = read_archive(hostile_session, str(tmp_path)).select("record")
    assert tuples(restored_df)[0][0].decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        "WARC-Record-ID: <urn:page:1>",
        "WARC-Date: 2026-01-02T03:04:05Z",
        "WARC-Target-URI: http://a.example/",
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'hi').hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        "Content-Length: 80",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 2",
        *["", "hi", "", ""],
    ]
    assert (
        hostile_session.read.parquet(*map(str, tmp_path.glob("payloads-*"))).count()
        == 1
    )
    assert get_physical_plan(restored_df).count("Exchange") == 1
    with pytest.raises(FileExistsError):
        archive_pages(pages_df, str(tmp_path), FETCHED_AT)


def test_external_warc_records_round_trip_byte_for_byte(spark, tmp_path):
    image = bytes(range(256)) + b"\r\n\r\n"
    http_headers = b"HTTP/1.0 200 \xff\r\nOdd:  spacing \r\n\r\n"
    header_prefix = b"Content-Type: application/http\r\nWARC-Type: "
    digest_header = (
        b"\r\nWARC-Payload-Digest: sha256:" + hashlib.sha256(image).hexdigest().encode()
    )
    payload_by_record = {
        record(b"WARC-Type: warcinfo", b"software: none"): b"software: none",
        record(header_prefix + b"response", http_headers + image): image,
        record(b"warc-type:resource" + digest_header, image): image,
        record(header_prefix + b"revisit" + digest_header, http_headers): image,
        record(
            header_prefix + b"revisit\r\nWARC-Payload-Digest: sha1:UNKNOWN", b""
        ): None,
    }
    folders = [tmp_path / name for name in ("in 100%", "it's an archive", "out")]
    folders[0].mkdir()
    for name in ("a", "b"):
        (folders[0] / f"{name}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, payload_by_record))
        )

    archive_records(read_warc_files(spark, str(folders[0])), str(folders[1]))
    restored_df = read_archive(spark, str(folders[1]))
    assert tuples(restored_df.select("record", "payload")) == sorted(
        [*payload_by_record.items()] * 2
    )
    write_warc_files(restored_df, str(folders[2]))
    assert tuples(read_warc_files(spark, str(folders[2]))) == tuples(
        restored_df.select("record")
    )


# These records are corrupted on purpose.
@pytest.mark.parametrize(
    "damaged",
    [
        record(b"WARC-Type: resource", b"text")[:-5],
        record(b"WARC-Payload-Digest: sha256:" + b"0" * 64, b"x"),
    ],
)
def test_rejects_corrupt_record(spark, damaged):
    with pytest.raises(PySparkException, match="cut off|altered"):
        warc.split_records(make_records_df(spark, [damaged])).collect()


def test_read_archive_raises_on_missing_payload(spark, tmp_path):
    parts_df = warc.split_records(
        make_records_df(spark, [record(b"WARC-Type: resource", b"x"), None])
    )
    parts_df.drop("payload").write.parquet(f"{tmp_path}/heads")
    (tmp_path / "payloads-2").mkdir()
    with pytest.raises(PySparkException, match="damaged or missing"):
        read_archive(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path), FETCHED_AT)
    assert read_archive(spark, str(tmp_path)).isEmpty()
