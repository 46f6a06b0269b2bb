"""A content-addressed archive of WARC records with deduplicated payloads.

``heads`` stores each record's raw header bytes and the SHA-256 digest of its payload.
``payloads-N`` stores the payloads in N buckets, keyed by digest. Records are rebuilt by a bucketed
join that shuffles only ``heads``. It is written last, so its presence marks a complete archive.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from rosterloom import files
from rosterloom.llm import warc
from rosterloom.operators.skew import HotKeys, get_shuffle_partitions
from rosterloom.sinks.buckets import read_bucketed, write_bucketed


def archive_pages(
    pages: DataFrame,
    archive_dir: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 100,
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) to a new archive as response or revisit records.

    A null ``html`` becomes an empty payload, and a null ``url`` becomes ``about:blank``. Control
    characters are stripped from URLs. Duplicate rows produce one record, rows without an id are
    dropped, and other columns are ignored. Pages are never truncated, a revisit never references
    its own id, and empty input produces an empty archive.
    """
    payloads = warc.encode_page_payloads(pages)
    _write(
        warc.build_record_headers(payloads, fetched_at, min_revisit_bytes),
        payloads,
        archive_dir,
    )


def archive_records(records: DataFrame, archive_dir: str) -> None:
    """Write each existing WARC ``record`` of any type to a new archive, preserving duplicates."""
    parts = warc.split_records(records)
    _write(parts.drop("payload"), parts.filter("inline"), archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return each original ``record`` with its ``head`` and full ``payload``.

    A revisit resolves to the payload it references, or null if that was never archived. The read
    fails if a stored payload does not match its digest or an inline record's payload is missing.
    """
    reader = spark.read.schema("head binary, digest binary, inline boolean")
    headers = reader.parquet(files.literal(f"{archive_dir}/heads"))
    payloads = _read_stored_payloads(spark, archive_dir)

    # To handle skew, replicate only the few payloads with hot digests across tasks.
    hot_keys = HotKeys(headers, ["digest"])
    joined = (
        hot_keys.cold(headers)
        .join(payloads, "digest", "left")
        .unionByName(
            hot_keys.join(hot_keys.hot(headers), hot_keys.hot(payloads), "left")
        )
    )
    payload = col("payload")
    is_inline = col("inline")
    is_valid = coalesce(warc.payload_digest(payload) == col("digest"), ~is_inline)
    body = when(is_inline, payload).otherwise(lit(b""))
    return joined.withColumn(
        "payload",
        warc.checked(payload, is_valid, "a stored payload is damaged or missing"),
    ).select(
        concat("head", body, lit(warc.RECORD_END)).alias("record"), "head", "payload"
    )


def _write(headers: DataFrame, payloads: DataFrame, archive_dir: str) -> None:
    if files.matching(headers.sparkSession, archive_dir, "*"):
        raise FileExistsError(f"{archive_dir} is not empty")
    num_buckets = get_shuffle_partitions(headers.sparkSession)
    hashed = payloads.select(warc.payload_digest("payload").alias("digest"), "payload")
    deduplicated = hashed.dropDuplicates(["digest"])
    write_bucketed(
        deduplicated,
        f"{archive_dir}/payloads-{num_buckets}",
        "digest",
        num_buckets,
        compression="zstd",
    )
    headers.write.parquet(f"{archive_dir}/heads", compression="zstd")


def _read_stored_payloads(spark: SparkSession, archive_dir: str) -> DataFrame:
    (path,) = files.matching(spark, archive_dir, "payloads-*")
    num_buckets = int(path.rpartition("-")[2])
    return read_bucketed(
        spark, path, "digest binary, payload binary", "digest", num_buckets
    )
