"""WARC 1.1 records (ISO 28500) as columns: making them for fetched pages, and taking them apart.

A record is its ``head``, which is the WARC header and any HTTP header byte for byte, then its
payload, then an empty line. A revisit record omits the payload and refers to an earlier response.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    decode,
    encode,
    endswith,
    get,
    instr,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    sha2,
    struct,
    substring,
    substring_index,
    unhex,
    when,
)

from rosterloom.operators.skew import lookup
from rosterloom.workspace import materialize

RECORD_END = b"\r\n\r\n"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# This encoding maps bytes to characters one to one, so text functions can work on any bytes.
_BYTE_PRESERVING_CHARSET = "ISO-8859-1"


def encode_page_payloads(pages: DataFrame) -> DataFrame:
    """Each page's ``page_id`` and ``url``, with its ``html`` as a UTF-8 ``payload``."""
    return pages.dropna(subset="page_id").select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )


def build_record_headers(
    payloads: DataFrame, fetched_at: datetime, min_revisit_bytes: int
) -> DataFrame:
    """The ``head`` of each page's record, its payload's ``digest``, and whether that is ``inline``.

    Of pages with the same payload of at least ``min_revisit_bytes``, the one with the smallest id
    is a response and the others revisit it. All other pages are responses.
    """
    uri = regexp_replace(coalesce("url", lit("about:blank")), r"[\x00-\x1F\x7F]", "")
    page = struct("page_id", replace(uri, lit(" "), lit("%20")).alias("uri")).alias(
        "page"
    )
    size = octet_length("payload").alias("size")
    digest = payload_digest("payload").alias("digest")
    pages = materialize(payloads.select(page, size, digest).distinct())
    originals = (
        pages.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"))
    )

    revisits = coalesce(col("page.page_id") != col("original.page_id"), lit(False))
    date = lit(fetched_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    http = _format_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": col("size"),
        },
    )
    header = _format_header(
        "WARC/1.1",
        {
            "WARC-Type": when(revisits, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id("page.page_id"),
            "WARC-Date": date,
            "WARC-Target-URI": col("page.uri"),
            "WARC-Profile": when(revisits, _REVISIT_PROFILE),
            "WARC-Refers-To": when(revisits, _record_id("original.page_id")),
            "WARC-Refers-To-Target-URI": when(revisits, col("original.uri")),
            "WARC-Refers-To-Date": when(revisits, date),
            "WARC-Payload-Digest": concat(lit("sha256:"), lower(F.hex("digest"))),
            "Content-Type": lit("application/http; msgtype=response"),
            "Content-Length": length(http) + when(revisits, 0).otherwise(col("size")),
        },
    )
    return lookup(pages, originals, ["digest"], "left").select(
        concat(header, http).cast("binary").alias("head"),
        "digest",
        (~revisits).alias("inline"),
    )


def split_records(records: DataFrame) -> DataFrame:
    """Cut each whole ``record`` into ``head`` and ``payload``, with ``digest`` and ``inline``.

    A revisit gets the SHA-256 that it declares, if any. It is an error if a record is cut off, or
    if its payload contradicts the SHA-256 that it declares. Null records are left out.
    """
    record = col("record")
    header_size = col("header_size")
    block_size = length(record) - header_size - len(RECORD_END)
    header = substring(record, 1, header_size)
    is_http = field(header, "Content-Type").startswith("application/http")
    http_size = when(
        is_http, _header_size(substring(record, header_size + 1, block_size))
    )
    head_size = header_size + coalesce(http_size, lit(0))
    is_whole = endswith(record, lit(RECORD_END)) & (
        field(header, "Content-Length").try_cast("int") == block_size
    )
    parts = (
        records.select(record, _header_size(record).alias("header_size"))
        .filter(record.isNotNull())
        .select(
            record, checked(head_size, is_whole, "a record is cut off").alias("size")
        )
        .select(
            substring(record, 1, col("size")).alias("head"),
            substring(
                record, col("size") + 1, length(record) - col("size") - len(RECORD_END)
            ).alias("payload"),
        )
    )
    head = col("head")
    actual = payload_digest("payload")
    stated = field(head, "WARC-Payload-Digest")
    declared = unhex(regexp_substr(stated, lit(r"(?i)(?<=\Asha256:)[0-9a-f]{64}\z")))
    inline = (length("payload") > 0) | ~field(head, "WARC-Type").eqNullSafe("revisit")
    verified = checked(
        actual, coalesce(declared, actual) == actual, "a payload has been altered"
    )
    digest = when(inline, verified).otherwise(declared)
    return parts.withColumns({"digest": digest, "inline": inline})


def field(record: Column, name: str) -> Column:
    """The value of a field in the WARC header of a record or head, or null."""
    header = substring_index(decode(record, _BYTE_PRESERVING_CHARSET), "\r\n\r\n", 1)
    value = regexp_extract_all(header, lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)"))
    return encode(get(value, 0), _BYTE_PRESERVING_CHARSET).cast("string")


def parse_page_id(record_id: Column) -> Column:
    """The page for which ``page_heads`` made a record id."""
    return regexp_extract(record_id, r"\A<urn:page:(-?\d+)>\z", 1).try_cast("long")


def payload_digest(payload: Column | str) -> Column:
    """The 32 bytes of a payload's SHA-256."""
    return unhex(sha2(payload, 256))


def checked(value: Column, condition: Column, complaint: str) -> Column:
    """``value`` where the condition holds. Anywhere else the job fails."""
    return when(condition, value).otherwise(raise_error(complaint))


def _record_id(page_id: str) -> Column:
    return concat(lit("<urn:page:"), col(page_id).cast("string"), lit(">"))


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """A header with those of the fields that are not null."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _header_size(content: Column) -> Column:
    """The number of bytes up to and including the first empty line, or null without one."""
    return (
        nullif(instr(decode(content, _BYTE_PRESERVING_CHARSET), "\r\n\r\n"), lit(0)) + 3
    )
