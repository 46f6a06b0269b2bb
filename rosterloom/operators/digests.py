"""Encode hex digests as binary to halve their size in shuffles and scratch tables.

Digests make up most of a keyed row, and Spark's default codecs cannot compress them. The encoding
is lossless: other strings are stored as their raw bytes, and nulls are preserved.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lower,
    substr,
    substring,
    unhex,
    when,
)

from rosterloom.schema import ID_COLUMNS

_DIGEST, _OTHER_TEXT = b"\0", b"\1"


@cache
def packed(name: str) -> Column:
    """Encode a string column as binary without collisions. Digests keep their sort order."""
    text = col(name)
    # The fallback is never used; it tells the optimiser that packing introduces no nulls.
    digest_bytes = concat(lit(_DIGEST), coalesce(unhex(text), lit(b"")))
    text_bytes = concat(lit(_OTHER_TEXT), text.cast("binary"))
    return when(text.rlike(r"\A[0-9a-f]{64}\z"), digest_bytes).otherwise(text_bytes)


@cache
def unpacked(name: str) -> Column:
    """Decode a packed column to its original string."""
    is_digest = substring(name, 1, 1) == lit(_DIGEST)
    payload = substr(name, lit(2))
    return when(is_digest, lower(F.hex(payload))).otherwise(payload.cast("string"))


def get_id_columns(df: DataFrame) -> list[str]:
    """Return the names of the string ID columns, which usually hold digests."""
    return [
        name for name, dtype in df.dtypes if name in ID_COLUMNS and dtype == "string"
    ]


def pack(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Encode the given string columns as binary."""
    return df.withColumns({name: packed(name) for name in columns})


def unpack(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Decode the given packed columns back to strings."""
    return df.withColumns({name: unpacked(name) for name in columns})
