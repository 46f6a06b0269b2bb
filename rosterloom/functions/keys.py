"""Deterministic hash keys: the same values produce the same key in every load, with no lookup.

The key definitions are part of the storage format. Field order, casing and null placeholders vary
between keys and must not change, or new rows will no longer match stored rows.
Keys reference columns by their staging names. Columns are immutable, so the expressions are cached.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    octet_length,
    sha2,
    when,
)

from rosterloom.functions.text import normalize_text
from rosterloom.schema import LOCATION_COLUMNS


def key_text(*parts: Column | str) -> Column:
    """Build the hash input by concatenating the key parts without a separator."""
    return concat_ws("", *parts)


def content_key(*parts: Column | str) -> Column:
    """Return the SHA-256 hex digest of the concatenated parts."""
    # Spark treats the digest as nullable and would recompute it for a null filter before every
    # join. The fallback is never used; it only marks the column as non-nullable for the optimiser.
    return coalesce(sha2(key_text(*parts), 256), lit(""))


def key_part(value: Column | str, null_placeholder: str) -> Column:
    """Replace a null key part with a placeholder before hashing."""
    return coalesce(value, lit(null_placeholder))


@cache
def fingerprint(*columns: str) -> Column:
    """Return a row hash that, unlike a content key, encodes its input unambiguously.

    Values are prefixed with their lengths, so shifted field boundaries and nulls cannot collide.
    """
    values = [col(name).cast("string") for name in columns]
    lengths = [coalesce(octet_length(value), lit(-1)) for value in values]
    return content_key(concat_ws(":", *lengths, *values))


def person_key_parts() -> dict[str, Column]:
    """Return a person's natural key: the cleaned name and an id to disambiguate identical names."""
    return {
        "hcp_first_name": col("hcp_first_name"),
        "hcp_middle_name": key_part("hcp_middle_name", "None"),
        "hcp_last_name": col("hcp_last_name"),
        "dedup_id": key_part(lower("dedup_id"), "nan"),
    }


@cache
def person_key() -> Column:
    """Build a person's ``source_id``, which is stable across sources."""
    return content_key(*person_key_parts().values())


@cache
def event_key(digest: Callable[..., Column] = content_key) -> Column:
    """Build the key for an event within a therapeutic area. The URL is not part of the key."""
    return digest(
        lower("therapeutic_area"),
        *(key_part(lower(name), "nan") for name in ("sponsor", "cme_name", "topic")),
        key_part("year", "None"),
    )


@cache
def profile_key() -> Column:
    """Build the key for a person's source-specific profile."""
    return content_key(lower("source"), "source_id")


@cache
def membership_key() -> Column:
    """Build the key for a person's lowercased role at an event."""
    return content_key(
        lower("source"),
        "source_id",
        "member_of",
        "designation",
        key_part("year", "None"),
    )


@cache
def institution_key(digest: Callable[..., Column] = content_key) -> Column:
    """Build the key for an institution and its location, or null if the institution is null."""
    location_parts = (
        key_part(normalize_text(name), "none") for name in LOCATION_COLUMNS
    )
    return when(
        col("affiliation").isNotNull(), digest(lower("affiliation"), *location_parts)
    )


@cache
def affiliation_key() -> Column:
    """Build the key for a person's affiliation. The institution may be null."""
    return content_key(lower("source"), "source_id", key_part("affiliation_id", "nan"))


def specialization_key(specialty: Column | str = "specialization") -> Column:
    """Build the key for a person and a cleaned specialty."""
    return content_key("source", "source_id", specialty)


@cache
def contact_key() -> Column:
    """Build the key for a person and a cleaned contact address."""
    return content_key(
        "source", "source_id", "contact_type", key_part("contact", "None")
    )


@cache
def credential_key() -> Column:
    """Build the key for a person and a cleaned credential string."""
    return content_key("source", "source_id", key_part("credential", "none"))


@cache
def biography_key() -> Column:
    """Build the key for a person, a cleaned biography and its associated disclosure."""
    return content_key(
        "source",
        "source_id",
        key_part("overview", "none"),
        key_part("cme_disclosure", "none"),
    )
