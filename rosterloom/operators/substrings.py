"""Substring matching between terms and texts that share an owner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    sequence,
    substring,
    transform,
    xxhash64,
)

from rosterloom.operators.skew import skew_join, lookup, rows_per_slice
from rosterloom.workspace import materialize

# Checking this many terms against a text costs about as much as one row of a slice.
_SLICE_ROWS_PER_TERM = 5


def find_terms_in_texts(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the rows of ``terms`` whose term is a literal substring of a text with the same owner.

    ``terms`` has the columns (owner, term) and ``texts`` has the columns (owner, text). Terms must
    be non-empty. Both inputs are read more than once.

    Most owners have few terms, so every term is checked against every text. That would be
    quadratic for owners with many terms, so their candidates are found by joining a hash of each
    term's prefix (its anchor) to the substring hashes at every offset in the text.
    """
    output_columns = terms.columns
    terms = terms.toDF("owner", "term")
    texts = texts.toDF("owner", "text")
    hot_owners = materialize(
        terms.groupBy("owner", _anchor_length().alias("anchor_length"))
        .count()
        .groupBy("owner")
        .agg(
            F.sum("count").alias("terms"),
            collect_list("anchor_length").alias("lengths"),
        )
        .filter(
            col("terms") * _SLICE_ROWS_PER_TERM > rows_per_slice(terms.sparkSession)
        )
        .select("owner", explode("lengths").alias("anchor_length"))
    )
    if hot_owners.isEmpty():
        candidates = skew_join(texts, terms, ["owner"])
    else:
        cold_owner_terms = lookup(terms, hot_owners, ["owner"], "left_anti")
        prefix_matches = _anchored_candidates(
            terms, lookup(texts, hot_owners, ["owner"])
        )
        candidates = skew_join(texts, cold_owner_terms, ["owner"]).unionByName(
            prefix_matches
        )
    matches = candidates.filter(col("text").contains(col("term")))
    return matches.select("owner", "term").distinct().toDF(*output_columns)


def _anchor_length() -> Column:
    """Round the term's byte length down to a power of two.

    The anchor therefore covers more than half of the term and has one of 31 possible lengths.
    """
    return F.pow(lit(2), F.length(F.bin(octet_length("term"))) - 1).cast("int")


def _anchor_hash(data: Column | str, start: Column | int, length: Column) -> Column:
    # Bytes, unlike characters, can be indexed at any offset in constant time.
    return xxhash64("owner", substring(data, start, length)).alias("anchor")


def _anchored_candidates(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Find candidate (text, term) pairs by joining on anchor hashes.

    ``texts`` must contain each text once per ``anchor_length`` among its owner's terms.
    """
    length = col("anchor_length")
    texts_with_ids = materialize(
        texts.filter(octet_length("text") >= length).select(
            xxhash64("owner", "text", length).alias("text_id"),
            "owner",
            col("text").cast("binary").alias("data"),
            length,
        )
    )
    starts = sequence(lit(1), F.length("data") - length + 1)
    anchors = array_distinct(
        transform(starts, lambda start: _anchor_hash("data", start, length))
    )
    text_anchors = texts_with_ids.select("text_id", explode(anchors).alias("anchor"))
    term_anchors = terms.select(
        "*", _anchor_hash(col("term").cast("binary"), 1, _anchor_length())
    )
    # One text can have very many candidates, so it is replicated to spread the checks across tasks.
    candidates = materialize(
        skew_join(text_anchors, term_anchors, ["anchor"]).drop("anchor")
    )
    with_texts = lookup(candidates, texts_with_ids, ["text_id", "owner"])
    return with_texts.select("owner", col("data").cast("string").alias("text"), "term")
