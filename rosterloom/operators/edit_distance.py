"""Find all pairs of strings within edit distance 2 without a cross join.

Two filters generate candidates with no false negatives, and Spark's ``levenshtein`` verifies them.

* Segment filter. Two edits leave one third of the shorter string intact and nearly in place, so
  strings are bucketed by those segments (Li et al., "Pass-Join", VLDB 2012). This costs a dozen
  rows per string, but a frequent segment, such as a common first name, gives an unbounded bucket.
* Deletion filter. Similar strings become equal after deleting up to two characters from each (Bocek
  et al., "Fast Similarity Search in Large Dictionaries", 2007). This costs about length^2 / 2 rows
  per string, but only pairs strings within four edits, regardless of the input size.

Similar strings stay similar when a shared segment is removed, so oversized buckets are split again
on the remaining text. Only strings in buckets that stay oversized go through the deletion filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    substring,
    xxhash64,
)

from rosterloom.operators.rows import union_all
from rosterloom.operators.skew import (
    skew_join,
    lookup,
    lookup_with_size_hint,
    get_shuffle_partitions,
)
from rosterloom.workspace import materialize, materialize_with_metrics

MAX_EDITS = 2

# Each split multiplies a string's rows by up to five, so the deletion filter is eventually cheaper.
_MAX_SPLITS = 3


def find_similar_pairs(df: DataFrame, text_col: str, block: Column | str) -> DataFrame:
    """Return unique pairs of different strings within two edits that share a non-null ``block``.

    The columns are ``block``, ``text_a``, ``text_b`` and ``distance``, with ``text_a < text_b``.
    An edit inserts, deletes or replaces one code point.
    """
    texts = materialize(
        df.select(block, text_col).toDF("block", "text").dropna().distinct()
    )
    # Both filters explode their input, so input size is a poor guide to the partition count.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    texts = texts.repartition(num_partitions, "block", "text")

    # Each string is indexed by its own segments and probes for strings ``surplus`` shorter.
    probes = texts.withColumn(
        "surplus", explode(lit(list(range(MAX_EDITS + 1))))
    ).withColumns(
        {
            "bucket": xxhash64("block"),
            "rest": col("text"),
            "is_owner": col("surplus") == 0,
        }
    )
    candidate_dfs = []
    for _ in range(_MAX_SPLITS):
        probes = _split_buckets_by_thirds(probes)
        oversized, metrics = materialize_with_metrics(
            _find_oversized_buckets(probes), buckets=count("*")
        )
        if not metrics["buckets"]:
            candidate_dfs.append(_bucket_candidates(probes))
            break
        small_bucket_probes = lookup_with_size_hint(
            probes, oversized, metrics["buckets"], ["bucket"], "left_anti"
        )
        candidate_dfs.append(_bucket_candidates(small_bucket_probes))
        remaining = lookup_with_size_hint(
            probes, oversized, metrics["buckets"], ["bucket"], "left_semi"
        )
        probes = materialize(remaining)
    else:
        remaining = materialize(probes.select("block", "text").distinct())
        candidate_dfs.append(
            _deletion_candidates(remaining.repartition(num_partitions, "block", "text"))
        )

    candidates = union_all(candidate_dfs)
    distance = levenshtein("text", "other_text", MAX_EDITS)
    return (
        candidates.filter((col("block") == col("other_block")) & (distance > 0))
        .select(
            "block",
            least("text", "other_text").alias("text_a"),
            greatest("text", "other_text").alias("text_b"),
            distance.alias("distance"),
        )
        .distinct()
    )


def _alias_as_other() -> list[Column]:
    return [col("block").alias("other_block"), col("text").alias("other_text")]


def _split_buckets_by_thirds(probes: DataFrame) -> DataFrame:
    """Split each bucket by the three segments of ``rest``, removing the segment used from ``rest``.

    The first segment is anchored at the start and the last at the end. The middle segment is only
    needed when there is one edit on each side of it, so it shifts by at most one position.
    """
    segment_shifts = [
        [[0, 0], *([1, shift] for shift in range(length_diff - 1, 2)), [2, length_diff]]
        for length_diff in range(MAX_EDITS + 1)
    ]
    segment, shift = col("cut")[0], col("cut")[1]
    length = F.length("rest") - col("surplus")
    start, end = (
        (length * boundary / 3).cast("int") for boundary in (segment, segment + 1)
    )
    position, size = start + shift + 1, end - start
    return (
        probes.filter(length >= 0)
        .withColumn("cut", explode(lit(segment_shifts)[col("surplus")]))
        .withColumns(
            {
                "bucket": xxhash64(
                    "bucket", length, segment, substring("rest", position, size)
                ),
                "rest": overlay("rest", lit(""), position, size),
                "is_owner": col("is_owner") & (shift == 0),
            }
        )
        .drop("cut")
    )


def _find_oversized_buckets(probes: DataFrame) -> DataFrame:
    """Return buckets with more indexed strings than their longest one has deletion variants."""
    return (
        probes.filter("is_owner")
        .groupBy("bucket")
        .agg((count("*") > F.pow(F.max(F.length("text")), 2) / 2).alias("crowded"))
        .filter("crowded")
        .select("bucket")
    )


def _bucket_candidates(probes: DataFrame) -> DataFrame:
    indexed_texts = probes.filter("is_owner").select("bucket", *_alias_as_other())
    return lookup(
        probes.select("bucket", "block", "text"), indexed_texts, ["bucket"]
    ).drop("bucket")


def _deletion_candidates(texts: DataFrame) -> DataFrame:
    """Pair strings that share a deletion variant. Only two hashes per variant are shuffled."""

    def delete_char(text_col: str, position_col: str) -> Column:
        # A position past the last character leaves the string unchanged.
        return overlay(text_col, lit(""), position_col, 1)

    def explode_positions(start: Column, text_col: str) -> Column:
        return explode(sequence(start, F.length(text_col) + 1))

    hashed_texts = texts.withColumn("handle", xxhash64("block", "text"))
    variants = materialize(
        hashed_texts.withColumn("first", explode_positions(lit(1), "text"))
        .withColumn("shorter", delete_char("text", "first"))
        .withColumn("second", explode_positions(col("first"), "shorter"))
        .select(
            xxhash64("block", delete_char("shorter", "second")).alias("remainder"),
            "handle",
        )
        .distinct()
    )
    pairs = (
        skew_join(variants, variants.toDF("remainder", "other_handle"), ["remainder"])
        .filter(col("handle") < col("other_handle"))
        .select("handle", "other_handle")
        .distinct()
    )
    other_texts = hashed_texts.select(
        col("handle").alias("other_handle"), *_alias_as_other()
    )
    return (
        pairs.join(hashed_texts, "handle")
        .join(other_texts, "other_handle")
        .drop("handle", "other_handle")
    )
