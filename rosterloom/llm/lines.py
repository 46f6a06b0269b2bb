"""Corpus-wide removal of exact and near-duplicate lines, keeping the first occurrence.

Uses only DataFrame functions. A single scan reduces each line to a fingerprint and its segment
keys. Exact duplicates are found by aggregating on the fingerprints. Only lines that share a segment
with a different line are fetched as text, once each, for the ``edit_join`` similarity join. The
join stops at a line's first earlier match instead of enumerating pairs. Hot segment keys are
handled by re-segmenting the part in which their lines differ, or else by tiling the join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    length,
    lit,
    octet_length,
    overlay,
    posexplode,
    replace,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from rosterloom.llm import edit_join
from rosterloom.operators.rows import union_all
from rosterloom.operators.skew import hint_hash_join, get_shuffle_partitions, tiles
from rosterloom.workspace import (
    materialize_with_cleanup,
    materialize,
    materialize_with_metrics,
)

MAX_EDITS = 2

# Two edits can change the meaning of a shorter line, so only its exact duplicates are removed.
MIN_LENGTH = 24

_FINGERPRINT_COLUMNS = ["line_hash", "line_check"]

# Keys with at most this many lines are compared pairwise without further splitting.
_SMALL_LINE_COUNT = 100


def remove_duplicate_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines``, ``n_exact`` and ``n_near``.

    Lines are split on line feeds and ordered by ``doc_id`` and position. A line is removed if it
    equals an earlier line, or if both have at least ``min_length`` characters and are within
    ``max_edits`` edits. Blank lines are always kept. Null or empty text has no lines and is left
    unchanged. Texts and lines may be of any length, and empty input returns no rows.

    All rows and their other columns are preserved; existing output columns are overwritten. Rows
    with the same id and text count as one document and get the same result. Different texts with
    the same id are ordered by hash, and null ids sort first.
    """
    removals = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_lines_to_remove(_explode_lines(docs), max_edits, min_length),
    )
    # Pack the removals into a struct named after an output column to avoid name collisions.
    base_docs = docs.drop("n_lines", "n_exact", "n_near")
    removal = col("n_lines")
    packed_removals = removals.select(struct("*").alias("n_lines"))
    return base_docs.join(
        packed_removals, _document_key() == removal.document, "left"
    ).withColumns(
        {
            "text": when(removal.isNull(), col("text")).otherwise(
                _remove_lines(removal.numbers)
            ),
            "n_lines": when(col("text") != "", _count_line_feeds() + 1)
            .otherwise(0)
            .cast("long"),
            "n_exact": coalesce(removal.n_exact, lit(0)),
            "n_near": coalesce(size(removal.numbers) - removal.n_exact, lit(0)),
        }
    )


def find_similar_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return all near-duplicate line pairs for review: ``earlier``, ``later`` and ``distance``."""
    lines = _explode_lines(docs)
    candidates = _find_candidates(
        lines, _build_occurrences(lines, max_edits, min_length)
    )
    pairs = _join_neighbours(candidates, max_edits, "inner").select(
        col("earlier.line").alias("earlier"), col("later.line").alias("later")
    )
    distance = edit_join.bounded_distance(col("earlier"), col("later"), max_edits)
    return pairs.distinct().withColumn("distance", distance)


def _document_key() -> Column:
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank ``line`` with its position (``place``) and a 96-bit fingerprint."""
    numbered_lines = docs.select(_document_key().alias("document"), "text").select(
        "document", posexplode(split("text", "\n")).alias("number", "line")
    )
    return numbered_lines.filter(btrim("line", lit(" \t\v\f\r")) != "").select(
        struct("document", "number").alias("place"),
        "line",
        xxhash64("line").alias("line_hash"),
        F.hash("line").alias("line_check"),
    )


def _build_occurrences(lines: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    keys = when(
        length("line") >= min_length, edit_join.probe_keys(col("line"), max_edits)
    )
    return materialize(lines.select("place", *_FINGERPRINT_COLUMNS, keys.alias("keys")))


def _find_candidates(lines: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each distinct line that shares ``keys`` with another, and its ``first`` position."""
    line_keys = occurrences.select("line_hash", explode("keys").alias("key"))
    has_multiple_lines = F.min("line_hash") != F.max("line_hash")
    shared_keys = (
        line_keys.groupBy("key")
        .agg(has_multiple_lines.alias("shared"))
        .filter("shared")
        .select("key")
    )
    # Materialize the right side of both joins so that AQE can split skewed partitions.
    candidate_keys = line_keys.join(materialize(shared_keys), "key", "left_semi")
    keys_by_line = materialize(
        candidate_keys.groupBy("line_hash").agg(collect_set("key").alias("keys"))
    )
    return materialize(
        lines.join(hint_hash_join(keys_by_line, keys_by_line.count()), "line_hash")
        .groupBy("line", "keys")
        .agg(F.min("place").alias("first"))
        .withColumn("parity", edit_join.bigram_parity(col("line")))
    )


def _join_neighbours(candidates: DataFrame, max_edits: int, how: str) -> DataFrame:
    """Join each ``later`` line to ``earlier`` lines within ``max_edits``, once per shared key."""
    entries = (
        candidates.withColumn("length", length("line"))
        .withColumn("segments", edit_join.index_keys(col("line"), max_edits))
        .withColumn("key", explode("keys"))
        .withColumn("indexed", array_contains("segments", col("key")))
        .drop("keys", "segments")
    )
    entries = _rekey_template_lines(entries, max_edits)
    left, right, join_keys = tiles(entries, entries, ["key"])

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return col(f"later.{name}"), col(f"earlier.{name}")

    length_diff = col("later.length") - col("earlier.length")
    conditions = [
        *(later == earlier for later, earlier in map(get_column_pair, join_keys)),
        F.abs(length_diff) <= max_edits,
        edit_join.may_be_within(*get_column_pair("parity"), max_edits),
        # The longer line probes the segments of the shorter one.
        when(length_diff < 0, col("later.indexed")).otherwise(col("earlier.indexed")),
        col("earlier.first") < col("later.first"),
        edit_join.bounded_distance(*get_column_pair("line"), max_edits) <= max_edits,
    ]
    return left.alias("later").join(
        right.alias("earlier").hint("merge"), conditions, how
    )


def _rekey_template_lines(entries: DataFrame, max_edits: int) -> DataFrame:
    """Replace the join keys of lines that share a template, such as "Page 17 of the catalogue".

    A prefix or suffix common to all lines of a key does not affect their edit distances. The
    variable parts are therefore segmented and probed again, while keys stay hot and the parts shrink.
    """
    finalized = []
    entries = entries.withColumn("stripped", lit(0))
    while templates := _find_templates(entries, max_edits):
        finalized.append(entries.join(templates, "key", "left_anti"))
        prefix_len = col("head")
        suffix_len = col("tail")
        template_lines = materialize(
            entries.join(templates, "key")
            .repartition(get_shuffle_partitions(entries.sparkSession), "line")
            .withColumn(
                "key", xxhash64(F.left("line", prefix_len), F.right("line", suffix_len))
            )
            .withColumns({"indexed": lit(True), "stripped": prefix_len + suffix_len})
            .distinct()
        ).withColumn(
            "rest",
            substring("line", prefix_len + 1, col("length") - prefix_len - suffix_len),
        )
        finalized.append(
            _key_by_deletions(template_lines.filter("is_tiny"), max_edits).select(
                *entries.columns
            )
        )
        segmented = _key_by_segments(template_lines.filter(~col("is_tiny")), max_edits)
        entries = materialize(segmented.select(*entries.columns))
    return materialize(union_all([*finalized, entries])) if finalized else entries


def _find_templates(entries: DataFrame, max_edits: int) -> DataFrame | None:
    """Return the hot keys worth splitting, or None if there are none.

    ``head`` and ``tail`` are the lengths of the common prefix and suffix of each key's lines.
    """
    counts = entries.groupBy("key").count().filter(col("count") > _SMALL_LINE_COUNT)
    hot_keys, metrics = materialize_with_metrics(counts, keys=count("*"))
    if not metrics["keys"]:
        return None

    def aggregate_prefix_length(text: Column) -> Column:
        return edit_join.common_prefix_length(F.min(text), F.max(text))

    prefix_len = aggregate_prefix_length(col("line"))
    suffix_len = least(
        aggregate_prefix_length(reverse("line")), F.min("length") - prefix_len
    )
    common_len = col("head") + col("tail")
    variable_len = col("longest") - common_len
    estimated_variants = F.pow(variable_len + 1, max_edits) / math.factorial(max_edits)
    should_split = when(col("is_tiny"), estimated_variants < col("count") / 4)
    templates, metrics = materialize_with_metrics(
        entries.join(hint_hash_join(hot_keys, metrics["keys"]), "key")
        .groupBy("key", "count", "stripped")
        .agg(
            prefix_len.alias("head"),
            suffix_len.alias("tail"),
            F.max("length").alias("longest"),
        )
        .withColumn("is_tiny", variable_len < edit_join.min_probe_length(max_edits))
        .filter(should_split.otherwise(common_len > col("stripped")))
        .select("key", "head", "tail", "is_tiny"),
        keys=count("*"),
    )
    return hint_hash_join(templates, metrics["keys"]) if metrics["keys"] else None


def _key_by_segments(template_lines: DataFrame, max_edits: int) -> DataFrame:
    probes = array_distinct(edit_join.probe_keys(col("rest"), max_edits))
    return (
        template_lines.withColumn(
            "segments", edit_join.index_keys(col("rest"), max_edits)
        )
        .withColumn("probe", explode(probes))
        .withColumn("indexed", array_contains("segments", col("probe")))
        .withColumn("key", xxhash64("key", "probe"))
    )


def _key_by_deletions(template_lines: DataFrame, max_edits: int) -> DataFrame:
    """Key variable parts too short to segment by deletion variants, so near matches share a key."""
    template_lines = template_lines.withColumn("gap", lit(1))
    for _ in range(max_edits):
        # Deleting at the position after the last character is a no-op.
        delete_positions = explode(sequence("gap", length("rest") + 1))
        variant = overlay("rest", lit(""), "gap", 1)
        template_lines = template_lines.withColumn("gap", delete_positions).withColumn(
            "rest", variant
        )
    return (
        template_lines.withColumn("key", xxhash64("key", "rest")).drop("gap").distinct()
    )


def _find_lines_to_remove(
    lines: DataFrame, max_edits: int, min_length: int
) -> DataFrame:
    """Return the line ``numbers`` to remove and exact duplicate count per affected ``document``."""
    occurrences = _build_occurrences(lines, max_edits, min_length)
    duplicate_groups = materialize(
        occurrences.groupBy(*_FINGERPRINT_COLUMNS)
        .agg(F.min("place").alias("first"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    exact_duplicates = occurrences.join(duplicate_groups, _FINGERPRINT_COLUMNS).filter(
        col("place") != col("first")
    )
    near_duplicates = _join_neighbours(
        _find_candidates(lines, occurrences), max_edits, "left_semi"
    )
    return (
        exact_duplicates.select("place.*", col("place.number").alias("exact_number"))
        .unionByName(near_duplicates.select("first.*"), allowMissingColumns=True)
        .groupBy("document")
        .agg(
            collect_set("number").alias("numbers"),
            size(collect_set("exact_number")).cast("long").alias("n_exact"),
        )
    )


def _count_line_feeds() -> Column:
    return octet_length("text") - octet_length(replace("text", lit("\n")))


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
        return array_join(transform(remaining, lambda index: lines[index]), "\n")

    return edit_join.let(split("text", "\n"), join_remaining_lines)
