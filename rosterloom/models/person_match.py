"""Predict whether two roster rows refer to the same professional, using hand-labelled pairs."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_overlap,
    col,
    concat,
    get,
    levenshtein,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from rosterloom.functions.text import (
    WHITE_SPACE_CLASS,
    normalize_integer_text,
    normalize_text,
    null_if_empty,
    split_list,
    strip_conjunction,
)
from rosterloom.functions.validity import valid_npi
from rosterloom.models.learning import cross_fit, learn_chance
from rosterloom.operators.skew import HotKeys
from rosterloom.schema import POSITION_COLUMNS
from rosterloom.workspace import materialize

# Titles and suffixes that do not help identify a person.
_NAME_AFFIXES = (
    "dr",
    "prof",
    "mr",
    "mrs",
    "ms",
    "jr",
    "sr",
    "ii",
    "iii",
    "md",
    "do",
    "phd",
    "rn",
)

# Columns compared for equality, ignoring case, punctuation and whitespace.
_EXACT_MATCH_COLUMNS = (
    "credential",
    "institution",
    "city",
    "country",
    "prof_or_assoc_prof_etc",
)

_MAX_TYPO_EDITS = 2


def score_pairs(raw_rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute an out-of-fold ``match_score`` for each pair whose rows both exist.

    ``pairs`` has ``pair_id``, the nullable label ``same_person``, and each row's position columns
    prefixed with ``left_`` and ``right_``.
    """
    keys_by_side = {
        side: [f"{side}_{name}" for name in POSITION_COLUMNS]
        for side in ("left", "right")
    }
    positions = (
        pairs.select(*keys_by_side["left"])
        .union(pairs.select(*keys_by_side["right"]))
        .toDF(*POSITION_COLUMNS)
    )
    attributes = materialize(
        raw_rows.join(positions.distinct(), list(POSITION_COLUMNS), "left_semi")
        .select(*POSITION_COLUMNS, _match_attributes().alias("clues"))
        .distinct()
    )
    joined = pairs
    for side, join_keys in keys_by_side.items():
        joined = HotKeys(pairs, join_keys).join(
            joined, attributes.toDF(*join_keys, side)
        )
    pair_features = joined.select(
        "pair_id",
        col("same_person").alias("label"),
        _comparison_features().alias("features"),
    )
    return cross_fit(pair_features, "pair_id", learn_chance).select(
        "pair_id",
        col("label").alias("same_person"),
        col("prediction").alias("match_score"),
        (col("prediction") >= 0.5).alias("predicted_same"),
    )


@cache
def _match_attributes() -> Column:
    """Extract a raw row's person attributes, normalized more aggressively than is safe for keys."""

    def normalize_alphanumeric(text: Column | str) -> Column:
        return null_if_empty(regexp_replace(lower(text), r"[^\p{L}\p{N}]+", ""))

    name = regexp_replace(
        lower("hcp_full_name"), rf"[^\p{{L}}\p{{N}},{WHITE_SPACE_CLASS}]", ""
    )
    name_tokens = regexp_extract_all(name, lit(r"[\p{L}\p{N}]+"), 0)
    specialties = array_remove(
        transform(split_list("specialty"), strip_conjunction), ""
    )
    return struct(
        F.filter(name_tokens, lambda token: ~token.isin(*_NAME_AFFIXES)).alias("words"),
        normalize_alphanumeric(normalize_integer_text("hcp_dedup")).alias("mark"),
        valid_npi("npi").alias("npi"),
        when(col("email").contains("@"), normalize_text("email")).alias("email"),
        when(size(specialties) > 0, specialties).alias("specialties"),
        *(
            normalize_alphanumeric(column).alias(column)
            for column in _EXACT_MATCH_COLUMNS
        ),
    )


@cache
def _comparison_features() -> Column:
    """Build match and mismatch indicators per attribute. Both are 0 if either side is null."""
    left, right = col("left"), col("right")

    def is_fuzzy_match(text_a: Column, text_b: Column) -> Column:
        return levenshtein(text_a, text_b, _MAX_TYPO_EDITS) >= 0

    def extract_name_parts(row: Column) -> tuple[Column, Column, Column]:
        middle_initial = when(size(row.words) > 2, F.left(get(row.words, 1), lit(1)))
        return get(row.words, 0), middle_initial, try_element_at(row.words, lit(-1))

    left_first, left_initial, left_last = extract_name_parts(left)
    right_first, right_initial, right_last = extract_name_parts(right)
    left_name = concat(left_first, left_last)
    right_name = concat(right_first, right_last)
    comparisons = [
        is_fuzzy_match(left_name, right_name)
        | is_fuzzy_match(left_name, concat(right_last, right_first)),
        is_fuzzy_match(left_last, right_last),
        left_initial == right_initial,
        arrays_overlap(left.specialties, right.specialties),
        is_fuzzy_match(left.institution, right.institution),
        *(
            left[field] == right[field]
            for field in ("mark", "npi", "email", *_EXACT_MATCH_COLUMNS)
        ),
    ]
    extra_indicators = [
        left_name == right_name,
        left.mark.isNull() != right.mark.isNull(),
    ]
    indicators = [
        *comparisons,
        *(~is_match for is_match in comparisons),
        *extra_indicators,
    ]
    return array(*(when(indicator, 1.0).otherwise(0.0) for indicator in indicators))
