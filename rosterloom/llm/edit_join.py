"""Native column expressions (no Python UDFs) for an exact edit-distance join of long strings.

Each string is split into ``max_edits + 1`` segments, so at least one is unaffected by the edits.
Other strings probe only the few positions it can shift to (Li et al., "Pass-Join", VLDB 2011).
Strings of similar length share segment boundaries, which avoids a separate probe set per length.
Candidates are verified by bit-parallel dynamic programming in a diagonal band (Hyyrö, "A bit-vector
algorithm for computing Levenshtein and Damerau edit distances", 2003). Edits apply to code points.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    call_function,
    concat,
    get,
    getbit,
    greatest,
    least,
    lit,
    log2,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

# Number of characters by which each segment grows from one length class to the next.
_SEGMENT_GROWTH = 4

# The band and its carry bit must fit in a signed 64-bit integer.
MAX_SUPPORTED_EDITS = 30


def index_keys(text: Column, max_edits: int) -> Column:
    """Return one join key per segment, hashed from its content, index and length class."""
    return _keys(
        text, _length_class(F.length(text), max_edits), max_edits, shifted=False
    )


def probe_keys(text: Column, max_edits: int) -> Column:
    """Return keys matching an index key of any equal-length or shorter string within ``max_edits``."""
    own_class, min_class = (
        _length_class(F.length(text) - delta, max_edits) for delta in (0, max_edits)
    )
    extra_keys = when(
        min_class < own_class, _keys(text, min_class, max_edits, shifted=True)
    )
    return concat(
        _keys(text, own_class, max_edits, shifted=True), extra_keys.otherwise(array())
    )


def min_probe_length(max_edits: int) -> int:
    """Return the minimum string length at which every probe segment is non-empty."""
    return _SEGMENT_GROWTH * (max_edits + 1) + max_edits


def bigram_parity(text: Column) -> Column:
    """Compute a 64-bit sketch in which each character bigram flips one bit."""

    def bigram_masks(chars: Column) -> Column:
        next_chars = F.slice(chars, 2, size(chars))
        return zip_with(chars, next_chars, lambda a, b: _bit_mask(F.hash(a, b)))

    return aggregate(
        let(split(text, ""), bigram_masks),
        _long_literal(0),
        lambda a, b: a.bitwiseXOR(b),
    )


def may_be_within(parity: Column, other_parity: Column, max_edits: int) -> Column:
    """Prefilter by parity sketch. An edit flips at most four bits, so no true match is rejected."""
    return bit_count(parity.bitwiseXOR(other_parity)) <= 4 * max_edits


def bounded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Compute the edit distance, capped at ``max_edits + 1``."""
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_SUPPORTED_EDITS}")

    def compute_distance(pair: Column) -> Column:
        n_rows = F.length(pair[0])
        n_columns = F.length(pair[1])
        dp_table = struct(
            split(pair[0], "").alias("rows"),
            split(pair[1], "").alias("columns"),
            (n_rows - n_columns).alias("surplus"),
        )
        return when(n_columns == 0, n_rows).otherwise(
            let(dp_table, lambda t: _banded_distance(t, max_edits))
        )

    trimmed_pair = let(
        let(array(left, right), _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )
    length_filter = F.abs(F.length(left) - F.length(right)) <= max_edits
    return when(length_filter, let(trimmed_pair, compute_distance)).otherwise(
        max_edits + 1
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Find the length of the longest common prefix by binary search."""

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        step = _bit_mask(exponent).cast("int")
        is_match = substring(left, prefix_length + 1, step) == substring(
            right, prefix_length + 1, step
        )
        return when(is_match, prefix_length + step).otherwise(prefix_length)

    exponents = sequence(log2(F.length(left) + 1).cast("int"), lit(0))
    return least(aggregate(exponents, lit(0), extend_prefix), F.length(left))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def _length_class(length: Column, max_edits: int) -> Column:
    return (length / (_SEGMENT_GROWTH * (max_edits + 1))).cast("int")


def _keys(text: Column, length_class: Column, max_edits: int, shifted: bool) -> Column:
    # Some segment i is intact and preceded by i edits, which bounds its shift. If it is the last
    # segment, no edit follows it, so it is anchored to the end of the string and needs no shift.
    width = length_class * _SEGMENT_GROWTH
    segments = [
        (i, substring(text, width * i + (shift + 1), width))
        for i in range(max_edits)
        for shift in (range(-min(i, max_edits - i), i + 1) if shifted else [0])
    ]
    segments.append((max_edits, F.right(text, width)))
    return array(*(xxhash64(length_class, lit(i), segment) for i, segment in segments))


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix of two strings and reverse the remaining suffixes."""

    def reverse_suffixes(prefix_length: Column) -> Column:
        return transform(pair, lambda text: reverse(substr(text, prefix_length + 1)))

    return let(common_prefix_length(pair[0], pair[1]), reverse_suffixes)


def _banded_distance(dp_table: Column, max_edits: int) -> Column:
    """Compute the banded edit distance with bit-parallel dynamic programming.

    A window of vertical deltas slides down the diagonal, one column per step. Bit ``t`` represents
    the row ``t - max_edits`` below the diagonal. The distance is tracked along the diagonal that
    ends in the last cell. It never decreases, so the remaining steps are skipped once it exceeds
    ``max_edits``.
    """
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1

    def make_state(v_pos: Column, v_neg: Column, distance: Column) -> Column:
        return struct(
            v_pos.alias("rises"), v_neg.alias("falls"), distance.alias("distance")
        )

    def step(state: Column, column_idx: Column) -> Column:
        def diagonal_zero_mask(matches: Column) -> Column:
            carry_bits = (matches.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
                state.rises
            )
            return _bitwise_or_all(carry_bits, matches, state.falls).bitwiseAND(
                band_mask
            )

        def advance(diag_zero: Column) -> Column:
            h_pos = _bitwise_or_all(
                state.falls, bitwise_not(_bitwise_or_all(diag_zero, state.rises))
            )
            h_neg = diag_zero.bitwiseAND(state.rises)
            shifted_diag = shiftright(diag_zero, 1)
            return make_state(
                _bitwise_or_all(
                    h_neg, bitwise_not(_bitwise_or_all(shifted_diag, h_pos))
                ).bitwiseAND(band_mask),
                shifted_diag.bitwiseAND(h_pos),
                state.distance + 1 - getbit(diag_zero, dp_table.surplus + max_edits),
            )

        def match_bit(bit: int) -> Column:
            is_match = (
                get(dp_table.rows, column_idx + (bit - max_edits))
                == dp_table.columns[column_idx]
            )
            return when(is_match, _long_literal(1 << bit)).otherwise(0)

        diag_zero = let(
            _bitwise_or_all(*map(match_bit, range(band_width))), diagonal_zero_mask
        )
        return when(state.distance > max_edits, state).otherwise(
            let(diag_zero, advance)
        )

    valid_rows_mask = band_mask >> max_edits << max_edits
    initial_state = make_state(
        _long_literal(valid_rows_mask),
        _long_literal(0),
        greatest(dp_table.surplus, lit(0)),
    )
    column_indices = sequence(lit(0), size(dp_table.columns) - 1)
    return aggregate(
        column_indices, initial_state, step, lambda final_state: final_state.distance
    )


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda a, b: a.bitwiseOR(b), masks)


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", _long_literal(1), position)


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
