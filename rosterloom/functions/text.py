"""Column expressions for cleaning free text, names and comma-separated lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    element_at,
    get,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)

# Spark's trim() only removes U+0020, but cells are also padded with tabs, line feeds, non-breaking
# spaces and similar characters. U+3000 is the highest whitespace code point in Unicode.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))

# The same characters, for use inside a regex character class.
WHITE_SPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Spreadsheets keep 15 significant digits, so larger numbers lose precision.
_EXACT_INTEGER_LIMIT = 1e15


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and strip surrounding whitespace."""
    return strip(lower(text))


def null_if_empty(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def strip_to_null(text: Column | str) -> Column:
    """Strip surrounding whitespace and return null if the result is empty."""
    return null_if_empty(strip(text))


def remove_white_space(text: Column | str) -> Column:
    """Remove all whitespace, including internal whitespace."""
    return regexp_replace(text, f"[{WHITE_SPACE_CLASS}]+", "")


def normalize_integer_text(text: Column | str) -> Column:
    """Normalize an integer that a reader formatted as a float: ``2021.0`` becomes ``2021``."""
    return regexp_replace(text, r"\A([0-9]+)\.0\z", "$1")


def format_whole_number(number: Column) -> Column:
    """Format an exact non-negative integer as a string; return null for NaN and other numbers."""
    is_exact_integer = (
        (number >= 0) & (number < _EXACT_INTEGER_LIMIT) & (number % 1 == 0)
    )
    return when(is_exact_integer, number.try_cast("bigint").cast("string"))


def split_name(full_name: Column | str) -> tuple[Column, Column, Column]:
    """Split a full name on ASCII spaces and return the first, second and last tokens.

    The second token is the middle name only if there are at least three tokens. The name is not
    stripped first, because stored person ids depend on the empty tokens that extra spaces produce.
    """
    tokens = split(full_name, " ")
    return (
        get(tokens, 0),
        when(size(tokens) > 2, get(tokens, 1)),
        element_at(tokens, -1),
    )


def normalize_name(part: Column | str) -> Column:
    """Strip and lowercase a name part, then keep only ASCII letters, digits and inner whitespace."""
    return regexp_replace(normalize_text(part), f"[^a-z0-9{WHITE_SPACE_CLASS}]+", "")


def split_list(text: Column | str) -> Column:
    """Split a comma-separated list into lowercased, stripped items, keeping empty items."""
    return transform(split(lower(text), ","), strip)


def strip_conjunction(item: Column | str) -> Column:
    """Remove a leading or trailing "and" from a stripped list item."""
    return strip(regexp_replace(item, r"\Aand(?= )|(?<= )and\z", ""))


def sort_and_join(values: Column, separator: str = "|") -> Column:
    """Sort a string array by code point and join its elements. Return null for an empty array."""
    return when(size(values) > 0, array_join(sort_array(values), separator))


def matching_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that evaluate to true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def parent_folder(path: Column | str) -> Column:
    """Return the path before the last slash, or null if there is no slash."""
    folder_length = length(path) - length(substring_index(path, "/", -1)) - 1
    return when(folder_length >= 0, left(path, folder_length))
