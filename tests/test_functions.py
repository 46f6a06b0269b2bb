"""Check column expressions against Python's string handling and known hash digests."""

import hashlib
import re
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col

from rosterloom.functions import keys, text, times, validity
from tests.support.compare import records
from tests.support.rosters import frame, utc


def evaluate(spark, expression, values):
    """Evaluate the expression for each value, supplied as column ``x``."""
    df = frame(spark, "x", [(value,) for value in values])
    return [row["result"] for row in records(df.select(expression.alias("result")))]


def assert_cases(spark, expression, cases):
    assert evaluate(spark, expression, list(cases)) == list(cases.values())


TRICKY_TEXT = st.text(
    st.sampled_from(text.WHITE_SPACE + "aZ09.,'-İΟΣßÉ\u0301\u200b\u180e😀")
)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(TRICKY_TEXT, min_size=40, max_size=80))
def test_text_cleaning_matches_python(spark, texts):
    transforms = [
        text.strip,
        text.normalize_text,
        text.normalize_name,
        keys.content_key,
    ]
    results = evaluate(
        spark, array(*(transform("x") for transform in transforms)), texts
    )
    assert results == [
        [
            value.strip(),
            value.lower().strip(),
            "".join(re.findall(r"[a-z0-9]|\s", value.strip().lower())),
            hashlib.sha256(value.encode()).hexdigest(),
        ]
        for value in texts
    ]


def test_whitespace_constant_and_removal_match_unicode_whitespace(spark):
    all_chars = "".join(
        chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c <= 0xDFFF
    )
    assert text.WHITE_SPACE == "".join(filter(str.isspace, all_chars))
    assert_cases(
        spark, text.remove_white_space("x"), {all_chars: "".join(all_chars.split())}
    )


def test_split_name_splits_before_stripping(spark):
    cases = {
        "Ravi": ["Ravi", None, "Ravi"],
        "Jane Doe": ["Jane", None, "Doe"],
        "Jane Doe ": ["Jane", "Doe", ""],
        "José de la Cruz": ["José", "de", "Cruz"],
        "Jane\xa0Doe": ["Jane\xa0Doe", None, "Jane\xa0Doe"],
        None: [None, None, None],
    }
    assert_cases(spark, array(*text.split_name("x")), cases)


def test_strips_only_leading_or_trailing_conjunction(spark):
    cases = {
        "and hand surgery": "hand surgery",
        "endocrine gland and": "endocrine gland",
        "head and neck": "head and neck",
        "and": "and",
        "and and": "",
    }
    assert_cases(spark, text.strip_conjunction("x"), cases)


def test_strips_decimal_suffix_only_from_whole_numbers(spark):
    unchanged = ["2021.00", "2021.5", " 2021.0", "2021.0\n", ".0", "２.0", None]
    cases = {"2021.0": "2021"} | dict(zip(unchanged, unchanged))
    assert_cases(spark, text.normalize_integer_text("x"), cases)


def test_format_whole_number_returns_digits_or_null(spark):
    invalid = dict.fromkeys([2.5, -1.0, 1e15, float("inf"), float("nan"), None])
    valid = {9.123456789e9: "9123456789", 0.0: "0"}
    assert_cases(spark, text.format_whole_number(col("x")), valid | invalid)


def test_parse_year_requires_four_ascii_digits(spark):
    invalid = dict.fromkeys(
        ["0999", "20211", "2021\n", " 2021", "2021.0", "２０２１", "", None]
    )
    assert_cases(
        spark, validity.parse_year("x"), {"1000": 1000, "9999": 9999} | invalid
    )


def test_npi_has_exactly_one_valid_check_digit(spark):
    # These NPIs are fictional.
    cases = dict.fromkeys([f"123456789{digit}" for digit in range(10)])
    cases |= dict.fromkeys(["1234567893.0.0", "", "x"])
    cases |= dict.fromkeys(["1234567893", "\t1234567893.0\xa0"], "1234567893")
    assert_cases(spark, validity.valid_npi("x"), cases)


def test_email_validation_handles_long_values_in_linear_time(spark):
    cases = {" a@b.c ": True, "a@b": False, "a@" + "b." * 200_000 + "@": False}
    assert_cases(spark, validity.is_email("x"), cases)


def test_parent_folder_returns_path_before_last_slash(spark):
    assert_cases(
        spark, text.parent_folder("x"), {"a/b/c.xlsx": "a/b", "/c": "", "c.xlsx": None}
    )


def test_fingerprints_distinguish_rows_with_colliding_content_keys(spark):
    pairs = [("x:", "y"), ("x", ":y"), ("x:y", None), (None, "x:y"), ("", "x:y")]
    df = frame(spark, "a b", pairs)
    assert df.select(keys.content_key("a", "b")).distinct().count() == 1
    assert df.select(keys.fingerprint("a", "b")).distinct().count() == 5


@pytest.mark.usefixtures("hostile_session")
def test_month_boundaries_use_utc_regardless_of_session_time_zone(spark):
    cases = {
        utc(2025, 3, 31, 23, 59, 59, 999_999): utc(2025, 4, 1),
        utc(2025, 12, 1): utc(2026, 1, 1),
        utc(1969, 12, 31, 23, 59, 59, 1): utc(1970, 1, 1),
    }
    assert_cases(spark, times.start_of_next_month("x"), cases)
