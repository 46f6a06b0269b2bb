"""Validation rules for years, National Provider Identifiers (NPIs) and email addresses."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit, regexp_substr, substring, translate

from rosterloom.functions.text import WHITE_SPACE_CLASS, normalize_integer_text, strip

# Luhn lookup table: the digit sum of 2 * d for each digit d from 0 to 9.
_LUHN_DOUBLED_DIGITS = "0246813579"

# Contribution of the implicit NPI issuer prefix 80840 to the Luhn sum.
_NPI_PREFIX_SUM = 24

_NPI_DIGITS = 10


def parse_year(year: Column | str) -> Column:
    """Parse a year of exactly four digits (1000 to 9999) as an integer; otherwise return null."""
    return regexp_substr(year, lit(r"\A[1-9][0-9]{3}\z")).cast("int")


@cache
def valid_npi(column: str) -> Column:
    """Return the ten-digit NPI if its check digit is valid, otherwise null.

    Surrounding whitespace and a trailing ``.0`` are ignored.
    """

    def passes_luhn_check(digits: Column) -> Column:
        doubled = translate(digits, "0123456789", _LUHN_DOUBLED_DIGITS)
        terms = [
            F.ascii(substring(doubled if position % 2 else digits, position, 1))
            - ord("0")
            for position in range(1, _NPI_DIGITS + 1)
        ]
        return digits.rlike(rf"\A[0-9]{{{_NPI_DIGITS}}}\z") & (
            sum(terms, _NPI_PREFIX_SUM) % 10 == 0
        )

    # Filter a single-element array so the value is normalized once instead of once per digit.
    return get(
        F.filter(array(normalize_integer_text(strip(column))), passes_luhn_check), 0
    )


def is_email(text: Column | str) -> Column:
    """Check that the stripped text has no whitespace, exactly one @ and a dot inside the domain."""
    address = strip(text)
    part_pattern = f"[^@{WHITE_SPACE_CLASS}]++"
    return address.rlike(rf"\A{part_pattern}@{part_pattern}\z") & address.rlike(
        r"@.+\.."
    )
