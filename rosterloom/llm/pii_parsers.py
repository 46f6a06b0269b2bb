"""PII detection by anchor expansion: find candidate positions, then parse the surrounding text.

An Aho-Corasick automaton finds at-signs, URL schemes, digit patterns and keywords in a single
scan. Each anchor is dispatched to the parser for its kind, which extends the match left and right
and validates it. A parser never rescans text it has consumed, whether or not the match was valid,
so the running time is linear in the length of the text.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from typing import NamedTuple

import ahocorasick

# Kinds detected by format alone, followed by kinds that require a URL scheme or keyword.
PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *PATTERN_KINDS,
    "spelt_email",
    "local_phone",
    "address",
    "account",
    "login",
    "secret",
)

_DIGITS = frozenset(string.digits)
_DOMAIN_LABEL_CHARS = frozenset(string.ascii_letters + string.digits + "-")
_MAILBOX_CHARS = _DOMAIN_LABEL_CHARS | frozenset("._%+")
_USER_INFO_CHARS = _MAILBOX_CHARS | frozenset("~!$&*=:")
_KEY_CHARS = _DOMAIN_LABEL_CHARS | frozenset("_")
_SECRET_CHARS = _KEY_CHARS | frozenset("+/=!@#$%^&*")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")

# Anchors: obfuscated at-signs, street types, keywords and common access key prefixes.
_OBFUSCATED_AT = ("[at]", "(at)", "{at}")
_STREET_TYPES = (
    "Street",
    "St.",
    "Avenue",
    "Ave.",
    "Road",
    "Rd.",
    "Boulevard",
    "Lane",
    "Drive",
)
_PHONE_KEYWORDS = ("tel", "telephone", "phone", "mobile", "fax")
_ACCOUNT_KEYWORDS = (
    "account",
    "acct",
    "routing",
    "ssn",
    "social security",
    "passport",
    "npi",
)
_SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
)
_KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "xoxb-", "xoxp-", "sk_live_")

# Patterns for text adjacent to an anchor. Each is tried at one position and has a bounded length.
_OBFUSCATED_DOT = re.compile(r"\.| ?[\[({]dot[\])}] ?", re.IGNORECASE)
_KEYWORD_SEPARATOR = re.compile(
    r"\.?(?: (?:number|no\.?))?(?: is)?[ :#=]{1,4}", re.IGNORECASE
)
_ASSIGNMENT = re.compile(r"[\"']? ?[:=] ?[\"']?")
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z]\w{0,20}|[0-9]{1,3}\w\w)){1,3} \Z"
)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_ACCOUNT_NUMBER = re.compile(r"[A-Z]{0,2}[0-9](?:[ -]?[0-9]){5,19}\b")


class Span(NamedTuple):
    """A detected span from ``start`` to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int


class _Anchor(NamedTuple):
    """The position of an anchor in ``text``. A match must not start before ``floor``."""

    text: str
    start: int
    end: int
    floor: int


# The start and end of the text a parser consumed, and whether it is a valid match.
_Match = tuple[int, int, bool]
_Parser = Callable[[_Anchor], _Match | None]


def find_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping spans of each kind, sorted by kind and then position."""
    spans, cursors = [], dict.fromkeys(KINDS, 0)
    for last_idx, (length, parsers) in _build_automaton().iter(text):
        for kind, parse in parsers:
            anchor = _Anchor(text, last_idx + 1 - length, last_idx + 1, cursors[kind])
            if anchor.start >= anchor.floor and (match := parse(anchor)):
                start, cursors[kind], is_valid = match
                if is_valid:
                    spans.append(Span(kind, start, cursors[kind]))
    return sorted(spans, key=lambda span: KINDS.index(span.kind))


@cache
def _build_automaton() -> ahocorasick.Automaton:
    rules: list[tuple[str, _Parser, Iterable[str]]] = [
        ("email", _parse_email, ["@"]),
        ("ip", _parse_ip, _digit_pairs(".")),
        ("card", _parse_card, _digit_pairs("", " ", "-")),
        ("phone", _parse_phone, [f"+{digit}" for digit in string.digits]),
        ("spelt_email", _parse_obfuscated_email, _case_variants(_OBFUSCATED_AT)),
        ("local_phone", _parse_local_phone, _case_variants(_PHONE_KEYWORDS)),
        ("address", _parse_street_address, _STREET_TYPES),
        ("account", _parse_iban, _case_variants(["iban"])),
        ("account", _parse_account_number, _case_variants(_ACCOUNT_KEYWORDS)),
        ("login", _parse_url_credentials, ["://"]),
        ("secret", _parse_secret_assignment, _case_variants(_SECRET_KEYWORDS)),
        ("secret", _parse_prefixed_key, _KEY_PREFIXES),
    ]
    parsers_by_anchor = defaultdict(list)
    for kind, parse, anchors in rules:
        for anchor in anchors:
            parsers_by_anchor[anchor].append((kind, parse))
    automaton = ahocorasick.Automaton()
    for anchor, parsers in parsers_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def _digit_pairs(*separators: str) -> list[str]:
    return [
        a + sep + b for a in string.digits for sep in separators for b in string.digits
    ]


def _case_variants(keywords: Iterable[str]) -> set[str]:
    return {
        variant
        for word in keywords
        for variant in (word, word.upper(), word.title(), word.capitalize())
    }


def _parse_email(anchor: _Anchor) -> _Match | None:
    text = anchor.text
    start = _scan_backward(text, anchor.start, _MAILBOX_CHARS, anchor.floor)
    end, num_labels = _scan_dotted_parts(text, anchor.end, _DOMAIN_LABEL_CHARS)
    return (start, end, True) if start < anchor.start and num_labels > 1 else None


def _parse_obfuscated_email(anchor: _Anchor) -> _Match | None:
    text = anchor.text
    mailbox_end = anchor.start - text.endswith(" ", 0, anchor.start)
    start = _scan_backward(text, mailbox_end, _MAILBOX_CHARS, anchor.floor)
    position = anchor.end + text.startswith(" ", anchor.end)
    num_labels = 0
    while (label_end := _scan_forward(text, position, _DOMAIN_LABEL_CHARS)) > position:
        end, num_labels = label_end, num_labels + 1
        position = dot.end() if (dot := _OBFUSCATED_DOT.match(text, end)) else end
    return (start, end, True) if start < mailbox_end and num_labels > 1 else None


def _parse_ip(anchor: _Anchor) -> _Match | None:
    start = _scan_backward(anchor.text, anchor.start, _DIGITS, anchor.floor)
    end, num_octets = _scan_dotted_parts(anchor.text, start, _DIGITS, most=4)
    if num_octets < 4:
        return None
    octets = [octet.lstrip("0") or "0" for octet in anchor.text[start:end].split(".")]
    return start, end, all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _parse_card(anchor: _Anchor) -> _Match:
    text = anchor.text
    end = _scan_forward(text, anchor.end, _DIGITS)
    while text[end : end + 1] in (" ", "-") and text[end + 1 : end + 2] in _DIGITS:
        end = _scan_forward(text, end + 1, _DIGITS)
    digits = _extract_digits(text[anchor.start : end])
    return anchor.start, end, 16 <= len(digits) <= 19 and _passes_luhn(digits)


def _parse_phone(anchor: _Anchor) -> _Match:
    end, num_digits = _scan_phone_digits(anchor.text, anchor.start + 1)
    return anchor.start, end, 8 <= num_digits <= 15


def _parse_local_phone(anchor: _Anchor) -> _Match | None:
    if (start := _find_value_start(anchor)) is None:
        return None
    end, num_digits = _scan_phone_digits(anchor.text, start)
    return start, end, 7 <= num_digits <= 15


def _parse_street_address(anchor: _Anchor) -> _Match | None:
    search_start = max(anchor.start - 80, anchor.floor)
    match = _HOUSE_NUMBER_AND_STREET.search(anchor.text, search_start, anchor.start)
    is_word_end = not anchor.text[anchor.end : anchor.end + 1].isalnum()
    return (match.start(), anchor.end, True) if match and is_word_end else None


def _parse_iban(anchor: _Anchor) -> _Match | None:
    start = _find_value_start(anchor)
    if start is None or not (match := _IBAN.match(anchor.text, start)):
        return None
    iban = match[0].replace(" ", "")
    number = int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4]))
    return start, match.end(), number % 97 == 1


def _parse_account_number(anchor: _Anchor) -> _Match | None:
    start = _find_value_start(anchor)
    match = start is not None and _ACCOUNT_NUMBER.match(anchor.text, start)
    return (start, match.end(), True) if match else None


def _parse_url_credentials(anchor: _Anchor) -> _Match | None:
    end = _scan_forward(anchor.text, anchor.end, _USER_INFO_CHARS)
    if end == anchor.end or not anchor.text.startswith("@", end):
        return None
    return anchor.end, end, anchor.text[anchor.start - 1 : anchor.start].isalnum()


def _parse_secret_assignment(anchor: _Anchor) -> _Match | None:
    if not (assignment := _ASSIGNMENT.match(anchor.text, anchor.end)):
        return None
    end = _scan_forward(anchor.text, assignment.end(), _SECRET_CHARS)
    value = anchor.text[assignment.end() : end]
    return assignment.end(), end, len(value) >= 8 and not _DIGITS.isdisjoint(value)


def _parse_prefixed_key(anchor: _Anchor) -> _Match | None:
    if not _is_word_start(anchor):
        return None
    end = _scan_forward(anchor.text, anchor.end, _KEY_CHARS)
    return anchor.start, end, end - anchor.end >= 16


def _is_word_start(anchor: _Anchor) -> bool:
    return not anchor.text[max(anchor.start - 1, 0) : anchor.start].isalnum()


def _find_value_start(anchor: _Anchor) -> int | None:
    """Return the offset of the value after a standalone keyword and its separator, or ``None``."""
    separator = _is_word_start(anchor) and _KEYWORD_SEPARATOR.match(
        anchor.text, anchor.end
    )
    return separator.end() if separator else None


def _scan_forward(text: str, position: int, allowed: frozenset[str]) -> int:
    while position < len(text) and text[position] in allowed:
        position += 1
    return position


def _scan_backward(
    text: str, position: int, allowed: frozenset[str], min_position: int
) -> int:
    while position > min_position and text[position - 1] in allowed:
        position -= 1
    return position


def _scan_dotted_parts(
    text: str, start: int, allowed: frozenset[str], most: int = -1
) -> tuple[int, int]:
    """Scan dot-separated parts from ``start`` and return the end offset and part count."""
    end = _scan_forward(text, start, allowed)
    count = int(end > start)
    while (
        0 < count != most
        and text.startswith(".", end)
        and text[end + 1 : end + 2] in allowed
    ):
        end = _scan_forward(text, end + 1, allowed)
        count = count + 1
    return end, count


def _scan_phone_digits(text: str, start: int) -> tuple[int, int]:
    """Scan a formatted phone number and return the offset past its last digit and digit count."""
    number = text[start : _scan_forward(text, start, _PHONE_CHARS)].rstrip(" ().-")
    return start + len(number), len(_extract_digits(number))


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in _DIGITS]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0
