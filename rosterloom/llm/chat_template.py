"""The chat template: typed content parts, text rendering and reversible escaping.

A turn is rendered as ``<turn:ROLE>``, a newline, its content, ``</turn>`` and a newline. An
attachment is rendered as a numbered placeholder such as ``<image:0>``. Text that looks like the
start of a marker or special token is escaped with an extra backslash after its ``<``. This prevents
content from injecting a turn and leaves all other text unchanged.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, fields
from functools import singledispatchmethod
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote, unquote

_CONTROL = r"\\*(?:/turn>|(?:turn|image|audio|document):|\|)"
_NEEDS_ESCAPE = re.compile(rf"<(?={_CONTROL})")
_ESCAPED = re.compile(rf"<\\(?={_CONTROL})")
_TURN = re.compile(r"<turn:([^>]*)>\n(.*?)</turn>\n", re.DOTALL)
_PLACEHOLDER = re.compile(r"<(?:image|audio|document):\d+>")


@dataclass(frozen=True)
class Text:
    text: str | None


@dataclass(frozen=True)
class Image:
    uri: str | None
    width: int | None
    height: int | None


@dataclass(frozen=True)
class Audio:
    uri: str | None
    seconds: float | None


@dataclass(frozen=True)
class Document:
    uri: str | None
    pages: int | None


Part = Text | Image | Audio | Document
_PART_TYPES = {"text": Text, "image": Image, "audio": Audio, "document": Document}


@dataclass(frozen=True)
class Template:
    """Configures which roles contribute to the loss and how many tokens attachments expand to."""

    loss_roles: tuple[str, ...] = ("assistant",)
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256


class Attachment(NamedTuple):
    """An attachment reference whose placeholder begins at ``start`` and expands to ``n_tokens``."""

    kind: str
    uri: str | None
    start: int
    n_tokens: int


@dataclass
class TurnRenderer:
    """Renders turns in order, accumulating their text, loss spans and attachment references.

    Placeholder numbering starts at ``earlier_attachments``, the conversation's count so far.
    """

    template: Template
    earlier_attachments: int = 0
    length: int = 0
    n_turns: int = 0
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    attachments: list[Attachment] = field(default_factory=list)
    _pieces: list[str] = field(default_factory=list)
    _learned: bool = False

    @property
    def text(self) -> str:
        """The text rendered so far."""
        return "".join(self._pieces)

    def add_turn(self, role: str, parts: Iterable[Part]) -> None:
        """Render one turn. Adjacent text parts are merged first, as a marker could span them."""
        self.n_turns += 1
        self._learned = role in self.template.loss_roles
        self._write(f"<turn:{quote(role, safe='')}>\n")
        for part_type, group in groupby(parts, type):
            for part in (
                [Text("".join(part.text or "" for part in group))]
                if part_type is Text
                else group
            ):
                self.visit(part)
        self._write("</turn>\n")

    @singledispatchmethod
    def visit(self, part: Part) -> None:
        """Render one part. An attachment of unknown size counts as one patch, token or page."""
        raise TypeError(f"{part!r} is no content part")

    @visit.register(Text)
    def _visit_text(self, part: Text) -> None:
        start = self.length
        self._write(escape(part.text))
        if self._learned and part.text:
            self.loss_spans.append((start, self.length))

    @visit.register(Image)
    def _visit_image(self, part: Image) -> None:
        patch_size = self.template.patch_pixels
        self._attach(
            "image",
            part.uri,
            _count_units(part.width, patch_size)
            * _count_units(part.height, patch_size),
        )

    @visit.register(Audio)
    def _visit_audio(self, part: Audio) -> None:
        frames = (part.seconds or 0) * self.template.tokens_per_second
        self._attach("audio", part.uri, _count_units(frames))

    @visit.register(Document)
    def _visit_document(self, part: Document) -> None:
        self._attach(
            "document",
            part.uri,
            _count_units(part.pages) * self.template.tokens_per_page,
        )

    def _attach(self, kind: str, uri: str | None, n_tokens: int) -> None:
        attachment_idx = self.earlier_attachments + len(self.attachments)
        self.attachments.append(Attachment(kind, uri, self.length, n_tokens))
        self._write(f"<{kind}:{attachment_idx}>")

    def _write(self, text: str) -> None:
        self._pieces.append(text)
        self.length += len(text)


def typed_part(cells: Mapping[str, object]) -> Part:
    """Convert a struct to the content part named by its ``type``, defaulting to text."""
    if not (part_type := _PART_TYPES.get(cells.get("type") or "text")):
        raise ValueError(f"unknown type of content part: {cells['type']}")
    return part_type(*(cells.get(part_field.name) for part_field in fields(part_type)))


def escape(text: str) -> str:
    """Escape sequences that could be parsed as markers or special tokens."""
    return _NEEDS_ESCAPE.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub("<", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and unescaped content of each turn, leaving placeholders in place."""
    return ((unquote(turn[1]), unescape(turn[2])) for turn in _TURN.finditer(formatted))


def without_placeholders(formatted: str) -> str:
    """Replace attachment placeholders with spaces to produce the tokenizer input."""
    return _PLACEHOLDER.sub(" ", formatted)


def _count_units(amount: float | None, unit: int = 1) -> int:
    return max(math.ceil(amount / unit), 1) if amount and math.isfinite(amount) else 1
