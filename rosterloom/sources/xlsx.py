"""Parse the first sheet of ``.xlsx`` files inside Spark tasks.

Spark has no built-in reader for the format. This module only extracts cell text and leaves its
interpretation to Spark. It is pickled by value for the executors, so it must not import anything
from this package.

Apart from the zipped file itself, task memory is bounded regardless of sheet length. Rows are
emitted as they are parsed, and a trailer record indicates whether they are valid. Shared strings
that exceed the cache limit are also emitted, so Spark can join them to the referencing cells.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, time, timedelta
from decimal import Decimal
from itertools import islice
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring

import pyarrow as pa

# Each file yields one record per row, one per uncached shared string, and a trailer record with
# row_no 0. If the trailer has an error, the file's ``earlier_records`` must be discarded.
RECORD_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.map_(pa.string(), pa.string()),
        "typed_cells": pa.list_(
            pa.struct(dict.fromkeys(["header", "kind", "text"], pa.string()))
        ),
        "string_numbers": pa.map_(pa.string(), pa.int64()),
        "string": pa.struct(
            {"number": pa.int64(), "kind": pa.string(), "text": pa.string()}
        ),
        "headers": pa.list_(pa.string()),
        "sheet_count": pa.int32(),
        "byte_count": pa.int64(),
        "content_hash": pa.string(),
        "earlier_records": pa.int64(),
        "error": pa.string(),
    }
)

MAX_CACHED_STRING_BYTES = 32 << 20

_RECORDS_PER_BATCH = 1_000
_XML_CHUNK_BYTES = 1 << 16

# Built-in date and time number formats, including the East Asian and Thai ones.
_DATE_FORMAT_IDS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
    *range(71, 82),
}

# Literal or hidden parts of a number format: quoted, escaped, padding and bracketed characters.
_FORMAT_LITERAL = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')

_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")

# Epochs of the two date systems. The first compensates for Excel treating 1900 as a leap year.
_EPOCH_1900 = datetime(1899, 12, 30)
_EPOCH_1904 = datetime(1904, 1, 1)

# A (kind, text) pair, where kind is None for plain text and numbers. For an uncached shared
# string, the string's index replaces the text.
_Cell = tuple[str | None, str | int | None]
_NOT_CACHED = "not held"


@dataclass
class _WorkbookContext:
    """State shared by all sheets. ``strings`` caches a prefix of the ``string_count`` shared strings."""

    archive: zipfile.ZipFile
    strings_member: str | None
    date_styles: set[str]
    epoch: datetime
    strings: list[str] = field(default_factory=list)
    string_count: int = 0

    def all_strings(self) -> Iterator[tuple[int, str]]:
        if self.strings_member:
            items = _iter_elements(self.archive, self.strings_member, "*", "si")
            yield from enumerate(map(_text, items))

    def hold_strings(self, budget_bytes: int) -> Iterator[tuple[int, str | None, str]]:
        """Cache the first shared strings, up to ``budget_bytes``, and yield the other non-empty ones."""
        for index, text in self.all_strings():
            self.string_count, budget_bytes = index + 1, budget_bytes - sys.getsizeof(
                text
            )
            if budget_bytes >= 0:
                self.strings.append(text)
            elif text:
                yield index, *_unescape_text(text)


def unpack_files(
    batches: Iterable[pa.RecordBatch], held_string_bytes: int = MAX_CACHED_STRING_BYTES
) -> Iterator[pa.RecordBatch]:
    """Parse batches of ``file_path``, ``file_bytes`` and optional ``read_error`` into records."""
    records = (
        record
        for batch in batches
        for (file,) in (
            batch.slice(index, 1).to_pylist() for index in range(len(batch))
        )
        for record in _iter_file_records(file, held_string_bytes)
    )
    for output_batch in _batch_records(records):
        yield pa.RecordBatch.from_pylist(output_batch, RECORD_SCHEMA)


def _batch_records(records: Iterator[dict]) -> Iterator[list[dict]]:
    while batch := list(islice(records, _RECORDS_PER_BATCH)):
        yield batch


def _iter_file_records(file: dict, held_string_bytes: int) -> Iterator[dict]:
    content = file["file_bytes"]
    trailer = {"file_path": file["file_path"], "row_no": 0, "earlier_records": 0}
    if content is not None:
        trailer |= {
            "byte_count": len(content),
            "content_hash": hashlib.sha256(content).hexdigest(),
        }
    try:
        if not content:
            raise OSError(file.get("read_error") or "the file is empty")
        archive = zipfile.ZipFile(io.BytesIO(content))
        # Each batch is buffered before it is emitted, so only long corrupt sheets emit invalid rows.
        for batch in _batch_records(
            _iter_sheet_records(archive, trailer, held_string_bytes)
        ):
            trailer["earlier_records"] += len(batch)
            yield from batch
    except MemoryError:
        raise
    except Exception as error:
        trailer["error"] = f"{type(error).__name__}: {error}"
    yield trailer


def _iter_sheet_records(
    archive: zipfile.ZipFile, trailer: dict, max_cache_bytes: int
) -> Iterator[dict]:
    """Yield uncached shared strings and the first sheet's rows, then add the layout to ``trailer``."""
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    path = trailer["file_path"]
    parts = _read_relationships(archive, workbook_part)
    workbook = fromstring(archive.read(workbook_part))
    sheets = workbook.findall("{*}sheets/{*}sheet")
    context = _read_workbook_context(archive, parts, workbook)
    (rel_id,) = (value for name, value in sheets[0].items() if name.endswith("}id"))
    for shared_string in context.hold_strings(max_cache_bytes):
        yield {"file_path": path, "string": shared_string}

    header_columns, row_number = {}, 0
    for element in _iter_elements(archive, parts[rel_id], "*/*", "row"):
        row_number, row = int(element.get("r", row_number + 1)), dict(
            _iter_non_empty_cells(element, context)
        )
        if row_number == 1:
            header_columns = _map_header_columns(row, context)
        elif cells := [
            (name, *row[column])
            for name, column in header_columns.items()
            if column in row
        ]:
            resolved_cells = [cell for cell in cells if cell[1] != _NOT_CACHED]
            yield {
                "file_path": path,
                "row_no": row_number - 1,
                "cells": [(name, text) for name, _, text in resolved_cells if text],
                "typed_cells": [
                    (name, kind, text) for name, kind, text in resolved_cells if kind
                ],
                "string_numbers": [
                    (name, index) for name, kind, index in cells if kind == _NOT_CACHED
                ],
            }
    trailer |= {"headers": list(header_columns), "sheet_count": len(sheets)}


def _map_header_columns(
    row: dict[int, _Cell], context: _WorkbookContext
) -> dict[str, int]:
    """Map each header to its column number, using the leftmost column for duplicates."""
    uncached_indices = {index for kind, index in row.values() if kind == _NOT_CACHED}
    strings = islice(context.all_strings(), max(uncached_indices, default=-1) + 1)
    text_by_index = {
        index: _unescape_text(text)[1]
        for index, text in strings
        if index in uncached_indices
    }
    header_columns = {}
    for column, (_, value) in sorted(row.items()):
        if header := text_by_index.get(value, value):
            header_columns.setdefault(header, column)
    return header_columns


def _read_workbook_context(
    archive: zipfile.ZipFile, parts: dict[str, str], workbook: Element
) -> _WorkbookContext:
    date_styles = set()
    if parts.get("styles") in archive.namelist():
        date_styles = _find_date_styles(fromstring(archive.read(parts["styles"])))
    date1904_flags = (
        properties.get("date1904") for properties in workbook.findall("{*}workbookPr")
    )
    epoch = (
        _EPOCH_1904
        if any(flag in ("1", "true") for flag in date1904_flags)
        else _EPOCH_1900
    )
    return _WorkbookContext(archive, parts.get("sharedStrings"), date_styles, epoch)


def _find_date_styles(styles: Element) -> set[str]:
    is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        positive_section = _FORMAT_LITERAL.sub(
            "", custom_format.get("formatCode", "")
        ).partition(";")[0]
        is_date_format[custom_format.get("numFmtId")] = not set("dmyhs").isdisjoint(
            positive_section.lower()
        )
    format_ids = (style.get("numFmtId") for style in styles.findall("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive members that ``part`` references, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    members = {}
    for rel in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        member = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip(
            "/"
        )
        members[rel.get("Id")] = members[posixpath.basename(rel.get("Type"))] = member
    return members


def _iter_elements(
    archive: zipfile.ZipFile, member: str, parents: str, name: str
) -> Iterator[Element]:
    """Incrementally parse ``member``, yielding the ``name`` children of elements at path ``parents``.

    Fully parsed children are removed from the tree, so it never holds more than one chunk.
    """
    builder, suffix = TreeBuilder(), "}" + name
    document = builder.start("document", {})
    parser = XMLParser(target=builder)

    def drain_children(completed: slice) -> Iterator[Element]:
        for parent in document.findall(parents):
            yield from (
                child for child in parent[completed] if child.tag.endswith(suffix)
            )
            del parent[completed]

    with archive.open(member) as stream:
        while chunk := stream.read(_XML_CHUNK_BYTES):
            parser.feed(chunk)
            yield from drain_children(slice(-1))
    parser.close()
    yield from drain_children(slice(None))


def _iter_non_empty_cells(
    row: Element, context: _WorkbookContext
) -> Iterator[tuple[int, _Cell]]:
    namespace = row.tag.removesuffix("row")
    column = 0
    for cell in row.findall(f"{namespace}c"):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        cell_type = cell.get("t", "n")
        value = cell.findtext(f"{namespace}v")
        if cell_type == "inlineStr":
            value = "".join(map(_text, cell.findall(f"{namespace}is")))
        elif cell_type == "s" and value:
            if not 0 <= (string_index := int(value)) < context.string_count:
                raise IndexError(f"there is no shared string {string_index}")
            if string_index >= len(context.strings):
                yield column, (_NOT_CACHED, string_index)
                continue
            value = context.strings[string_index]
        if value:
            yield column, _decode_cell(value, cell_type, cell.get("s", "0"), context)


def _decode_cell(
    value: str, cell_type: str, style: str, context: _WorkbookContext
) -> _Cell:
    if cell_type == "n":
        if style in context.date_styles:
            with suppress(OverflowError):
                days = float(value)
                return _format_datetime_cell(
                    context.epoch + timedelta(days), time_only=0 <= days < 1
                )
        return None, _format_number(value)
    if cell_type == "d":
        return _parse_iso_datetime(value.removesuffix("Z"))
    if cell_type == "b":
        return "boolean", str(value in ("1", "true"))
    if cell_type == "e":
        return "error", None
    return _unescape_text(value)


def _unescape_text(value: str) -> _Cell:
    if "_x" in value and _ESCAPE.search(value):
        code_units = _ESCAPE.sub(lambda match: chr(int(match[1], 16)), value)
        return "escaped", code_units.encode("utf-16-le", "surrogatepass").decode(
            "utf-16-le", "replace"
        )
    return None, value


def _parse_iso_datetime(value: str) -> _Cell:
    with suppress(ValueError, OverflowError):
        return _format_datetime_cell(datetime.fromisoformat(value), time_only=False)
    with suppress(ValueError):
        return _format_datetime_cell(
            datetime.combine(_EPOCH_1900, time.fromisoformat(value)), time_only=True
        )
    return "date", value


def _format_datetime_cell(timestamp: datetime, time_only: bool) -> _Cell:
    rounded = (timestamp + timedelta(seconds=0.5)).replace(microsecond=0, tzinfo=None)
    return ("time", str(rounded.time())) if time_only else ("date", str(rounded))


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _text(item: Element) -> str:
    """Extract plain text or concatenated rich-text runs, excluding phonetic guides."""
    return "".join(
        (child.text or "") if child.tag.endswith("}t") else _text(child)
        for child in item
        if child.tag.endswith(("}t", "}r"))
    )


def _format_number(raw_value: str) -> str:
    """Return the shortest decimal form of a number, without an exponent or a trailing ``.0``."""
    if raw_value.isdigit():
        return str(int(raw_value))
    number = float(raw_value)
    return format(Decimal(repr(number)).normalize(), "f") if number else "0"
