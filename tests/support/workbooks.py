"""A minimal .xlsx writer, and an independent reference reader for simple workbooks."""

import html
import io
import re
import zipfile
from xml.sax.saxutils import escape, quoteattr

from rosterloom.schema import CELL_NAMES

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Valid file names that Spark's built-in readers skip or fail on.
EDGE_CASE_FILE_NAMES = (
    ".dot.xlsx",
    "_nodot",
    "_roster.xlsx",
    "roster 10:30.xlsx",
    "x={a,b}*#.gz",
)


def text_cell(text):
    if text is None:
        return "<c/>"
    return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(text)}</t></is></c>'


def text_row(*texts):
    return f"<row>{''.join(map(text_cell, texts))}</row>"


def build_workbook(*sheets, shared_strings=(), formats=(), from_1904=False):
    """Build a workbook from each tab's row XML. Sheet files are numbered in reverse tab order.

    ``formats`` gives each cell style's number format as a built-in ID or a custom format code.
    """

    def build_relationships(targets):
        relationships = "".join(
            f'<Relationship Id="link{index}" Type="{_OFFICE_RELS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return (
            f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{relationships}</Relationships>'
        )

    sheet_paths = [
        f"worksheets/sheet{len(sheets) - tab}.xml" for tab in range(len(sheets))
    ]
    tabs = "".join(
        f'<sheet name="Tab {tab}" r:id="link{tab}"/>' for tab in range(len(sheets))
    )
    string_items = "".join(f"<si>{item}</si>" for item in shared_strings)
    number_formats = "".join(
        f'<numFmt numFmtId="{200 + style}" formatCode={quoteattr(code)}/>'
        for style, code in enumerate(formats)
        if isinstance(code, str)
    )
    styles = "".join(
        f'<xf numFmtId="{200 + style if isinstance(code, str) else code}"/>'
        for style, code in enumerate(formats)
    )
    shared_parts = [("sharedStrings", "/xl/strings.xml"), ("styles", "styles.xml")]
    parts = {
        "_rels/.rels": build_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_OFFICE_RELS_NS}">'
            f'<workbookPr date1904="{from_1904:d}"/><sheets>{tabs}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships(
            [*(("worksheet", path) for path in sheet_paths), *shared_parts]
        ),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{_MAIN_NS}">'
            f"<numFmts>{number_formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>"
        ),
        "xl/strings.xml": f'<sst xmlns="{_MAIN_NS}">{string_items}</sst>',
    }
    for path, rows in zip(sheet_paths, sheets):
        sheet_data = f"<sheetData>{rows}</sheetData>"
        parts[f"xl/{path}"] = f'<worksheet xmlns="{_MAIN_NS}">{sheet_data}</worksheet>'
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def build_roster_workbook(rows, headers=tuple(CELL_NAMES)):
    """Build a workbook containing raw rows under the given headers."""
    body = (
        text_row(*(row.get(CELL_NAMES.get(header)) for header in headers))
        for row in rows
    )
    return build_workbook(text_row(*headers) + "".join(body))


def read_with_regex(content):
    """Return the first tab's text by row number and header. Every cell needs an A1 reference."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return {}
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml):
        return html.unescape("".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)", xml)))

    rel_id = re.search(r'r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet = re.search(
        rf'Id="{rel_id}"[^>]*Target="(.+?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = list(
        map(extract_text, parts.get("xl/sharedStrings.xml", "").split("<si>")[1:])
    )
    grid = {}
    for cell in parts[f"xl/{sheet}"].split("<c ")[1:]:
        column, row, cell_type = re.match(
            r'r="([A-Z]+)(\d+)"(?: t="(\w+)")?', cell
        ).groups()
        if (text := extract_text(cell)) and cell_type != "e":
            text = (
                shared_strings[int(text)]
                if cell_type == "s"
                else text if cell_type else f"{float(text):.15g}"
            )
            grid.setdefault(int(row) - 1, {})[column] = text or None
    headers = grid.pop(0, {})
    return {
        row_no: {
            header: row.get(column) for column, header in reversed(headers.items())
        }
        for row_no, row in grid.items()
    }
