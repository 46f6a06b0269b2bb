"""Tests for reading XLSX workbooks and workbook folders."""

import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterloom.plans.queries import scan_workbooks
from rosterloom.quality.inputs import audit_workbook_headers
from rosterloom.quality.queries import workbook_header_audit as audit_data_folder
from rosterloom.schema import CELL_NAMES, POSITION_COLUMNS, RAW_CELLS
from rosterloom.sources import folders, xlsx
from rosterloom.sources.workbooks import (
    NULL_MARKERS,
    UnpackedSheets,
    fetch_files,
    read_files,
    read_folder,
)
from tests.support.compare import records, tuples
from tests.support.rosters import GOLDEN_ROWS, JANE, frame, make_raw_df
from tests.support.workbooks import (
    EDGE_CASE_FILE_NAMES,
    read_with_regex,
    build_roster_workbook,
    text_cell,
    text_row,
    build_workbook,
)


def unpack(spark, **contents):
    return UnpackedSheets.unpack(
        frame(spark, "file_path file_bytes", list(contents.items()))
    )


def test_rows_round_trip_regardless_of_column_order(spark):
    actual_df = unpack(
        spark, a=build_roster_workbook(GOLDEN_ROWS, headers=list(reversed(CELL_NAMES)))
    ).rows
    expected_df = make_raw_df(spark, GOLDEN_ROWS, file_path="a").drop("modified_at")
    assert actual_df.dtypes == expected_df.dtypes
    assert tuples(actual_df) == tuples(expected_df.filter("row_no <> 9"))


def test_all_cell_types_are_read_as_strings(spark):
    cases = {
        '<c t="s"><v>0</v></c>': "shared",
        '<c t="s"><v>1</v></c>': "rich text",
        '<c t="inlineStr"><is><r><t>in</t></r><r><t>line</t></r></is></c>': "inline",
        '<c t="str"><f>A1&amp;B1</f><v>saved</v></c>': "saved",
        "<c><f>1+1</f><v>2</v></c>": "2",
        "<c><v>2021.0</v></c>": "2021",
        "<c><v>9.123456789E9</v></c>": "9123456789",
        "<c><v>1E+23</v></c>": "1" + "0" * 23,
        "<c><v>0.10000000000000001</v></c>": "0.1",
        "<c><v>-1.5E-7</v></c>": "-0.00000015",
        "<c><v>-0.0</v></c>": "0",
        '<c t="b"><v>1</v></c>': "True",
        '<c t="e"><v>#DIV/0!</v></c>': None,
        "<c><f>1+1</f></c>": None,
        "<c/>": None,
        text_cell(""): None,
    }
    cases |= {
        text_cell(text): text for text in [" ", "2021.0", "none", "N/A ", "<a&b>\n😀"]
    }
    cases |= dict.fromkeys(map(text_cell, NULL_MARKERS))
    rows_xml = "".join(f"<row>{cell}{text_cell('kept')}</row>" for cell in cases)
    shared_strings = [
        "<t>shared</t>",
        "<r><t>rich </t></r><r><t>text</t></r><rPh><t>guide</t></rPh>",
    ]
    df = unpack(
        spark,
        a=build_workbook(
            text_row("Year", "Notes") + rows_xml, shared_strings=shared_strings
        ),
    ).rows
    assert tuples(df.select("row_no", "year")) == list(
        enumerate(cases.values(), start=1)
    )


def test_dates_times_booleans_errors_and_escapes_are_decoded_and_reported(spark):
    formats = [
        0,
        14,
        20,
        "[$-409]d\\ mmmm;@",
        '0\\ "days"',
        "[Red]0",
        "0\\h",
        "General",
    ]
    cases = {
        '<c s="1"><v>44256</v></c>': ("date", "2021-03-01 00:00:00"),
        '<c s="2"><v>44256.999999</v></c>': ("date", "2021-03-02 00:00:00"),
        '<c s="3"><f>NOW()</f><v>61.5</v></c>': ("date", "1900-03-01 12:00:00"),
        '<c s="1"><v>0.4375</v></c>': ("time", "10:30:00"),
        '<c t="d"><v>2021-03-01</v></c>': ("date", "2021-03-01 00:00:00"),
        '<c t="d"><v>2021-03-01T10:29:59.600Z</v></c>': ("date", "2021-03-01 10:30:00"),
        '<c s="1" t="b"><v>0</v></c>': ("boolean", "False"),
        '<c t="e"><v>#REF!</v></c>': ("error", None),
        text_cell("a_x000d__xD83D__xDE00_"): ("escaped", "a\r😀"),
        text_cell("_x005F_x000D_"): ("escaped", "_x000D_"),
        text_cell("scan_x12_b"): (None, "scan_x12_b"),
        '<c s="1" t="str"><v>44256</v></c>': (None, "44256"),
        '<c s="1"><v>1E+10</v></c>': (None, "10000000000"),
    } | {f'<c s="{style}"><v>7</v></c>': (None, "7") for style in (0, 4, 5, 6, 7)}
    rows_xml = "".join(f"<row>{cell}{cell}</row>" for cell in cases)
    sheets = unpack(
        spark, a=build_workbook(text_row("Year", "Session") + rows_xml, formats=formats)
    )
    expected = [(row_no, *case) for row_no, case in enumerate(cases.values(), start=1)]
    assert tuples(sheets.typed_cells) == [
        ("a", row_no, "year", cell_type, text)
        for row_no, cell_type, text in expected
        if cell_type
    ]
    assert tuples(sheets.rows.select("row_no", "year")) == [
        row[::2] for row in expected if row[2]
    ]


def test_supports_1904_date_system(spark):
    sheet_xml = text_row("Notes") + "<row><c><v>1.25</v></c></row>"
    df = unpack(spark, a=build_workbook(sheet_xml, formats=[22], from_1904=True)).rows
    assert df.first().notes == "1904-01-02 06:00:00"


def test_cells_are_mapped_by_address_and_duplicate_headers_use_leftmost_column(spark):
    sheet_xml = (
        text_row("City", "Year", "Year", *[None] * 24, "NPI", "Session")
        + '<row r="4"><c r="B4"><v>1</v></c><c r="C4"><v>2</v></c><c r="AB4"><v>3</v></c></row>'
        + '<row r="5"><c r="C5"><v>4</v></c><c r="AC5"><v>5</v></c></row>'
    )
    df = unpack(spark, a=build_workbook(sheet_xml)).rows
    assert tuples(df.select("row_no", "city", "year", "npi")) == [(3, None, "1", "3")]


def test_large_sheet_is_never_partially_read(spark):
    sheet_xml = text_row("City") + text_row("Paris") * 5_000
    df = unpack(
        spark,
        whole=build_workbook(sheet_xml),
        unfinished=build_workbook(sheet_xml + "<row>"),
    ).rows
    assert tuples(df.select(*POSITION_COLUMNS)) == [
        ("whole", row_no) for row_no in range(1, 5_001)
    ]


def build_shared_strings_sheet(num_rows):
    rows_xml = "".join(
        f'<row><c t="s"><v>{index}</v></c></row>' for index in range(num_rows, -1, -1)
    )
    shared_strings = [f"<t>Town number {index}</t>" for index in range(num_rows)]
    return rows_xml, [*shared_strings, "<t>City</t>"]


def test_task_memory_does_not_grow_with_sheet_row_count():
    def measure_peak_bytes(num_rows):
        sheet_xml, shared_strings = build_shared_strings_sheet(num_rows)
        content = build_workbook(sheet_xml, shared_strings=shared_strings)
        input_batch = pa.record_batch(
            {"file_path": ["long.xlsx"], "file_bytes": [content]}
        )
        tracemalloc.start()
        try:
            output_batches = xlsx.unpack_files([input_batch], held_string_bytes=50_000)
            assert (
                sum(len(batch) - batch["cells"].null_count for batch in output_batches)
                == num_rows
            )
            return tracemalloc.get_traced_memory()[1] - len(content)
        finally:
            tracemalloc.stop()

    measure_peak_bytes(10)
    assert measure_peak_bytes(40_000) < 1.1 * measure_peak_bytes(8_000)


def test_sheet_is_fully_read_when_shared_strings_exceed_memory_limit(spark):
    sheet_xml, shared_strings = build_shared_strings_sheet(3_000)
    # Deliberately reference a shared string that does not exist.
    dangling_xml = sheet_xml + '<row><c t="s"><v>3001</v></c></row>'
    xml_by_file = {"whole": sheet_xml, "dangling": dangling_xml}
    contents = [
        (name, build_workbook(xml, shared_strings=shared_strings))
        for name, xml in xml_by_file.items()
    ]
    sheets = UnpackedSheets.unpack(
        frame(spark, "file_path file_bytes", contents), held_string_bytes=9_000
    )
    expected = [(row_no, f"Town number {3_000 - row_no}") for row_no in range(1, 3_001)]
    assert tuples(sheets.rows.select("row_no", "city")) == expected
    assert tuples(sheets.unreadable) == [
        ("dangling", "IndexError: there is no shared string 3001")
    ]


@pytest.mark.usefixtures("hostile_session")
def test_shared_string_join_matches_in_memory_lookup(spark, medium_dir):
    delivery_df = read_files(spark, f"{medium_dir}/delivery_files.parquet")
    edge_cases = ["<t>Year</t>", "<t>a_x000D_</t>", "<t>N/A</t>", "<t/>"]
    sheet_xml = "".join(
        f'<row><c t="s"><v>{index}</v></c></row>' for index in range(len(edge_cases))
    )
    extra_df = frame(
        spark,
        "file_path file_bytes",
        [("more", build_workbook(sheet_xml, shared_strings=edge_cases))],
    )
    in_memory, joined = (
        UnpackedSheets.unpack(delivery_df.union(extra_df), max_bytes)
        for max_bytes in (1 << 20, 0)
    )
    for view in ("rows", "typed_cells", "layouts"):
        assert tuples(getattr(joined, view)) == tuples(getattr(in_memory, view)) != []


def test_header_audit_reports_schema_drift_and_corrupt_files(spark):
    retained_headers = [
        header for header in CELL_NAMES if header not in ("email", "Notes")
    ]
    all_headers = "|".join(sorted(CELL_NAMES))
    # The corrupt files are synthetic.
    sheets = unpack(
        spark,
        complete=build_roster_workbook(GOLDEN_ROWS),
        cut_off=build_roster_workbook(GOLDEN_ROWS)[:500],
        drifted=build_roster_workbook(
            [JANE], headers=[*retained_headers, "Session", "Email", "Session"]
        ),
        malformed=build_workbook(text_row("City") + text_row("Paris") + "<row>"),
        no_headers=build_workbook(
            '<row r="2"><c><v>1</v></c></row>', text_row("City") + text_row("Ulm")
        ),
        no_sheets=build_workbook(),
    )
    assert tuples(audit_workbook_headers(sheets)) == [
        ("complete", True, 1, 10, None, None),
        ("cut_off", False, None, None, None, None),
        ("drifted", True, 1, 1, "Notes|email", "Email|Session"),
        ("malformed", False, None, None, None, None),
        ("no_headers", True, 2, 0, all_headers, None),
        ("no_sheets", False, None, None, None, None),
    ]
    assert {row["file_path"] for row in records(sheets.rows)} == {"complete", "drifted"}
    assert all(reason for _, reason in tuples(sheets.unreadable))


def test_read_folder_is_non_recursive_and_accounts_for_every_file(spark, tmp_path):
    folder = tmp_path / "in [new] 100%"
    readable = sorted(["a (copy).xlsx", "b+é%20[1].xlsx", *EDGE_CASE_FILE_NAMES])
    for name in [*readable, "old/c.xlsx", "year=2021/d.xlsx"]:
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(build_roster_workbook([JANE]))
    (folder / "empty one.xlsx").write_bytes(b"")
    (folder / "~$lock.xlsx").write_bytes(b"kim")
    sheets = UnpackedSheets.unpack(read_folder(spark, str(folder)))
    assert tuples(sheets.rows.select("file_path")) == [(name,) for name in readable]
    unreadable = [name for name, _ in tuples(sheets.unreadable)]
    assert unreadable == ["empty one.xlsx", "~$lock.xlsx"]


def test_unreadable_file_does_not_block_other_files(spark, tmp_path):
    (tmp_path / "here.xlsx").write_bytes(build_roster_workbook([JANE]))
    paths_df = frame(spark, "file_path", [("gone.xlsx",), ("here.xlsx",)])
    sheets = UnpackedSheets.unpack(
        fetch_files(paths_df, str(tmp_path), folders.read_once)
    )
    ((name, reason),) = tuples(sheets.unreadable)
    assert name == "gone.xlsx" and "No such file" in reason
    assert sheets.rows.count() == 1


def test_batch_read_retries_transient_errors_and_raises_on_persistent_errors(
    tmp_path, monkeypatch
):
    filesystem, folder = folders.resolve_filesystem(f"file:{tmp_path}")
    monkeypatch.setattr(
        "time.sleep", lambda seconds: (tmp_path / "late").write_bytes(b"here")
    )
    assert folders.read_patiently(filesystem, f"{folder}/late") == b"here"
    with pytest.raises(FileNotFoundError):
        folders.read_patiently(filesystem, f"{folder}/never")


def test_empty_folder_returns_empty_dataframe_with_all_columns(spark, tmp_path):
    df = scan_workbooks(spark, str(tmp_path))
    assert df.columns == [*POSITION_COLUMNS, *RAW_CELLS]
    assert df.count() == 0


def test_packed_delivery_scan_matches_regex_reference_parser(spark, medium_dir):
    expected = []
    for file in pq.read_table(f"{medium_dir}/workbook_files.parquet").to_pylist():
        for row_no, row in read_with_regex(file["file_bytes"]).items():
            cells = [
                None if text in NULL_MARKERS else text
                for text in map(row.get, CELL_NAMES)
            ]
            if any(cells):
                expected.append((file["file_path"], row_no, *cells))
    assert tuples(scan_workbooks(spark, medium_dir)) == sorted(expected)


def test_scan_and_audit_row_counts_match_for_packed_delivery(spark, medium_dir):
    scan_counts_df = scan_workbooks(spark, medium_dir).groupBy("file_path").count()
    audit_df = audit_data_folder(spark, medium_dir).filter("data_rows > 0")
    assert (
        tuples(scan_counts_df)
        == tuples(audit_df.select("file_path", "data_rows"))
        != []
    )
