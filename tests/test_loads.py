"""End-to-end load tests: rejects, ordering, failures, restarts, multi-batch loads and the CLI."""

import pyarrow.parquet as pq
import pytest

from rosterloom import Settings, Target, backfill, load_folders, load_rows, schema
from rosterloom.cli import main
from rosterloom.plans import queries, series
from rosterloom.plans.queries import load_workbook_folder, scan_workbooks
from rosterloom.sinks import quarantine
from rosterloom.sources.workbooks import UnpackedSheets, read_files
from tests.support.compare import records, run_statement, tuples
from tests.support.rosters import (
    GOLDEN_ROWS,
    GOLDEN_ROW_COUNTS,
    JANE,
    frame,
    make_raw_df,
    make_raw_table,
    utc,
)
from tests.support.stores import FlakyStore
from tests.support.workbooks import build_roster_workbook

MONDAY, TUESDAY = utc(2026, 1, 5), utc(2026, 1, 6)


def read_all_tables(target):
    return {table.name: tuples(target.store.read(table)) for table in schema.TABLES}


def test_cli_loads_workbook_folder(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    bad_year_row = JANE | {"year": "2021-22"}
    rows_by_file = {
        "1": GOLDEN_ROWS[:4],
        "2": GOLDEN_ROWS[4:],
        "2 (copy)": GOLDEN_ROWS[4:],
        "3": [bad_year_row],
    }
    for name, rows in rows_by_file.items():
        (input_dir / f"{name}.xlsx").write_bytes(build_roster_workbook(rows))
    (input_dir / "notes.txt").write_text("not a workbook")

    assert (
        main(
            ["load", str(input_dir), str(tmp_path / "out"), "--run-time", "2026-01-05"]
        )
        == 0
    )

    target = Target.at(spark, str(tmp_path / "out"))
    stored_tables = read_all_tables(target)
    counts_with_rejected_event_link = GOLDEN_ROW_COUNTS | {schema.MEMBERSHIPS.name: 7}
    assert {
        name: len(rows) for name, rows in stored_tables.items()
    } == counts_with_rejected_event_link
    assert {row[-2:] for rows in stored_tables.values() for row in rows} == {
        (MONDAY, MONDAY)
    }
    rejects = target.quarantine
    assert tuples(rejects.read(quarantine.UNREADABLE_FILES).select("file_path")) == [
        ("notes.txt",)
    ]
    missing_name_df = rejects.read(quarantine.NAMELESS_ROWS).select(
        "file_path", "row_no", "reason"
    )
    assert tuples(missing_name_df) == [("2 (copy).xlsx", 6, "missing_name")]
    rejected_events_df = rejects.read(quarantine.REJECTED_EVENTS).select(
        "year_text", "reason"
    )
    assert tuples(rejected_events_df) == [("2021-22", "bad_year")]
    assert tuples(rejects.report().drop("row_key", "detail")) == [
        ("event", "3.xlsx", 1, "bad_year", "Onc Update", "acme", "2021-22"),
        ("file", "notes.txt", None, "unreadable", None, None, None),
        ("row", "2 (copy).xlsx", 6, "no_name", "Onc Update", "Acme", "2021"),
    ]
    for item in records(rejects.report()):
        assert item["detail"] and bool(item["row_key"]) == (
            item["item_kind"] == "event"
        )


def get_rows_by_key(folder, statement_name):
    rows = run_statement(folder, statement_name)
    return {
        (row["table_name"], row["row_key"]): row
        for row in rows
        if not row.get("refused")
    }


@pytest.fixture
def days_keys(spark, medium_dir, tmp_path):
    sheets = UnpackedSheets.unpack(
        read_files(spark, f"{medium_dir}/delivery_files.parquet")
    )
    pq.write_table(
        make_raw_table(records(sheets.rows)), tmp_path / "roster_rows.parquet"
    )
    return get_rows_by_key(tmp_path, "built_keys")


def expected_outcome(key, existing_rows, incoming_rows):
    if key not in existing_rows:
        return "inserted"
    return (
        "updated"
        if key in incoming_rows and key[0] != schema.EVENTS.name
        else "untouched"
    )


def test_incremental_load_upserts_only_incoming_keys(spark, medium_dir, days_keys):
    existing_rows = get_rows_by_key(medium_dir, "stored_keys")
    run_time = utc(2026, 1, 1)
    expected = []
    for key in sorted(existing_rows | days_keys):
        outcome = expected_outcome(key, existing_rows, days_keys)
        created_at = (
            existing_rows[key]["created_at"] if key in existing_rows else run_time
        )
        updated_at = (
            existing_rows[key]["updated_at"] if outcome == "untouched" else run_time
        )
        expected.append((*key, outcome, created_at, updated_at))
    assert len({row[2] for row in expected}) == 3
    assert (
        tuples(queries.load_small_delivery(spark, medium_dir).drop("kept_value"))
        == expected
    )


def test_load_continues_after_failure_and_restart_skips_completed_tables(
    spark, tmp_path
):
    raw_df = make_raw_df(spark, GOLDEN_ROWS)
    folder = str(tmp_path)
    flaky_store = FlakyStore(spark, f"{folder}/tables")
    first_run = load_rows(
        raw_df, Target.at(spark, folder, flaky_store), run_time=MONDAY, load_id="may/1"
    )
    failures = [
        (result.table_name, result.error)
        for result in first_run
        if result.status != "success"
    ]
    assert failures == [("hcp_contact", "OSError: no space left")]
    last_parent_end = max(
        flaky_store.log.index(("end", table)) for table in schema.PARENT_TABLES
    )
    assert last_parent_end < min(
        flaky_store.log.index(("begin", table)) for table in schema.CHILD_TABLES
    )

    target = Target.at(spark, folder)
    second_run = load_rows(raw_df, target, run_time=TUESDAY, load_id="may/1")
    assert {
        result.table_name: result.stored_rows for result in second_run
    } == GOLDEN_ROW_COUNTS
    for result in second_run:
        expected = (
            ("success", TUESDAY)
            if result.table_name == "hcp_contact"
            else ("skipped", MONDAY)
        )
        assert (result.status, result.last_updated_at) == expected
    assert target.quarantine.read(quarantine.NAMELESS_ROWS).count() == 1
    history = records(
        target.journal.read().filter("table_name = 'hcp_contact'").sort("recorded_at")
    )
    assert [(entry["status"], entry["last_updated_at"]) for entry in history] == [
        ("failed", None),
        ("success", TUESDAY),
    ]


def test_cli_reports_unwritable_table(spark, tmp_path, capsys):
    pq.write_table(make_raw_table([JANE]), tmp_path / "rows.parquet")
    (tmp_path / "out" / "tables").mkdir(parents=True)
    (tmp_path / "out" / "tables" / "hcp_profile").write_text(
        "a file where a folder should be"
    )
    command = [
        "load-rows",
        str(tmp_path / "rows.parquet"),
        str(tmp_path / "out"),
        "--load-id",
        "x",
    ]
    assert main(command) == 1
    assert "--load-id x" in capsys.readouterr().err
    assert (
        Target.at(spark, str(tmp_path / "out")).store.read(schema.MEMBERSHIPS).count()
        == 1
    )


def test_cli_lists_and_runs_queries(spark, medium_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "event_roster" in capsys.readouterr().out
    output_path = str(tmp_path / "out")
    assert main(["query", "event_table", medium_dir, "--output", output_path]) == 0
    assert spark.read.parquet(output_path).count() == len(
        run_statement(medium_dir, "event_table")
    )


def test_backfill_matches_sequential_monthly_loads(spark, tmp_path):
    january_df = make_raw_df(
        spark, GOLDEN_ROWS[2:6], file_path="z.xlsx", modified_at=utc(2025, 1, 31)
    )
    march_df = make_raw_df(
        spark, GOLDEN_ROWS[:2], file_path="a.xlsx", modified_at=utc(2025, 3, 1)
    )
    sequential_target, backfill_target = (
        Target.at(spark, str(tmp_path / name)) for name in "ab"
    )
    load_rows(january_df, sequential_target, run_time=utc(2025, 2, 1))
    load_rows(march_df, sequential_target, run_time=utc(2025, 4, 1))
    backfill(march_df.union(january_df), backfill_target)
    assert read_all_tables(backfill_target) == read_all_tables(sequential_target)


def test_load_folders_above_broadcast_limit_matches_sequential_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(series, "MAX_BROADCAST_CONFIGS", 2)
    first_df = make_raw_df(spark, GOLDEN_ROWS[:2], file_path="raw/a/1.xlsx")
    second_df = make_raw_df(spark, GOLDEN_ROWS[2:6], file_path="raw/b/1.xlsx")
    unconfigured_df = make_raw_df(spark, GOLDEN_ROWS[6:], file_path="raw/a/old/1.xlsx")
    configs_df = frame(
        spark,
        "folder_path source_name therapeutic_area",
        [
            ("raw/b", "Web", "Oncology"),
            ("raw/a", "cme", "oncology"),
            ("raw/c", "cme", "x"),
        ],
    )
    sequential_target, bulk_target = (
        Target.at(spark, str(tmp_path / name)) for name in "ab"
    )
    load_rows(first_df, sequential_target, run_time=MONDAY)
    load_rows(second_df, sequential_target, Settings("Web", "Oncology"), MONDAY)
    load_folders(
        first_df.union(second_df).union(unconfigured_df),
        configs_df,
        bulk_target,
        MONDAY,
    )
    assert read_all_tables(bulk_target) == read_all_tables(sequential_target)


@pytest.mark.parametrize("folder", ["medium_dir", "empty_dir"])
def test_workbook_load_counts_match_keys_built_from_scanned_rows(
    spark, tmp_path, request, folder
):
    data_dir = request.getfixturevalue(folder)
    scanned_table = make_raw_table(records(scan_workbooks(spark, data_dir)))
    pq.write_table(scanned_table, tmp_path / "roster_rows.parquet")
    keys = run_statement(tmp_path, "built_keys")
    expected = []
    for name in sorted(table.name for table in schema.TABLES):
        rejected_flags = [key["refused"] for key in keys if key["table_name"] == name]
        stored_count = rejected_flags.count(False)
        expected.append(
            (
                name,
                len(rejected_flags),
                sum(rejected_flags),
                stored_count,
                stored_count,
                "success",
            )
        )
    assert tuples(load_workbook_folder(spark, data_dir)) == expected
