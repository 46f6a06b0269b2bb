"""Tests for watched-folder ingestion: the streaming source, the ledger and failure recovery."""

import hashlib
import os
import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rosterloom import Target, schema
from rosterloom.cli import main
from rosterloom.sinks.quarantine import UNREADABLE_FILES
from rosterloom.sources import folder_source, folders
from rosterloom.sources.workbooks import fetch_files
from rosterloom.streaming.running import Schedule
from rosterloom.streaming.workbooks import (
    WorkbookIntake,
    RetryPolicy,
    load_arriving_workbooks,
)
from tests.support.compare import records, tuples
from tests.support.rosters import GOLDEN_ROWS, GOLDEN_ROW_COUNTS, utc
from tests.support.stores import FlakyStore
from tests.support.workbooks import EDGE_CASE_FILE_NAMES, build_roster_workbook

JANUARY = utc(2025, 1, 1)
NO_DELAY_RETRY_POLICY = RetryPolicy(after=timedelta(0))


@pytest.fixture
def target(spark, tmp_path):
    return Target.at(spark, str(tmp_path / "target"))


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"))


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


class OutageIntake(WorkbookIntake):
    """Intake that simulates a timeout on every read of ``away.xlsx``."""

    def fetch(self, requested_files):
        def read(filesystem, path):
            if path.endswith("/away.xlsx"):
                raise TimeoutError("the share does not answer")
            return folders.read_once(filesystem, path)

        return fetch_files(requested_files, self.folder, read)


def read_ledger(target, *columns):
    return tuples(
        target.ledger.report(target.store.read(schema.PROFILES)).select(*columns)
    )


def test_source_emits_new_files_once_and_replays_them_after_restart(
    tmp_path, inbox, monkeypatch
):
    def make_reader():
        return folder_source.FolderStreamReader(f"file:{inbox}", f"file:{tmp_path}/log")

    def read_file_names(start, end):
        batches = (
            next(make_reader().read(partition))
            for partition in make_reader().partitions(start, end)
        )
        return [batch["file_path"].to_pylist() for batch in batches]

    monkeypatch.setattr(folder_source, "NAMES_PER_ENTRY", 2)
    reader = make_reader()
    for name in "abc":
        (inbox / name).touch()
    first_offset = reader.latestOffset()
    assert reader.latestOffset() == first_offset
    (inbox / "a").unlink()
    (inbox / "d").touch()
    retry_log = folder_source.get_retry_log(f"file:{tmp_path}/log")
    retry_log.append(["b"])
    retry_log.append(["c"], due=time.time() + 3_600)
    assert read_file_names(first_offset, make_reader().latestOffset()) == [["d"], ["b"]]
    assert read_file_names(reader.initialOffset(), first_offset) == [["a", "b"], ["c"]]


def test_workbook_is_loaded_on_retry_after_read_failure(
    tmp_path, inbox, target, schedule
):
    content = build_roster_workbook(GOLDEN_ROWS)
    (inbox / "here.xlsx").write_bytes(build_roster_workbook([]))
    (inbox / "note.txt").write_text("not a workbook")
    (inbox / "away.xlsx").write_bytes(content)
    OutageIntake(
        str(inbox), target, schedule, retries=NO_DELAY_RETRY_POLICY
    ).start().awaitTermination()
    assert read_ledger(target, "file_path", "status") == [
        ("away.xlsx", "pending"),
        ("here.xlsx", "loaded"),
        ("note.txt", "unreadable"),
    ]

    for processed_file in ("here.xlsx", "note.txt"):
        (inbox / processed_file).write_bytes(
            build_roster_workbook([{"hcp_full_name": "Never Read"}])
        )
    for stream_config in (schedule, Schedule(str(tmp_path / "new checkpoint"))):
        load_arriving_workbooks(str(inbox), target, stream_config).awaitTermination()
        assert read_ledger(
            target, "status", "was_retried", "data_rows", "stored_people"
        ) == [
            ("loaded", False, 0, 0),
            ("loaded", True, 10, 6),
            ("unreadable", False, None, None),
        ]
    digest = hashlib.sha256(content).hexdigest()
    assert (len(content), digest) in read_ledger(target, "byte_count", "content_hash")
    assert target.store.summary(schema.PROFILES).stored_rows == 6
    assert tuples(target.quarantine.read(UNREADABLE_FILES).select("file_path")) == [
        ("note.txt",)
    ]
    assert main(["ledger", str(tmp_path / "target")]) == 0


def test_running_stream_retries_before_quarantining_file(inbox, target, schedule):
    (inbox / "away.xlsx").touch()
    retry_policy = RetryPolicy(timedelta(0), timedelta(0))
    stream_config = replace(schedule, every="1 second")
    stream = OutageIntake(
        str(inbox), target, stream_config, retries=retry_policy
    ).start()
    try:
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert read_ledger(target, "status", "was_retried") == [("unreadable", True)]
    (quarantined_file,) = records(target.quarantine.read(UNREADABLE_FILES))
    assert "does not answer" in quarantined_file["reason"]
    assert [batch["numInputRows"] for batch in stream.recentProgress][:2] == [1, 1]


def test_all_workbooks_are_loaded_after_write_failure(
    spark, tmp_path, target, schedule
):
    inbox = tmp_path / "work [books]"
    (inbox / "old").mkdir(parents=True)
    (inbox / "old" / "x.xlsx").write_bytes(
        build_roster_workbook([{"hcp_full_name": "Not Loaded"}])
    )
    (inbox / "b.xlsx").write_bytes(build_roster_workbook(GOLDEN_ROWS[:6]))
    flaky_target = replace(target, store=FlakyStore(spark, target.store.root))
    with pytest.raises(StreamingQueryException, match="no space left"):
        load_arriving_workbooks(str(inbox), flaky_target, schedule).awaitTermination()
    load_arriving_workbooks(str(inbox), target, schedule).awaitTermination()

    (inbox / "a.xlsx").write_bytes(build_roster_workbook(GOLDEN_ROWS[6:]))
    os.utime(inbox / "a.xlsx", (0, JANUARY.timestamp()))
    (inbox / "empty.xlsx").write_bytes(b"")
    load_arriving_workbooks(str(inbox), target, schedule).awaitTermination()

    assert (
        dict(tuples(target.store.inventory().groupBy("table_name").count()))
        == GOLDEN_ROW_COUNTS
    )
    assert tuples(target.quarantine.read(UNREADABLE_FILES).select("file_path")) == [
        ("empty.xlsx",)
    ]
    journal_df = target.journal.read()
    status_counts = dict(tuples(journal_df.groupBy("status").count()))
    assert status_counts == {"failed": 1, "skipped": 8, "success": 18}
    assert journal_df.select("load_id").distinct().count() == 2


def test_files_with_edge_case_names_arriving_during_outage_are_loaded(
    spark, inbox, target, schedule
):
    (inbox / "first.xlsx").write_bytes(
        build_roster_workbook([{"hcp_full_name": "A", "email": "a"}])
    )
    flaky_target = replace(target, store=FlakyStore(spark, target.store.root))
    with pytest.raises(StreamingQueryException, match="no space left"):
        load_arriving_workbooks(str(inbox), flaky_target, schedule).awaitTermination()
    for name in EDGE_CASE_FILE_NAMES:
        (inbox / name).write_bytes(build_roster_workbook([{"hcp_full_name": name}]))
    load_arriving_workbooks(
        str(inbox), target, schedule, files_per_batch=4
    ).awaitTermination()
    assert target.store.read(schema.PROFILES).count() == 1 + len(EDGE_CASE_FILE_NAMES)
    assert target.store.read(schema.CONTACTS).count() == 1
