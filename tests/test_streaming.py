"""Tests for streaming queries across restarts, with late-arriving and duplicate files."""

import os
from datetime import date

import pyarrow.parquet as pq
import pytest

from rosterloom import Target, roster_entries, schema
from rosterloom.plans.staging import stage_rows
from rosterloom.plans.tables import event_table
from rosterloom.sinks.constraints import conform, with_audit_times
from rosterloom.sinks.quarantine import NAMELESS_ROWS
from rosterloom.sources.arrivals import read_row_stream
from rosterloom.streaming import counts, rows
from rosterloom.streaming.running import Schedule
from tests.support.compare import tuples
from tests.support.rosters import GOLDEN_ROWS, JANE, make_raw_df, make_raw_table, utc

JANUARY = utc(2025, 1, 1, 23, 30)
JUNE = utc(2025, 6, 1)


@pytest.fixture
def target(spark, tmp_path):
    return Target.at(spark, str(tmp_path / "target"))


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes a file to the inbox and opens a new stream.

    The file's modification time is set to match the timestamp of its rows.
    """
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def add_file(new_rows, modified_at):
        path = inbox / f"{len(os.listdir(inbox))}.parquet"
        pq.write_table(make_raw_table(new_rows, path.name, modified_at), path)
        os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
        return read_row_stream(spark, str(inbox))

    return add_file


def delete_last_commit(stream_config):
    """Delete each stream's last checkpoint commit to simulate a crash after the sink write."""
    for checkpoint_dir in os.scandir(stream_config.checkpoint):
        commits_dir = os.path.join(checkpoint_dir, "commits")
        last_batch_id = max(filter(str.isdigit, os.listdir(commits_dir)), key=int)
        for name in (last_batch_id, f".{last_batch_id}.crc"):
            os.remove(os.path.join(commits_dir, name))


def test_staging_is_exactly_once_across_restart_and_replay(
    spark, tmp_path, deliver, schedule
):
    path = str(tmp_path / "staged")
    rows.stage_stream(deliver(GOLDEN_ROWS[:6], JUNE), path, schedule).awaitTermination()
    delete_last_commit(schedule)
    rows.stage_stream(deliver(GOLDEN_ROWS, JANUARY), path, schedule).awaitTermination()
    expected_df = stage_rows(make_raw_df(spark, GOLDEN_ROWS)).drop(
        *schema.POSITION_COLUMNS
    )
    assert tuples(spark.read.parquet(path)) == tuples(expected_df)


def test_state_store_holds_one_row_per_key_across_partitions(
    spark, tmp_path, deliver, schedule
):
    for modified_at in (JUNE, JUNE, JANUARY):
        raw_df = deliver([JANE, JANE | {"role": "Chair"}] * 50, modified_at)
    query = rows.stage_stream(raw_df, str(tmp_path / "staged"), schedule)
    query.awaitTermination()
    (state_metrics,) = query.lastProgress["stateOperators"]
    assert state_metrics["numRowsTotal"] == 2
    assert state_metrics["customMetrics"]["numDroppedDuplicateRows"] <= 4


def test_announces_only_new_events_without_duplicates(spark, deliver, target, schedule):
    existing_df = conform(
        event_table(roster_entries(make_raw_df(spark, [JANE]))), schema.EVENTS
    )
    target.store.append(schema.EVENTS, with_audit_times(existing_df))
    for years, modified_at in (
        (["2021", "2022", "2022.0"], JUNE),
        (["2022", "TBD"], JANUARY),
    ):
        raw_df = deliver([JANE | {"year": year} for year in years], modified_at)
        rows.announce_new_events(
            raw_df, target.store, target.store, schedule
        ).awaitTermination()
    announced_df = target.store.read(rows.ANNOUNCED_EVENTS).select("cme_name", "year")
    assert tuples(announced_df) == [("onc update", "2022"), ("onc update", "TBD")]


def test_late_arriving_file_does_not_overwrite_newer_profile(deliver, target, schedule):
    def make_profile_row(name, url):
        return {"hcp_full_name": name, "source_for_hcp_affliation_or_bio": url}

    newer = [
        make_profile_row("Ann A Lee", None),
        make_profile_row("An Na Lee", "new"),
        make_profile_row("Bo", None),
    ]
    older = [
        make_profile_row("An Na Lee", "old"),
        make_profile_row("Bo", "old"),
        make_profile_row(None, "lost"),
    ]
    for batch, modified_at in ((newer, JUNE), (older, JANUARY)):
        for query in rows.maintain_profiles(
            deliver(batch, modified_at), target, schedule
        ):
            query.awaitTermination()
    profiles_df = target.store.read(rows.CURRENT_PROFILES).drop(
        "transaction_id", "source_id"
    )
    assert tuples(profiles_df) == [
        ("ann", "a", "lee", "new", JANUARY, JUNE),
        ("bo", None, "bo", None, JANUARY, JUNE),
    ]
    assert tuples(target.quarantine.read(NAMELESS_ROWS).select("source_url")) == [
        ("lost",)
    ]


def test_redelivered_file_updates_event_timestamps_but_not_counts(
    deliver, target, schedule
):
    input_rows = [
        JANE,
        JANE | {"role": "Chair"},
        JANE | {"hcp_full_name": "Bo"},
        JANE | {"role": None},
    ]
    for modified_at in (JUNE, JANUARY):
        raw_df = deliver(input_rows, modified_at)
        counts.maintain_event_faculty(raw_df, target.store, schedule).awaitTermination()
    totals_df = target.store.read(counts.EVENT_FACULTY).drop("member_of")
    assert tuples(totals_df) == [(2, 3, JANUARY, JUNE)]


@pytest.mark.usefixtures("hostile_session")
def test_daily_counts_include_late_rows_and_ignore_replayed_batch(
    deliver, target, schedule
):
    input_rows = [
        JANE | {"completed_by": "kim"},
        JANE | {"completed_by": "", "role": " "},
        {},
    ]
    for modified_at in (JANUARY, JUNE, JANUARY):
        raw_df = deliver(input_rows, modified_at)
        counts.maintain_daily_intake(raw_df, target.store, schedule).awaitTermination()
        if modified_at == JUNE:
            delete_last_commit(schedule)
    assert tuples(target.store.read(counts.DAILY_INTAKE).drop("intake_id")) == [
        (date(2025, 1, 1), None, 4, 2, 2, 2),
        (date(2025, 1, 1), "kim", 2, 2, 0, 0),
        (date(2025, 6, 1), None, 2, 1, 1, 1),
        (date(2025, 6, 1), "kim", 1, 1, 0, 0),
    ]
