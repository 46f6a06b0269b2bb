"""Run multiple loads in a single pass.

Running a separate load per month or folder would read and merge the store once per load.
These jobs instead tag each raw row with its ``load``, build the tables for all loads together, and
compute each key's final state as if the loads had run sequentially. Each table is written once.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    timestamp_seconds,
    unix_seconds,
)

from rosterloom.functions.keys import profile_key
from rosterloom.functions.text import parent_folder
from rosterloom.functions.times import start_of_next_month
from rosterloom.operators.digests import pack, unpack
from rosterloom.operators.rows import first_row_per_key
from rosterloom.operators.skew import lookup
from rosterloom.plans.folding import merge_loads
from rosterloom.plans.load import Target, store_delivery
from rosterloom.plans.staging import DEFAULT_SETTINGS, Settings, roster_entries
from rosterloom.plans.tables import build_tables, build_events_with_position
from rosterloom.schema import EVENTS, ID_COLUMNS, PROFILE_ID, Table
from rosterloom.sinks.constraints import (
    conform,
    split_valid_and_rejected,
    add_audit_times_to_batches,
)
from rosterloom.sinks.journal import Outcome
from rosterloom.sinks.store import build_key_listing
from rosterloom.workspace import materialize, materialize_all

CONFIG_COLUMNS = ("folder_path", "source_name", "therapeutic_area")

MAX_BROADCAST_CONFIGS = 10_000


class FolderLoadResult(NamedTuple):
    """Per-table outcomes and the ``load_count`` for each ``table_name`` and ``row_key``."""

    outcomes: list[Outcome]
    load_counts: DataFrame


def backfill(
    raw: DataFrame,
    target: Target,
    settings: Settings = DEFAULT_SETTINGS,
    load_id: str | None = None,
) -> list[Outcome]:
    """Backfill the store with the rows and audit timestamps that monthly loads would produce.

    Rows are assigned to the UTC month of their ``modified_at``. Each month's run time is the
    start of the following month.
    """
    tagged = raw.withColumn("load", unix_seconds(start_of_next_month("modified_at")))
    final_states, rejected = _build_final_states(tagged, settings)
    audit_times = {
        "created_at": timestamp_seconds("first_load"),
        "updated_at": timestamp_seconds("writing_load"),
    }
    batches = {
        table: df.withColumns(audit_times).select(*table.columns)
        for table, df in final_states.items()
    }
    return store_delivery(target, raw, batches, rejected, load_id)


def load_folders(
    raw: DataFrame,
    configs: DataFrame,
    target: Target,
    run_time: datetime | None = None,
    load_id: str | None = None,
) -> FolderLoadResult:
    """Load the rows of each configured folder using that folder's settings.

    ``configs`` has ``folder_path``, ``source_name`` and ``therapeutic_area``; loads are applied
    in that sort order. Rows from unconfigured folders, including subfolders, are skipped.
    """
    settings = Settings(col("source_name"), col("therapeutic_area"))
    tagged = _join_configs(raw, configs)
    final_states, rejected = _build_final_states(tagged, settings)
    materialized = zip(
        final_states,
        materialize_all(*map(_pack_rows, final_states, final_states.values())),
    )
    final_states = {table: _unpack_rows(table, df) for table, df in materialized}
    outcomes = store_delivery(
        target,
        tagged,
        add_audit_times_to_batches(final_states, run_time),
        rejected,
        load_id,
    )
    return FolderLoadResult(outcomes, build_key_listing(final_states, "load_count"))


def _join_configs(raw: DataFrame, configs: DataFrame) -> DataFrame:
    """Join each raw row to its folder's distinct configs, which are numbered in ``load``."""
    sorted_configs = configs.select(*CONFIG_COLUMNS).distinct().orderBy(*CONFIG_COLUMNS)
    loads = materialize(
        sorted_configs.withColumn("load", monotonically_increasing_id())
    )
    raw_with_folder = raw.withColumn("folder_path", parent_folder("file_path"))
    if loads.count() > MAX_BROADCAST_CONFIGS:
        return materialize(lookup(raw_with_folder, loads, ["folder_path"]))
    return raw_with_folder.join(broadcast(loads), "folder_path")


def _build_final_states(
    tagged: DataFrame, settings: Settings
) -> tuple[dict[Table, DataFrame], DataFrame]:
    """Return each table's final state after all loads, and the events rejected by any load."""
    entries = roster_entries(tagged, settings)
    final_states = build_tables(entries, load="load")
    events = build_events_with_position(entries, ["load"])
    # Build events per load before merging: an event rejected in one load may be valid in a later one.
    valid, rejected = split_valid_and_rejected(materialize(conform(events, EVENTS)))
    valid = valid.select("load", EVENTS.key, *EVENTS.values)
    final_states[EVENTS] = merge_loads(EVENTS, valid, [EVENTS.key], "load")
    return final_states, first_row_per_key(rejected, [EVENTS.key], ["load"])


def _pack_rows(table: Table, end_state: DataFrame) -> DataFrame:
    """Pack the ID columns and drop the profile key. ``_unpack_rows`` restores both."""
    return pack(end_state.drop(PROFILE_ID), _packed_id_columns(table))


def _unpack_rows(table: Table, end_state: DataFrame) -> DataFrame:
    df = unpack(end_state, _packed_id_columns(table))
    return (
        df.withColumn(PROFILE_ID, profile_key()) if PROFILE_ID in table.columns else df
    )


def _packed_id_columns(table: Table) -> list[str]:
    return [name for name in table.columns if name in ID_COLUMNS and name != PROFILE_ID]
