"""Merge a professional's duplicate ids into one surviving profile."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from rosterloom.matching.people import build_identity_links
from rosterloom.operators.components import with_components
from rosterloom.operators.digests import pack, packed, unpack
from rosterloom.operators.rows import union_all
from rosterloom.operators.skew import (
    HotKeys,
    split_by_bloom_filter,
    with_group_aggregates,
)
from rosterloom.plans.load import Target, store_batches
from rosterloom.plans.staging import deduplicate_entries
from rosterloom.plans.tables import (
    BUILDERS,
    membership_table,
    profile_table,
    with_child_keys,
)
from rosterloom.schema import (
    AUDIT_COLUMNS,
    CHILD_TABLES,
    MEMBERSHIPS,
    POSITION_COLUMNS,
    PROFILE_ID,
    PROFILES,
    Table,
    text_columns,
)
from rosterloom.sinks.constraints import add_audit_times_to_batches
from rosterloom.sinks.journal import Outcome
from rosterloom.workspace import materialize

# Maps every person id to its survivor id after the merge. Survivors map to themselves.
SURVIVORS = Table(
    "person_survivors", text_columns("source_id", "survivor_id") | AUDIT_COLUMNS
)


class MergeResult(NamedTuple):
    """The write outcome of each table, and the merged memberships with ``merged_rows`` counts."""

    outcomes: list[Outcome]
    memberships: DataFrame


def select_survivors(entries: DataFrame) -> DataFrame:
    """Map each ``source_id`` to its ``survivor_id``, the id with the most rows in its cluster."""
    entries = pack(entries, ["source_id"])
    id_cols = ["source_id", "survivor_id"]
    row_counts = materialize(
        deduplicate_entries(entries, ["source_id"]).groupBy("source_id").count()
    )
    clustered = materialize(
        with_components(row_counts, "source_id", build_identity_links(entries))
    )
    survivor_id = F.min(struct(-col("count"), "source_id")).source_id.alias(
        "survivor_id"
    )
    return unpack(
        with_group_aggregates(clustered, ["component"], survivor_id).select(*id_cols),
        id_cols,
    )


def merge_people(
    entries: DataFrame, target: Target, run_time: datetime | None = None
) -> MergeResult:
    """Write the id mapping, the surviving profiles and the six child tables to a new target.

    Entries of merged ids are reassigned to their survivors before the child tables are built, so
    child keys are regenerated and unique. A surviving profile keeps its original spelling.
    """
    id_mapping = materialize(select_survivors(entries))
    remapped_ids = id_mapping.filter(col("source_id") != col("survivor_id"))
    merged_entries = _reassign_to_survivors(entries, remapped_ids)
    batches = {
        SURVIVORS: id_mapping,
        PROFILES: profile_table(entries).join(remapped_ids, "source_id", "left_anti"),
        **{table: BUILDERS[table](merged_entries) for table in CHILD_TABLES},
    }
    outcomes = store_batches(target, add_audit_times_to_batches(batches, run_time))
    return MergeResult(
        outcomes,
        _count_merged_rows(membership_table(merged_entries, within=["former_id"])),
    )


def _reassign_to_survivors(entries: DataFrame, moved: DataFrame) -> DataFrame:
    """Remap entries to their survivor ids, recording each replaced id as a packed ``former_id``.

    Only entries that pass the Bloom filter are joined, and the join runs once for all tables.
    """
    candidates, unchanged = split_by_bloom_filter(
        entries.drop("row_fingerprint"), moved, ["source_id"]
    )
    joined = HotKeys(candidates, ["source_id"]).join(
        candidates, moved, "left", spread_by=POSITION_COLUMNS
    )
    id_updates = {
        "source_id": coalesce("survivor_id", "source_id"),
        "former_id": when(col("survivor_id").isNotNull(), packed("source_id")),
    }
    return union_all(
        [unchanged, materialize(joined.withColumns(id_updates).drop("survivor_id"))]
    )


def _count_merged_rows(memberships: DataFrame) -> DataFrame:
    id_cols = ["source_id", "member_of"]
    group_cols = [*id_cols, "designation", "year"]
    merged = (
        pack(memberships, id_cols)
        .groupBy(*group_cols, "source")
        .agg(count("*").alias("merged_rows"))
    )
    keyed = with_child_keys(unpack(merged, id_cols), MEMBERSHIPS)
    return keyed.select(*group_cols, PROFILE_ID, MEMBERSHIPS.key, "merged_rows")
