"""Streaming jobs that write staged rows, new events and current profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, struct, unhex, unix_micros
from pyspark.sql.streaming import StreamingQuery

from rosterloom.functions import keys
from rosterloom.functions.text import null_if_empty
from rosterloom.operators.skew import hint_hash_join
from rosterloom.plans.load import Target
from rosterloom.plans.staging import (
    DEFAULT_SETTINGS,
    Settings,
    conform_cells,
    drop_blank_rows,
    nameless_rows,
    roster_entries,
)
from rosterloom.plans.tables import has_event_data
from rosterloom.schema import (
    EVENTS,
    NAME_PARTS,
    POSITION_COLUMNS,
    STAGED_CELLS,
    Table,
    text_columns,
)
from rosterloom.sinks.compaction import run_minor_compaction
from rosterloom.sinks.store import Store
from rosterloom.streaming.running import Schedule, deduplicate_stream
from rosterloom.workspace import cached

ANNOUNCED_EVENTS = Table(
    "announced_events",
    text_columns("transaction_id", "sponsor", "cme_name", "topic", "year"),
)
CURRENT_PROFILES = Table(
    "current_profiles",
    text_columns("transaction_id", "source_id", *NAME_PARTS, "source_url")
    | {"first_seen_at": "timestamp", "last_seen_at": "timestamp"},
)


def stage_stream(
    raw_df: DataFrame, path: str, stream_config: Schedule
) -> StreamingQuery:
    """Deduplicate non-blank rows and append them to a staging table.

    The state store holds only a 32-byte fingerprint of each row, not its cell values.
    """
    staged_df = drop_blank_rows(conform_cells(raw_df)).select(
        *STAGED_CELLS, unhex(keys.fingerprint(*STAGED_CELLS)).alias("content")
    )
    deduplicated_df = deduplicate_stream(staged_df, ["content"]).drop("content")
    return stream_config.append_to("staged_rows", deduplicated_df, path)


def announce_new_events(
    raw_df: DataFrame,
    loaded_store: Store,
    output_store: Store,
    stream_config: Schedule,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Insert each event missing from ``loaded_store`` into the announcements table exactly once.

    Only events that are new to the stream are looked up, and the lookup is pruned to the files that
    could contain them. A micro-batch with no new events skips the lookup.
    """

    def insert_new_events(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df) as events_df:
            if event_count := events_df.count():
                existing_df = loaded_store.lookup(
                    EVENTS, events_df.select(EVENTS.key)
                ).select(EVENTS.key)
                new_events_df = events_df.join(
                    hint_hash_join(existing_df, event_count), EVENTS.key, "left_anti"
                )
                output_store.insert_absent(ANNOUNCED_EVENTS, new_events_df)
                run_minor_compaction(output_store, ANNOUNCED_EVENTS)

    event_rows_df = (
        roster_entries(raw_df, settings)
        .filter(has_event_data())
        .select(
            keys.event_key().alias("transaction_id"),
            *(lower(name).alias(name) for name in ("sponsor", "cme_name", "topic")),
            "year",
        )
    )
    deduplicated_df = deduplicate_stream(event_rows_df, ["transaction_id"])
    return stream_config.start(
        "new_events", deduplicated_df.writeStream.foreachBatch(insert_new_events)
    )


def maintain_profiles(
    raw_df: DataFrame,
    target: Target,
    stream_config: Schedule,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[StreamingQuery]:
    """Upsert each person's profile from their latest rows.

    Rows are ordered by file modification time rather than arrival time, so a late-arriving older
    file never overwrites a newer one. A second stream quarantines rows with a missing name.
    """
    newest_first = -unix_micros("modified_at")
    url_candidate = struct(
        newest_first, col("source_url").isNull(), *POSITION_COLUMNS, "source_url"
    )
    people_df = (
        roster_entries(raw_df, settings)
        .groupBy("source_id", "source")
        .agg(
            F.min(struct(newest_first, *POSITION_COLUMNS, *NAME_PARTS)).alias("name"),
            F.min(url_candidate).alias("page"),
            F.min("modified_at").alias("first_seen_at"),
            F.max("modified_at").alias("last_seen_at"),
        )
    )
    profiles_df = people_df.withColumns(
        {"transaction_id": keys.profile_key(), "source_url": col("page.source_url")}
        | {part: null_if_empty(f"name.{part}") for part in NAME_PARTS}
    )
    quarantine_writer = nameless_rows(raw_df).writeStream.foreachBatch(
        lambda batch_df, _: target.quarantine.add_nameless_rows(batch_df)
    )
    return [
        stream_config.upsert_into(profiles_df, target.store, CURRENT_PROFILES),
        stream_config.start("nameless_rows", quarantine_writer),
    ]
