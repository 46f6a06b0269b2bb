"""Streaming jobs that maintain exact running counts.

Streaming aggregations do not support distinct counts, so values are deduplicated first and then
counted. This avoids storing all of a group's members in a single state entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, unhex, when
from pyspark.sql.streaming import StreamingQuery

from rosterloom.functions.keys import fingerprint, membership_key
from rosterloom.functions.times import utc_date
from rosterloom.operators.rows import normalize_text_columns, union_all
from rosterloom.plans.staging import DEFAULT_SETTINGS, Settings, roster_entries
from rosterloom.plans.tables import select_role_entries
from rosterloom.schema import Table
from rosterloom.sinks.store import Store
from rosterloom.streaming.running import Schedule, deduplicate_stream

EVENT_FACULTY = Table(
    "event_faculty",
    {
        "member_of": "string",
        "people_count": "bigint",
        "membership_count": "bigint",
        "first_seen_at": "timestamp",
        "last_seen_at": "timestamp",
    },
)

# Curator is nullable but primary keys are not, so date and curator are hashed into a surrogate key.
DAILY_INTAKE = Table(
    "daily_intake",
    {
        "intake_id": "string",
        "saved_on": "date",
        "curator": "string",
        "row_count": "bigint",
        "file_count": "bigint",
        "nameless_rows": "bigint",
        "roleless_rows": "bigint",
    },
)


def maintain_event_faculty(
    raw_df: DataFrame,
    store: Store,
    stream_config: Schedule,
    settings: Settings = DEFAULT_SETTINGS,
) -> StreamingQuery:
    """Maintain each event's distinct person and membership counts and first and last seen times."""
    tracked_columns = {
        "person": unhex("source_id"),
        "membership": unhex(membership_key()),
        "saved_at": col("modified_at"),
    }
    # Explode each row into three, each with just one of these columns populated.
    exploded_df = (
        select_role_entries(roster_entries(raw_df, settings))
        .withColumn("kind", explode(lit(list(tracked_columns))))
        .select(
            "member_of",
            *(
                when(col("kind") == kind, value).alias(kind)
                for kind, value in tracked_columns.items()
            ),
        )
    )
    totals_df = (
        deduplicate_stream(exploded_df, exploded_df.columns)
        .groupBy("member_of")
        .agg(
            count("person").alias("people_count"),
            count("membership").alias("membership_count"),
            F.min("saved_at").alias("first_seen_at"),
            F.max("saved_at").alias("last_seen_at"),
        )
    )
    return stream_config.upsert_into(totals_df, store, EVENT_FACULTY)


def maintain_daily_intake(
    raw_df: DataFrame, store: Store, stream_config: Schedule
) -> StreamingQuery:
    """Maintain volume and completeness metrics per curator and UTC modification date."""
    rows_df = normalize_text_columns(
        raw_df, ["completed_by", "hcp_full_name", "role"]
    ).select(
        utc_date("modified_at").alias("saved_on"),
        col("completed_by").alias("curator"),
        "file_path",
        col("hcp_full_name").isNull().alias("nameless"),
        col("role").isNull().alias("roleless"),
    )
    group_keys = ["saved_on", "curator"]
    new_files_df = deduplicate_stream(
        rows_df.select(*group_keys, "file_path"), [*group_keys, "file_path"]
    )
    totals_df = (
        union_all([rows_df.drop("file_path"), new_files_df])
        .groupBy(*group_keys)
        .agg(
            count("nameless").alias("row_count"),
            count("file_path").alias("file_count"),
            count_if("nameless").alias("nameless_rows"),
            count_if("roleless").alias("roleless_rows"),
        )
    )
    keyed_df = totals_df.withColumn(DAILY_INTAKE.key, fingerprint(*group_keys))
    return stream_config.upsert_into(keyed_df, store, DAILY_INTAKE)
