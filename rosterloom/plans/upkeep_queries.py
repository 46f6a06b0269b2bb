"""Trial runs of store maintenance, each on a temporary target seeded from a data directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, lit, struct, when

from rosterloom.functions.times import utc_hour
from rosterloom.operators.digests import pack, unpack
from rosterloom.operators.rows import union_all
from rosterloom.plans import upkeep
from rosterloom.plans.delivery import TRIAL_RUN_TIME, create_trial_target
from rosterloom.plans.load import load_rows, read_or_quarantine_workbooks
from rosterloom.plans.staging import roster_entries
from rosterloom.plans.tables import build_tables
from rosterloom.quality.checksums import row_digest
from rosterloom.schema import AUDIT_COLUMNS, MEMBERSHIPS, PARENT_TABLES, TABLES
from rosterloom.sinks import compaction
from rosterloom.sinks.compaction import ChunkSizes
from rosterloom.sinks.journal import require_success
from rosterloom.sinks.parquet import ParquetStore
from rosterloom.sinks.parts import ROWS_PER_BUCKET
from rosterloom.sinks.store import build_key_listing
from rosterloom.sources.dataset import read_raw_rows, read_table, workbooks_path
from rosterloom.sources.workbooks import (
    UnpackedSheets,
    repartition_across_cores,
    read_files,
)
from rosterloom.workspace import materialize

_SHIFT_HOURS = 8


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored row's digest after three incremental loads and a resumed compaction.

    Each eight-hour shift of the day's workbooks is one load. The first compaction run stops after
    one chunk of memberships. The second resumes from the store directory alone and finishes.
    """
    target = create_trial_target(spark, data_dir)
    workbooks = read_table(spark, data_dir, "delivery_files")
    for shift in range(24 // _SHIFT_HOURS):
        shift_files = workbooks.filter(
            floor(utc_hour("modified_at") / _SHIFT_HOURS) == shift
        )
        raw = read_or_quarantine_workbooks(
            repartition_across_cores(shift_files.select("file_path", "file_bytes")),
            target,
        )
        require_success(
            load_rows(raw, target, run_time=TRIAL_RUN_TIME + timedelta(days=shift))
        )

    compaction.compact_store(target.store, PARENT_TABLES)
    # Size the buckets so that even a small membership table splits into at least two chunks.
    half_row_count = max(target.store.summary(MEMBERSHIPS).stored_rows // 2, 1)
    small_bucket_store = ParquetStore(
        spark, target.store.root, rows_per_bucket=min(half_row_count, ROWS_PER_BUCKET)
    )
    chunk_sizes = ChunkSizes(
        min(
            small_bucket_store.parts(MEMBERSHIPS).slots_for(half_row_count),
            ChunkSizes.buckets,
        )
    )
    compaction.compact_table(
        small_bucket_store, MEMBERSHIPS, chunk_sizes, piece_budget=1
    )

    store = ParquetStore(spark, target.store.root)
    upkeep.compact(store)
    tables_with_digests = {
        t: store.read(t).withColumn("row_digest", row_digest(t)) for t in TABLES
    }
    return build_key_listing(tables_with_digests, "row_digest", *AUDIT_COLUMNS)


def erase_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the people listed in the day's workbooks and return the outcome for each row.

    The delivery is loaded before the erasure, and the directory's other workbooks after it.
    Outcomes are derived from the store: a row missing from the final state is ``erased`` if it
    existed before the erasure, and ``withheld`` if only the later load produced it.
    """
    target = create_trial_target(spark, data_dir)
    require_success(
        load_rows(read_raw_rows(spark, data_dir), target, run_time=TRIAL_RUN_TIME)
    )
    existing_keys = target.store.inventory(lit("erased").alias("if_gone"))
    keys_before = materialize(pack(existing_keys, ["row_key"]))

    erasure_requests = UnpackedSheets.unpack(
        read_files(spark, workbooks_path(spark, data_dir, "delivery_files"))
    )
    upkeep.erase(target, roster_entries(erasure_requests.rows))

    incoming_rows = read_or_quarantine_workbooks(
        read_files(spark, workbooks_path(spark, data_dir)), target
    )
    require_success(
        load_rows(incoming_rows, target, run_time=TRIAL_RUN_TIME + timedelta(days=1))
    )
    incoming_tables = build_tables(roster_entries(incoming_rows))
    person_tables = {
        table: df
        for table, df in incoming_tables.items()
        if "source_id" in table.columns
    }
    incoming_keys = build_key_listing(person_tables, lit("withheld").alias("if_gone"))

    keys_after = target.store.inventory(struct(*AUDIT_COLUMNS).alias("stored"))
    outcome = when(count("stored") > 0, "kept").otherwise(F.min("if_gone"))
    outcomes = (
        union_all(
            [keys_before, pack(union_all([incoming_keys, keys_after]), ["row_key"])]
        )
        .groupBy("table_name", "row_key")
        .agg(
            outcome.alias("outcome"),
            *(F.max(f"stored.{n}").alias(n) for n in AUDIT_COLUMNS),
        )
    )
    return unpack(outcomes, ["row_key"])
