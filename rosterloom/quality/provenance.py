"""Key provenance: source file lineage and migration of keys that predate two cleaning rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    col,
    count,
    inline_outer,
    lit,
    replace,
    struct,
    when,
)

from rosterloom.functions.keys import person_key
from rosterloom.functions.text import strip
from rosterloom.operators.digests import pack, unpack
from rosterloom.operators.skew import HotKeys
from rosterloom.plans.staging import (
    DEFAULT_SETTINGS,
    Settings,
    roster_entries,
    stage_rows,
)
from rosterloom.plans.tables import with_row_keys
from rosterloom.schema import POSITION_COLUMNS
from rosterloom.workspace import materialize

_NUMERIC_CELLS = ("dedup_id", "year")


def build_row_lineage(entries: DataFrame) -> DataFrame:
    """Map each key of the nine tables to its source files, with a row count and first row per file.

    ``file_count`` is the number of files that produce the key. If it is 1, removing that file
    would drop the row.
    """
    key_columns = ["table_name", "row_key"]
    occurrences = (
        with_row_keys(entries, "keys")
        .select(*POSITION_COLUMNS, inline_outer(array_distinct("keys")))
        .dropna(subset="row_key")
    )
    occurrences = materialize(pack(occurrences, ["row_key"]))

    def aggregate_by_file(df: DataFrame) -> DataFrame:
        aggregates = [
            F.min("row_no").alias("first_row_no"),
            count("*").alias("row_count"),
        ]
        return df.groupBy(*key_columns, "file_path").agg(*aggregates)

    # Both counts share one shuffle, except for hot keys, which have too many rows for one task.
    hot_keys = HotKeys(occurrences, key_columns)
    file_count = count("*").over(Window.partitionBy(*key_columns))
    lineage = aggregate_by_file(
        hot_keys.cold(occurrences).repartition(*key_columns)
    ).withColumn("file_count", file_count)
    if hot_keys.salts:
        hot_lineage = materialize(aggregate_by_file(hot_keys.hot(occurrences)))
        file_counts = hot_lineage.groupBy(*key_columns).agg(
            count("*").alias("file_count")
        )
        lineage = lineage.unionByName(hot_keys.join(hot_lineage, file_counts))
    return unpack(lineage, ["row_key"])


def build_key_migration_map(
    raw_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Map each legacy key to the current key for the same row, where the two differ.

    Legacy keys kept the ".0" suffix of ``year`` and ``dedup_id``, and removed every "and" from a
    specialty with a leading or trailing one. ``row_count`` counts the staged rows that produce the
    pair, and ``is_merged`` flags new keys that more than one legacy key maps to.
    """
    staged = stage_rows(raw_rows).withColumn("as_typed", struct(*_NUMERIC_CELLS))
    with_new_keys = with_row_keys(roster_entries(staged, settings), "new")
    uncleaned = with_new_keys.withColumns(
        {name: col("as_typed")[name] for name in _NUMERIC_CELLS}
    )
    with_both_keys = with_row_keys(
        uncleaned.withColumn("source_id", person_key()),
        "old",
        _strip_conjunction_legacy,
    )
    key_pairs = (
        with_both_keys.select(inline_outer(array_distinct(arrays_zip("old", "new"))))
        .select("new.table_name", "old.row_key", "new.row_key")
        .toDF("table_name", "old_key", "new_key")
        .dropna()
        .groupBy("table_name", "old_key", "new_key")
        .agg(count("*").alias("row_count"))
    )
    # Each new key has only a few legacy variants, so the window partitions stay small.
    old_key_count = count("*").over(Window.partitionBy("table_name", "new_key"))
    return key_pairs.withColumn("is_merged", old_key_count > 1).filter(
        col("old_key") != col("new_key")
    )


def _strip_conjunction_legacy(item: Column) -> Column:
    has_dangling_and = item.startswith("and ") | item.endswith(" and")
    return when(has_dangling_and, strip(replace(item, lit("and")))).otherwise(item)
