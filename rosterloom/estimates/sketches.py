"""Approximate distinct counts, quantiles and frequent values using Spark's mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    when,
)

from rosterloom.functions import keys
from rosterloom.functions.text import parent_folder, normalize_text, null_if_empty
from rosterloom.plans.tables import has_event_data
from rosterloom.reports.facts import build_appearances, event_facts, roles

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard errors.
_HLL_LOG_REGISTERS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000

# Tracking this many values bounds the error of each count at 0.05% of the rows.
_MAX_TRACKED_VALUES = 6_000
_COUNT_ERROR = 0.0005


def estimate_folder_cardinalities(entries: DataFrame) -> DataFrame:
    """Count entries and estimate distinct people, events and institutions per folder.

    The row with a null ``folder`` is the grand total. Uses one scan and shuffles only sketches.
    """
    # HLL hashes its input, so pass the unhashed key text instead of the digest.
    key_columns = {
        "people": keys.key_text(*keys.person_key_parts().values()),
        "events": when(has_event_data(), keys.event_key(keys.key_text)),
        "institutions": keys.institution_key(keys.key_text),
    }
    folder = coalesce(parent_folder("file_path"), lit(""))
    folder_sketches = (
        entries.withColumns({"folder": folder, **key_columns})
        .groupBy("folder")
        .agg(count("*").alias("row_count"), *map(_distinct_sketch, key_columns))
    )
    total = folder_sketches.agg(
        lit(None).cast("string").alias("folder"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in key_columns),
    )
    estimates = {name: hll_sketch_estimate(name) for name in key_columns}
    return folder_sketches.unionByName(total).withColumns(estimates)


def build_sponsor_reach_sketches(
    memberships: DataFrame, events: DataFrame
) -> DataFrame:
    """Build a membership count and a storable HLL sketch of ``people`` per sponsor and year."""
    return (
        build_appearances(memberships, events, roles())
        .dropna(subset=["sponsor", "event_year"])
        .withColumnRenamed("source_id", "people")
        .groupBy("sponsor", "event_year")
        .agg(F.sum("roles").alias("membership_count"), _distinct_sketch("people"))
    )


def estimate_cumulative_reach(reach_sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct faculty per sponsor using only the sketches."""
    cumulative_window = Window.partitionBy("sponsor").orderBy("event_year")
    return reach_sketches.select(
        "sponsor",
        "event_year",
        "membership_count",
        hll_sketch_estimate("people").alias("year_people"),
        hll_sketch_estimate(hll_union_agg("people").over(cumulative_window)).alias(
            "people_to_date"
        ),
    )


def estimate_reach_between(
    reach_sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Merge sketches to estimate distinct faculty per sponsor over an inclusive year range."""
    sketches_in_range = reach_sketches.filter(
        col("event_year").between(first_year, last_year)
    )
    distinct_people = hll_sketch_estimate(hll_union_agg("people"))
    return sketches_in_range.groupBy("sponsor").agg(distinct_people.alias("people"))


def estimate_faculty_size_quantiles(
    memberships: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the approximate p50, p90 and p99 and the maximum of event faculty size per topic."""
    faculty_sizes = memberships.groupBy("member_of").agg(
        count_distinct("source_id").alias("size")
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    topic_stats = (
        event_facts(events)
        .join(faculty_sizes, "member_of", "left")
        .fillna({"size": 0})
        .groupBy("topic")
        .agg(
            count("*").alias("event_count"),
            percentile_approx(
                "size", list(percentiles.values()), _QUANTILE_ACCURACY
            ).alias("sizes"),
            F.max("size").alias("max_size"),
        )
    )
    quantile_columns = (
        col("sizes")[index].alias(name) for index, name in enumerate(percentiles)
    )
    return topic_stats.select("topic", "event_count", *quantile_columns, "max_size")


def find_frequent_values(
    raw: DataFrame, columns: list[str], share: float = 0.005
) -> DataFrame:
    """Find values that account for at least ``share`` of a column's non-empty values.

    Values are lowercased and stripped first. There are no false negatives, but a value below the
    threshold by less than the sketch's error bound may be included.
    """
    threshold = share - _COUNT_ERROR
    if threshold <= _COUNT_ERROR:
        raise ValueError(f"share must be above {2 * _COUNT_ERROR}")
    max_values = int(1 / threshold)
    top_k = call_function(
        "approx_top_k", "value", lit(max_values), lit(_MAX_TRACKED_VALUES)
    )
    return (
        raw.unpivot([], columns, "column_name", "value")
        .withColumn("value", null_if_empty(normalize_text("value")))
        .dropna()
        .groupBy("column_name")
        .agg(top_k.alias("top"), count("*").alias("filled_rows"))
        .select(
            "column_name",
            inline("top").alias("cell_value", "estimated_rows"),
            "filled_rows",
        )
        .filter(col("estimated_rows") >= threshold * col("filled_rows"))
    )


def _distinct_sketch(column: str) -> Column:
    return hll_sketch_agg(column, _HLL_LOG_REGISTERS).alias(column)
