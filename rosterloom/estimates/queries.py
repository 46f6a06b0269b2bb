"""Approximate aggregation queries that run on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rosterloom.estimates import sketches
from rosterloom.plans.delivery import read_entries, read_memberships_and_events
from rosterloom.sources.dataset import read_raw_rows
from rosterloom.workspace import materialize


def approx_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of people, events and institutions per input folder."""
    return sketches.estimate_folder_cardinalities(read_entries(spark, data_dir))


def approx_sponsor_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize sketches per sponsor and year, then estimate yearly and cumulative reach."""
    reach_sketches = sketches.build_sponsor_reach_sketches(
        *read_memberships_and_events(spark, data_dir)
    )
    return sketches.estimate_cumulative_reach(materialize(reach_sketches))


def approx_faculty_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles and the maximum of event faculty size per topic."""
    return sketches.estimate_faculty_size_quantiles(
        *read_memberships_and_events(spark, data_dir)
    )


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent names, institutions, sponsors and events to detect placeholders and skew."""
    columns = ["hcp_full_name", "institution", "sponsor", "cme_name"]
    return sketches.find_frequent_values(read_raw_rows(spark, data_dir), columns)
