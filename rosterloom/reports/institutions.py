"""Reports on institutions and regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    struct,
)

from rosterloom.operators.reach import count_reachable_items
from rosterloom.operators.rows import union_all
from rosterloom.operators.skew import skew_join, lookup
from rosterloom.workspace import materialize, materialize_all


def workplaces(affiliations: DataFrame) -> DataFrame:
    """Return the ``affiliation_id`` and ``source_id`` pairs in which neither is null."""
    return affiliations.select("affiliation_id", "source_id").dropna()


def institution_ranking(
    institutions: DataFrame, affiliations: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Count each institution's people and distinct events, and rank it by events in its country."""
    staff, participation = materialize_all(
        workplaces(affiliations),
        memberships.select("source_id", "member_of").distinct(),
    )
    people_counts = staff.groupBy("affiliation_id").agg(
        count("*").alias("people_count")
    )
    event_counts = count_reachable_items(staff, participation).toDF(
        "affiliation_id", "event_count"
    )
    institution_columns = ["affiliation_id", "affiliation", "city", "country"]
    institution_stats = materialize(
        institutions.select(*institution_columns)
        .join(people_counts, "affiliation_id", "left")
        .join(event_counts, "affiliation_id", "left")
        .fillna(0)
    ).withColumn("standing", struct("country", "event_count"))
    # Rank each country's distinct event counts, not its institutions, to keep the window small.
    higher_counts_window = (
        Window.partitionBy("standing.country")
        .orderBy(desc("standing.event_count"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("count").over(higher_counts_window), lit(0)) + 1
    ranks = (
        institution_stats.groupBy("standing")
        .count()
        .select("standing", rank.alias("country_rank"))
    )
    return lookup(institution_stats, ranks, ["standing"]).drop("standing")


def specialty_coverage(
    specializations: DataFrame, affiliations: DataFrame, institutions: DataFrame
) -> DataFrame:
    """Count people and institutions by specialty, country and state."""
    regions = institutions.select(
        "affiliation_id", struct("country", "state").alias("region")
    )
    person_regions = lookup(
        *materialize_all(workplaces(affiliations), regions), ["affiliation_id"]
    )
    specialties = specializations.select("source_id", "specialization")
    # Null means "any". Each person gets a null-institution row per region and one null-specialty
    # row, so a single aggregation produces both the people counts and the region totals.
    person_regions = union_all(
        [person_regions, person_regions.select("source_id", "region").distinct()]
    )
    specialties = union_all([specialties, specialties.select("source_id").distinct()])
    counts = materialize(
        skew_join(*materialize_all(person_regions, specialties), ["source_id"])
        .groupBy("region", "specialization")
        .agg(
            count_if(col("affiliation_id").isNull()).alias("people_count"),
            count_distinct("affiliation_id").alias("institution_count"),
        )
    )
    is_total = col("specialization").isNull()
    region_totals = counts.filter(is_total).select(
        "region", col("people_count").alias("region_people")
    )
    return lookup(counts.filter(~is_total), region_totals, ["region"]).select(
        "region.*",
        "specialization",
        "people_count",
        "institution_count",
        (col("people_count") / col("region_people")).alias("region_share"),
    )
