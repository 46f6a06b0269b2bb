"""Reports on sponsors and on the relationships that faculty disclose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    array_repeat,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    flatten,
    get,
    grouping,
    inline,
    lit,
    lower,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from rosterloom.functions.text import strip
from rosterloom.functions.validity import parse_year
from rosterloom.operators.rows import union_all
from rosterloom.operators.skew import HotKeys, lookup
from rosterloom.operators.substrings import find_terms_in_texts
from rosterloom.plans.staging import deduplicate_entries
from rosterloom.reports.facts import (
    build_appearances,
    roles,
    build_participation_and_event_facts,
)
from rosterloom.workspace import materialize_all


def roll_up_sponsor_activity(memberships: DataFrame, events: DataFrame) -> DataFrame:
    """Count events, memberships and distinct people by sponsor and year, by sponsor and overall."""
    participation, facts = build_participation_and_event_facts(
        memberships, events, roles()
    )
    activity = union_all(
        [
            facts.withColumn("events", lit(1)),
            lookup(participation, facts, ["member_of"]),
            # A rollup of empty input has no grand total; this zero-count row guarantees one.
            events.sparkSession.range(1).select(lit(0).alias("events")),
        ]
    )
    level = (
        when(grouping("sponsor") == 1, "total")
        .when(grouping("event_year") == 1, "sponsor")
        .otherwise("sponsor_year")
    )
    totals = activity.rollup("sponsor", "event_year").agg(
        level.alias("level"),
        F.sum("events").alias("event_count"),
        coalesce(F.sum("roles"), lit(0)).alias("membership_count"),
        count_distinct("source_id").alias("people_count"),
    )
    return totals.filter((col("event_count") > 0) | (col("level") == "total")).select(
        "level",
        "sponsor",
        "event_year",
        "event_count",
        "membership_count",
        "people_count",
    )


def parse_disclosure(disclosure: Column | str) -> Column:
    """Parse a disclosure such as "Consultant: A, B; Stock: C" into distinct relationships.

    Returns an array of structs with lowercase ``relationship`` and ``company`` fields.
    """

    def parse_clause(clause: Column) -> Column:
        relationship, company_list = (
            get(split(clause, ":", 2), index) for index in (0, 1)
        )
        companies = array_remove(transform(split(company_list, ","), strip), "")
        relationships = array_repeat(strip(relationship), size(companies))
        pairs = zip_with(
            relationships,
            companies,
            lambda kind, company: concat_ws(":", kind, company),
        )
        return when(strip(relationship) != "", pairs)

    def parse_pair(pair: Column) -> Column:
        parts = split(pair, ":", 2)
        return struct(parts[0].alias("relationship"), parts[1].alias("company"))

    # Deduplicate before converting to structs: Spark hashes strings but compares structs pairwise.
    clauses = transform(split(lower(disclosure), ";"), parse_clause)
    return transform(array_distinct(flatten(array_compact(clauses))), parse_pair)


def aggregate_disclosure_relationships(entries: DataFrame) -> DataFrame:
    """Return each person's disclosed relationships with their row count and first and last year."""
    disclosures = deduplicate_entries(
        entries.filter(col("cme_disclosure").contains(":")),
        ["source_id", "cme_disclosure", parse_year("year").alias("event_year")],
    )
    return (
        disclosures.select(
            "source_id", "event_year", inline(parse_disclosure("cme_disclosure"))
        )
        .groupBy("source_id", "relationship", "company")
        .agg(
            count("*").alias("row_count"),
            F.min("event_year").alias("first_year"),
            F.max("event_year").alias("last_year"),
        )
    )


def find_sponsor_conflicts(
    memberships: DataFrame, events: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return each sponsor's share of a person's events and whether their disclosures mention it."""
    sponsor_counts, disclosures = materialize_all(
        build_appearances(memberships, events)
        .dropna(subset="sponsor")
        .groupBy("source_id", "sponsor")
        .agg(count("*").alias("event_count")),
        entries.filter(strip("cme_disclosure") != "")
        .select("source_id", lower("cme_disclosure").alias("disclosure"))
        .distinct(),
    )
    disclosed_sponsors = find_terms_in_texts(
        sponsor_counts.select("source_id", "sponsor"), disclosures
    )
    person_stats = (
        union_all(
            [
                sponsor_counts,
                disclosures.select("source_id", lit(True).alias("discloses")),
            ]
        )
        .groupBy("source_id")
        .agg(
            F.sum("event_count").alias("all_events"),
            bool_or("discloses").alias("discloses"),
        )
    )
    flagged_counts = sponsor_counts.join(
        disclosed_sponsors.withColumn("is_named", lit(True)),
        ["source_id", "sponsor"],
        "left",
    )
    status = (
        when(col("is_named"), "names_sponsor")
        .when(col("discloses"), "silent")
        .otherwise("no_disclosure")
    )
    return (
        HotKeys(sponsor_counts, ["source_id"])
        .join(flagged_counts, person_stats)
        .select(
            "source_id",
            "sponsor",
            "event_count",
            (col("event_count") / col("all_events")).alias("event_share"),
            status.alias("disclosure_status"),
        )
    )
