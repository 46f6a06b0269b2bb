"""Detect duplicate events that were assigned different keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count, lit, lower, struct

from rosterloom.functions.text import remove_white_space
from rosterloom.operators.skew import with_group_aggregates
from rosterloom.workspace import materialize


def duplicate_events(events: DataFrame, memberships: DataFrame) -> DataFrame:
    """Find events that differ only in whitespace or topic, and select a survivor for each group.

    The survivor is the event with the most memberships, with ties broken by the smallest key.
    """
    sponsor, name, year = (
        remove_white_space(coalesce(value, lit("")))
        for value in (col("sponsor"), lower("cme_name"), col("year").cast("string"))
    )
    membership_counts = memberships.groupBy(
        col("member_of").alias("transaction_id")
    ).agg(count("*").alias("membership_count"))
    candidates = materialize(
        events.filter(name != "")
        .select(
            "transaction_id",
            "cme_name",
            concat_ws(" ", name, sponsor, year).alias("gist"),
        )
        .join(membership_counts, "transaction_id", "left")
        .fillna(0)
    )
    survivor_id = F.min(
        struct(-col("membership_count"), "transaction_id")
    ).transaction_id
    grouped = with_group_aggregates(
        candidates,
        ["gist"],
        survivor_id.alias("survivor_id"),
        count("*").alias("group_size"),
    )
    return grouped.filter(col("group_size") > 1).drop("gist")
