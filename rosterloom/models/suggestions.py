"""Recommend the new sponsors most likely to engage each faculty member.

Each person belongs to one group (``circle``) per past sponsor, plus a global group. Each group
ranks sponsors by the share of its members they have engaged, and its top sponsors become
candidates for each member. A candidate's score is the sum of those shares, weighted by the person's
event count with each group's sponsor. This avoids a cross join of people and sponsors, and the
sponsor pairs of a person with many sponsors are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
)

from rosterloom.operators.ranking import top_rows, with_row_number
from rosterloom.operators.skew import HotKeys, skew_join, lookup, get_shuffle_partitions
from rosterloom.reports.facts import build_appearances
from rosterloom.workspace import materialize

# The global group's key cannot collide with a sponsor name. Its low weight mainly breaks ties.
_GLOBAL_GROUP = ""
_GLOBAL_GROUP_WEIGHT = 0.01

# Smoothing pseudocount added to each group's size, so small groups do not get inflated shares.
_PRIOR_MEMBERS = 3


def suggest_sponsors(
    memberships: DataFrame, events: DataFrame, cutoff_year: int, top_n: int = 5
) -> DataFrame:
    """Return the top new sponsors for each person who taught before ``cutoff_year``.

    Scores use only events before the cutoff. ``came_true`` indicates whether the sponsor engaged
    the person in ``cutoff_year`` or later.
    """
    pair_keys = ["source_id", "sponsor"]
    engagements = materialize(
        build_appearances(memberships, events)
        .dropna(subset=["sponsor", "event_year"])
        .groupBy(*pair_keys)
        .agg(count_if(col("event_year") < cutoff_year).alias("past_events"))
    )
    scores = _score_sponsors(engagements.filter(col("past_events") > 0), top_n)
    candidates = scores.join(engagements, pair_keys, "left").filter(
        coalesce("past_events", lit(0)) == 0
    )
    return top_rows(
        candidates, ["source_id"], [desc("score"), "sponsor"], top_n
    ).select(
        "source_id",
        "position",
        "sponsor",
        col("past_events").isNotNull().alias("came_true"),
    )


def _score_sponsors(history: DataFrame, top_n: int) -> DataFrame:
    # Fetch extra candidates so that enough remain after excluding the person's past sponsors.
    candidate_limits = history.groupBy("source_id").agg(
        (count("*") + top_n).alias("nominees")
    )
    members = materialize(
        history.select("source_id", "sponsor", "past_events")
        .union(
            candidate_limits.select(
                "source_id", lit(_GLOBAL_GROUP), lit(_GLOBAL_GROUP_WEIGHT)
            )
        )
        .toDF("source_id", "circle", "weight")
        .join(candidate_limits, "source_id")
    )
    engaged_counts = (
        skew_join(history, members, ["source_id"])
        .filter(col("sponsor") != col("circle"))
        .groupBy("circle", "sponsor")
        .agg(count("*").alias("engaged"))
    )
    rankings = with_row_number(engaged_counts, ["circle"], [desc("engaged"), "sponsor"])
    group_sizes = members.groupBy("circle").agg(
        (count("*") + _PRIOR_MEMBERS).alias("size")
    )
    candidate_ranks = (
        lookup(members, group_sizes, ["circle"])
        .repartition(
            get_shuffle_partitions(history.sparkSession), "source_id", "circle"
        )
        .withColumn("position", explode(sequence(lit(1), "nominees")))
    )
    # Decimal sums are exact, so ties do not depend on row order.
    weighted_share = (col("weight") * col("engaged") / col("size")).cast(
        "decimal(28, 16)"
    )
    return (
        HotKeys(candidate_ranks, ["circle", "position"])
        .join(candidate_ranks, rankings)
        .groupBy("source_id", "sponsor")
        .agg(F.sum(weighted_share).alias("score"))
    )
