"""Cluster institution name variants caused by typos and whitespace padding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from rosterloom.functions.keys import content_key, fingerprint
from rosterloom.functions.text import normalize_text
from rosterloom.operators.components import with_components
from rosterloom.operators.edit_distance import find_similar_pairs
from rosterloom.operators.skew import with_group_aggregates
from rosterloom.schema import LOCATION_COLUMNS
from rosterloom.workspace import materialize


def cluster_institutions(institutions: DataFrame, affiliations: DataFrame) -> DataFrame:
    """Map each institution to the canonical id and name of its cluster.

    Names at the same location are linked if their edit distance is at most two, ignoring case and
    padding. Clusters are the connected components; the member with the most people is canonical.
    """
    people_counts = affiliations.groupBy("affiliation_id").agg(
        count("*").alias("people")
    )
    variants = materialize(
        institutions.join(people_counts, "affiliation_id", "left").select(
            "affiliation_id",
            "affiliation",
            coalesce("people", lit(0)).alias("people"),
            fingerprint(*LOCATION_COLUMNS).alias("place"),
            normalize_text("affiliation").alias("name"),
        )
    ).withColumn("spelling", content_key("place", "name"))
    edges = find_similar_pairs(variants, "name", block="place").select(
        content_key("block", "text_a"), content_key("block", "text_b")
    )
    clustered = materialize(
        with_components(variants, "spelling", edges).drop("spelling", "place", "name")
    )
    canonical = F.min(struct(-col("people"), "affiliation_id", "affiliation"))
    return with_group_aggregates(
        clustered,
        ["component"],
        canonical.affiliation_id.alias("canonical_id"),
        canonical.affiliation.alias("canonical_name"),
        count("*").alias("cluster_size"),
    ).drop("component", "people")
