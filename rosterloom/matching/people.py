"""Deterministic and fuzzy matching of person ids that may refer to the same professional."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from rosterloom.functions.text import sort_and_join, normalize_text
from rosterloom.functions.validity import valid_npi
from rosterloom.operators.components import link_by_shared_token, with_components
from rosterloom.operators.digests import pack, unpack
from rosterloom.operators.edit_distance import find_similar_pairs
from rosterloom.operators.rows import union_all
from rosterloom.operators.skew import skew_join, with_group_aggregates
from rosterloom.reports.institutions import workplaces
from rosterloom.schema import NAME_PARTS
from rosterloom.workspace import materialize, materialize_all


def cross_source_people(
    profiles: DataFrame, stored_profiles: DataFrame, source_name: str
) -> DataFrame:
    """Find people in a delivery from ``source_name`` who are already stored from other sources."""
    is_other_source = col("source") != source_name
    source_summary = stored_profiles.groupBy("source_id").agg(
        sort_and_join(collect_set(when(is_other_source, col("source")))).alias(
            "other_sources"
        ),
        F.min(when(is_other_source, col("created_at"))).alias("known_since"),
        bool_or(col("source").eqNullSafe(source_name)).alias("already_loaded"),
    )
    names = profiles.select("source_id", "hcp_first_name", "hcp_last_name")
    return names.join(source_summary.dropna(subset="other_sources"), "source_id")


def build_identity_links(entries: DataFrame) -> DataFrame:
    """Link ids that share a valid NPI, or both a last name and an email address.

    An email address alone is not enough, because colleagues share mailboxes.
    """
    email_key = when(
        (col("hcp_last_name") != "") & col("contact").contains("@"),
        concat_ws(":", "hcp_last_name", normalize_text("contact")),
    )
    identifiers = entries.select(
        "source_id", "npi", email_key.alias("mailbox")
    ).distinct()
    tokens = identifiers.withColumn(
        "token", explode(array(valid_npi("npi"), "mailbox"))
    )
    return link_by_shared_token(tokens, "source_id", "token")


def person_clusters(entries: DataFrame) -> DataFrame:
    """Cluster person ids by identity links, adding each cluster's smallest id and size."""
    person_ids = materialize(entries.select("source_id").distinct())
    clustered = materialize(
        with_components(person_ids, "source_id", build_identity_links(entries))
    )
    aggregates = [
        F.min("source_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
    ]
    return with_group_aggregates(clustered, ["component"], *aggregates).drop(
        "component"
    )


def find_similar_name_pairs(profiles: DataFrame, affiliations: DataFrame) -> DataFrame:
    """Find all pairs of person ids whose names are identical or within an edit distance of two.

    Names are deduplicated before comparison. Each person's institutions are hashed into a 64-bit
    mask (``marks``), and only pairs with overlapping masks are joined to their institutions.
    """
    full_name = concat_ws(" ", *NAME_PARTS)
    person_names = profiles.select("source_id", full_name.alias("name")).filter(
        col("name") != ""
    )
    person_names, person_institutions = materialize_all(
        pack(person_names, ["source_id"]),
        pack(workplaces(affiliations), ["source_id", "affiliation_id"]),
    )
    affiliation_stats = person_institutions.groupBy("source_id").agg(
        count("*").alias("workplaces"),
        bit_or(expr("shiftleft(1L, pmod(hash(affiliation_id), 64))")).alias("marks"),
    )
    duplicate_names = person_names.groupBy("name").count().filter(col("count") > 1)
    name_pairs, people = materialize_all(
        find_similar_pairs(person_names, "name", block=lit(0))
        .drop("block")
        .union(duplicate_names.select("name", "name", lit(0)))
        .toDF("name", "other_name", "distance"),
        person_names.join(affiliation_stats, "source_id", "left")
        .fillna(0)
        .select(
            "name", struct("source_id", "name", "workplaces", "marks").alias("one")
        ),
    )
    left_matches = materialize(skew_join(people, name_pairs, ["name"]).drop("name"))
    person_a = least("one", "other")
    person_b = greatest("one", "other")
    pairs = materialize(
        skew_join(left_matches, people.toDF("other_name", "other"), ["other_name"])
        .filter((col("distance") > 0) | (col("one") < col("other")))
        .select(
            person_a["source_id"].alias("source_id_a"),
            person_b["source_id"].alias("source_id_b"),
            person_a["name"].alias("name_a"),
            person_b["name"].alias("name_b"),
            "distance",
            (person_a["workplaces"] <= person_b["workplaces"]).alias("a_has_fewer"),
            (person_a["marks"].bitwiseAND(person_b["marks"]) != 0).alias("may_share"),
        )
    )
    id_cols = ["source_id_a", "source_id_b"]
    candidates = pairs.filter("may_share")
    confirmed = _filter_by_shared_institution(
        candidates, person_institutions
    ).withColumn("same_institution", lit(True))
    flagged = union_all(
        [candidates.join(confirmed, id_cols, "left"), pairs.filter("NOT may_share")]
    )
    return unpack(flagged.drop("a_has_fewer", "may_share"), id_cols).fillna(
        {"same_institution": False}
    )


def _filter_by_shared_institution(
    pairs: DataFrame, person_institutions: DataFrame
) -> DataFrame:
    """Return pairs that share an institution, probing from the person with fewer institutions."""
    id_a = col("source_id_a")
    id_b = col("source_id_b")
    probe_from_a = col("a_has_fewer")
    probes = pairs.select(
        when(probe_from_a, id_a).otherwise(id_b).alias("source_id"),
        when(probe_from_a, id_b).otherwise(id_a).alias("partner"),
    )
    matches = skew_join(probes, person_institutions, ["source_id"]).join(
        person_institutions.withColumnRenamed("source_id", "partner"),
        ["partner", "affiliation_id"],
        "left_semi",
    )
    return matches.select(
        least("source_id", "partner").alias("source_id_a"),
        greatest("source_id", "partner").alias("source_id_b"),
    ).distinct()
