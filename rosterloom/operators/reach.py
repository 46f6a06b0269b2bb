"""Exact counts of the distinct items that each group reaches through its members."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    lit,
)

from rosterloom.operators.skew import (
    skew_join,
    lookup,
    rows_per_slice,
    with_group_aggregates,
)
from rosterloom.workspace import materialize, materialize_all

# Each hub takes one bit of a signed 64-bit mask. Members beyond this limit use the regular join.
_MAX_HUBS = 63

# A member is a hub when joining its groups to its items would produce more than this many slices.
_HUB_SLICES = 200


def count_reachable_items(members: DataFrame, items: DataFrame) -> DataFrame:
    """Count the distinct items ``reached`` by each ``group``, omitting groups that reach none.

    ``members`` has the columns (group, member) and ``items`` has the columns (member, item).
    Both are read more than once.

    Hubs (members with very many groups and items) would make the join quadratic, so they are
    excluded from it. Instead, groups and items are bucketed by a bitmask of their hubs, and each
    group mask sums the item counts of the item masks that it overlaps.
    """
    members, items = members.toDF("group", "member"), items.toDF("member", "item")
    hubs = _hubs(members, items)
    if hubs is None:
        return _count_items(skew_join(items, members, ["member"]))

    members, items = materialize_all(
        _with_hub_mask(members, hubs, "group"), _with_hub_mask(items, hubs, "item")
    )
    non_hub_dfs = [df.filter(col("bit") == 0).drop("bit") for df in (items, members)]
    no_shared_hub = col("group_hubs").bitwiseAND(col("item_hubs")) == 0
    direct_counts = _count_items(
        skew_join(*non_hub_dfs, ["member"]).filter(no_shared_hub)
    )
    partial_counts = direct_counts.unionByName(_count_through_hubs(members, items))
    return partial_counts.groupBy("group").agg(F.sum("reached").alias("reached"))


def _count_items(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("group").agg(count_distinct("item").alias("reached"))


def _hubs(members: DataFrame, items: DataFrame) -> DataFrame | None:
    spark = members.sparkSession
    group_counts = members.groupBy("member").agg(count("*").alias("groups"))
    item_counts = items.groupBy("member").agg(count("*").alias("items"))
    pair_count = col("groups").cast("double") * col("items")
    top_members = (
        group_counts.join(item_counts, "member")
        .filter(pair_count > _HUB_SLICES * rows_per_slice(spark))
        .orderBy(pair_count.desc())
        .limit(_MAX_HUBS)
        .select("member")
        .toArrow()
    )
    if not top_members.num_rows:
        return None
    bits = pa.array([1 << index for index in range(top_members.num_rows)], pa.int64())
    return spark.createDataFrame(top_members.append_column("bit", bits))


def _with_hub_mask(df: DataFrame, hubs: DataFrame, key_column: str) -> DataFrame:
    with_bits = df.join(broadcast(hubs), "member", "left").fillna({"bit": 0})
    return with_group_aggregates(
        with_bits, [key_column], bit_or("bit").alias(f"{key_column}_hubs")
    )


def _count_through_hubs(members: DataFrame, items: DataFrame) -> DataFrame:
    def explode_mask(df: DataFrame, mask_column: str) -> DataFrame:
        bits = explode(lit([1 << index for index in range(_MAX_HUBS)]))
        return df.withColumn("bit", bits).filter(
            col(mask_column).bitwiseAND(col("bit")) != 0
        )

    is_hub = col("bit") != 0
    groups = materialize(
        members.filter(is_hub).select("group", "group_hubs").distinct()
    )
    item_counts = materialize(
        items.filter(is_hub)
        .groupBy("item_hubs")
        .agg(count_distinct("item").alias("items"))
    )
    group_masks = groups.select("group_hubs").distinct()
    mask_pairs = skew_join(
        explode_mask(item_counts, "item_hubs"),
        explode_mask(group_masks, "group_hubs"),
        ["bit"],
    )
    # Two masks match once per shared hub. Keep only the lowest shared bit to avoid double counting.
    shared_hubs = col("group_hubs").bitwiseAND(col("item_hubs"))
    totals = (
        mask_pairs.filter(shared_hubs.bitwiseAND(col("bit") - 1) == 0)
        .groupBy("group_hubs")
        .agg(F.sum("items").alias("reached"))
    )
    return lookup(groups, totals, ["group_hubs"]).select("group", "reached")
