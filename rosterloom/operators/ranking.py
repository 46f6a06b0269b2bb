"""Rank rows within groups that may be too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from rosterloom.workspace import materialize


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based ``position`` within each group. Group keys must not be null.

    Equivalent to ``row_number`` over a window, but the sort is distributed across partitions and
    only each group's per-partition row counts go through a window function.
    """
    sorted_df = materialize(
        df.orderBy(*group_cols, *order_by).withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    cumulative_window = Window.partitionBy(*group_cols).orderBy("_part")
    offsets = (
        sorted_df.groupBy(*group_cols, "_part")
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            *group_cols,
            "_part",
            (F.sum("_rows").over(cumulative_window) - col("_last")).alias("_offset"),
        )
    )
    position = (col("_serial") + col("_offset")).alias("position")
    return sorted_df.join(offsets, [*group_cols, "_part"]).select(*df.columns, position)


def top_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their ``position``.

    Spark recognises this pattern and applies the limit within each task before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= top_n)
