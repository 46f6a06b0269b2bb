"""Union batches of raw rows that were read with different schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rosterloom.operators.rows import normalize_text_columns, union_all
from rosterloom.schema import POSITION_COLUMNS, RAW_CELLS


def union_batches(
    batches: Mapping[str, DataFrame], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Union named batches under a common string schema, keeping every row.

    Columns are matched by name. Each batch is cast to strings before the union, so that a numeric
    type inferred for one batch cannot coerce the values of another.
    """
    columns = [*RAW_CELLS, *extra_columns]
    return union_all(
        normalize_text_columns(df, columns).select(
            lit(name).alias("batch"), *POSITION_COLUMNS, *columns
        )
        for name, df in batches.items()
    )
