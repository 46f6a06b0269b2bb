"""Salted joins for skewed data.

Adaptive query execution cannot split a skewed partition when the other side of the join comes
directly from an aggregate on the join key, which is the usual case here, and it does not account
for a key's output size. Hot keys are therefore counted first and then salted: their rows are
distributed over several slices (salt buckets), and the matching rows on the other side are
replicated to every slice. Without hot keys, a regular join is used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from rosterloom.workspace import cached, materialize, run_concurrently

# Keys with more rows than this are salted. The session setting overrides the default.
ROWS_PER_SLICE_SETTING = "spark.rosterloom.rowsPerSlice"
ROWS_PER_SLICE = 5_000

# Slices are this many times smaller in a many-to-many join, where output size dominates the cost.
_FAN_OUT_DIVISOR = 10

# Maximum number of hot keys to collect and broadcast. Larger sets are materialized and joined.
MAX_HOT_KEYS = 10_000

# This many digests make a hash table of about 30 MB.
MAX_BROADCAST_KEYS = 200_000

# Bloom filter size in 64-bit words: eight bits per key for a million keys.
_SIEVE_WORDS = 1 << 17


def rows_per_slice(spark: SparkSession) -> int:
    """Return the configured maximum number of rows per key for a single task."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(ROWS_PER_SLICE)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(key_count: int) -> bool:
    """Return whether ``key_count`` is within the broadcast limit."""
    return key_count <= MAX_BROADCAST_KEYS


def hint_hash_join(keys: DataFrame, most: int) -> DataFrame:
    """Hint ``keys`` (up to ``most`` rows) as the hash join build side to avoid sorting the other."""
    return keys.hint("broadcast" if fits_broadcast(most) else "shuffle_hash")


class HotKeys:
    """Detect and salt the keys that are too frequent in ``rows`` for a single task.

    The constructor eagerly scans the key columns of ``rows``, so pass a stored or materialized table.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Sequence[str],
        slice_rows: int | None = None,
        salt_column: str = "_salt",
    ) -> None:
        spark = rows.sparkSession
        slice_rows = slice_rows or rows_per_slice(spark)
        slice_count = least(
            ceil(col("count") / slice_rows), lit(8 * get_shuffle_partitions(spark))
        )
        hot_keys = (
            rows.groupBy(xxhash64(*on).alias("_key_hash"))
            .count()
            .filter(col("count") > slice_rows)
            .select("_key_hash", slice_count.cast("int").alias("_slices"))
        )
        top_keys = hot_keys.orderBy(desc("_slices")).limit(MAX_HOT_KEYS + 1).toArrow()
        self._on = list(on)
        self.salts = [salt_column] if top_keys.num_rows else []
        if top_keys.num_rows > MAX_HOT_KEYS:
            self._slices = materialize(hot_keys)
        elif top_keys.num_rows:
            self._slices = broadcast(spark.createDataFrame(top_keys))

    def spread(self, rows: DataFrame, hash_columns: Sequence[str] = ()) -> DataFrame:
        """Assign each row a salt by hashing ``hash_columns``, or all columns by default.

        Unlike a random salt, this is deterministic across task retries.
        """
        if not self.salts:
            return rows
        return self._salted(
            rows, pmod(xxhash64(*hash_columns or rows.columns), "_slices").cast("int")
        )

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        if not self.salts:
            return rows
        return self._salted(rows, explode(sequence(lit(0), col("_slices") - 1)))

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the salted equivalent of ``rows.join(other, on, how)`` for an inner or any left join."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would repeat the copied rows")
        joined = self.spread(rows, spread_by).join(
            self.copy(other), self._on + self.salts, how
        )
        return joined.drop(*self.salts)

    def cold(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not hot."""
        return self._filtered(rows, "left_anti") if self.salts else rows

    def hot(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is hot."""
        return self._filtered(rows, "left_semi") if self.salts else rows.limit(0)

    @contextmanager
    def pinned(self, rows: DataFrame) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Repartition and cache ``rows`` for repeated joins.

        Yields an inner join function that shuffles only the other side.
        """
        join_keys = self._on + self.salts
        with cached(self.spread(rows).repartition(*join_keys)) as partitioned:
            yield lambda other: partitioned.join(
                self.copy(other).hint("shuffle_hash"), join_keys
            )

    def _filtered(self, rows: DataFrame, how: str) -> DataFrame:
        matches_hot_key = xxhash64(*self._on) == col("_key_hash")
        return rows.join(self._slices, matches_hot_key, how)

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.withColumn("_key_hash", xxhash64(*self._on))
            .join(self._slices, "_key_hash", "left")
            .fillna({"_slices": 1})
            .select(*rows.columns, salt.alias(*self.salts))
        )


def lookup(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed ``rows`` to a lookup table with few rows per key. Reads ``rows`` twice."""
    return HotKeys(rows, on).join(rows, lookup_df, how)


def lookup_with_size_hint(
    rows: DataFrame,
    lookup_df: DataFrame,
    row_count: int,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast ``lookup_df`` to avoid a shuffle if its ``row_count`` allows, else use ``lookup``."""
    if fits_broadcast(row_count):
        return rows.join(broadcast(lookup_df), list(on), how)
    return lookup(rows, lookup_df, on, how)


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches without shuffling them.

    Broadcasts a Bloom filter of bounded size, so the false positive rate grows with ``lookup_df``.
    """
    word_index = pmod(xxhash64(*on), lit(_SIEVE_WORDS))
    one = lit(1).cast("bigint")
    hash_bits = (
        call_function("shiftleft", one, pmod(F.hash(lit(seed), *on), 64))
        for seed in range(3)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), hash_bits)
    bloom_filter = materialize(
        lookup_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return tuple(
        rows.join(broadcast(bloom_filter), might_match, how)
        for how in ("left_semi", "left_anti")
    )


def tiles(
    left: DataFrame, right: DataFrame, on: Sequence[str], slice_rows: int | None = None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a many-to-many join and return them with the salted join keys.

    Hot keys are sliced on both sides, so each pair of slices (a tile) can be joined by any task.
    Both inputs are read twice.
    """
    spark = left.sparkSession
    slice_rows = slice_rows or max(rows_per_slice(spark) // _FAN_OUT_DIVISOR, 1)
    sides = {"_left_salt": left, "_right_salt": right}
    left_hot_keys, right_hot_keys = run_concurrently(
        spark,
        lambda salt_column: HotKeys(sides[salt_column], on, slice_rows, salt_column),
        sides,
    )
    salts = left_hot_keys.salts + right_hot_keys.salts
    left = right_hot_keys.copy(left_hot_keys.spread(left))
    right = left_hot_keys.copy(right_hot_keys.spread(right))
    if salts:
        # An explicit partition count stops AQE from coalescing small tiles with large outputs.
        left = left.repartition(get_shuffle_partitions(spark), *on, *salts)
    return left, right, [*on, *salts]


def skew_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join that handles skew on either side. Reads both sides twice."""
    left, right, join_keys = tiles(left, right, on)
    salts = join_keys[len(on) :]
    return (left.hint("merge") if salts else left).join(right, join_keys).drop(*salts)


def with_group_aggregates(
    rows: DataFrame, on: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The grouping key must not be null.

    A window function would give the same result, but would sort a whole group in one task.
    """
    return lookup(rows, rows.groupBy(*on).agg(*aggregates), on)
