"""Read and write the Parquet folders that back one table in the store.

Each row records the ``_write`` that produced it and a ``_state`` that is highest for the latest
version of its key, so any number of parts can be read in one scan and then deduplicated. Files are
sorted by key and have a Bloom filter on it, and large parts are bucketed by key. Point lookups
therefore read only a few pages of a few files, and a join on the key shuffles only the newer rows,
not the oldest part.
"""

from __future__ import annotations

import math
import posixpath
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from rosterloom import files
from rosterloom.operators.digests import get_id_columns, pack, unpack, unpacked
from rosterloom.operators.rows import union_all
from rosterloom.operators.skew import fits_broadcast, get_shuffle_partitions
from rosterloom.schema import ddl
from rosterloom.sinks.buckets import (
    list_bucket_files,
    compute_bucket_id,
    read_bucketed,
    write_bucketed,
)
from rosterloom.sinks.history import Part

ROWS_PER_BUCKET = 500_000

# The largest power of two that Spark accepts as the number of buckets in a folder.
MAX_BUCKETS = 65_536

# Maximum number of keys to push down as an IN filter, which lets Parquet skip row groups and pages.
MAX_LISTED_KEYS = 256

# Rows per Parquet page. Fewer rows are not worth skipping or writing to a separate file.
_PAGE_ROWS = 20_000

# Broadcast more than a page of keys only if the other side is at least this many times larger.
_MIN_BROADCAST_RATIO = 20

# Approximate limit on keys per task in a hash join, because hash tables cannot spill.
MAX_HASHED_KEYS = 500_000

# Writers and readers buffer a whole row group on the heap, outside Spark-managed memory.
ROW_GROUP_BYTES = 32 << 20

_BLOOM_FILTER_FPP = 0.001

_METADATA_COLUMNS = {"_outcome": "string", "_state": "bigint", "_write": "string"}


def is_own(folder: str) -> bool:
    """Return whether a part's folder was written by the store rather than imported in place."""
    return "/" not in folder


class Parts:
    """Manages the data folders under ``path`` for a table with primary key ``key``."""

    def __init__(
        self, spark: SparkSession, path: str, key: str, rows_per_bucket: int
    ) -> None:
        self._spark, self._path = spark, path
        self.key = key
        self.rows_per_bucket = rows_per_bucket
        self._written: dict[str, files.ManagedFolder] = {}

    def slots_for(self, rows: int) -> int:
        """Return the number of buckets needed for ``rows`` rows, rounded up to a power of two."""
        return 1 << (max(math.ceil(rows / self.rows_per_bucket), 1) - 1).bit_length()

    def path_of(self, folder: str) -> str:
        """Return the full path of one of a part's folders."""
        return f"{self._path}/{folder}" if is_own(folder) else folder

    def scan(self, columns: Mapping[str, str], paths: Collection[str]) -> DataFrame:
        """Read all row versions from the given files or folders."""
        schema = {**columns, **_METADATA_COLUMNS}
        if not paths:
            nulls = [
                f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in schema.items()
            ]
            return self._spark.range(0).selectExpr(*nulls).limit(0)
        return self._spark.read.schema(ddl(schema)).parquet(*map(files.literal, paths))

    def scan_parts(
        self, columns: Mapping[str, str], parts: Sequence[Part]
    ) -> DataFrame:
        """Read all row versions from the given parts. Bucketing is preserved for a single part."""
        if len(parts) == 1 and parts[0].buckets > 1:
            schema, (folders, _, buckets) = (
                ddl({**columns, **_METADATA_COLUMNS}),
                parts[0],
            )
            return read_bucketed(
                self._spark, self._path, schema, self.key, buckets, folders
            )
        return self.scan(
            columns, [self.path_of(name) for part in parts for name in part.folders]
        )

    def rows(self, columns: Mapping[str, str], parts: Sequence[Part]) -> DataFrame:
        """Read the latest version of each row."""
        base_df = self.scan_parts(columns, parts[:1])
        delta_parts = parts[1:]
        if not delta_parts:
            return base_df
        delta_df = self.scan_parts(columns, delta_parts)
        delta_count = sum(part.rows for part in delta_parts)
        delta_keys = hint_lookup_join(
            delta_df.select(self.key), delta_count, parts[0].rows
        )
        unchanged_df = base_df.join(delta_keys, self.key, "left_anti")
        return unchanged_df.unionByName(
            self.newest(delta_df) if len(delta_parts) > 1 else delta_df
        )

    def newest(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate to the latest version of each key. A key appears at most once per part."""
        row_number = F.row_number().over(
            Window.partitionBy(self.key).orderBy(desc("_state"))
        )
        return (
            versions_df.withColumn("_age", row_number).filter("_age = 1").drop("_age")
        )

    def find(
        self,
        columns: Mapping[str, str],
        parts: Sequence[Part],
        keys: DataFrame,
        key_count: int,
    ) -> DataFrame:
        """Look up the latest rows for at most ``key_count`` keys, pruning files where possible."""
        key_values, slots = self._locate(parts, keys, key_count)
        bucket_join_parts = [
            part for part in parts if slots is None and part.buckets > 1
        ]
        other_parts = [part for part in parts if part not in bucket_join_parts]

        scans = [
            (self.scan_parts(columns, [part]), part.rows) for part in bucket_join_parts
        ]
        other_df = self.scan(
            columns, [path for part in other_parts for path in self._files(part, slots)]
        )
        if key_values is not None:
            other_df = other_df.filter(col(self.key).isin(key_values))
        scans.append((other_df, sum(part.rows for part in other_parts)))
        versions_df = union_all(
            df.join(hint_lookup_join(keys, key_count, row_count), self.key, "left_semi")
            for df, row_count in scans
        )
        return self.newest(versions_df) if len(parts) > 1 else versions_df

    def find_all(self, columns: Mapping[str, str], parts: Sequence[Part]) -> DataFrame:
        """Return the same result as ``find`` for all keys, without a join.

        Bucketing is ignored, as it would limit a join with a much larger table to a few tasks.
        """
        versions_df = self.scan(
            columns, [path for part in parts for path in self._files(part, None)]
        )
        return self.newest(versions_df) if len(parts) > 1 else versions_df

    def place(self, rows: DataFrame, max_rows: int, buckets: int) -> DataFrame:
        """Repartition the rows into one partition per output file of ``write``.

        Even small inputs are shuffled. Coalescing instead would run all upstream joins in one
        task, which holds every hash table in memory until it finishes.
        """
        file_count = (
            buckets if buckets > 1 else max(math.ceil(max_rows / _PAGE_ROWS), 1)
        )
        id_columns = get_id_columns(rows)
        key = unpacked(self.key) if self.key in id_columns else self.key
        return unpack(pack(rows, id_columns).repartition(file_count, key), id_columns)

    def write(
        self,
        rows: DataFrame,
        columns: Iterable[str],
        label: str,
        max_rows: int,
        buckets: int,
        **metrics: Column,
    ) -> tuple[Part, dict]:
        """Write a new folder, collecting the row count and ``metrics`` during the write."""
        observation = Observation()
        metric_exprs = (
            expr.alias(name) for name, expr in {"rows": count("*"), **metrics}.items()
        )
        rows = rows.observe(observation, *metric_exprs).select(
            *columns, *_METADATA_COLUMNS
        )
        rows_per_file = min(math.ceil(max_rows / buckets), self.rows_per_bucket)
        options = {
            # Unlike Spark's default codec, zstd compresses hex digests to half their size.
            "compression": "zstd",
            "parquet.block.size": str(ROW_GROUP_BYTES),
            f"parquet.bloom.filter.enabled#{self.key}": "true",
            f"parquet.bloom.filter.expected.ndv#{self.key}": str(max(rows_per_file, 1)),
            f"parquet.bloom.filter.fpp#{self.key}": str(_BLOOM_FILTER_FPP),
        }
        with self.new_folder(label) as folder:
            if buckets > 1:
                write_bucketed(rows, folder.path, self.key, buckets, **options)
            else:
                rows.sortWithinPartitions(self.key).write.options(**options).parquet(
                    folder.path
                )
        metric_values = observation.get
        return Part((folder.name,), metric_values.pop("rows"), buckets), metric_values

    @contextmanager
    def new_folder(self, label: str) -> Iterator[files.ManagedFolder]:
        """Yield a new output folder, and delete it if the ``with`` block raises."""
        folder = files.ManagedFolder(self._spark, self._path, label)
        try:
            yield folder
        except Exception:
            folder.remove()
            raise
        self._written[folder.name] = folder

    def folders(self) -> list[str]:
        """List the names of all the table's managed folders, including unreferenced ones."""
        return list(
            map(posixpath.basename, files.matching(self._spark, self._path, "[0-9]*-*"))
        )

    def remove(self, folders: Iterable[str]) -> list[str]:
        """Delete the given folders that this instance wrote, and return the paths of the rest."""
        skipped_paths = []
        for name in folders:
            if folder := self._written.pop(name, None):
                folder.remove()
            else:
                skipped_paths.append(self.path_of(name))
        return skipped_paths

    def _locate(
        self, parts: Sequence[Part], keys: DataFrame, key_count: int
    ) -> tuple[list | None, set[int] | None]:
        """Return the key values for filter pushdown and their bucket slots for file pruning.

        Either is ``None`` if there are too many keys or too few stored rows to benefit from it.
        """
        slots = max((part.slots for part in parts), default=1)
        if slots == 1 and sum(part.rows for part in parts) <= _PAGE_ROWS:
            return None, None
        slot_expr = compute_bucket_id(self.key, slots)
        if key_count <= MAX_LISTED_KEYS:
            slot_by_key = dict(keys.select(self.key, slot_expr).collect())
            return list(slot_by_key), set(slot_by_key.values())
        if key_count < slots:
            return None, {
                slot for (slot,) in keys.select(slot_expr).distinct().collect()
            }
        return None, None

    def _files(self, part: Part, slots: Collection[int] | None) -> list[str]:
        """Return the part's paths for the given slots, or all its folders if ``slots`` is ``None``.

        The slots must come from a bucket layout at least as fine-grained as the part's own.
        """
        if slots is None:
            return list(map(self.path_of, part.folders))
        buckets_by_folder = defaultdict(set)
        for slot in slots:
            folder_index, bucket = divmod(slot % part.slots, part.buckets)
            buckets_by_folder[self.path_of(part.folders[folder_index])].add(bucket)
        if part.buckets == 1:
            return list(buckets_by_folder)
        return [
            path
            for entry in buckets_by_folder.items()
            for path in list_bucket_files(self._spark, *entry)
        ]


def hint_lookup_join(
    keys: DataFrame, key_count: int, other_row_count: int
) -> DataFrame:
    """Add a join strategy hint to at most ``key_count`` keys, based on the size of both sides.

    A broadcast goes through the driver and stays on every executor, for nine tables at a time, so
    it is used only when worth that cost. Large key sets that outnumber the other side, or that
    would overflow the per-partition hash tables, fall back to a sort-merge join, which can spill.
    """
    if fits_broadcast(key_count) and key_count <= max(
        _PAGE_ROWS, other_row_count // _MIN_BROADCAST_RATIO
    ):
        return keys.hint("broadcast")
    hash_join_limit = min(
        other_row_count, MAX_HASHED_KEYS * get_shuffle_partitions(keys.sparkSession)
    )
    # Without a hint, Spark would still broadcast anything below its auto-broadcast threshold.
    return keys.hint("shuffle_hash" if key_count <= hash_join_limit else "merge")
