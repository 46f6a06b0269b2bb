"""Read and write Parquet directories bucketed by a key, so joins on that key avoid a shuffle.

Spark only tracks bucketing in its catalog, so each directory is temporarily registered as an
external table. Dropping an external table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from rosterloom import files

# Controls whether Spark treats special characters in a path, such as brackets, as glob syntax.
_GLOB_PATHS_OPTION = "__globPaths__"


def compute_bucket_id(key: str, buckets: int) -> Column:
    """Return the bucket ID that Spark assigns to each value of the key column."""
    return pmod(F.hash(key), lit(buckets))


def list_bucket_files(
    spark: SparkSession, path: str, bucket_ids: Iterable[int]
) -> list[str]:
    """List the files in the given buckets, using the bucket ID suffix Spark adds to file names."""
    return files.matching(
        spark, path, f"part-*_{_build_glob_pattern(f'{n:05}' for n in bucket_ids)}.*"
    )


def write_bucketed(
    rows: DataFrame, path: str, key: str, buckets: int, **options: str
) -> None:
    """Write a new bucketed directory. Each task writes one sorted file per non-empty bucket."""
    options |= {
        "path": files.qualify_path(rows.sparkSession, path),
        _GLOB_PATHS_OPTION: "false",
    }
    with _temporary_table_name(rows.sparkSession) as table_name:
        rows.write.bucketBy(buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", **options
        )


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema_ddl: str,
    key: str,
    buckets: int,
    subfolders: Sequence[str] = (),
) -> DataFrame:
    """Read a directory, or selected subfolders, written with the given key and bucket count."""
    location = files.qualify_path(spark, path)
    is_glob = "true" if subfolders else "false"
    if subfolders:
        location = f"{files.literal(location)}/{_build_glob_pattern(subfolders)}"
    location = location.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet OPTIONS ('{_GLOB_PATHS_OPTION}' '{is_glob}')"
            f" CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


def _build_glob_pattern(names: Iterable[str]) -> str:
    return "{" + ",".join(names) + "}"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"bucketed_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
