"""Streaming readers for files that arrive in a folder."""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rosterloom import files
from rosterloom.schema import RAW_SCHEMA
from rosterloom.sources import folder_source, folders

# Pickle these modules by value so that Spark's Python workers do not need this package installed.
cloudpickle.register_pickle_by_value(folders)
cloudpickle.register_pickle_by_value(folder_source)


def watch_folder(spark: SparkSession, folder: str, log_dir: str) -> DataFrame:
    """Stream the ``file_path`` of each file that arrives directly in ``folder``.

    Files are picked up regardless of name or modification time. ``log_dir`` must be kept as long
    as the stream's checkpoint. A file is emitted again only if ``requeue_files`` requeues it, or if
    it is removed and later reappears.
    """
    spark.dataSource.register(folder_source.FolderDataSource)
    options = {
        "folder": files.qualify_path(spark, folder),
        "log": files.qualify_path(spark, log_dir),
    }
    return (
        spark.readStream.format(folder_source.FolderDataSource.name())
        .options(**options)
        .load()
    )


def requeue_files(files_df: DataFrame, log_dir: str, delay: timedelta) -> None:
    """Requeue each ``file_path`` so a watched folder's stream emits it again after ``delay``."""
    file_names = (name for (name,) in files_df.select("file_path").toLocalIterator())
    retry_log = folder_source.get_retry_log(
        files.qualify_path(files_df.sparkSession, log_dir)
    )
    retry_log.append(file_names, due=time.time() + delay.total_seconds())


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of modification time."""
    # By default, Spark ignores files more than a week older than the newest one.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_row_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw rows from the Parquet files that arrive in ``folder``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(RAW_SCHEMA)
        .parquet(files.literal(folder))
    )
