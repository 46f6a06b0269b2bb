"""Stream records to and from standard ``.warc.gz`` files for exchange with other tools."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rosterloom import files
from rosterloom.llm import tasks
from rosterloom.llm.warc import RECORD_END


def write_warc_files(records: DataFrame, output_dir: str) -> None:
    """Write one file per partition to a new directory, with one gzip member per ``record``.

    Each file is written under a temporary name and renamed once complete, so tasks can safely fail
    or be retried. Null records are skipped.
    """
    spark = records.sparkSession
    if files.matching(spark, output_dir, "*"):
        raise FileExistsError(f"{output_dir} is not empty")
    output_dir = files.qualify_path(spark, output_dir)

    def write_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        temp_name = f".{uuid.uuid4().hex}"
        final_name = f"{TaskContext.get().partitionId():06}.warc.gz"
        with tasks.create_file(output_dir, temp_name) as stream:
            for batch in batches:
                for record in batch["record"].drop_null():
                    stream.write(
                        gzip.compress(record.as_py(), compresslevel=6, mtime=0)
                    )
        tasks.rename_file(output_dir, temp_name, final_name)
        yield [[final_name]]

    written_files = tasks.map_partitions(
        records.select("record"), write_partition, "file string"
    )
    written_files.write.format("noop").mode("append").save()


def read_warc_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream each ``record`` from a directory's ``.warc.gz`` files without loading whole files."""

    def read_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with tasks.open_file(*path.rsplit("/", 1)) as stream, gzip.open(
                stream
            ) as decompressed:
                while records := _read_record_batch(decompressed):
                    yield [records]

    file_listing = spark.read.load(
        files.literal(input_dir), "binaryFile", pathGlobFilter="*.warc.gz"
    )
    return tasks.map_partitions(
        file_listing.select("path"), read_partition, "record binary"
    )


def _read_record_batch(stream: BinaryIO) -> list[bytes]:
    records = []
    end_offset = stream.tell() + tasks.SLICE_BYTES
    while stream.tell() < end_offset and (header := stream.readline()):
        block_size = 0
        while (line := stream.readline()).strip():
            name, _, value = line.partition(b":")
            if name.lower() == b"content-length":
                block_size = int(value)
            header += line
        records.append(header + line + stream.read(block_size + len(RECORD_END)))
    return records
