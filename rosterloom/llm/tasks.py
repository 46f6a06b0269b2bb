"""Helpers for running NumPy and Arrow code in Spark tasks on batches of bounded size.

A task function returns its result as a list of columns, in the order of its declared output
schema. Each column may be any value that Arrow can convert to an array.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterloom import files
from rosterloom.llm.arrays import run_offsets
from rosterloom.sources.folders import resolve_filesystem
from rosterloom.workspace import get_shared_folder

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[object]
Item = TypeVar("Item")

# Vectorised text processing needs about 20 times its input size in working memory.
SLICE_BYTES = 1 << 21

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and set a small Arrow batch size unless one is configured.

    With Spark's 64 MB default, several copies of a batch are held off-heap and in the Python worker.
    """
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Send the library's source to executors once per session, so it need not be installed."""
    package_dir = Path(__file__).parent.parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in package_dir.rglob("*.py"):
            entry = zipfile.ZipInfo(path.relative_to(package_dir.parent).as_posix())
            archive.writestr(entry, path.read_bytes())
    # Executors that start later also fetch the archive, so it must outlive every scratch scope.
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    files.write_bytes(spark, folder.path, f"{folder.name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{folder.name}.zip")


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs_df.select(col("doc_id").cast("long"), col("text").cast("string"))


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to an iterator over each partition's non-empty Arrow batches."""
    prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # The worker is reused and may sit idle while other stages need all of the executor's memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to batches of whole rows, each with about ``SLICE_BYTES`` of ``text``."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield from (
                func(batch[row_slice]) for row_slice in text_slices(batch["text"])
            )

    return map_partitions(df, process_partition, schema)


def text_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of about ``SLICE_BYTES``, never splitting an individual text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    offsets = run_offsets((np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES)
    return [slice(start, end) for start, end in pairwise(offsets.tolist())]


def rebatch_by_group(batches: Batches, keys: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by numeric ``keys`` so that no group spans two batches."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = int(group_offsets(batch, keys)[-2])
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the row count."""
    return run_offsets(*(batch[key].to_numpy() for key in keys))


def batch_by_size(
    items: Iterable[Item], get_size: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Yield batches of consecutive items with a total size of about ``SLICE_BYTES``."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += get_size(item)
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def as_columns(records: Sequence[Sequence[object]]) -> Columns:
    """Transpose one or more rows into columns."""
    return [list(column) for column in zip(*records)]


def create_file(folder: str, name: str) -> pa.NativeFile:
    """Open a new file for writing. ``folder`` must come from ``files.qualify_path``."""
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(f"{path}/{name}", compression=None)


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random access. ``folder`` must come from ``files.qualify_path``."""
    filesystem, path = resolve_filesystem(folder)
    return filesystem.open_input_file(f"{path}/{name}")


def rename_file(folder: str, name: str, new_name: str) -> None:
    """Rename a file written by this task to its final name."""
    filesystem, path = resolve_filesystem(folder)
    filesystem.move(f"{path}/{name}", f"{path}/{new_name}")
