"""Store a corpus as binary files of token ids, with efficient random access to documents.

Documents are range-partitioned by id, and each task encodes and writes its own files in the
``seekable`` format. Every task attempt uses unique file names, and Spark commits a manifest that
lists only the files of successful attempts, so failed or retried tasks never affect readers.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from rosterloom import files
from rosterloom.llm import seekable, tasks, tokens
from rosterloom.llm.arrays import Ragged, concat_ranges, run_offsets
from rosterloom.operators.skew import hint_hash_join, get_shuffle_partitions
from rosterloom.workspace import materialize_with_metrics

_MANIFEST_SCHEMA = (
    "file string, rank long, first_doc_id long, last_doc_id long, n_tokens long"
)
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    frame_bytes: int = 1 << 17,
    file_tokens: int = 1 << 28,
    level: int = 3,
) -> None:
    """Write each ``text`` as token ids followed by ``end_id`` to a new folder, in ``doc_id`` order.

    A null or empty text produces only the end id, and a long text spans several frames. Rows with
    the same id, including exact duplicates, are all written, sorted by text. Rows with a null id
    cannot be looked up and are dropped. Other columns are ignored, and empty input produces an
    empty manifest. Token ids take two bytes if the vocabulary fits, and four otherwise.
    """
    spark = docs_df.sparkSession
    folder = files.qualify_path(spark, folder)
    definition = tokens.broadcast_tokenizer(spark, tokenizer_path)
    sorted_df = (
        tasks.select_id_and_text(docs_df)
        .dropna(subset="doc_id")
        .repartitionByRange(get_shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("rank", monotonically_increasing_id())
    )

    def encode_documents(
        batches: tasks.Batches,
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        for batch in batches:
            for chunk in map(batch.__getitem__, tasks.text_slices(batch["text"])):
                ids = tokens.encoder(definition.value).encode(chunk["text"], end_id)
                yield from zip(
                    chunk["rank"].to_pylist(), chunk["doc_id"].to_pylist(), ids
                )

    def write_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        documents = encode_documents(batches)
        for first_doc in documents:
            max_token_id = max(
                tokens.encoder(definition.value).vocabulary_size - 1, end_id
            )
            name = f"tokens-{first_doc[0]:016x}-{uuid.uuid4().hex}.zst"
            with tasks.create_file(folder, name) as stream:
                writer = seekable.Writer(
                    stream, 4 if max_token_id >> 16 else 2, frame_bytes, level
                )
                for _, doc_id, ids in chain([first_doc], documents):
                    writer.add(doc_id, ids)
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            yield tasks.as_columns([(name, *first_doc[:2], doc_id, writer.n_tokens)])

    tasks.map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids_df: DataFrame | None = None
) -> DataFrame:
    """Read all documents, or those whose ``doc_id`` is in ``doc_ids_df``, verifying checksums.

    Returns ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and ``ids``. Only
    frames with a requested document are fetched. Unknown, null and duplicate ids add no rows.
    """
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        files.literal(f"{folder}/manifest")
    )
    folder = files.qualify_path(spark, folder)
    files_df, metrics = materialize_with_metrics(
        _with_start_offsets(manifest_df), files=count("*")
    )

    def read_all(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from _read(folder, entry["file"], entry["start"])

    def read_requested(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for batch in batches:
            for low, high in pairwise(tasks.group_offsets(batch, ["start"]).tolist()):
                name, start = (
                    batch[column][low].as_py() for column in ("file", "start")
                )
                yield from _read(
                    folder, name, start, batch["doc_id"][low:high].to_numpy()
                )

    if doc_ids_df is None:
        partitioned_files_df = files_df.repartitionByRange(
            max(metrics["files"], 1), "start"
        )
        return tasks.map_partitions(partitioned_files_df, read_all, _DOCUMENTS_SCHEMA)
    requests_df = _join_file_ranges(doc_ids_df, files_df, metrics["files"])
    by_file_df = requests_df.repartition(get_shuffle_partitions(spark), "start")
    return tasks.map_partitions(
        by_file_df.sortWithinPartitions("start", "doc_id"),
        read_requested,
        _DOCUMENTS_SCHEMA,
    )


def _with_start_offsets(manifest_df: DataFrame) -> DataFrame:
    """Add each file's ``start`` offset. The unpartitioned window sees one row per write task."""
    # The upper bits of a monotonically increasing id hold the partition id.
    files_df = manifest_df.withColumn("task", shiftright("rank", 33))
    totals_df = files_df.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    task_offset = F.sum("total").over(Window.orderBy("task")) - col("total")
    local_offset = F.sum("n_tokens").over(
        Window.partitionBy("task").orderBy("rank")
    ) - col("n_tokens")
    return files_df.join(totals_df.withColumn("before", task_offset), "task").select(
        "file",
        "first_doc_id",
        "last_doc_id",
        (col("before") + local_offset).alias("start"),
    )


def _join_file_ranges(
    doc_ids_df: DataFrame, files_df: DataFrame, file_count: int
) -> DataFrame:
    """Join each ``doc_id`` to the ``file`` and ``start`` of every file whose id range contains it.

    The range join runs as an equi-join on the common bit prefix of a file's first and last id.
    Ranges do not overlap, so the prefixes distinguish files, and there are at most 64 lengths.
    """
    mask = expr("shiftleft(-2L, length(bin(first_doc_id ^ last_doc_id)) - 1)")
    keyed_df = files_df.withColumns(
        {"mask": mask, "bits": col("first_doc_id").bitwiseAND(mask)}
    )
    masks = [lit(row["mask"]) for row in keyed_df.select("mask").distinct().collect()]
    return (
        doc_ids_df.select(col("doc_id").cast("long"))
        .distinct()
        .withColumn("mask", explode(array(*masks).cast("array<long>")))
        .withColumn("bits", col("doc_id").bitwiseAND(col("mask")))
        .join(hint_hash_join(keyed_df, file_count), ["mask", "bits"])
        .filter(col("doc_id").between(col("first_doc_id"), col("last_doc_id")))
        .select("file", "start", "doc_id")
    )


def _read(
    folder: str, name: str, start: int, doc_ids: np.ndarray | None = None
) -> Iterator[tasks.Columns]:
    """Read all documents, or only the sorted ``doc_ids``, of the file at token offset ``start``."""
    with tasks.open_file(folder, name) as stream:
        reader = seekable.Reader(stream)
        positions = np.arange(len(reader.doc_ids))
        if doc_ids is not None:
            first = reader.doc_ids.searchsorted(doc_ids)
            positions = concat_ranges(
                first, reader.doc_ids.searchsorted(doc_ids, "right") - first
            )
        lengths = np.diff(reader.token_offsets)[positions]
        for low, high in pairwise(run_offsets(np.cumsum(lengths) // tasks.SLICE_BYTES)):
            chunk, chunk_lengths = positions[low:high], lengths[low:high]
            ids = Ragged.of_lengths(
                np.concatenate([*reader.documents(chunk)]), chunk_lengths
            )
            starts = start + reader.token_offsets[chunk]
            yield [reader.doc_ids[chunk], starts, chunk_lengths, ids.to_binary()]
