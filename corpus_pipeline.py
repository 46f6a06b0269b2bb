"""Five-stage pipeline that turns raw documents into packed training sequences.

``run`` returns the sequence assignment for every piece of every retained document.
``write_sequences`` writes the assembled sequences, including their token ids.

Each stage takes a session, the documents retained by the previous stage, and the data directory.
All stages except the last preserve the input columns. Each result is materialized to Parquet, so
losing an executor recomputes at most part of one stage. Stages inherit their operators' handling
of null, empty and duplicate rows, and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    length,
    lit,
    octet_length,
    split,
    struct,
    when,
)

from rosterloom.llm import (
    contamination,
    language,
    lines,
    near_duplicates,
    packing,
    queries,
)
from rosterloom.sources.dataset import read_table
from rosterloom.workspace import materialize_with_cleanup, materialize, scratch_scope

# Below this word count, changing one word mid-text drops five-word shingle similarity under 80%.
_NEAR_DUPLICATE_WORDS = 49


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents, set ``lang``, and drop rejected rows.

    Null texts and texts with no letters are dropped. Without training data, all documents are kept.
    """
    model = language.train_language_model(docs)
    if not model.labels:
        return docs
    predictions = language.identify_languages(_pack_source_row(docs), model)
    return _unpack_source_row(
        predictions.filter(~col("rejected")), lang=col("lang_pred")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus and update ``n_chars``.

    Drop a document if deduplication leaves it blank or removes most of its text. It was mostly a
    duplicate, and the remainder would differ too much from the original for the next stage to
    detect. Lines repeated within a document count once, as internal repetition does not make it a
    duplicate. Documents too short to be near-duplicates keep their unique content, since a footer
    may account for most of their text.
    """
    text = col("text")
    has_min_words = text.rlike(rf"\A\s*+(?:\S++\s*+){{{_NEAR_DUPLICATE_WORDS}}}")
    distinct_lines = array_join(array_distinct(split(text, "\n")), "\n")
    min_bytes = when(has_min_words, octet_length(distinct_lines) / 2).otherwise(0)
    with_threshold = _pack_source_row(docs).withColumn("least_bytes", min_bytes)
    is_unchanged = col("n_exact") + col("n_near") == 0
    has_enough_text = (octet_length(text) >= col("least_bytes")) & text.rlike(r"\S")
    deduplicated = lines.remove_duplicate_lines(with_threshold).filter(
        is_unchanged | has_enough_text
    )
    return _unpack_source_row(deduplicated, n_chars=length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at an 80% similarity threshold and keep the lowest id in each cluster."""
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.SimilarityConfig(max_miss=1e-5)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with items from the data directory's benchmark."""
    return contamination.drop_contaminated(
        docs, queries.benchmark_leaks(spark, docs, sf_dir)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document piece to a position in a training sequence."""
    # Upstream joins have grown the executors' JVM heaps, leaving less memory for Python workers.
    return queries.packed_pieces(docs, remembered_bytes=1 << 22)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the data directory."""
    return _run_stages(spark, sf_dir, len(STAGES))


def write_sequences(spark: SparkSession, sf_dir: str, path: str) -> None:
    """Write each sequence's ``ids``, ``doc_ids`` and ``offsets`` to a new Parquet directory."""
    with scratch_scope(spark):
        pieces = materialize(
            queries.token_pieces(_run_stages(spark, sf_dir, len(STAGES) - 1))
        )
        assignments = packing.pack_pieces(pieces.drop("ids"), queries.SEQUENCE_TOKENS)
        packing.assemble_sequences(pieces, assignments).write.parquet(path)


def _run_stages(spark: SparkSession, sf_dir: str, num_stages: int) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:num_stages]:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def _pack_source_row(docs: DataFrame) -> DataFrame:
    """Pack the source columns into a struct so operator output columns cannot overwrite them."""
    return docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )


def _unpack_source_row(results: DataFrame, **overrides: Column) -> DataFrame:
    """Reverse ``_pack_source_row``, applying the current text and any column overrides."""
    row = col("row").withField("text", col("text"))
    for name, value in overrides.items():
        row = row.withField(name, value)
    return results.select(row.alias("row")).select("row.*")
