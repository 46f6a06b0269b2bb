"""Queries that run each corpus operator with production settings on a data directory's tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from rosterloom.llm import (
    chat,
    contamination,
    language,
    lines,
    near_duplicates,
    neighbours,
    packing,
    pii,
    prefix_trie,
    simhash_groups,
    token_files,
    warc,
    web_archive,
)
from rosterloom.llm.pii_parsers import PATTERN_KINDS
from rosterloom.llm.tokens import CACHE_BYTES, resolve_tokenizer_path
from rosterloom.sources.dataset import read_table
from rosterloom.workspace import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096

# End-of-document token ids for packed sequences and token files.
SEQUENCE_END_ID = 1
FILE_END_ID = 2

# Pages have no fetch timestamp. A fixed value keeps archives comparable across runs.
FETCHED_AT = datetime(2026, 1, 1, tzinfo=timezone.utc)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", is_held_out)
    model = language.train_language_model(docs.filter(~col("held_out")))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each piece."""
    return packed_pieces(read_table(spark, data_dir, "documents"))


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 85%."""
    similarity = near_duplicates.SimilarityConfig(percent=85, max_miss=1e-5)
    docs = read_table(spark, data_dir, "documents")
    always_distributed = near_duplicates.TaskSizes(links=0)
    return near_duplicates.near_duplicate_groups(docs, similarity, always_distributed)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line from each document.

    Lines of at least 24 characters match within two edits; shorter lines must match exactly.
    """
    deduplicated = lines.remove_duplicate_lines(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "n_lines", "n_exact", "n_near")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's PII spans, with counts and a digest for the four pattern-based kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(serialize_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(TOKENIZER), FILE_END_ID
    )
    stored_tokens = token_files.read_token_files(spark, output_dir)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(col("vec_id") % 50 == 0)
    return neighbours.nearest_neighbours(neighbours.build_index(vectors), queries, k=5)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak benchmark items and report the extent of the overlap."""
    docs = read_table(spark, data_dir, "documents")
    return contamination.flag_documents(docs, benchmark_leaks(spark, docs, data_dir))


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to a content-addressed archive, then read back and summarize each record."""
    output_dir = new_scratch_path(spark, "archive")
    pages = read_table(spark, data_dir, "pages")
    web_archive.archive_pages(pages, output_dir, FETCHED_AT)
    header = col("head")
    return web_archive.read_archive(spark, output_dir).select(
        warc.parse_page_id(warc.field(header, "WARC-Record-ID")).alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        warc.field(header, "WARC-Type").alias("record_type"),
        warc.parse_page_id(warc.field(header, "WARC-Refers-To")).alias("refers_to"),
        crc32("record").alias("record_crc32"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group (Hamming distance <= 4)."""
    groups = simhash_groups.simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie nodes, each with a digest of the conversation ids ending there."""
    trie = prefix_trie.build_prefix_trie(turns, conversations)
    return prefix_trie.with_end_digests(trie).drop("n_tokens")


def formatted_chat_summaries(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations and return counts and digests for each one."""
    formatted = chat.format_conversations(
        chat.with_text_parts(turns), resolve_tokenizer_path(TOKENIZER)
    )
    return chat.summarize_formatted_conversations(formatted)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Find the benchmark items from ``data_dir`` that each document leaks."""
    items = contamination.split_items(read_table(spark, data_dir, "benchmark"))
    return contamination.find_leaks(docs, items)


def token_pieces(docs: DataFrame, remembered_bytes: int = CACHE_BYTES) -> DataFrame:
    """Tokenize ``docs`` into pieces no longer than the sequence length."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    return packing.tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_END_ID, SEQUENCE_TOKENS, remembered_bytes
    )


def packed_pieces(docs: DataFrame, remembered_bytes: int = CACHE_BYTES) -> DataFrame:
    """Tokenize and pack ``docs``, returning each piece's position and a checksum of its ids."""
    pieces = token_pieces(docs, remembered_bytes)
    summaries = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(summaries, SEQUENCE_TOKENS).drop("text_hash")
