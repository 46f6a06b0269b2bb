"""Format conversation turns as training text with loss masks and attachment references.

Spark partitions and sorts the turns, and tasks stream them through ``chat_template``. An initial
aggregation finds very long conversations. These are split by turn number into sections, which are
distributed across tasks and produce multiple rows. Every other conversation produces a single row.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    length,
    lit,
    struct,
)

from rosterloom.llm import chat_template, tasks, tokens
from rosterloom.llm.chat_template import TurnRenderer, Template
from rosterloom.operators.skew import hint_hash_join
from rosterloom.workspace import materialize

_FORMATTED_SCHEMA = (
    "conv_id long, section long, piece int, n_turns long, text string,"
    " loss_spans array<struct<start: int, end: int>>,"
    " attachments array<struct<kind: string, uri: string, start: int, n_tokens: long>>,"
    " n_tokens long"
)
_SUMMARY_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,"
    " formatted_chars long, n_attachments long, n_tokens long"
)

_LAST_SECTION = 2**63 - 1

_Piece = tuple[int | None, int, int, TurnRenderer]


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Wrap plain ``text`` in the ``parts`` column that ``format_conversations`` expects."""
    return turns.withColumn("parts", array(struct(lit("text").alias("type"), "text")))


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: Template = Template(),
    section_turns: int = 1_024,
    piece_characters: int = 1 << 22,
) -> DataFrame:
    """Render each conversation as ``text`` with ``loss_spans`` and ``attachments``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``parts``, an array of structs with a
    ``type`` and that part type's fields. Offsets are in code points, and ``n_tokens`` includes the
    expanded attachments. Regardless of turn numbering, a conversation produces one row with
    ``is_whole`` set, unless it exceeds ``section_turns`` turns or roughly ``piece_characters``
    characters. It is then split at turn boundaries into rows whose texts, concatenated in
    ``section`` and ``piece`` order, exactly equal the unsplit text.

    Null roles, texts and parts are treated as empty. Null turn numbers sort last, ties are broken
    by role and then content, and duplicate rows are kept as repeated turns. Rows with a null id
    form one conversation. Other columns are ignored, and empty input produces no rows. An unknown
    part type fails the job, so that no conversation is left referring to missing content.
    """
    tokenizer_broadcast = tokens.broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    role = coalesce("role", lit("")).alias("role")
    turns = turns.select(col("conv_id").cast("long"), "turn", role, "parts")
    long_ids = _find_long_conversations(turns, section_turns, piece_characters)
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    short_df, long_df = (
        turns.join(long_ids, join_condition, how) for how in ("left_anti", "left_semi")
    )

    section = call_function("div", col("turn").cast("long"), lit(section_turns))
    long_df = long_df.withColumn("section", coalesce(section, lit(_LAST_SECTION)))
    short_df = short_df.withColumns(
        dict.fromkeys(["section", "earlier_attachments"], lit(0))
    )
    whole_df = _format_sections(short_df, tokenizer_broadcast, template, math.inf)
    split_df = _format_sections(
        _with_attachment_offsets(long_df),
        tokenizer_broadcast,
        template,
        piece_characters,
    )
    # is_whole is a literal in each branch, so filtering on it lets Spark prune the other branch.
    return whole_df.withColumn("is_whole", lit(True)).union(
        split_df.withColumn("is_whole", lit(False))
    )


def summarize_formatted_conversations(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums for reconciling formatted conversations with their source.

    ``turns_sha256`` covers each turn's role and content, each followed by a newline.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text in the loss spans. SHA-256 must be
    computed sequentially, so a split conversation is streamed row by row through a single task.
    Unsplit conversations are processed without a shuffle.
    """

    def summarize(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        summaries = (
            _summarize_conversation(*group)
            for group in groupby(_rows(batches), itemgetter("conv_id"))
        )
        return map(tasks.as_columns, tasks.batch_by_size(summaries, lambda _: 256))

    split_df = formatted.filter(~col("is_whole")).repartition("conv_id")
    sorted_df = split_df.sortWithinPartitions("conv_id", "section", "piece")
    return tasks.map_partitions(
        formatted.filter("is_whole").union(sorted_df), summarize, _SUMMARY_SCHEMA
    )


def _find_long_conversations(
    turns: DataFrame, max_turns: int, max_chars: int
) -> DataFrame:
    """Return the ``long_id`` of each conversation over either limit, hinted for a hash join."""
    n_chars = F.sum(length(col("parts").cast("string")))
    long_ids = materialize(
        turns.groupBy(col("conv_id").alias("long_id"))
        .agg(((count("*") > max_turns) | (n_chars > max_chars)).alias("is_long"))
        .filter("is_long")
        .select("long_id")
    )
    return hint_hash_join(long_ids, long_ids.count())


def _with_attachment_offsets(turns: DataFrame) -> DataFrame:
    """Add the number of attachments in the preceding sections of each turn's conversation."""
    attachments = F.filter("parts", lambda part: ~part["type"].isin("", "text"))
    counts = turns.groupBy("conv_id", "section").agg(
        F.sum(array_size(attachments)).alias("count")
    )
    window = Window.partitionBy("conv_id").orderBy("section")
    offset = F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, -1))
    join_key = struct("conv_id", "section").alias("place")
    section_offsets = counts.select(
        join_key, coalesce(offset, lit(0)).alias("earlier_attachments")
    )
    return turns.select("*", join_key).join(section_offsets, "place").drop("place")


def _format_sections(
    turns: DataFrame,
    tokenizer_broadcast: Broadcast[str],
    template: Template,
    piece_characters: float,
) -> DataFrame:
    def render_pieces(batches: tasks.Batches) -> Iterator[_Piece]:
        for key, rows in groupby(_rows(batches), itemgetter("conv_id", "section")):
            n_attachments = 0
            for piece_idx, first_row in enumerate(rows):
                renderer = TurnRenderer(
                    template, first_row["earlier_attachments"] + n_attachments
                )
                for row in chain([first_row], rows):
                    parts = map(
                        chat_template.typed_part, filter(None, row["parts"] or ())
                    )
                    renderer.add_turn(row["role"], parts)
                    if renderer.length >= piece_characters:
                        break
                n_attachments += len(renderer.attachments)
                yield *key, piece_idx, renderer

    def format_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        for piece_batch in tasks.batch_by_size(
            render_pieces(batches), lambda piece: piece[-1].length
        ):
            *keys, renderers = tasks.as_columns(piece_batch)
            texts = [renderer.text for renderer in renderers]
            plain_texts = pa.array(
                map(chat_template.without_placeholders, texts), pa.string()
            )
            attachment_tokens = [
                sum(part.n_tokens for part in renderer.attachments)
                for renderer in renderers
            ]
            yield [
                *keys,
                [renderer.n_turns for renderer in renderers],
                texts,
                [renderer.loss_spans for renderer in renderers],
                [renderer.attachments for renderer in renderers],
                tokens.encoder(tokenizer_broadcast.value).encode(plain_texts).lengths
                + attachment_tokens,
            ]

    sort_keys = ["conv_id", "section", asc_nulls_last("turn"), "role", "parts"]
    sorted_df = turns.repartition("conv_id", "section").sortWithinPartitions(*sort_keys)
    return tasks.map_partitions(sorted_df, format_partition, _FORMATTED_SCHEMA)


def _summarize_conversation(conv_id: int | None, rows: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_attachments = n_tokens = 0
    for row in rows:
        for role, content in chat_template.parse_turns(row["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            n_turns += 1
        for span in row["loss_spans"]:
            loss_text = chat_template.unescape(row["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
        formatted_chars += len(row["text"])
        n_attachments += len(row["attachments"])
        n_tokens += row["n_tokens"]
    digests = (turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest())
    return conv_id, n_turns, *digests, formatted_chars, n_attachments, n_tokens


def _rows(batches: tasks.Batches) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)
