"""Group rare spelling variants under a much more frequent word at edit distance 1.

The vocabulary's acceptor is never built on a single machine. It is split into sub-acceptors,
partitioned across the cluster by initial state, and ``acceptors`` composes each with the one-edit
transducer and with itself. An initial state represents a shared prefix (``head``) and suffix:

- Neighbours with the same first three letters are compared at the state for that prefix. A state
  with too many words for one task is split again on the next three letters.
- Neighbours that differ within such a three-letter window share the suffix after it. They are
  compared at the state for that prefix and suffix, which accepts the two or three letters between.

Each pair belongs to exactly one initial state, and pairs are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    struct,
    substr,
    substring,
    translate,
    when,
    xxhash64,
)

from rosterloom.llm import tasks
from rosterloom.llm.acceptors import Acceptor, encode_labels, find_one_edit_pairs
from rosterloom.operators.rows import union_all
from rosterloom.operators.skew import hint_hash_join, lookup, get_shuffle_partitions
from rosterloom.workspace import (
    materialize_with_cleanup,
    materialize,
    materialize_with_metrics,
)

STATE_WORDS = 50_000

_STEP = 3
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Initial states are keyed by a 128-bit hash to avoid collisions.
_STATE_KEY = ["state", "state_check"]


@dataclass(frozen=True)
class VariantRule:
    """Vocabulary thresholds and the minimum frequency ratio of a canonical form to its variant."""

    min_length: int = 7
    min_count: int = 2
    ratio: int = 10

    def __post_init__(self) -> None:
        if self.ratio <= 1:
            raise ValueError(
                "a form must be commoner than its variant, or forms could be circular"
            )


def extract_words(
    docs: DataFrame, min_length: int = VariantRule.min_length
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of Latin-1 letters, lowercasing A-Z."""
    pattern = rf"[A-Za-zÀ-ÿ]{{{max(min_length, 1)},}}+"
    tokens = explode(regexp_extract_all("text", lit(pattern), 0)).alias("run")
    token = col("run")
    ascii_lowered = translate("run", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
    word = when(octet_length(token) == length(token), lower(token)).otherwise(
        ascii_lowered
    )
    return (
        tasks.select_id_and_text(docs)
        .select("doc_id", tokens)
        .select("doc_id", word.alias("word"))
    )


def spelling_variants(docs: DataFrame, rule: VariantRule = VariantRule()) -> DataFrame:
    """Apply ``variant_groups`` to the output of ``extract_words``, without truncating texts.

    Null or empty texts yield no words, duplicate rows are each counted, and ``doc_id`` may be null.
    """
    return variant_groups(extract_words(docs, rule.min_length), rule)


def variant_groups(
    occurrences: DataFrame,
    rule: VariantRule = VariantRule(),
    max_state_words: int = STATE_WORDS,
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each eligible ``word``.

    Neighbours differ by one inserted, deleted or substituted code point. A word's canonical
    ``form`` is its most frequent neighbour (ties broken by code-point order), or null if that
    neighbour does not meet ``rule.ratio``. ``root`` is the last word in the chain of forms, or the
    word itself if it has no form.

    Each input row is one occurrence. Words may be any length, and nulls and other columns are
    ignored. Empty input returns no rows. ``max_state_words`` affects the plan, not the result.
    """

    def build_groups() -> DataFrame:
        word_counts = (
            occurrences.groupBy(col("word").cast("string")).count().toDF("word", "n")
        )
        # A single predicate prevents pushdown below the aggregation, which would recompute words.
        count_if_long = when(length("word") >= rule.min_length, col("n"))
        vocabulary = materialize(word_counts.filter(count_if_long >= rule.min_count))
        return _resolve_root_forms(
            materialize(_with_canonical_forms(vocabulary, rule.ratio, max_state_words))
        )

    return materialize_with_cleanup(occurrences.sparkSession, build_groups)


def _with_canonical_forms(
    vocabulary: DataFrame, ratio: int, max_state_words: int
) -> DataFrame:
    entries = _assign_initial_states(vocabulary, max_state_words)
    partitioned = entries.repartition(
        get_shuffle_partitions(vocabulary.sparkSession), *_STATE_KEY
    )
    infixes = partitioned.withColumn("middle", substr("word", col("head") + 1, "width"))
    neighbours = tasks.map_partitions(
        infixes.sortWithinPartitions(*_STATE_KEY, "middle"),
        partial(_find_neighbours, ratio),
        "word string, n_near long, form string, form_n long",
    )
    candidate = when(col("form").isNotNull(), struct(-col("form_n"), "form"))
    return (
        union_all([vocabulary, neighbours])
        .groupBy("word")
        .agg(
            F.min(candidate).form.alias("form"),
            F.max("n").alias("n"),
            coalesce(F.sum("n_near"), lit(0)).alias("n_near"),
            F.max("form_n").alias("form_n"),
        )
    )


def _assign_initial_states(vocabulary: DataFrame, max_state_words: int) -> DataFrame:
    """Assign words to initial states, each reading ``width`` letters from offset ``head``."""

    def build_entries(
        words: DataFrame, prefix_len: int, width: Column, is_window: bool
    ) -> DataFrame:
        word_spans = words.select(
            "word", "n", lit(prefix_len).alias("head"), width.alias("width")
        )
        suffix = substr("word", col("width") + prefix_len + 1)
        context = (lit(is_window), substring("word", 1, prefix_len), suffix)
        key_columns = (xxhash64(lit(name), *context).alias(name) for name in _STATE_KEY)
        return word_spans.select("*", lit(is_window).alias("is_window"), *key_columns)

    entries, words, prefix_len = [], vocabulary, 0
    while True:
        # The shorter window handles single-letter deletions.
        has_full_window = length("word") >= prefix_len + _STEP
        widths = when(has_full_window, lit([_STEP, _STEP - 1])).otherwise(lit([_STEP]))
        entries.append(
            build_entries(words, prefix_len, explode(widths), is_window=True)
        )

        prefix_len += _STEP
        words = words.filter(has_full_window).withColumn(
            "prefix", substring("word", 1, prefix_len)
        )
        skewed_counts = (
            words.groupBy("prefix").count().filter(col("count") > max_state_words)
        )
        skewed_prefixes, metrics = materialize_with_metrics(
            skewed_counts, states=count("*")
        )
        skewed_prefixes = hint_hash_join(skewed_prefixes, metrics["states"])
        unskewed_words = words.join(skewed_prefixes, "prefix", "left_anti")
        entries.append(
            build_entries(
                unskewed_words, prefix_len, length("word") - prefix_len, is_window=False
            )
        )
        if not metrics["states"]:
            return union_all(entries)
        words = materialize(words.join(skewed_prefixes, "prefix", "left_semi"))


def _find_neighbours(ratio: int, batches: tasks.Batches) -> Iterator[tasks.Columns]:
    """Yield each word's neighbour count and best candidate form within each initial state."""
    for batch in tasks.rebatch_by_group(batches, _STATE_KEY):
        group_sizes = np.diff(tasks.group_offsets(batch, _STATE_KEY))
        if not len(batch := batch.filter(np.repeat(group_sizes > 1, group_sizes))):
            continue
        rank_order = pc.sort_indices(
            batch, [("n", "descending"), ("word", "ascending")]
        ).to_numpy()
        ranks = np.argsort(rank_order)
        neighbour_counts = np.zeros(len(batch), np.int64)
        best_ranks = np.full(len(batch), len(batch))
        for pair in _find_owned_pairs(batch):
            for word_idx, neighbour_idx in (pair, pair[::-1]):
                np.add.at(neighbour_counts, word_idx, 1)
                np.minimum.at(best_ranks, word_idx, ranks[neighbour_idx])

        matched_idx = np.flatnonzero(neighbour_counts)
        counts = batch["n"].to_numpy()
        forms = rank_order[best_ranks[matched_idx]]
        forms = batch.take(
            pa.array(forms, mask=counts[forms] < ratio * counts[matched_idx])
        )
        yield [
            batch["word"].take(matched_idx),
            neighbour_counts[matched_idx],
            forms["word"],
            forms["n"],
        ]


def _find_owned_pairs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices of neighbour pairs, excluding pairs owned by another initial state."""
    infixes = batch["middle"].to_pylist()
    acceptor = Acceptor.minimal(
        encode_labels(infixes), tasks.group_offsets(batch, _STATE_KEY)[:-1]
    )

    is_window = batch["is_window"].to_numpy(zero_copy_only=False)
    is_shortened = batch["width"].to_numpy() < _STEP
    words = zip(batch["word"].to_pylist(), batch["head"].to_pylist())
    ngrams = pa.array(
        [word[prefix_len : prefix_len + _STEP] for word, prefix_len in words]
    )
    ngram_ids = ngrams.dictionary_encode().indices.to_numpy()
    for left, right in find_one_edit_pairs(acceptor):
        is_covered_elsewhere = (ngram_ids[left] == ngram_ids[right]) | (
            is_shortened[left] & is_shortened[right]
        )
        is_owned = ~(is_window[left] & is_covered_elsewhere)
        yield left[is_owned], right[is_owned]


def _resolve_root_forms(words: DataFrame) -> DataFrame:
    """Resolve root forms by pointer jumping. Chains are short because counts grow geometrically."""
    edges = words.dropna(subset="form").select("word", col("form").alias("root"))
    forms = edges.select(col("root").alias("word")).distinct()
    pointers = materialize(edges.join(forms, "word", "left_semi"))
    changed = True
    while changed:
        next_hops = lookup(pointers, pointers.toDF("root", "further"), ["root"], "left")
        pointers, metrics = materialize_with_metrics(next_hops, moved=count("further"))
        pointers = pointers.select("word", coalesce("further", "root").alias("root"))
        changed = metrics["moved"]
    first_hops = words.withColumn("next", coalesce("form", "word"))
    return lookup(first_hops, pointers.toDF("next", "root"), ["next"], "left").select(
        "word", "form", coalesce("root", "next").alias("root"), "n", "n_near", "form_n"
    )
