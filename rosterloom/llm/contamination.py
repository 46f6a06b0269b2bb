"""Detect training documents that leak benchmark items.

Spark computes term statistics over all items. The items are then indexed in shards of bounded size,
and each shard is broadcast and queried with every passage of every document, without shuffling the
corpus. ``item_index`` implements retrieval and verification. When there are many shards,
``shard_routing`` first prunes, per shard, the documents that cannot leak any of its items.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    least,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    reverse,
    size,
    when,
    xxhash64,
)

from rosterloom.llm import tasks
from rosterloom.llm.arrays import Ragged
from rosterloom.llm.item_index import TERM_WORDS, ItemIndex, OverlapRule, TermStatistics
from rosterloom.llm.shard_routing import route_documents, materialize_by_shard
from rosterloom.llm.words import tokenize_alphanumeric, hash_ngrams
from rosterloom.operators.skew import hint_hash_join
from rosterloom.workspace import materialize

# An index of this many words uses up to about 100 MB per Python worker.
SHARD_WORDS = 600_000

# Routing scans the corpus twice, so it only pays off with more shards than this.
_MAX_UNROUTED_SHARDS = 2

_METRIC_COLUMNS = ("score", "question_overlap", "answer_overlap")
_LEAKS_SCHEMA = "doc_id long, item_id long, " + ", ".join(
    f"{name} double" for name in _METRIC_COLUMNS
)


def split_items(items: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a ``question`` and an ``answer`` (the last sentence)."""
    last_sentence = reverse(
        regexp_extract(reverse("text"), r"(?s)\A(\s*\S.*?)\s[.?!:]", 1)
    )
    question = left("text", length("text") - length(last_sentence))
    return items.select(
        "item_id", question.alias("question"), last_sentence.alias("answer")
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: OverlapRule = OverlapRule(),
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """Return each leaking (``doc_id``, ``item_id``) pair with its maximum score and overlaps.

    ``items`` must have ``item_id``, ``question`` and ``answer``. Matching ignores case and
    punctuation. Items with the same words are deduplicated to their smallest id, and items with no
    words never match. Null text is treated as empty, and long text is not truncated. Rows that
    share an id, including null, are aggregated together. Other columns are ignored, and the result
    is empty if either input is empty.
    """
    items = materialize(_hash_items(items, rule))
    word_count = size("words")
    anchor_widths = collect_set(least(word_count, lit(rule.phrase_words)))
    n_items, n_words, widths = items.agg(
        count("*"), F.sum(word_count), anchor_widths
    ).first()
    if not n_items:
        return docs.sparkSession.createDataFrame([], _LEAKS_SCHEMA)

    n_shards = -(-n_words // shard_words)
    items = items.withColumn("shard", pmod(xxhash64("item_id", "words"), lit(n_shards)))
    terms = (
        items.select("shard", explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(count("*").alias("holders"), collect_set("shard").alias("shards"))
        .select("term", "holders", explode("shards").alias("shard"))
    )
    items = items.drop("terms")
    collect_stats = partial(_collect_statistics, n_items, n_words)
    routed_docs = None
    if n_shards > _MAX_UNROUTED_SHARDS:
        items = materialize_by_shard(items)
        terms = materialize_by_shard(terms)
        routed_docs = route_documents(
            docs, _build_anchors(items, terms, collect_stats, rule), widths
        )

    leaks = []
    for in_shard in (col("shard") == shard for shard in range(n_shards)):
        if shard_items := items.filter(in_shard).toArrow():
            index = _index(
                shard_items, collect_stats(terms.filter(in_shard).toArrow()), rule
            )
            candidate_docs = (
                docs if routed_docs is None else routed_docs.filter(in_shard)
            )
            leaks.append(
                _query_shard(
                    candidate_docs, shard_items["item_id"].combine_chunks(), index, rule
                )
            )
    by_pair = reduce(DataFrame.union, leaks).groupBy("doc_id", "item_id")
    return by_pair.agg(*(F.max(name).alias(name) for name in _METRIC_COLUMNS))


def flag_documents(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the ``contaminated`` flag, leaked item count and maximum metrics per ``doc_id``."""
    return (
        docs.select(col("doc_id").cast("long"))
        .unionByName(leaks, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            (count("score") > 0).alias("contaminated"),
            count("score").alias("n_items"),
            *(coalesce(F.max(name), lit(0.0)).alias(name) for name in _METRIC_COLUMNS),
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_id`` appears in ``leaks``, preserving all columns."""
    contaminated_ids = materialize(leaks.select("doc_id").distinct())
    contaminated_ids = hint_hash_join(contaminated_ids, contaminated_ids.count())
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _hash_items(items: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return deduplicated items with hashed ``words`` and the ``terms`` for document frequency."""

    def hash_words(batch: pa.RecordBatch) -> tasks.Columns:
        words = tokenize_alphanumeric(batch["text"])
        question = tokenize_alphanumeric(batch["question"])
        ngrams = (
            hash_ngrams(words, width) for width in (1, TERM_WORDS, rule.phrase_words)
        )
        return [
            batch["item_id"],
            question.lengths,
            *(hashes.to_lists() for hashes in ngrams),
        ]

    full_text = concat_ws(" ", "question", "answer").alias("text")
    texts = items.select(
        col("item_id").cast("long"), col("question").cast("string"), full_text
    )
    array_fields = ", ".join(
        f"{name} array<long>" for name in ("words", "pairs", "phrases")
    )
    terms = when(size("pairs") > 0, concat("pairs", "phrases")).otherwise(col("words"))
    return (
        tasks.map_texts(
            texts, hash_words, f"item_id long, question_words long, {array_fields}"
        )
        .filter(size("words") > 0)
        .groupBy("words", "question_words", terms.alias("terms"))
        .agg(F.min("item_id").alias("item_id"))
    )


def _collect_statistics(n_items: int, n_words: int, terms: pa.Table) -> TermStatistics:
    columns = terms.select(["term", "holders"]).sort_by("term").columns
    return TermStatistics(
        n_items, n_words / n_items, *(column.to_numpy() for column in columns)
    )


def _index(items: pa.Table, stats: TermStatistics, rule: OverlapRule) -> ItemIndex:
    words = Ragged.of_lists(items["words"].combine_chunks())
    return ItemIndex(words, items["question_words"].to_numpy(), stats, rule)


def _build_anchors(
    items: DataFrame,
    terms: DataFrame,
    collect_stats: Callable[[pa.Table], TermStatistics],
    rule: OverlapRule,
) -> DataFrame:
    """Compute the routing anchors of all items, processing each shard in a single task."""

    def build_shard_anchors(shard_items: pa.Table, shard_terms: pa.Table) -> pa.Table:
        stats = collect_stats(shard_terms)
        anchor, item, weight = _index(shard_items, stats, rule).anchors(stats)
        shard = pa.repeat(shard_items["shard"][0], len(anchor))
        return pa.table(
            {"anchor": anchor, "shard": shard, "item": item, "weight": weight}
        )

    by_shard = items.groupBy("shard").cogroup(terms.groupBy("shard"))
    return by_shard.applyInArrow(
        build_shard_anchors, "anchor long, shard long, item long, weight double"
    )


def _query_shard(
    docs: DataFrame, item_ids: pa.Array, index: ItemIndex, rule: OverlapRule
) -> DataFrame:
    index_broadcast = docs.sparkSession.sparkContext.broadcast((item_ids, index))

    def query_partition(batches: tasks.Batches) -> Iterator[tasks.Columns]:
        item_ids, index = index_broadcast.value
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in tasks.text_slices(batch["text"])
        ):
            passages, doc_idx = rule.passages(tokenize_alphanumeric(chunk["text"]))
            for passage_idx, item_idx, *metrics in index.leaks(passages):
                yield [
                    chunk["doc_id"].take(doc_idx[passage_idx]),
                    item_ids.take(item_idx),
                    *metrics,
                ]

    leaks = materialize(
        tasks.map_partitions(
            tasks.select_id_and_text(docs), query_partition, _LEAKS_SCHEMA
        )
    )
    index_broadcast.destroy()
    return leaks
