"""Fully distributed text classification for any number of labels.

The model is a table of term-label weights. Each term in a text votes for the labels that are more
frequent among that term's examples than overall. An example's own contribution is subtracted before
scoring, which gives exact leave-one-out predictions.

A common term may have small votes for many labels. Strong votes are therefore scored first, and
weaker ones only for texts whose top label they could still change (Fagin, Lotem and Naor,
"Optimal aggregation algorithms for middleware", 2003). This pruning does not affect the result.

Each text explodes into many terms, so keys are mapped to numeric IDs to reduce shuffle size. Votes
for the most frequent terms are broadcast and aggregated within the texts' existing partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    floor,
    get,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from rosterloom.operators.rows import union_all
from rosterloom.operators.skew import (
    HotKeys,
    skew_join,
    fits_broadcast,
    lookup,
    lookup_with_size_hint,
)
from rosterloom.workspace import materialize, materialize_all, materialize_with_metrics

# Smoothing pseudocount added to each term's example count to downweight rare terms.
_PRIOR_EXAMPLES = 2

# Fixed-point scale. Weights are stored as integers so that addition and subtraction are exact.
_WEIGHT_SCALE = 720_720

# Votes grow roughly linearly below this excess share, so weak signals accumulate. Above it they
# grow quadratically, so one highly predictive term outweighs many weak ones.
_EXCESS_OFFSET = 0.03

# Minimum excess share per pass. A term has at most 32 votes in the first and 256 in the second.
_PRUNING_THRESHOLDS = (1 / 32, 1 / 256, 0)


def extract_terms(text: Column | str) -> Column:
    """Return the hashes of all distinct unigrams and bigrams in a text."""

    def hash_ngrams(words: Column) -> Column:
        bigrams = transform(words, lambda word, i: xxhash64(word, get(words, i + 1)))
        return array_union(transform(words, lambda word: xxhash64(word)), bigrams)

    # Wrap the words in a single-element array to tokenize the text once instead of once per word.
    words = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return transform(array(words), hash_ngrams)[0]


def predict_labels(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return a ``prediction`` for each key in ``texts``, null only if no other key has a label.

    ``texts`` has the columns (key, text) and ``labels`` has the columns (key, label). A key may
    have any number of texts and labels.
    """
    key_col = texts.columns[0]
    texts = texts.toDF("key", "text")
    texts = materialize(texts.distinct())
    key_ids = (
        texts.select("key")
        .distinct()
        .withColumn("number", monotonically_increasing_id())
    )
    key_ids = materialize(key_ids)
    known_labels = materialize(
        labels.toDF("key", "label").dropna().distinct().join(key_ids, "key")
    )
    labels = known_labels.select(col("number").alias("key"), "label")

    own_weight = ceil(_WEIGHT_SCALE / count("*")).alias("own")
    examples, metrics = materialize_with_metrics(
        labels.groupBy("key").agg(own_weight), keys=count("*")
    )
    postings = _build_postings(
        texts, key_ids.join(examples.toDF("number", "own"), "number", "left")
    )
    model = _fit_term_weights(
        postings, materialize(lookup(labels, examples, ["key"])), metrics["keys"]
    )

    resolved = []
    hot_terms = HotKeys(postings, ["term"])
    for min_excess in _PRUNING_THRESHOLDS:
        scored = _select_top_labels(
            postings, labels, _build_pruned_votes(model, min_excess), hot_terms
        )
        top_labels, metrics = materialize_with_metrics(scored, open=count_if("is_open"))
        resolved.append(
            top_labels.filter(~col("is_open")).withColumnRenamed("key", "number")
        )
        if not (unresolved_count := metrics["open"]):
            break
        unresolved = top_labels.filter("is_open")
        postings = materialize(
            lookup_with_size_hint(
                postings, unresolved, unresolved_count, ["key"], "left_semi"
            )
        )
    prediction = coalesce("label", _fallback_label(known_labels)).alias("prediction")
    predictions = key_ids.join(union_all(resolved), "number", "left")
    return predictions.select(col("key").alias(key_col), prediction)


def _build_postings(texts: DataFrame, key_ids: DataFrame) -> DataFrame:
    """Return each key's distinct terms, with its numeric ID as ``key`` and its ``own`` weight."""

    def explode_terms(indexed_texts: DataFrame) -> DataFrame:
        # Keep the join key so that texts already partitioned by it need no further shuffle.
        exploded = indexed_texts.select(
            "key", "number", "own", explode_outer(extract_terms("text"))
        )
        return (
            exploded.distinct()
            .drop("key")
            .toDF("key", "own", "term")
            .dropna(subset="term")
        )

    hot_keys = HotKeys(texts, ["key"])
    parts = [hot_keys.cold(texts).join(key_ids.hint("merge"), "key")]
    if hot_keys.salts:
        parts.append(hot_keys.join(hot_keys.hot(texts), key_ids))
    return materialize(union_all(map(explode_terms, parts)))


def _fit_term_weights(
    postings: DataFrame, labels: DataFrame, example_count: int
) -> DataFrame:
    """Compute each term-label pair's ``weight``, totals and maximum excess share (``highest``)."""
    training_postings = postings.dropna(subset="own").drop("own")
    by_term_label = skew_join(training_postings, labels, ["key"]).groupBy(
        "term", "label"
    )
    count_exprs = [count("own").alias("examples"), count("*").alias("keys")]
    weights, term_counts, label_totals = materialize_all(
        by_term_label.agg(F.sum("own").alias("weight")),
        # A term that occurs in only one key contributes nothing once that key is left out.
        postings.groupBy("term").agg(*count_exprs).filter(col("keys") > 1),
        labels.groupBy("label").agg(F.sum("own").alias("overall")),
    )
    # The excess share is highest when the left-out example does not have the label.
    max_excess = _excess_label_share(lit(0), col("examples") - 1, lit(example_count))
    return materialize(
        weights.join(term_counts, "term")
        .join(label_totals, "label")
        .filter(max_excess > 0)
        .withColumns({"highest": max_excess, "all_examples": lit(example_count)})
    )


def _build_pruned_votes(model: DataFrame, min_excess: float) -> DataFrame:
    """Return votes that can reach ``min_excess``, plus a null-label row per term with pruned votes.

    ``unheard`` is an upper bound on any of the term's pruned votes.
    """
    is_strong = col("highest") >= min_excess
    upper_bound = _vote_weight(F.max("highest")) + 1
    pruned = (
        model.filter(~is_strong)
        .groupBy("term", "keys")
        .agg(upper_bound.alias("unheard"))
    )
    retained = (
        model.filter(is_strong)
        .drop("highest")
        .join(pruned.drop("keys"), "term", "left")
    )
    return materialize(union_all([retained.fillna(0, "unheard"), pruned]))


def _join_votes(postings: DataFrame, votes: DataFrame, hot_terms: HotKeys) -> DataFrame:
    """Join postings to votes, using a broadcast join to avoid shuffling the most frequent terms."""
    frequency_bucket = floor(log2("keys"))
    total_rows, broadcast_buckets = 0, []
    for bucket, row_count in sorted(
        votes.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        if fits_broadcast(total_rows := total_rows + row_count):
            broadcast_buckets.append(bucket)
    is_frequent = frequency_bucket.isin(broadcast_buckets)
    broadcast_votes = broadcast(votes.filter(is_frequent))
    broadcast_joined = postings.join(broadcast_votes, "term")
    if fits_broadcast(total_rows):
        return broadcast_joined
    remaining = postings.join(broadcast_votes, "term", "left_anti")
    return broadcast_joined.unionByName(
        hot_terms.join(remaining, votes.filter(~is_frequent))
    )


def _select_top_labels(
    postings: DataFrame, labels: DataFrame, votes: DataFrame, hot_terms: HotKeys
) -> DataFrame:
    """Return the top ``label`` per key with votes; ``is_open`` if pruned votes could change it."""

    def sum_votes(own_weight: Column) -> Column:
        left_out = col("own").isNotNull().cast("int")
        adjusted_counts = (
            col(name) - left_out for name in ("examples", "all_examples")
        )
        return F.sum(_vote_weight(_excess_label_share(own_weight, *adjusted_counts)))

    score = when(col("is_own"), col("if_own")).otherwise(col("if_not_own"))
    sort_key = when(
        col("label").isNotNull(), struct(-score, "label", score.alias("score"))
    )
    # A label can still gain pruned votes from the terms that have not voted for it yet.
    competing_score = when(
        col("label") != col("leader.label"), score - col("ruled_out")
    )
    pruned_bound = when(col("label").isNull(), col("ruled_out")).otherwise(0)
    score_bounds = (
        _join_votes(postings, votes, hot_terms)
        .groupBy("key", "label")
        .agg(
            sum_votes(col("own")).alias("if_own"),
            sum_votes(lit(0)).alias("if_not_own"),
            F.sum("unheard").alias("ruled_out"),
        )
        .join(labels.withColumn("is_own", lit(True)), ["key", "label"], "left")
        .withColumn("leader", F.min(sort_key).over(Window.partitionBy("key")))
        .groupBy("key", "leader")
        .agg(
            greatest(F.max(competing_score), lit(0)).alias("rival"),
            F.max(pruned_bound).alias("doubt"),
        )
    )
    margin = coalesce(col("leader.score") - col("rival"), lit(0))
    return score_bounds.select(
        "key",
        when(col("leader.score") > 0, col("leader.label")).alias("label"),
        ((col("doubt") > 0) & (col("doubt") >= margin)).alias("is_open"),
    )


def _excess_label_share(
    own_weight: Column, term_examples: Column, total_examples: Column
) -> Column:
    """Return a label's smoothed share of a term above its base rate, excluding ``own_weight``."""
    base_rate = (col("overall") - own_weight) / _WEIGHT_SCALE / (total_examples + 1)
    return (
        (col("weight") - own_weight) / _WEIGHT_SCALE - term_examples * base_rate
    ) / (term_examples + _PRIOR_EXAMPLES)


def _vote_weight(excess: Column) -> Column:
    return when(
        excess > 0, ceil(excess * (excess + _EXCESS_OFFSET) * _WEIGHT_SCALE)
    ).otherwise(0)


def _fallback_label(labels: DataFrame) -> Column:
    """Return the fallback for texts with no votes: the most frequent label in the opposite fold."""
    min_key, max_key = labels.agg(F.min("key"), F.max("key")).first()
    key = col("key")
    # Pin the min and max keys to different folds, so a small dataset cannot all hash to one fold.
    hash_fold = (key != max_key) & (xxhash64(key) > 0) & lit(min_key != max_key)
    fold = (key == min_key) | hash_fold
    most_frequent = F.min(struct(-col("count"), "label")).label
    counts = labels.groupBy(fold.alias("half"), "label").count()
    label_by_fold = dict(counts.groupBy("half").agg(most_frequent).collect())
    return (
        when(fold, lit(label_by_fold.get(False)))
        .otherwise(label_by_fold.get(True))
        .cast("string")
    )
