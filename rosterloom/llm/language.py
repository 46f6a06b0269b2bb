"""Document-level language identification, with rejection of low-confidence predictions.

Spark draws a bounded training sample from all labelled rows. The ``subword_model`` classifier is
trained on the sample and broadcast, then labels every row in a single pass without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, length, xxhash64

from rosterloom.llm import tasks
from rosterloom.llm.subword_model import SubwordModel, TrainingConfig, train
from rosterloom.operators.ranking import top_rows

UNDETERMINED = "und"


def train_language_model(
    labelled_docs: DataFrame,
    max_texts: int = 2_000,
    max_characters: int = 20_000_000,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a model to predict ``lang`` from ``text``.

    The sample is limited to ``max_texts`` whole texts and ``max_characters`` characters in total.
    Distinct texts are selected round-robin across languages, in hash order. This prevents a
    majority language or a heavily duplicated text from dominating, and makes the sample independent
    of partitioning. Rows with no language or no letters are ignored, as are all other columns.
    """
    valid_docs = labelled_docs.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    hashed_docs = valid_docs.select("lang", "text", xxhash64("text").alias("key"))
    distinct_keys = hashed_docs.select(
        "lang", "key", length("text").alias("size")
    ).distinct()
    sort_columns = ["position", "lang"]
    sampled_keys = (
        top_rows(
            distinct_keys.filter(col("size") <= max_characters),
            ["lang"],
            ["key"],
            max_texts,
        )
        .orderBy(*sort_columns)
        .limit(max_texts)
        .withColumn("total", F.sum("size").over(Window.orderBy(*sort_columns)))
        .filter(col("total") <= max_characters)
    )
    sample = hashed_docs.join(
        broadcast(sampled_keys), ["lang", "key"], "left_semi"
    ).distinct()
    sample_table = sample.toArrow().sort_by(
        [("key", "ascending"), ("lang", "ascending")]
    )
    return train(
        sample_table["text"].to_pylist(), sample_table["lang"].to_pylist(), config
    )


def identify_languages(
    docs: DataFrame, model: SubwordModel, min_score: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected`` to every row.

    A row is rejected unless its score exceeds ``min_score``. Texts that are null or have no letters
    get ``und`` with score 0, as do all texts if the model has no labels. Ties are broken by language
    name. Only ``text`` is read; existing output columns are overwritten. Long texts are not
    truncated, duplicate rows get the same prediction, and empty input returns no rows.
    """
    tasks.prepare_session(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        slices = tasks.text_slices(texts)
        return pa.concat_arrays(
            [
                _predict(broadcast_model.value, texts[text_slice])
                for text_slice in slices
            ]
        )

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for a downstream filter.
    scored_docs = docs.withColumn("lang_pred", predict.asNondeterministic()("text"))
    prediction = col("lang_pred")
    return scored_docs.withColumns(
        {
            "lang_pred": prediction.lang_pred,
            "score": prediction.score,
            "rejected": prediction.score <= min_score,
        }
    )


def _predict(model: SubwordModel, column: pa.Array) -> pa.StructArray:
    texts = column.fill_null("").to_pylist()
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    valid_indices = [
        index for index, text in enumerate(texts) if any(map(str.isalpha, text))
    ]
    if model.labels and valid_indices:
        probabilities = model.probabilities([texts[index] for index in valid_indices])
        languages[valid_indices] = np.array(model.labels, object)[
            probabilities.argmax(axis=1)
        ]
        scores[valid_indices] = probabilities.max(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(languages, pa.string()), pa.array(scores)], ["lang_pred", "score"]
    )
