"""Cross-fitting and the logistic regression learner shared by the numeric models.

A learner takes training rows with ``features`` and a ``label``, and rows with ``features`` to
score. It returns the scored rows with a ``prediction`` column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, exp, lit, pmod, when, xxhash64

from rosterloom.operators.rows import union_all
from rosterloom.workspace import materialize, run_concurrently

Learner = Callable[[DataFrame, DataFrame], DataFrame]

NUM_FOLDS = 5


def cross_fit(
    rows: DataFrame, key_col: str, learner: Learner, folds: int = NUM_FOLDS
) -> DataFrame:
    """Return out-of-fold predictions, scoring each row with a model trained on the other folds.

    Predictions for labelled rows are free of label leakage, so they can be used to evaluate the
    model and flag suspect labels. Unlabelled rows form an extra fold whose model uses all labels.
    """
    rows = materialize(rows)
    min_key, max_key = (
        rows.dropna(subset="label").agg(F.min(key_col), F.max(key_col)).first()
    )
    # Pin the min and max keys to different folds so a tiny labelled set cannot all land in one.
    rows = rows.withColumn(
        "_fold",
        when(col("label").isNull(), folds)
        .when(col(key_col) == min_key, 0)
        .when(col(key_col) == max_key, 1)
        .otherwise(pmod(xxhash64(key_col), lit(folds))),
    )

    def predict_fold(fold: int) -> DataFrame:
        is_held_out = col("_fold") == fold
        predictions = learner(
            rows.filter(~is_held_out).dropna(subset="label"), rows.filter(is_held_out)
        )
        # Materialize now so that downstream tasks are not serialized with every fold's model.
        return materialize(predictions.drop("_fold", "features"))

    return union_all(
        run_concurrently(rows.sparkSession, predict_fold, range(folds + 1))
    )


def learn_chance(training: DataFrame, rows: DataFrame) -> DataFrame:
    """Fit a logistic regression on numeric feature arrays and predict positive-class probability.

    Falls back to the Laplace-smoothed positive rate unless the training data has both classes.
    """
    num_examples, num_positives = training.agg(count("*"), count_if("label")).first()
    if num_positives in (0, num_examples):
        return rows.withColumn(
            "prediction", lit((num_positives + 1) / (num_examples + 2))
        )
    vector = array_to_vector(col("features"))
    # Scaling regularization by 1 / num_examples is equivalent to a fixed prior on the weights.
    estimator = LogisticRegression(
        featuresCol="vector",
        regParam=0.3 / num_examples,
        standardization=False,
        tol=1e-4,
    )
    model = estimator.fit(
        training.select(vector.alias("vector"), col("label").cast("double"))
    )
    # Avoid model.transform: it serializes the training summary and with it the session, which
    # Spark 4.1 cannot serialize once any job in that session has observed metrics.
    weights = model.coefficients.toArray().tolist()
    terms = (col("features")[index] * weight for index, weight in enumerate(weights))
    return rows.withColumn("prediction", 1 / (1 + exp(-sum(terms, model.intercept))))
