"""Logistic regression on numeric columns, for training sets of any size, including empty ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_repeat, col, exp, lit


def one_hot(category: Column, num_categories: int) -> list[Column]:
    """One-hot encode a zero-based category index as a list of 0/1 columns."""
    return [(category == value).cast("double") for value in range(num_categories)]


def fit_classifier(
    examples: DataFrame, label_col: str, features: Sequence[Column], penalty: float
) -> LogisticRegressionModel:
    """Fit a logistic regression that predicts the boolean `label_col` from non-null features.

    One all-zero example per class is added as a weak prior, so probabilities stay finite even
    when a clinic has no history or only one class.
    """
    labeled = examples.select(col(label_col).cast("double"), array(*features))
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double"), array_repeat(lit(0.0), len(features))
    )
    train_df = labeled.union(prior).toDF("label", "values")
    return LogisticRegression(regParam=penalty, tol=1e-4).fit(
        train_df.withColumn("features", array_to_vector(col("values")))
    )


def predict_probability(
    model: LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the positive-class probability as a native expression that supports Spark codegen."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        feature * weight
        for feature, weight in zip(features, weights, strict=True)
        if weight
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
