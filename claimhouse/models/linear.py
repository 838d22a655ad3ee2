"""Linear and logistic models over numeric and text features, fitted with MLlib."""

import json
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    exp,
    from_json,
    lit,
    unwrap_udt,
    zip_with,
)

from claimhouse.storage import checkpoint_reliably

# Features are hashed into slots, so no list of values is gathered and unseen or null values need no special care.
NUM_HASH_FEATURES = 512

# Just enough of a penalty to settle features that always occur together.
RIDGE = 1e-3


def predict_probability(
    training: DataFrame, scored: DataFrame, features: Sequence[str], outcome: str
) -> DataFrame:
    """``scored`` with ``probability``, the chance of the boolean ``outcome``; 0.5 if there is nothing to learn from.

    The solver makes many passes, so training rows that are alike are first merged into one weighted row.
    """
    merged = checkpoint_reliably(
        training.groupBy(*features, col(outcome).cast("double").alias("label")).count()
    )
    if merged.isEmpty():
        return scored.withColumn("probability", lit(0.5))
    learner = LogisticRegression(
        family="binomial", weightCol="count", regParam=RIDGE, tol=1e-4
    )
    model = learner.fit(_hash_features(merged, features))
    return (
        _hash_features(scored, features)
        .withColumn("probability", 1 / (1 + exp(-_margin(model))))
        .drop("features")
    )


def predict_value(
    training: DataFrame, scored: DataFrame, features: Sequence[str], target: Column
) -> DataFrame:
    """``scored`` with ``prediction``, the expected ``target``; 0 if there is nothing to learn from.

    Least squares are solved from the normal equations, which take one pass and no shuffle of the rows.
    """
    if training.isEmpty():
        return scored.withColumn("prediction", lit(0.0))
    model = GeneralizedLinearRegression(regParam=RIDGE).fit(
        _hash_features(training.withColumn("label", target), features)
    )
    return (
        _hash_features(scored, features)
        .withColumn("prediction", _margin(model))
        .drop("features")
    )


def _margin(model: Model) -> Column:
    """The model's intercept plus its coefficients times ``features``.

    Unlike ``model.transform``, this sends only the coefficients to the tasks and not the model's training summary,
    which refers to the session and cannot always be serialised.
    """
    coefficients = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    sparse = unwrap_udt("features")
    terms = zip_with(
        sparse["indices"],
        sparse["values"],
        lambda slot, value: coefficients[slot] * value,
    )
    return aggregate(terms, lit(model.intercept), lambda so_far, term: so_far + term)


def _hash_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASH_FEATURES
    ).transform(rows)
