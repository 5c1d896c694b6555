"""Linear models that are fitted on the cluster and applied as column expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import finite

# Floating-point sums vary slightly with row order. Rounding keeps the weights reproducible.
WEIGHT_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A fitted model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        """Return the intercept plus the weighted sum of a row's features."""
        terms = (F.col(name) * weight for name, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert a logistic model's score to a probability with the sigmoid function."""
        return 1 / (1 + F.exp(-self.score()))


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, reg_param: float
) -> LinearModel:
    """Fit a ridge regression on the rows whose features and label are all finite.

    If the label is constant, return an intercept-only model that predicts that constant.
    """
    assembled = _assemble_features(train_df, feature_cols, label_col)
    min_label, max_label = assembled.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return LinearModel(min_label or 0.0, {})
    return _fit(assembled, feature_cols, "gaussian", reg_param)


def fit_logistic(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str, reg_param: float
) -> LinearModel:
    """Fit an L2-regularized logistic regression. The training data is scanned once per iteration.

    If either class is missing, return an intercept-only model of the smoothed positive rate.
    """
    assembled = _assemble_features(train_df, feature_cols, label_col)
    is_positive = F.col("label") == 1
    positives, negatives = assembled.agg(
        F.count_if(is_positive), F.count_if(~is_positive)
    ).first()
    if not (positives and negatives):
        return LinearModel(math.log((positives + 1) / (negatives + 1)), {})
    return _fit(assembled, feature_cols, "binomial", reg_param)


def _assemble_features(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> DataFrame:
    numeric_cols = [
        finite(F.col(name).cast("double")).alias(name)
        for name in [*feature_cols, label_col]
    ]
    valid_df = train_df.select(*numeric_cols).dropna()
    return valid_df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        F.col(label_col).alias("label"),
    )


def _fit(
    assembled: DataFrame, feature_cols: Sequence[str], family: str, reg_param: float
) -> LinearModel:
    model = GeneralizedLinearRegression(family=family, regParam=reg_param).fit(
        assembled
    )
    weights = [round(float(weight), WEIGHT_DECIMALS) for weight in model.coefficients]
    return LinearModel(
        round(model.intercept, WEIGHT_DECIMALS), dict(zip(feature_cols, weights))
    )
