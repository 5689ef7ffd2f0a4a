"""Linear models, fitted with MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Just enough L2 regularisation to keep the fit defined when features are constant or collinear.
RIDGE_PENALTY = 1e-4


def fit_linear_regression(
    df: DataFrame, features: Sequence[Column], label_col: str, weight: Column
) -> Column:
    """Fit weighted least squares and return the prediction column. `df` must not be empty."""
    training_df = df.select(
        *_training_columns(features, label_col), weight.alias("weight")
    )
    model = LinearRegression(
        weightCol="weight", regParam=RIDGE_PENALTY, solver="normal"
    ).fit(training_df)
    return _linear_predictor(features, model.coefficients, model.intercept)


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return the predicted probability that `label_col` is true.

    Falls back to the smoothed base rate if only one class is present.
    """
    num_rows, num_positives = df.agg(F.count("*"), F.count_if(label_col)).first()
    if num_positives in (0, num_rows):
        return F.lit((num_positives + 1) / (num_rows + 2))
    training_df = df.select(*_training_columns(features, label_col))
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4).fit(training_df)
    return 1 / (
        1 + F.exp(-_linear_predictor(features, model.coefficients, model.intercept))
    )


def _training_columns(features: Sequence[Column], label_col: str) -> list[Column]:
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    return [vector.alias("features"), F.col(label_col).cast("double").alias("label")]


def _linear_predictor(
    features: Sequence[Column], coefficients: Sequence[float], intercept: float
) -> Column:
    terms = (
        feature.cast("double") * float(coef)
        for feature, coef in zip(features, coefficients)
    )
    return sum(terms, F.lit(intercept))
