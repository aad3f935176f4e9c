"""Shared training, loss and backtest reporting utilities for the supervised models."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.sinks.parquet import write_snapshot
from forecourt.workspace import spill

log = logging.getLogger(__name__)

# Backtests train on data before this date and evaluate on the rest.
HOLDOUT_START = date(2022, 1, 1)
# A log price ratio beyond this (about a factor of two) suggests a misplaced decimal separator.
IMPLAUSIBLE_LOG_RATIO = 0.7

_ERROR_CAP = 0.2
_RIDGE = 1e-6


def clip(value: Column, limit: float) -> Column:
    """Clip `value` to the range [`-limit`, `limit`], preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def null_if_implausible(log_ratio: Column) -> Column:
    """Return the log price ratio, or null if its magnitude indicates a mistyped price."""
    return F.when(F.abs(log_ratio) < IMPLAUSIBLE_LOG_RATIO, log_ratio)


def assemble_features(df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Add the `features` vector, filling nulls with 0. Features are defined so that 0 is neutral."""
    values = (
        F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in feature_columns
    )
    return df.withColumn("features", array_to_vector(F.array(*values)))


def _fit(
    estimator: Estimator, df: DataFrame, feature_columns: Sequence[str], label: Column
) -> Model | None:
    """Fit on the labelled rows, or return None if there are none. Spark handles single-class data."""
    labelled = df.select(*feature_columns, label.cast("double").alias("label"))
    train_df = spill(labelled.dropna(subset="label"))
    return (
        None
        if train_df.isEmpty()
        else estimator.fit(assemble_features(train_df, feature_columns))
    )


def fit_regression(
    df: DataFrame, feature_columns: Sequence[str], label: Column
) -> LinearRegressionModel | None:
    """Fit a linear regression using the normal equations, so tasks exchange only a few sums."""
    return _fit(
        LinearRegression(solver="normal", regParam=_RIDGE), df, feature_columns, label
    )


def fit_classifier(
    df: DataFrame, feature_columns: Sequence[str], label: Column
) -> LogisticRegressionModel | None:
    """Fit a logistic regression on a boolean label."""
    estimator = LogisticRegression(family="binomial", regParam=_RIDGE, tol=1e-4)
    return _fit(estimator, df, feature_columns, label)


def predict(
    model: Model | None, df: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Add the model's `prediction`, defaulting to 0 if `model` is None (no training data)."""
    if model is None:
        return df.withColumn("prediction", F.lit(0.0))
    return model.transform(assemble_features(df, feature_columns))


def save_model(model: Model | None, folder: str) -> Model | None:
    """Save a model to `<folder>/model` and return the reloaded copy.

    Reloading drops the training summary, which would be serialised into every task with the session.
    """
    if model is None:
        return None
    model.save(f"{folder}/model")
    return type(model).load(f"{folder}/model")


def capped_loss(prediction: Column, actual: Column, power: int) -> Column:
    """Return the mean of |relative error| ** `power`, capping errors at 20% so typos do not dominate."""
    return F.avg(F.pow(F.abs(clip(prediction / actual - 1, _ERROR_CAP)), power))


def write_report(metrics: DataFrame, folder: str) -> None:
    """Write a single-row metrics table to `<folder>/report` and log it."""
    log.info(
        "%s: %s", folder, write_snapshot(metrics, f"{folder}/report").first().asDict()
    )


def report_losses(
    df: DataFrame,
    label_column: str,
    prediction_column: str,
    baseline: Column,
    power: int,
    folder: str,
) -> None:
    """Report the model's `loss` and the `baseline_loss` of a naive prediction."""
    metrics = df.agg(
        F.count(label_column).alias("judged_rows"),
        capped_loss(F.col(prediction_column), F.col(label_column), power).alias("loss"),
        capped_loss(baseline, F.col(label_column), power).alias("baseline_loss"),
    )
    write_report(metrics, folder)
