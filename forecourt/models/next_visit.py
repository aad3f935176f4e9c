"""Models that predict the price at a station's next visit and whether it has changed.

Pump prices are sticky. Each station reprices at its own frequency, reverting to its typical premium
over the market. The features capture that frequency and premium, and each uses only rows dated
strictly before the visit.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.models.fitting import (
    HOLDOUT_START,
    clip,
    fit_classifier,
    fit_regression,
    null_if_implausible,
    predict,
    report_losses,
    save_model,
    write_report,
)
from forecourt.observations import daily_prices, read_observations, add_visit_lags
from forecourt.operators.columns import filter_not_null
from forecourt.operators.skew import Lookup
from forecourt.operators.windows import add_running_total
from forecourt.schema import SERIES_KEYS, VISIT_KEYS
from forecourt.workspace import make_scratch_path, spill

PRICE_FEATURES = ("market_move", "expected_reset", "expected_drift")
CHANGE_FEATURES = ("change_chance", "log_gap", "rhythm", "strain", "market_pace")

_MARKET_DAYS = 10
_RECENT_VISITS = 26
_MONTH_DAYS = 28
_PROBABILITY_BUCKETS = 100_000


def _build_market_features(daily_df: DataFrame) -> DataFrame:
    """Compute the mean log price and its weekly trend per product and day, using prior days only."""
    product_window = Window.partitionBy("product").orderBy("collected_on")
    trailing_window = product_window.rowsBetween(-_MARKET_DAYS, -1)
    level = F.col("level")
    elapsed_weeks = (
        F.datediff(
            "collected_on", F.lag("collected_on", _MARKET_DAYS).over(product_window)
        )
        / 7
    )
    return (
        daily_df.groupBy("product", "collected_on")
        .agg(
            F.sum(F.log("sale_price")).alias("log_sum"), F.count("*").alias("stations")
        )
        .withColumn(
            "level",
            F.sum("log_sum").over(trailing_window)
            / F.sum("stations").over(trailing_window),
        )
        .withColumn(
            "trend",
            (level - F.lag(level, _MARKET_DAYS).over(product_window)) / elapsed_weeks,
        )
        .drop("log_sum", "stations")
    )


def build_visit_features(observations: DataFrame) -> DataFrame:
    """Build both models' features and targets for every daily price that has a previous price."""
    daily_df = spill(daily_prices(observations))
    visits = add_visit_lags(
        Lookup(_build_market_features(daily_df), ["product", "collected_on"]).attach(
            daily_df
        )
    )

    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("collected_on")
    prior_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    recent_window = series_window.rowsBetween(-_RECENT_VISITS, -1)
    level = F.col("level")
    gap_days = F.col("days_since_prev")
    change_rate = F.col("change_rate")
    outcomes = {
        "changed": F.col("sale_price") != F.col("prev_sale_price"),
        "premium": null_if_implausible(F.log("sale_price") - level),
    }
    history_stats = {
        "prev_level": F.lag(level).over(series_window),
        "usual_premium": F.avg("premium").over(recent_window),
        "change_rate": (F.count_if("changed").over(prior_window) + 1)
        / (F.count("changed").over(prior_window) + 2),
    }
    # Predictions are relative to the previous price, or the previous market level if it was a typo.
    prev_log_price = F.log("prev_sale_price")
    prev_level = F.col("prev_level")
    was_typo = (
        prev_level.isNotNull()
        & null_if_implausible(prev_log_price - prev_level).isNull()
    )
    base_features = {
        "anchor": F.when(was_typo, prev_level).otherwise(prev_log_price),
        "change_chance": 1 - F.pow(1 - change_rate, gap_days / 7),
    }
    reversion = level + F.col("usual_premium") - F.col("anchor")
    trend = clip(F.col("trend"), 0.05)
    features = {
        "market_move": (level - prev_level) * gap_days / (gap_days + _MONTH_DAYS),
        "expected_reset": reversion * F.col("change_chance"),
        "expected_drift": trend * F.col("change_chance"),
        "log_gap": F.log(gap_days),
        "rhythm": F.log(change_rate / (1 - change_rate)),
        "strain": F.abs(clip(reversion, 0.2)),
        "market_pace": F.abs(trend),
    }
    df = filter_not_null(
        visits.withColumns(outcomes).withColumns(history_stats), "prev_sale_price"
    )
    visit_columns = [
        *VISIT_KEYS,
        "sale_price",
        "prev_sale_price",
        "days_since_prev",
        "changed",
    ]
    return (
        df.withColumns(base_features)
        .withColumns(features)
        .select(*visit_columns, *base_features, *features)
    )


def fit_price_model(visits: DataFrame) -> LinearRegressionModel | None:
    """Fit a model of the log price change between consecutive visits."""
    return fit_regression(
        visits,
        PRICE_FEATURES,
        null_if_implausible(F.log("sale_price") - F.col("anchor")),
    )


def predict_prices(model: LinearRegressionModel | None, visits: DataFrame) -> DataFrame:
    """Return `predicted_price` for each visit, along with its actual and previous prices."""
    price = F.exp(F.col("anchor") + clip(F.col("prediction"), 1.0)).alias(
        "predicted_price"
    )
    scored = predict(model, visits, PRICE_FEATURES)
    return scored.select(*VISIT_KEYS, "sale_price", "prev_sale_price", price)


def fit_change_model(visits: DataFrame) -> LogisticRegressionModel | None:
    """Fit a classifier for whether the price has changed since the previous visit."""
    return fit_classifier(visits, CHANGE_FEATURES, F.col("changed"))


def predict_changes(
    model: LogisticRegressionModel | None, visits: DataFrame
) -> DataFrame:
    """Return `change_probability` for each visit, along with its `changed` label."""
    probability = vector_to_array(F.col("probability"))[1] if model else F.lit(0.5)
    scored = predict(model, visits, CHANGE_FEATURES).withColumn(
        "change_probability", probability
    )
    return scored.select(
        *VISIT_KEYS, "days_since_prev", "changed", "change_probability"
    )


def compute_roc_auc(predictions: DataFrame) -> DataFrame:
    """Return a single row with the exact ROC `auc`, counting tied pairs as 0.5."""
    positives = F.col("changes")
    negatives = F.col("holds")
    counts = predictions.groupBy("change_probability").agg(
        F.count_if("changed").alias("changes"),
        F.count_if(~F.col("changed")).alias("holds"),
    )
    bucket = F.floor(F.col("change_probability") * _PROBABILITY_BUCKETS)
    negatives_below = F.col("total_before") + negatives / 2
    pair_count = F.sum(positives).cast("double") * F.sum(negatives)
    return add_running_total(
        spill(counts), [], ["change_probability"], negatives, bucket
    ).agg(
        F.sum(positives + negatives).alias("judged_rows"),
        F.try_divide(F.sum(positives * negatives_below), pair_count).alias("auc"),
    )


def _train_test_split(
    observations: DataFrame, start: date
) -> tuple[DataFrame, DataFrame]:
    visits = spill(build_visit_features(observations))
    is_train = F.col("collected_on") < start
    return visits.filter(is_train), visits.filter(~is_train)


def backtest_prices(
    observations: DataFrame, folder: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Train on visits before `start` and predict the rest. Save the model and its loss to `folder`."""
    train_df, test_df = _train_test_split(observations, start)
    model = save_model(fit_price_model(train_df), folder)
    predictions = predict_prices(model, test_df)
    report_losses(
        predictions,
        "sale_price",
        "predicted_price",
        F.col("prev_sale_price"),
        2,
        folder,
    )
    return predictions


def backtest_changes(
    observations: DataFrame, folder: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Train on visits before `start` and predict the rest. Save the model and its AUC to `folder`."""
    train_df, test_df = _train_test_split(observations, start)
    model = save_model(fit_change_model(train_df), folder)
    predictions = predict_changes(model, test_df)
    write_report(compute_roc_auc(predictions), folder)
    return predictions


def next_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price at every visit since 2022 using a model trained on earlier visits."""
    return backtest_prices(
        read_observations(spark, data_dir), make_scratch_path(spark, "next-price")
    )


def price_change_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price change probability for every visit since 2022, to help prioritise visits."""
    return backtest_changes(
        read_observations(spark, data_dir), make_scratch_path(spark, "price-change")
    )
