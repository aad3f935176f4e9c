"""One-week-ahead forecast of the median price per state and product.

A state's median follows national momentum. It also has sampling noise, depending on which stations
were visited, and reverts to its typical premium over the national level. A single regression,
pooled across all series, combines momentum and mean reversion.
"""

from datetime import date

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import period_start
from forecourt.functions.numbers import array_median
from forecourt.models.fitting import (
    HOLDOUT_START,
    clip,
    fit_regression,
    null_if_implausible,
    predict,
    report_losses,
    save_model,
)
from forecourt.observations import filter_priced, read_observations
from forecourt.operators.quantiles import distributed_quantiles, histogram
from forecourt.operators.skew import Lookup
from forecourt.workspace import checkpoint, make_scratch_path

FORECAST_FEATURES = ("country_change", "country_momentum", "pull_month", "pull_quarter")

_MAX_WEEKLY_CHANGE = 0.1


def build_weekly_features(observations: DataFrame) -> DataFrame:
    """Return each weekly median with the next week's median and features that have no lookahead."""
    state_window = Window.partitionBy("state", "product").orderBy(
        F.unix_date("week_start")
    )
    price = F.col("current_price")
    log_change = F.log(price / F.max(price).over(state_window.rangeBetween(-7, -7)))
    priced = filter_priced(observations, "state")
    counts = histogram(priced, "state", "product", period_start("week"), "sale_price")
    week_keys = ["state", "product", "week_start"]
    medians = checkpoint(
        distributed_quantiles(counts, week_keys, "sale_price", {"current_price": 0.5})
        .select(*week_keys, "current_price", F.sqrt("row_count").alias("weight"))
        .withColumn("actual_next", F.max(price).over(state_window.rangeBetween(7, 7)))
        .withColumn("change", clip(log_change, _MAX_WEEKLY_CHANGE))
    )

    product_window = Window.partitionBy("product").orderBy("week_start")
    weight = F.when(F.col("change").isNotNull(), F.col("weight"))
    national_features = (
        medians.groupBy("product", "week_start")
        .agg(
            F.nvl(F.sum(weight * F.col("change")) / F.sum(weight), F.lit(0.0)).alias(
                "step"
            )
        )
        .select(
            "product",
            "week_start",
            F.col("step").alias("country_change"),
            F.avg("step")
            .over(product_window.rowsBetween(-3, 0))
            .alias("country_momentum"),
            F.sum("step").over(product_window).alias("country_level"),
        )
    )

    def compute_reversion(week_count: int) -> Column:
        recent_premiums = F.collect_list("premium").over(
            state_window.rowsBetween(1 - week_count, 0)
        )
        return array_median(recent_premiums) - F.col("premium")

    return (
        Lookup(national_features, ["product", "week_start"])
        .attach(medians)
        .withColumn("premium", F.log(price) - F.col("country_level"))
        .withColumns(
            {"pull_month": compute_reversion(4), "pull_quarter": compute_reversion(13)}
        )
        .select(
            "state", "product", "week_start", price, "actual_next", *FORECAST_FEATURES
        )
    )


def fit_forecast_model(weekly_features: DataFrame) -> LinearRegressionModel | None:
    """Fit a model of the log change to next week's median, excluding weeks distorted by typos."""
    valid_df = weekly_features.filter(
        null_if_implausible(F.col("pull_quarter")).isNotNull()
    )
    log_change = null_if_implausible(
        F.log(F.col("actual_next") / F.col("current_price"))
    )
    return fit_regression(valid_df, FORECAST_FEATURES, log_change)


def forecast_weekly_prices(
    model: LinearRegressionModel | None, weekly_features: DataFrame
) -> DataFrame:
    """Return `forecast_next` for each week, along with `current_price` and `actual_next`."""
    forecast = F.col("current_price") * F.exp(clip(F.col("prediction"), 1.0))
    scored = predict(model, weekly_features, FORECAST_FEATURES)
    output_columns = ("state", "product", "week_start", "current_price", "actual_next")
    return scored.select(*output_columns, forecast.alias("forecast_next"))


def backtest_weekly_forecast(
    observations: DataFrame, folder: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Forecast one week ahead from every week since `start`, and save the model and its loss."""
    weekly_features = checkpoint(build_weekly_features(observations))
    # The label comes from the following week, which must also end before `start` to avoid leakage.
    train_df = weekly_features.filter(F.date_add("week_start", 14) <= start)
    model = save_model(fit_forecast_model(train_df), folder)
    forecasts = forecast_weekly_prices(
        model, weekly_features.filter(F.col("week_start") >= start)
    )
    report_losses(
        forecasts, "actual_next", "forecast_next", F.col("current_price"), 2, folder
    )
    return forecasts


def weekly_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next week's median price per state and product for every week since 2022."""
    return backtest_weekly_forecast(
        read_observations(spark, data_dir), make_scratch_path(spark, "forecast")
    )
