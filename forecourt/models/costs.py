"""Cost pass-through estimation and imputation of missing purchase prices."""

from datetime import date

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt import filesystem
from forecourt.functions.dates import period_start
from forecourt.models.fitting import (
    HOLDOUT_START,
    IMPLAUSIBLE_LOG_RATIO,
    clip,
    fit_regression,
    null_if_implausible,
    predict,
    report_losses,
    save_model,
)
from forecourt.observations import filter_complete, filter_priced, read_observations
from forecourt.operators.columns import filter_not_null
from forecourt.operators.quantiles import distributed_median, histogram
from forecourt.operators.skew import Lookup
from forecourt.schema import SERIES_KEYS, VISIT_KEYS
from forecourt.sinks.parquet import write_snapshot
from forecourt.workspace import make_scratch_path, spill

COST_FEATURES = (
    "station_effect",
    "product_effect",
    "unusual_premium",
    "unexplained_premium",
)

# Smoothing prior: a station's or product's own cost ratio has 50% weight at this many known costs.
_PRIOR_VISITS = 3
_EFFECT_KEYS = {"station": "station_id", "product": "product"}


def fit_pass_through(observations: DataFrame, min_rows: int = 30) -> DataFrame:
    """Fit a least-squares regression of sale price on purchase price per state and product.

    Rows priced at under half or over twice their cost are excluded as decimal separator errors.
    """
    sale_price = F.col("sale_price")
    cost = F.col("purchase_price")
    return (
        filter_complete(
            observations, "state", "product", "sale_price", "purchase_price"
        )
        .filter((cost > 0) & sale_price.between(cost / 2, cost * 2))
        .groupBy("state", "product")
        .agg(
            F.count("*").alias("row_count"),
            F.regr_slope(sale_price, cost).alias("slope"),
            F.regr_intercept(sale_price, cost).alias("intercept"),
            F.when(
                F.min(sale_price) < F.max(sale_price), F.regr_r2(sale_price, cost)
            ).alias("r_squared"),
            (F.min(cost) < F.max(cost)).alias("cost_varies"),
        )
        .filter((F.col("row_count") >= min_rows) & F.col("cost_varies"))
        .drop("cost_varies")
    )


def build_cost_visits(observations: DataFrame) -> DataFrame:
    """Return each visit's minimum sale and purchase prices and `premium` over the weekly mean."""
    cost = F.col("purchase_price")
    visits = spill(
        filter_priced(observations, "station_id")
        .groupBy(*VISIT_KEYS)
        .agg(
            F.min("sale_price").alias("sale_price"),
            F.min(F.when(cost > 0, cost)).alias("purchase_price"),
        )
    ).select("*", period_start("week"))
    market_levels = visits.groupBy("product", "week_start").agg(
        F.avg(F.log("sale_price")).alias("level")
    )
    mean_premium = F.avg("premium").over(Window.partitionBy(*SERIES_KEYS))
    return (
        Lookup(market_levels, ["product", "week_start"])
        .attach(visits)
        .withColumn(
            "premium", null_if_implausible(F.log("sale_price") - F.col("level"))
        )
        .withColumn("unusual_premium", F.col("premium") - mean_premium)
        .drop("week_start")
    )


def _cost_ratio() -> Column:
    return F.col("purchase_price") / F.col("sale_price")


def _add_target_encodings(
    visits: DataFrame, folder: str, own_residual: Column | None = None
) -> DataFrame:
    """Add smoothed station and product target encodings of the log cost ratio residual.

    For training rows, `own_residual` is excluded (leave-one-out) to prevent target leakage.
    """
    for name, key in _EFFECT_KEYS.items():
        totals = visits.sparkSession.read.parquet(f"{folder}/{name}_totals")
        total = F.col("residual_sum")
        count = F.coalesce("known_costs", F.lit(0))
        if own_residual is not None:
            total, count = total - own_residual, count - 1
        encodings = {
            f"{name}_effect": total / (count + _PRIOR_VISITS),
            f"{name}_doubt": _PRIOR_VISITS / (count + _PRIOR_VISITS),
        }
        joined = Lookup(totals, [key]).attach(visits, "left")
        visits = joined.withColumns(encodings).drop("residual_sum", "known_costs")
    return visits.withColumn(
        "unexplained_premium", F.col("premium") * F.col("station_doubt")
    )


def fit_cost_model(visits: DataFrame, folder: str) -> None:
    """Fit a model of the log ratio of purchase to sale price and save it to `folder`."""
    labelled = filter_not_null(
        visits.withColumn("ratio", null_if_implausible(F.log(_cost_ratio()))), "ratio"
    )
    residual = F.col("ratio") - (labelled.agg(F.avg("ratio")).first()[0] or 0.0)
    for name, key in _EFFECT_KEYS.items():
        totals = labelled.groupBy(key).agg(
            F.sum(residual).alias("residual_sum"), F.count("*").alias("known_costs")
        )
        write_snapshot(totals, f"{folder}/{name}_totals")
    model = fit_regression(
        _add_target_encodings(labelled, folder, residual), COST_FEATURES, F.col("ratio")
    )
    save_model(model, folder)


def estimate_costs(visits: DataFrame, folder: str) -> DataFrame:
    """Predict `estimated_purchase` for each visit using the model saved in `folder`."""
    is_fitted = filesystem.exists(visits.sparkSession, f"{folder}/model")
    model = LinearRegressionModel.load(f"{folder}/model") if is_fitted else None
    # A mistyped sale price says nothing about the cost, so fall back to the market price.
    sale_price = F.when(F.isnull("premium"), F.exp("level")).otherwise(
        F.col("sale_price")
    )
    estimate = sale_price * F.exp(clip(F.col("prediction"), IMPLAUSIBLE_LOG_RATIO))
    scored = predict(model, _add_target_encodings(visits, folder), COST_FEATURES)
    price_columns = [
        "sale_price",
        "purchase_price",
        estimate.alias("estimated_purchase"),
    ]
    return scored.select(*VISIT_KEYS, *price_columns)


def backtest_costs(
    observations: DataFrame, folder: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Train on visits before `start`, predict the rest and report loss against a median-ratio baseline."""
    visits = spill(build_cost_visits(observations))
    is_train = F.col("collected_on") < start
    fit_cost_model(visits.filter(is_train), folder)
    estimates = estimate_costs(visits.filter(~is_train), folder)

    labelled = filter_not_null(visits.filter(is_train), "purchase_price")
    median_ratio = distributed_median(
        histogram(labelled, _cost_ratio().alias("ratio")), [], "ratio"
    )
    baseline = F.col("sale_price") * median_ratio.select("median").scalar()
    report_losses(
        estimates, "purchase_price", "estimated_purchase", baseline, 1, folder
    )
    return estimates


def cost_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pass-through from purchase price to sale price per state and product."""
    return fit_pass_through(read_observations(spark, data_dir))


def purchase_price_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a purchase price for every visit since 2022, so margins can cover all stations."""
    return backtest_costs(
        read_observations(spark, data_dir), make_scratch_path(spark, "purchase-price")
    )
