"""Two-way fixed effects model that separates station price levels from weekly market levels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.observations import read_observations, get_weekly_min_prices
from forecourt.operators.skew import Lookup
from forecourt.schema import SERIES_KEYS
from forecourt.session import get_shuffle_partitions
from forecourt.workspace import checkpoint

_PRODUCT_WEEK_KEYS = ("product", "week_start")


def fit_station_effects(observations: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit log price = station effect + week level, per product, by alternating least squares.

    `price_factor` is exp(station effect). Weekly prices are partitioned by series once and cached,
    so each iteration shuffles only one partial mean per week and task.
    """
    weekly_prices = (
        get_weekly_min_prices(observations)
        .select(*SERIES_KEYS, "week_start", F.log("sale_price").alias("y"))
        .repartition(get_shuffle_partitions(observations.sparkSession), *SERIES_KEYS)
        .sortWithinPartitions(*SERIES_KEYS)
        .persist()
    )
    y = F.col("y")
    series_window = Window.partitionBy(*SERIES_KEYS)
    effect = F.avg(y - F.col("level"))
    try:
        levels = Lookup(
            weekly_prices.groupBy(*_PRODUCT_WEEK_KEYS).agg(F.avg(y).alias("level")),
            _PRODUCT_WEEK_KEYS,
        )
        for _ in range(iterations - 1):
            fitted = levels.attach(weekly_prices).withColumn(
                "effect", effect.over(series_window)
            )
            means = fitted.groupBy(*_PRODUCT_WEEK_KEYS).agg(
                F.avg(y - F.col("effect")).alias("level")
            )
            levels = levels.with_values(checkpoint(means))
        aggregations = [
            F.count("*").alias("weeks"),
            F.exp(effect).alias("price_factor"),
        ]
        return checkpoint(
            levels.attach(weekly_prices).groupBy(*SERIES_KEYS).agg(*aggregations)
        )
    finally:
        weekly_prices.unpersist()


def station_week_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's price relative to the market, controlling for the weeks it was visited."""
    return fit_station_effects(read_observations(spark, data_dir))
