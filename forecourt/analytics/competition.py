"""Competition in local markets: price rankings, uniform pricing and price correlation."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import days_between
from forecourt.functions.numbers import exact_difference, exact_product
from forecourt.observations import read_observations, get_weekly_min_prices
from forecourt.operators.columns import filter_not_null
from forecourt.operators.similarity import find_correlated_pairs
from forecourt.operators.windows import top_n_per_key
from forecourt.schema import GASOLINE

CITY = ("state", "city")
DISTRICT_KEYS = (*CITY, "district")
_MARKET_KEYS = (*CITY, "product", "week_start")


def rank_cheapest_stations(observations: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` cheapest stations per city, product and week, with the market mean."""
    min_prices = get_weekly_min_prices(observations, *CITY)
    cheapest = top_n_per_key(
        min_prices, _MARKET_KEYS, ["sale_price", "station_id"], top_n, "price_rank"
    )
    market_stats = min_prices.groupBy(*_MARKET_KEYS).agg(
        F.count("*").alias("stations"), F.avg("sale_price").alias("city_avg_price")
    )
    return cheapest.join(market_stats.hint("merge"), list(_MARKET_KEYS)).select(
        *_MARKET_KEYS,
        "price_rank",
        "station_id",
        "sale_price",
        "stations",
        "city_avg_price"
    )


def find_uniform_price_runs(
    observations: DataFrame,
    max_ratio: Decimal = Decimal("1.01"),
    min_stations: int = 5,
    min_weeks: int = 4,
) -> DataFrame:
    """Find runs of consecutive weeks where a city's max/min price ratio is at most `max_ratio`."""
    price = F.col("sale_price")
    uniform_weeks = (
        get_weekly_min_prices(observations, *CITY)
        .groupBy(*_MARKET_KEYS)
        .agg(
            F.count("*").alias("stations"),
            F.min(price).alias("low"),
            F.max(price).alias("high"),
        )
        .filter(F.col("stations") >= min_stations)
        .filter(F.col("high") <= exact_product(F.col("low"), max_ratio))
    )
    # Gaps and islands: subtracting the row number in weeks maps all weeks of a run to one date.
    row_number = F.row_number().over(
        Window.partitionBy(*CITY, "product").orderBy("week_start")
    )
    return (
        uniform_weeks.withColumn("run", F.date_sub("week_start", 7 * row_number))
        .groupBy(*CITY, "product", "run")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").cast("int").alias("weeks"),
            F.min("stations").alias("min_stations"),
        )
        .filter(F.col("weeks") >= min_weeks)
        .drop("run")
    )


def district_changes(observations: DataFrame, product: str = GASOLINE) -> DataFrame:
    """Compute the week-over-week `change` in minimum price per district and station.

    It is null if the station has no price in that district for the previous calendar week.
    """
    station_window = Window.partitionBy(*DISTRICT_KEYS, "station_id").orderBy(
        "week_start"
    )
    is_consecutive = (
        days_between("week_start", F.lag("week_start").over(station_window)) == 7
    )
    return (
        get_weekly_min_prices(
            observations.filter(F.col("product") == product), *DISTRICT_KEYS
        )
        .withColumn(
            "before", F.when(is_consecutive, F.lag("sale_price").over(station_window))
        )
        .withColumn("change", exact_difference(F.col("sale_price"), F.col("before")))
        .select(*DISTRICT_KEYS, "station_id", "week_start", "change")
    )


def find_correlated_neighbours(
    observations: DataFrame,
    product: str = GASOLINE,
    min_weeks: int = 12,
    min_correlation: float = 0.6,
) -> DataFrame:
    """Find pairs of stations in the same district whose weekly price changes are correlated."""
    changes = filter_not_null(district_changes(observations, product), "change")
    points = changes.withColumn("week", F.unix_date("week_start"))
    pairs = find_correlated_pairs(
        points,
        DISTRICT_KEYS,
        "station_id",
        "week",
        "change",
        min_weeks,
        min_correlation,
    )
    return pairs.toDF(
        *DISTRICT_KEYS, "station_a", "station_b", "shared_weeks", "correlation"
    )


def cheapest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three cheapest stations per city, product and week."""
    return rank_cheapest_stations(read_observations(spark, data_dir))


def uniform_pricing_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities with near-uniform prices over consecutive weeks, a sign of weak competition."""
    return find_uniform_price_runs(read_observations(spark, data_dir))


def price_comovement_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find neighbouring stations with correlated gasoline price changes."""
    return find_correlated_neighbours(read_observations(spark, data_dir))
