"""Price levels by area and period: bulletins, percentiles, indices and margins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import month_number, period_start, time_bucket
from forecourt.functions.numbers import exact_difference
from forecourt.observations import filter_priced, read_observations
from forecourt.operators.columns import filter_not_null
from forecourt.operators.quantiles import distributed_quantiles, histogram
from forecourt.operators.skew import null_safe_join
from forecourt.schema import SERIES_KEYS
from forecourt.workspace import spill

_AREA_COLUMNS = ("region", "state", "city")
_BULLETIN_KEYS = ("week_start", "product", "area_level", *_AREA_COLUMNS)
_MEASURES = {
    "avg_price": F.avg,
    "min_price": F.min,
    "max_price": F.max,
    "stddev_price": F.stddev,
}
_PERCENTILES = (10, 25, 50, 75, 90)
_PRICE_COLUMNS = ("sale_price", "purchase_price")


def _aggregate_by_area(
    df: DataFrame, keys: Sequence[str], *figures: Column
) -> DataFrame:
    """Aggregate by `keys` at country, region, state and city level, labelled by `area_level`."""
    grouping_sets = [
        [*keys, *_AREA_COLUMNS[:depth]] for depth in range(len(_AREA_COLUMNS) + 1)
    ]
    level_labels = [
        F.when(F.grouping(area) == 0, area) for area in reversed(_AREA_COLUMNS)
    ]
    area_level = F.coalesce(*level_labels, F.lit("country")).alias("area_level")
    return df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(area_level, *figures)


def _count_weekly_stations(df: DataFrame) -> DataFrame:
    """Compute the exact distinct count of `stations` for each bulletin row.

    A distinct count at four levels would shuffle every station and week four times. Encoding the
    observed weeks as a bitmask shuffles each station per year instead of per week.
    """
    week_bit = F.expr("shiftleft(1L, CAST((dayofyear(week_start) - 1) DIV 7 AS INT))")
    station_keys = ["product", "station_id", "year_start"]
    week_masks = (
        filter_not_null(df, "station_id")
        .withColumn("year_start", time_bucket("week_start", "year"))
        .groupBy(*station_keys, *_AREA_COLUMNS)
        .agg(F.bit_or(week_bit).alias("weeks"))
    )
    last_possible_monday = F.date_add("year_start", 7 * F.col("week_no") + 6)
    return (
        _aggregate_by_area(week_masks, station_keys, F.bit_or("weeks").alias("weeks"))
        .withColumn("week_no", F.explode(F.sequence(F.lit(0), F.lit(52))))
        .filter(F.getbit("weeks", "week_no") == 1)
        .withColumn("week_start", time_bucket(last_possible_monday, "week"))
        .groupBy(*_BULLETIN_KEYS)
        .agg(F.count("*").alias("stations"))
    )


def weekly_bulletin(observations: DataFrame) -> DataFrame:
    """Compute weekly price statistics per product at country, region, state and city level."""
    priced = filter_priced(observations).select("*", period_start("week"))
    price_stats = _aggregate_by_area(
        priced,
        ["week_start", "product"],
        F.count("*").alias("row_count"),
        *(agg_func("sale_price").alias(name) for name, agg_func in _MEASURES.items()),
    )
    bulletin = null_safe_join(
        price_stats,
        _count_weekly_stations(priced).hint("merge"),
        _BULLETIN_KEYS,
        "left",
    )
    station_count = F.coalesce("stations", F.lit(0)).alias("stations")
    return bulletin.select(*_BULLETIN_KEYS, "row_count", station_count, *_MEASURES)


def monthly_percentiles(observations: DataFrame) -> DataFrame:
    """Compute exact price percentiles per state, product and month."""
    priced = filter_priced(observations, "state")
    counts = histogram(priced, "state", "product", period_start("month"), "sale_price")
    quantiles = {f"p{percentile}": percentile / 100 for percentile in _PERCENTILES}
    return distributed_quantiles(
        counts, ["state", "product", "month_start"], "sale_price", quantiles
    )


def monthly_ratios(observations: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year mean price ratios per state and product."""
    month_window = Window.partitionBy("state", "product").orderBy(
        month_number("month_start")
    )

    def compute_ratio(lag_months: int) -> Column:
        return F.col("avg_price") / F.max("avg_price").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )

    return (
        filter_priced(observations, "state")
        .groupBy("state", "product", period_start("month"))
        .agg(F.avg("sale_price").alias("avg_price"))
        .withColumns({"month_ratio": compute_ratio(1), "year_ratio": compute_ratio(12)})
    )


def matched_index(observations: DataFrame) -> DataFrame:
    """Compute a chained monthly index per product from stations priced in both months of each link.

    Stations are first aggregated by their previous priced month. Each link then uses the one
    group, out of those few, whose previous month matches the product's previous observed month.
    """
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("month_start")
    log_ratios = (
        filter_priced(observations, "station_id")
        .groupBy(*SERIES_KEYS, period_start("month"))
        .agg(F.avg("sale_price").alias("price"))
        .withColumn("priced_before", F.lag("month_start").over(series_window))
        .withColumn(
            "log_ratio", F.log(F.col("price") / F.lag("price").over(series_window))
        )
        .groupBy("product", "month_start", "priced_before")
        .agg(F.count("*").alias("stations"), F.avg("log_ratio").alias("log_ratio"))
    )
    month_window = Window.partitionBy("product").orderBy(month_number("month_start"))
    previous_month = F.max("month_start").over(
        month_window.rangeBetween(Window.unboundedPreceding, -1)
    )

    def sum_matched(column: str) -> Column:
        return F.sum(F.when(F.col("is_link"), F.col(column)).otherwise(0))

    return (
        log_ratios.withColumn("is_link", F.col("priced_before") == previous_month)
        .groupBy("product", "month_start")
        .agg(
            sum_matched("stations").alias("matched_stations"),
            sum_matched("log_ratio").alias("log_link"),
        )
        .withColumn("link_ratio", F.exp("log_link"))
        .withColumn("price_index", 100 * F.exp(F.sum("log_link").over(month_window)))
        .drop("log_link")
    )


def monthly_margins(observations: DataFrame) -> DataFrame:
    """Compute gross margins per brand, product and month from rows with a known purchase price."""
    sale_price = F.col("sale_price")
    cost = F.col("purchase_price")
    row_count = F.col("row_count")
    group_keys = ["brand", "product", "month_start"]
    priced = filter_priced(observations, "brand").select("*", period_start("month"))
    masked_prices = (
        F.when(cost > 0, F.col(name)).alias(name) for name in _PRICE_COLUMNS
    )
    counts = spill(histogram(priced, *group_keys, *masked_prices))
    known_cost_count = F.sum(F.when(cost.isNotNull(), row_count).otherwise(0))
    totals = counts.groupBy(*group_keys).agg(
        F.sum(row_count).alias("row_count"),
        known_cost_count.alias("costed_rows"),
        F.try_divide(F.sum(sale_price * row_count), known_cost_count).alias("avg_sale"),
        F.try_divide(F.sum(cost * row_count), known_cost_count).alias("avg_purchase"),
        F.sum(F.when(sale_price < cost, row_count).otherwise(0)).alias("loss_rows"),
    )
    margins = counts.filter(cost.isNotNull()).withColumn(
        "margin", exact_difference(sale_price, cost)
    )
    medians = distributed_quantiles(
        margins, group_keys, "margin", {"median_margin": 0.5}
    )
    return totals.join(medians.drop("row_count"), group_keys, "left").select(
        *group_keys,
        "row_count",
        "costed_rows",
        "avg_sale",
        "avg_purchase",
        "median_margin",
        "loss_rows",
    )


def price_bulletin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly price bulletin for the country and every region, state and city."""
    return weekly_bulletin(read_observations(spark, data_dir))


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact sale price percentiles by state, product and month."""
    return monthly_percentiles(read_observations(spark, data_dir))


def year_over_year_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's monthly mean price month over month and year over year."""
    return monthly_ratios(read_observations(spark, data_dir))


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly price index that controls for changes in the sample of surveyed stations."""
    return matched_index(read_observations(spark, data_dir))


def retail_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross margin between sale and purchase price by brand, product and month."""
    return monthly_margins(read_observations(spark, data_dir))
