"""Time series analytics on station prices.

Rows are aggregated by day before any window function runs, so a chain that reports all of its
outlets under one id does not skew a task.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import days_between, period_start
from forecourt.functions.numbers import exact_product
from forecourt.functions.text import column_label
from forecourt.observations import (
    filter_complete,
    daily_prices,
    get_latest_prices,
    filter_priced,
    read_observations,
    add_visit_lags,
)
from forecourt.operators.columns import filter_in, filter_not_null
from forecourt.operators.skew import Lookup, find_skewed_keys, null_safe_join
from forecourt.operators.windows import compute_value_runs
from forecourt.schema import ETHANOL, GASOLINE, PRODUCTS, SERIES_KEYS, VISIT_KEYS
from forecourt.workspace import checkpoint, spill


def weekly_changes(observations: DataFrame) -> DataFrame:
    """Count daily price rises, cuts and holds per product and week, with the mean rise and cut."""
    lagged_df = filter_not_null(
        add_visit_lags(daily_prices(observations)), "prev_sale_price"
    )
    change = F.col("sale_price") - F.col("prev_sale_price")
    return lagged_df.groupBy(period_start("week"), "product").agg(
        F.count_if(change > 0).alias("rises"),
        F.count_if(change < 0).alias("cuts"),
        F.count_if(change == 0).alias("holds"),
        F.avg(F.when(change > 0, change)).alias("avg_rise"),
        F.avg(F.when(change < 0, -change)).alias("avg_cut"),
    )


def find_price_spells(observations: DataFrame) -> DataFrame:
    """Find each series' runs of observed days at a constant price, with the next run's price."""
    run_window = Window.partitionBy(*SERIES_KEYS).orderBy("run_no")
    return compute_value_runs(
        daily_prices(observations), SERIES_KEYS, "collected_on", "sale_price"
    ).select(
        *SERIES_KEYS,
        "first_date",
        "last_date",
        "sale_price",
        "observed_days",
        F.lead("sale_price").over(run_window).alias("next_price"),
        days_between(F.lead("first_date").over(run_window), "first_date").alias(
            "days_held"
        ),
    )


def visit_gaps(observations: DataFrame, long_gap_days: int = 28) -> DataFrame:
    """Compute each series' visit count, gaps and staleness relative to the latest visit overall."""
    prev_date = F.lag("collected_on").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("collected_on")
    )
    gap_stats = checkpoint(
        filter_complete(observations, *VISIT_KEYS)
        .select(*VISIT_KEYS)
        .distinct()
        .withColumn("gap", days_between("collected_on", prev_date))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("*").alias("visits"),
            F.max("collected_on").alias("last_date"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.count_if(F.col("gap") > long_gap_days).alias("long_gaps"),
        )
    )
    max_date = gap_stats.agg(F.max("last_date")).scalar()
    return gap_stats.withColumn("days_stale", days_between(max_date, "last_date"))


def weekly_grid(observations: DataFrame, max_fill_weeks: int = 4) -> DataFrame:
    """Resample each series to its last price per week, forward-filling short gaps."""
    daily_df = spill(daily_prices(observations))
    max_date = daily_df.agg(F.max("collected_on")).scalar()
    next_week = F.lead("week_start").over(
        Window.partitionBy(*SERIES_KEYS).orderBy("collected_on")
    )
    last_day = F.coalesce(F.date_sub("next_week", 1), max_date)
    weeks_covered = F.floor(days_between(last_day, "week_start") / 7).cast("int")
    return (
        daily_df.select("*", period_start("week"))
        .withColumn("next_week", next_week)
        .filter(~F.col("next_week").eqNullSafe(F.col("week_start")))
        .withColumn("reach", F.least(weeks_covered, F.lit(max_fill_weeks)))
        .withColumn("weeks_carried", F.explode(F.sequence(F.lit(0), "reach")))
        .withColumn("week_start", F.date_add("week_start", 7 * F.col("weeks_carried")))
        .select(*SERIES_KEYS, "week_start", "sale_price", "weeks_carried")
    )


def _rolling_aggregates(partials_df: DataFrame, days: int) -> DataFrame:
    """Replace the partial aggregates `rows`, `total`, `low` and `high` with rolling aggregates."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("day")
    rolling_window = series_window.rangeBetween(1 - days, Window.currentRow)
    aggregates = {
        "window_rows": F.sum("rows").over(rolling_window),
        f"avg_{days}d": F.sum("total").over(rolling_window)
        / F.sum("rows").over(rolling_window),
        f"min_{days}d": F.min("low").over(rolling_window),
        f"max_{days}d": F.max("high").over(rolling_window),
    }
    dated_df = partials_df.withColumn("day", F.unix_date("collected_on"))
    return dated_df.withColumns(aggregates).drop("day", "rows", "total", "low", "high")


def trailing_prices(observations: DataFrame, days: int = 28) -> DataFrame:
    """Add the series' rolling count, mean, min and max over the last `days` to every priced row.

    Non-skewed series use a single window. Skewed series are pre-aggregated by day, and the results
    are joined back to their rows.
    """
    price = F.col("sale_price")
    priced_df = filter_priced(observations, "station_id").select(*VISIT_KEYS, price)
    row_partials = {"rows": F.lit(1), "total": price, "low": price, "high": price}
    skewed_keys = find_skewed_keys(observations, SERIES_KEYS)
    if skewed_keys is None:
        return _rolling_aggregates(priced_df.withColumns(row_partials), days)
    non_skewed_df = _rolling_aggregates(
        null_safe_join(priced_df, skewed_keys, SERIES_KEYS, "left_anti").withColumns(
            row_partials
        ),
        days,
    )
    skewed_df = null_safe_join(priced_df, skewed_keys, SERIES_KEYS, "left_semi")
    daily_df = skewed_df.groupBy(*VISIT_KEYS).agg(
        F.count("*"), F.sum(price), F.min(price), F.max(price)
    )
    daily_lookup = Lookup(
        _rolling_aggregates(daily_df.toDF(*VISIT_KEYS, *row_partials), days), VISIT_KEYS
    )
    return non_skewed_df.unionByName(daily_lookup.attach(skewed_df))


def fuel_parity(
    observations: DataFrame,
    break_even: Decimal = Decimal("0.7"),
    max_age_days: int = 14,
) -> DataFrame:
    """Compare each daily ethanol price with the station's latest gasoline price, if recent enough.

    Ethanol yields about 70% of gasoline's mileage, so it is cost-effective up to that price ratio.
    """

    def min_price(product: str) -> Column:
        return F.min(F.when(F.col("product") == product, F.col("sale_price")))

    daily_df = (
        filter_in(
            filter_priced(observations, "station_id"), "product", [ETHANOL, GASOLINE]
        )
        .groupBy("station_id", "collected_on")
        .agg(
            min_price(ETHANOL).alias("ethanol_price"),
            min_price(GASOLINE).alias("gasoline_price"),
        )
    )
    ethanol = F.col("ethanol_price")
    gasoline = F.col("gasoline_price")
    quote = F.struct(F.col("collected_on").alias("gasoline_date"), gasoline)
    station_window = Window.partitionBy("station_id").orderBy("collected_on")
    is_recent = days_between("collected_on", "quote.gasoline_date") <= max_age_days
    return (
        daily_df.withColumn(
            "quote",
            F.last(F.when(gasoline.isNotNull(), quote), True).over(station_window),
        )
        .filter(ethanol.isNotNull())
        .withColumn("quote", F.when(is_recent, F.col("quote")))
        .select("station_id", "collected_on", ethanol, "quote.*")
        .withColumn("price_ratio", ethanol / gasoline)
        .withColumn("ethanol_pays", ethanol <= exact_product(gasoline, break_even))
    )


def price_board(
    observations: DataFrame, products: Sequence[str] = PRODUCTS
) -> DataFrame:
    """Pivot the latest prices to one row per station and one column per product."""
    price_columns = [
        F.max(F.when(F.col("product") == product, F.col("sale_price"))).alias(
            column_label(product)
        )
        for product in products
    ]
    return (
        get_latest_prices(filter_in(observations, "product", products))
        .groupBy("station_id")
        .agg(
            *price_columns,
            F.max("collected_on").alias("newest_date"),
            F.min("collected_on").alias("oldest_date"),
        )
    )


def price_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many stations raised, cut or held their price each week, and by how much."""
    return weekly_changes(read_observations(spark, data_dir))


def price_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each station's price was unchanged."""
    return find_price_spells(read_observations(spark, data_dir))


def survey_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visit frequency and staleness for each station and product."""
    return visit_gaps(read_observations(spark, data_dir))


def weekly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular visits to a weekly series, forward-filling prices over short gaps."""
    return weekly_grid(read_observations(spark, data_dir))


def moving_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with its station's 28-day rolling mean, min and max price."""
    return trailing_prices(read_observations(spark, data_dir))


def ethanol_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ethanol was cost-effective against each station's latest gasoline price."""
    return fuel_parity(read_observations(spark, data_dir))


def station_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's latest price for all six fuels, one column per fuel."""
    return price_board(read_observations(spark, data_dir))
