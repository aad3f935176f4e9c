"""Station brand history, brand switches and the effect of brand on price."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import period_start
from forecourt.functions.numbers import percent
from forecourt.observations import filter_complete, filter_priced, read_observations
from forecourt.operators.columns import filter_not_null
from forecourt.operators.quantiles import distributed_median, histogram
from forecourt.operators.skew import Lookup
from forecourt.operators.windows import compute_value_runs
from forecourt.schema import GASOLINE
from forecourt.sinks.parquet import write_snapshot
from forecourt.workspace import make_scratch_path


def _daily_station_brands(observations: DataFrame) -> DataFrame:
    """Return the minimum brand per station and day, limiting each history to one row per day."""
    day_keys = ["station_id", "collected_on"]
    return (
        filter_complete(observations, *day_keys, "brand")
        .groupBy(*day_keys)
        .agg(F.min("brand").alias("brand"))
    )


def brand_versions(observations: DataFrame) -> DataFrame:
    """Build each station's brand history as a type 2 slowly changing dimension without gaps."""
    runs = compute_value_runs(
        _daily_station_brands(observations), ["station_id"], "collected_on", "brand"
    )
    valid_to = F.lead("first_date").over(
        Window.partitionBy("station_id").orderBy("run_no")
    )
    return runs.select(
        "station_id",
        F.col("run_no").alias("version_no"),
        "brand",
        F.col("first_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        F.col("last_date").alias("last_seen"),
        valid_to.isNull().alias("is_current"),
    )


def brand_switches(observations: DataFrame) -> DataFrame:
    """Return the dates on which a station's brand changed from its previous observed day."""
    previous_brand = F.lag("brand").over(
        Window.partitionBy("station_id").orderBy("collected_on")
    )
    daily_brands = _daily_station_brands(observations).select(
        "station_id", "collected_on", previous_brand, "brand"
    )
    transitions = daily_brands.toDF(
        "station_id", "switch_date", "from_brand", "to_brand"
    )
    return transitions.filter("from_brand <> to_brand")


def yearly_transitions(observations: DataFrame) -> DataFrame:
    """Count switches per year and brand pair, with their share of all switches from that brand."""
    outgoing_switches = F.sum("switches").over(Window.partitionBy("year", "from_brand"))
    return (
        brand_switches(observations)
        .groupBy(F.year("switch_date").alias("year"), "from_brand", "to_brand")
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("station_id").alias("stations"),
        )
        .withColumn("share_pct", percent(F.col("switches"), outgoing_switches))
    )


def local_price_premium(observations: DataFrame) -> DataFrame:
    """Compute the median ratio of a brand's prices to its competitors' mean in the same market.

    A market is a city, product and week. Rows are counted per brand and price before windowing.
    """
    market_keys = ["state", "city", "product", "week_start"]
    priced = filter_priced(observations, "state", "city", "brand").select(
        "*", period_start("week")
    )
    counts = histogram(
        priced,
        *market_keys,
        "brand",
        F.year("collected_on").alias("year"),
        "sale_price",
    )
    market_window = Window.partitionBy(*market_keys)
    counts = counts.withColumn(
        "brand_no", F.dense_rank().over(market_window.orderBy("brand"))
    )

    def sum_over_competitors(amount: Column) -> Column:
        # Subtracting the brand's sum from the market total would lose precision on extreme prices.
        windows = (
            market_window.orderBy(order("brand_no")) for order in (F.asc, F.desc)
        )
        frames = (
            window.rangeBetween(Window.unboundedPreceding, -1) for window in windows
        )
        partial_sums = (F.sum(amount).over(frame) for frame in frames)
        return sum(F.coalesce(partial_sum, F.lit(0)) for partial_sum in partial_sums)

    competitor_totals = {
        "rival_rows": sum_over_competitors(F.col("row_count")),
        "rival_sum": sum_over_competitors(F.col("row_count") * F.col("sale_price")),
    }
    ratio = F.try_divide("sale_price", F.col("rival_sum") / F.col("rival_rows")).alias(
        "ratio"
    )
    group_keys = ["brand", "product", "year"]
    ratios = (
        counts.withColumns(competitor_totals)
        .filter("rival_rows > 0")
        .select(*group_keys, ratio, "row_count")
    )
    medians = distributed_median(ratios, group_keys, "ratio")
    return medians.withColumnsRenamed(
        {"row_count": "compared_rows", "median": "median_ratio"}
    )


def switch_effects(
    observations: DataFrame, product: str = GASOLINE, days: int = 56
) -> DataFrame:
    """Average a station's price relative to the national weekly mean before and after each switch.

    Brand switches are unioned with daily totals, then aggregated over two range frames per station.
    """
    priced = (
        filter_priced(observations)
        .filter(F.col("product") == product)
        .select("*", period_start("week"))
    )
    national_means = priced.groupBy("week_start").agg(
        F.avg("sale_price").alias("country_price")
    )
    relative_price = F.col("sale_price") / F.col("country_price")
    daily_totals = (
        Lookup(national_means, ["week_start"])
        .attach(filter_not_null(priced, "station_id"))
        .groupBy("station_id", F.unix_date("collected_on").alias("day"))
        .agg(
            F.count("*").alias("row_count"), F.sum(relative_price).alias("relative_sum")
        )
    )
    switches = brand_switches(observations)
    station_window = Window.partitionBy("station_id").orderBy("day")
    metrics = {}
    for period, bounds in (("before", (-days, -1)), ("after", (0, days - 1))):
        frame = station_window.rangeBetween(*bounds)
        row_count = F.sum("row_count").over(frame)
        metrics[f"rows_{period}"] = F.coalesce(row_count, F.lit(0))
        metrics[f"ratio_{period}"] = F.sum("relative_sum").over(frame) / row_count
    return (
        switches.withColumn("day", F.unix_date("switch_date"))
        .unionByName(daily_totals, allowMissingColumns=True)
        .withColumns(metrics)
        .filter(F.col("switch_date").isNotNull())
        .select(*switches.columns, *metrics)
    )


def station_brand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a snapshot of each station's brand history with validity dates, and read it back."""
    versions = brand_versions(read_observations(spark, data_dir))
    return write_snapshot(versions, make_scratch_path(spark, "brand-history"))


def brand_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations that switched from one brand to another, per year."""
    return yearly_transitions(read_observations(spark, data_dir))


def brand_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each brand's price premium or discount relative to its local competitors."""
    return local_price_premium(read_observations(spark, data_dir))


def rebrand_price_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a station's relative gasoline price in the eight weeks before and after a rebrand."""
    return switch_effects(read_observations(spark, data_dir))
