"""Price distribution audits: outlier detection and month-over-month drift."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import period_start
from forecourt.functions.numbers import exact_difference, exact_product
from forecourt.observations import filter_complete, filter_priced, read_observations
from forecourt.operators.quantiles import histogram, compute_quantile_bounds, log_bucket
from forecourt.operators.skew import Lookup
from forecourt.operators.windows import add_running_total
from forecourt.workspace import spill


def _compute_medians(
    counts: DataFrame, group_keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's `row_count` and median, averaging the two middle values as decimals."""
    low = F.col("middle.low")
    high = F.col("middle.high")
    median = F.when(low == high, low).otherwise(exact_difference(low, -high) / 2)
    median_bounds = compute_quantile_bounds(
        counts, group_keys, value_col, {"middle": 0.5}
    )
    return median_bounds.select(*group_keys, "row_count", median.alias(output_col))


def find_price_outliers(
    observations: DataFrame,
    mad_multiplier: Decimal = Decimal(5),
    median_fraction: Decimal = Decimal("0.2"),
    min_rows: int = 5,
) -> DataFrame:
    """Return rows whose price is an outlier for their state, product and week.

    An outlier differs from the median by more than both `mad_multiplier` median absolute
    deviations (MAD) and `median_fraction` of the median. Each group's bounds are computed from its
    price histogram, so individual rows only need to be compared with them.
    """
    group_keys = ["state", "product", "week_start"]
    complete_rows = filter_complete(
        observations, "state", "product", "collected_on", "sale_price"
    )
    rows = complete_rows.select("*", period_start("week"))
    price = F.col("sale_price")
    median = F.col("median_price")
    mad = F.col("mad")
    threshold = F.greatest(
        exact_product(mad, mad_multiplier),
        exact_product(F.abs(median), median_fraction),
    )
    counts = spill(histogram(rows, *group_keys, price))
    medians = _compute_medians(counts, group_keys, "sale_price", "median_price")
    median_lookup = Lookup(
        medians.filter(F.col("row_count") >= min_rows).drop("row_count"), group_keys
    )
    deviations = median_lookup.attach(counts).withColumn(
        "deviation", F.abs(exact_difference(price, median))
    )
    outlier_bounds = (
        _compute_medians(deviations, [*group_keys, "median_price"], "deviation", "mad")
        .drop("row_count")
        .withColumn("low", exact_difference(median, threshold))
        .withColumn("high", exact_difference(median, -threshold))
    )
    return (
        Lookup(outlier_bounds, group_keys)
        .attach(rows)
        .filter(~price.between(F.col("low"), F.col("high")))
        .select("state", "product", "station_id", "collected_on", price, median, mad)
    )


def compute_monthly_drift(observations: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive months per product.

    The cumulative distributions are summed over distinct prices, bucketed to spread the work
    across tasks.
    """
    counts = histogram(
        filter_priced(observations), "product", period_start("month"), "sale_price"
    )
    # Emit each count twice: for its own month and as the baseline for the next month.
    shifted_counts = counts.withColumn("shift", F.explode(F.lit([0, 1]))).withColumn(
        "month_start", F.add_months("month_start", "shift")
    )
    group_keys = ["product", "month_start"]
    distributions = spill(
        shifted_counts.groupBy(*group_keys, "sale_price").agg(
            F.sum(F.col("row_count") * (1 - F.col("shift"))).alias("now"),
            F.sum(F.col("row_count") * F.col("shift")).alias("before"),
        )
    )
    for period in ("now", "before"):
        running_totals = add_running_total(
            distributions,
            group_keys,
            ["sale_price"],
            F.col(period),
            log_bucket("sale_price"),
        )
        cdf = F.try_divide(F.col("total_before") + F.col(period), "key_total")
        distributions = running_totals.select(
            *distributions.columns, cdf.alias(f"share_{period}")
        )
    return (
        distributions.withColumn(
            "gap", F.abs(F.col("share_now") - F.col("share_before"))
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("now").alias("row_count"),
            F.sum("before").alias("prev_row_count"),
            F.max("gap").alias("ks_distance"),
        )
        .filter(F.col("ks_distance").isNotNull())
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sale prices far from their state's weekly median, such as misplaced decimal commas."""
    return find_price_outliers(read_observations(spark, data_dir))


def price_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month drift in each product's price distribution."""
    return compute_monthly_drift(read_observations(spark, data_dir))
