"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.dates import period_start
from forecourt.observations import filter_complete, filter_priced, read_observations
from forecourt.sinks.parquet import write_snapshot
from forecourt.workspace import make_scratch_path

# 2 ** 15 registers: at most 32 KB per sketch, with a standard error of 0.6%.
_HLL_LOG_REGISTERS = 15
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Enough counters to keep a price's count error below 0.1% of its group's rows.
_TRACKED_PRICES = 4_000


def station_sketches(observations: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of station ids per month and brand."""
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("station_id"), _HLL_LOG_REGISTERS)
    complete_df = filter_complete(observations, "station_id", "brand", "collected_on")
    return complete_df.groupBy(period_start("month"), "brand").agg(
        sketch.alias("sketch")
    )


def estimate_stations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct stations by year and brand from monthly sketches; null marks a total."""
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_stations")
    return (
        sketches.withColumn("year", F.year("month_start"))
        .cube("year", "brand")
        .agg(estimate)
    )


def national_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate price quantiles per product and month; a null month marks the all-time row."""
    quantiles = F.percentile_approx(
        "sale_price", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        filter_priced(observations)
        .select("product", period_start("month"), "sale_price")
        .groupingSets(
            [["product", "month_start"], ["product"]], "product", "month_start"
        )
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def common_prices(observations: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the prices that account for about `min_share` or more of a product's rows in a year.

    The threshold is 25% below `min_share`. That margin exceeds the sketch's error, so there are no
    false negatives.
    """
    threshold = 0.75 * min_share
    candidates = F.expr(
        f"approx_top_k(sale_price, {int(2 / min_share)}, {_TRACKED_PRICES})"
    )
    return (
        filter_priced(observations)
        .groupBy("product", F.year("collected_on").alias("year"))
        .agg(candidates.alias("candidates"), F.count("*").alias("group_rows"))
        .select("product", "year", F.inline("candidates"), "group_rows")
        .toDF("product", "year", "sale_price", "approx_rows", "group_rows")
        .filter(F.col("approx_rows") >= threshold * F.col("group_rows"))
    )


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations by brand and year, with totals, from stored monthly sketches."""
    sketches = station_sketches(read_observations(spark, data_dir))
    return estimate_stations(
        write_snapshot(sketches, make_scratch_path(spark, "station-sketches"))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's national price quantiles per month and over all time."""
    return national_quantiles(read_observations(spark, data_dir))


def frequent_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent price points per product and year."""
    return common_prices(read_observations(spark, data_dir))
