"""Simple extracts of the observations, each a typical use of one operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.analytics.dashboard import DEFAULT_BRANDS, DEFAULT_PRODUCTS
from forecourt.functions.dates import days_between, period_start, utc_day
from forecourt.observations import read_observations, read_updates
from forecourt.operators.columns import (
    add_batch_name,
    cast_columns,
    conform_columns,
    get_distinct_values,
    filter_in,
)
from forecourt.operators.quantiles import histogram
from forecourt.operators.windows import latest_per_key, add_lag_columns
from forecourt.schema import (
    LAG_COLUMNS,
    MONTH_KEYS,
    PUBLISHED_HISTORY_SCHEMA,
    SERIES_KEYS,
    VISIT_KEYS,
    build_schema,
)
from forecourt.sources.tables import read_table


def street_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per station address, with the street number cast to int (null for `S/N` or `0`)."""
    bronze = cast_columns(
        read_table(spark, data_dir, "survey_rows"), {"street_number": "int"}
    )
    street_number = F.nullif("street_number", F.lit(0)).alias("street_number")
    return histogram(bronze, "station_id", "street", street_number)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per year and month partition."""
    return histogram(read_observations(spark, data_dir), *MONTH_KEYS)


def batch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per bronze file and add the file's batch name."""
    return add_batch_name(
        histogram(read_table(spark, data_dir, "survey_rows"), "file_name")
    )


def visit_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day and add the week and year buckets used by the charts."""
    daily_counts = histogram(read_observations(spark, data_dir), "collected_on")
    return daily_counts.select(
        "collected_on", period_start("week"), period_start("year"), "row_count"
    )


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's rows by the delay in days between collection and arrival."""
    delay = days_between(utc_day("received_at"), "collected_on").alias("delay_days")
    return histogram(read_updates(spark, data_dir), "delivery_no", delay)


def distinct_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each categorical column."""
    bronze = read_table(spark, data_dir, "survey_rows")
    return get_distinct_values(bronze, "region", "state", "product", "unit", "brand")


def warehouse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed observations in the warehouse's column order."""
    columns = [
        name for name in PUBLISHED_HISTORY_SCHEMA.names if name not in LAG_COLUMNS
    ]
    return conform_columns(read_observations(spark, data_dir), build_schema(*columns))


def selected_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the observations to the dashboard's default products and brands."""
    filtered = filter_in(
        read_observations(spark, data_dir), "product", DEFAULT_PRODUCTS
    )
    return filter_in(filtered, "brand", DEFAULT_BRANDS).select(
        *VISIT_KEYS, "brand", "sale_price"
    )


def purchase_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's purchase price with the previous value in its series."""
    purchase_prices = read_observations(spark, data_dir).select(
        *VISIT_KEYS, "purchase_price"
    )
    return add_lag_columns(
        purchase_prices, SERIES_KEYS, "collected_on", ["purchase_price"]
    )


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale price, brand and date of the latest observation per station and product."""
    observations = read_observations(spark, data_dir)
    return latest_per_key(
        observations, SERIES_KEYS, "collected_on", ["sale_price", "brand"]
    )
