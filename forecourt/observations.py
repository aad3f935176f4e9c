"""Typed price observations and the base aggregations used by most reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.dates import days_between, period_start
from forecourt.functions.parsing import parse_date, parse_decimal_comma
from forecourt.operators.columns import (
    add_year_month,
    add_pushdown_barrier,
    filter_not_null,
    require_columns,
)
from forecourt.operators.windows import latest_per_key
from forecourt.schema import SERIES_KEYS, STATION_COLUMNS, SURVEY_COLUMNS, VISIT_KEYS
from forecourt.sources.tables import read_table

PARSERS = {
    "collected_on": parse_date,
    "sale_price": parse_decimal_comma,
    "purchase_price": parse_decimal_comma,
}

# Station attributes, in the order used to break ties between rows on a station's latest date.
_TIEBREAK_COLUMNS = ("brand", "state", "city")
STATION_ATTRIBUTES = (
    *_TIEBREAK_COLUMNS,
    *(
        column
        for column in STATION_COLUMNS
        if column not in ("station_id", *_TIEBREAK_COLUMNS)
    ),
)


def parse_columns(raw: DataFrame) -> DataFrame:
    """Parse whichever of the date and price columns are present."""
    return raw.withColumns(
        {name: PARSERS[name](name) for name in raw.columns if name in PARSERS}
    )


def parse_observations(bronze: DataFrame) -> DataFrame:
    """Parse the date and both prices, and add `year` and `month`. No row or column is dropped."""
    require_columns(bronze, SURVEY_COLUMNS)
    return add_year_month(parse_columns(bronze), "collected_on")


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the bronze survey rows in `data_dir`."""
    return parse_observations(read_table(spark, data_dir, "survey_rows"))


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the incremental survey updates in `data_dir`."""
    return parse_observations(read_table(spark, data_dir, "survey_updates"))


def filter_complete(observations: DataFrame, *columns: str) -> DataFrame:
    """Keep parsed rows where all of `columns` are non-null."""
    parsed_columns = (column for column in columns if column in PARSERS)
    return filter_not_null(
        add_pushdown_barrier(observations, *parsed_columns), *columns
    )


def filter_priced(observations: DataFrame, *required_columns: str) -> DataFrame:
    """Keep rows with a positive sale price and non-null product, date and `required_columns`."""
    complete = filter_complete(
        observations, *required_columns, "product", "collected_on", "sale_price"
    )
    return complete.filter(F.col("sale_price") > 0)


def daily_prices(observations: DataFrame) -> DataFrame:
    """Return the minimum `sale_price` per station, product and day.

    Each series has at most one row per day in the result, so downstream window partitions are
    bounded by the number of days, regardless of how many rows a station reports.
    """
    priced = filter_priced(observations, "station_id")
    return priced.groupBy(*VISIT_KEYS).agg(F.min("sale_price").alias("sale_price"))


def get_weekly_min_prices(observations: DataFrame, *area_columns: str) -> DataFrame:
    """Return the minimum `sale_price` per area, station, product and week."""
    priced = filter_priced(observations, *area_columns, "station_id")
    weekly_groups = priced.groupBy(*area_columns, *SERIES_KEYS, period_start("week"))
    return weekly_groups.agg(F.min("sale_price").alias("sale_price"))


def add_visit_lags(visits: DataFrame) -> DataFrame:
    """Add the previous price, previous date and gap in days to a table with one row per visit."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("collected_on")
    lags = {
        f"prev_{name}": F.lag(name).over(series_window)
        for name in ("sale_price", "collected_on")
    }
    gap_days = days_between("collected_on", "prev_collected_on")
    return visits.withColumns(lags).withColumn("days_since_prev", gap_days)


def get_latest_prices(observations: DataFrame) -> DataFrame:
    """Return each series' latest priced date (`collected_on`) and minimum `sale_price` on that date."""
    latest = F.max(F.struct("collected_on", (-F.col("sale_price")).alias("negated")))
    return (
        filter_priced(observations, "station_id")
        .groupBy(*SERIES_KEYS)
        .agg(
            latest["collected_on"].alias("collected_on"),
            (-latest["negated"]).alias("sale_price"),
        )
    )


def get_current_stations(
    observations: DataFrame, through: str | None = None
) -> DataFrame:
    """Return the attributes and date of the latest observation per station ID, including null.

    `through` is the last column of `STATION_ATTRIBUTES` to include. Later attributes cannot affect
    tie-breaking on the earlier ones, so they are pruned from the scan.
    """
    count = (
        STATION_ATTRIBUTES.index(through) + 1 if through else len(STATION_ATTRIBUTES)
    )
    return latest_per_key(
        observations, ["station_id"], "collected_on", STATION_ATTRIBUTES[:count]
    )
