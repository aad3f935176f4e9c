"""Jobs that build the two gold tables: price history and current stations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.dates import days_between
from forecourt.lake import Lake
from forecourt.observations import get_current_stations, read_observations
from forecourt.operators.columns import conform_columns
from forecourt.operators.skew import is_small_scan
from forecourt.operators.windows import add_lag_columns
from forecourt.schema import (
    HISTORY_SCHEMA,
    MONTH_KEYS,
    SERIES_KEYS,
    SILVER_SCHEMA,
    STATIONS_SCHEMA,
    SURVEY_COLUMNS,
    VISIT_KEYS,
)
from forecourt.sinks.parquet import write_snapshot
from forecourt.sources.tables import read_lake_table

# Tiebreakers for rows with the same series, date and price. Rows that still tie are identical.
_TIEBREAK_COLUMNS = [
    column
    for column in dict.fromkeys(["brand", "purchase_price", *SURVEY_COLUMNS])
    if column not in (*VISIT_KEYS, "sale_price")
]


def add_observation_lags(
    observations: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Add the previous price and date in each row's series, and the days since that date."""
    tiebreak_cols = [
        column for column in _TIEBREAK_COLUMNS if column in observations.columns
    ]
    partition_keys = [key for key in keys if key == "station_id"]
    lagged = add_lag_columns(
        observations,
        keys,
        "collected_on",
        ["sale_price"],
        tiebreak_cols,
        partition_keys,
    )
    return lagged.withColumn(
        "days_since_prev", days_between("collected_on", "prev_collected_on")
    )


def write_history(silver: DataFrame, path: str) -> DataFrame:
    """Build the price history from `silver`, overwrite the stored table, and return it.

    Rows are shuffled once, by station, and written by the task that computes their lags. Only a
    small table is shuffled again, to produce one file per month.
    """
    history = add_observation_lags(conform_columns(silver, SILVER_SCHEMA))
    return write_snapshot(
        conform_columns(history, HISTORY_SCHEMA),
        path,
        MONTH_KEYS,
        is_small_scan(silver),
    )


def write_stations(silver: DataFrame, path: str) -> DataFrame:
    """Build the station dimension from `silver`, overwrite the stored table, and return it."""
    return write_snapshot(
        conform_columns(get_current_stations(silver), STATIONS_SCHEMA), path
    )


def rebuild_gold(spark: SparkSession, lake: Lake) -> None:
    """Rebuild both tables from all of silver, since late-arriving data changes subsequent lags."""
    silver = read_lake_table(spark, lake.silver, SILVER_SCHEMA)
    write_history(silver, lake.history)
    write_stations(silver, lake.stations)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with the previous price, previous date and day gap in its series."""
    return write_history(
        read_observations(spark, data_dir), Lake.scratch(spark).history
    )


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station with its latest name, address and brand."""
    return write_stations(
        read_observations(spark, data_dir), Lake.scratch(spark).stations
    )
