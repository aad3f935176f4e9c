"""Streaming jobs for the station dimension and each station's survey sessions.

The target table is each job's only state, and a batch rewrites only the shards that it changes.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from forecourt.functions.dates import days_between
from forecourt.observations import (
    filter_complete,
    get_current_stations,
    parse_columns,
    read_observations,
)
from forecourt.operators.columns import filter_not_null
from forecourt.operators.quantiles import histogram
from forecourt.operators.skew import null_safe_join
from forecourt.schema import STATION_COLUMNS, build_schema
from forecourt.sinks.sharded import ShardedTable
from forecourt.streaming.runner import StreamTable, backfill
from forecourt.workspace import checkpoint

DATED_STATIONS_SCHEMA = build_schema(*STATION_COLUMNS, "last_collected_on")
_SESSIONS_SCHEMA = (
    "station_id STRING, first_date DATE, last_date DATE, row_count BIGINT"
)
_LAST_BATCH_FILE = "_last_batch"


def upsert_station_batch(observations: DataFrame, table: StreamTable) -> None:
    """Upsert new and changed stations from parsed observations into the station table.

    Existing and incoming rows are ranked by collection date, so late data never overwrites newer data.
    """
    stations = ShardedTable(
        observations.sparkSession, table.path, DATED_STATIONS_SCHEMA
    )
    columns = [*STATION_COLUMNS, "collected_on"]
    incoming_df = checkpoint(
        get_current_stations(filter_not_null(observations, "station_id")).select(
            *columns
        )
    )
    existing_df = stations.read_near(incoming_df).toDF(*columns)
    latest_df = get_current_stations(
        incoming_df.unionByName(
            existing_df.join(incoming_df, "station_id", "left_semi")
        )
    )
    changed_df = null_safe_join(latest_df, existing_df, columns, "left_anti")
    stations.replace_keys(
        changed_df.withColumnRenamed("collected_on", "last_collected_on")
    )


def upsert_stations(updates: DataFrame, table: StreamTable) -> DataStreamWriter:
    """Parse incoming raw rows and upsert their stations into the station table."""
    parsed_df = parse_columns(updates)
    return table.per_batch(
        parsed_df, lambda batch_df, _: upsert_station_batch(batch_df, table)
    )


def _build_daily_intervals(bronze: DataFrame) -> DataFrame:
    """Build a single-day interval, with its row count, for each station and collection date."""
    day = F.col("collected_on")
    visits_df = filter_complete(parse_columns(bronze), "station_id", "collected_on")
    return histogram(
        visits_df, "station_id", day.alias("first_date"), day.alias("last_date")
    )


def _merge_intervals(intervals_df: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each station's intervals that overlap or are at most `max_gap_days` apart."""
    station_window = Window.partitionBy("station_id").orderBy("first_date")
    max_previous_end = F.max("last_date").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "opens", days_between("first_date", max_previous_end) > max_gap_days
        )
        .withColumn("session", F.count_if("opens").over(station_window))
        .groupBy("station_id", "session")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("session")
    )


def sessionize_visits(bronze: DataFrame, max_gap_days: int = 21) -> DataFrame:
    """Group each station's visits into sessions with no gap longer than `max_gap_days`."""
    return _merge_intervals(_build_daily_intervals(bronze), max_gap_days)


def upsert_sessions(
    bronze: DataFrame, table: StreamTable, max_gap_days: int = 21
) -> DataStreamWriter:
    """Merge each batch's sessions into the stored sessions of the same stations.

    The batch ID is committed atomically with its rows, so a replayed batch is skipped.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions = ShardedTable(
            batch_df.sparkSession, table.path, StructType.fromDDL(_SESSIONS_SCHEMA)
        )
        if sessions.note(_LAST_BATCH_FILE) != str(batch_id):
            incoming_df = checkpoint(sessionize_visits(batch_df, max_gap_days))
            existing_df = sessions.read_near(incoming_df).join(
                incoming_df, "station_id", "left_semi"
            )
            merged_df = _merge_intervals(
                existing_df.unionByName(incoming_df), max_gap_days
            )
            sessions.replace_keys(merged_df, {_LAST_BATCH_FILE: str(batch_id)})

    return table.per_batch(bronze, write_batch)


def stream_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station dimension, seeded from bronze and updated with streamed deliveries."""
    table = StreamTable.scratch(spark)
    upsert_station_batch(read_observations(spark, data_dir), table)
    backfill(spark, data_dir, "survey_updates", partial(upsert_stations, table=table))
    return table.read(spark, DATED_STATIONS_SCHEMA)


def stream_survey_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the survey rows and return each station's sessions of continuous survey coverage."""
    table = StreamTable.scratch(spark)
    job = partial(upsert_sessions, table=table)
    backfill(
        spark, data_dir, "survey_rows", job, columns=("station_id", "collected_on")
    )
    return table.read(spark, StructType.fromDDL(_SESSIONS_SCHEMA))
