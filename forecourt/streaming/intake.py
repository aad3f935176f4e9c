"""Streaming jobs for file ingestion, delivery validation, deduplication and late data.

No job sets a watermark: a delivery may correct or resend a row of any age, and every row must be
processed.
"""

import hashlib
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.dates import days_between, utc_day, utc_hour
from forecourt.functions.parsing import parse_date
from forecourt.observations import parse_observations
from forecourt.quality.rules import OUTCOME_COLUMNS, ROW_SUITE, run_suite
from forecourt.schema import (
    MONTH_KEYS,
    SILVER_WITH_PATH_SCHEMA,
    SURVEY_COLUMNS,
    SILVER_WITH_LINEAGE_SCHEMA,
)
from forecourt.sinks.parquet import append_load, append_idempotent, overwrite_partitions
from forecourt.sources.raw_files import (
    read_file_headers,
    read_file_lines,
    select_loadable_records,
    skipped_files,
    filter_by_extension,
)
from forecourt.sources.tables import read_table
from forecourt.streaming.runner import StreamTable, backfill

LATE_AFTER_DAYS = 21


def ingest_files(
    files: DataFrame, table: StreamTable, silver: str | None = None
) -> DataStreamWriter:
    """Ingest files into silver, partitioned by year and month, and log skipped files in `table`.

    `silver` is the path of the lake's silver table; by default the rows are written to `table` too.
    """
    stream_id = hashlib.sha256(table.folder.encode()).hexdigest()[:16]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_observations(
            select_loadable_records(read_file_lines(batch_df))
        )
        append_idempotent(
            parsed_df,
            silver or table.path,
            f"{stream_id}-{batch_id}",
            MONTH_KEYS,
            SILVER_WITH_LINEAGE_SCHEMA,
        )
        append_load(
            skipped_files(read_file_headers(batch_df)),
            f"{table.folder}/skipped_files",
            batch_id,
        )

    return table.per_batch(filter_by_extension(files), write_batch)


def compute_delivery_outcomes(updates: DataFrame) -> DataFrame:
    """Evaluate the 14 row-level rules per delivery. State is one row of counters per delivery."""
    return run_suite(updates, ROW_SUITE, ["delivery_no"]).select(
        "delivery_no", *OUTCOME_COLUMNS
    )


def check_deliveries(updates: DataFrame, outcomes: StreamTable) -> DataStreamWriter:
    """Update each delivery's stored validation outcomes as its rows arrive."""
    return outcomes.per_batch(
        compute_delivery_outcomes(updates),
        lambda batch_df, _: overwrite_partitions(
            batch_df, outcomes.path, ["delivery_no"]
        ),
        "update",
    )


def deduplicate_updates(updates: DataFrame, table: StreamTable) -> DataStreamWriter:
    """Deduplicate on the 16 raw columns, appending each distinct row when it first arrives.

    `dropDuplicates` would send all duplicates of a row to one task. An aggregation combines them
    before the shuffle, and a row is new if its earliest and latest batch timestamps are equal.
    """
    new_rows_df = (
        updates.withColumn("batch_time", F.current_timestamp())
        .groupBy(*SURVEY_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return table.per_batch(
        new_rows_df,
        lambda batch_df, batch_id: append_load(batch_df, table.path, batch_id),
        "update",
    )


def _delay_days() -> Column:
    return days_between(utc_day("received_at"), parse_date("collected_on"))


def aggregate_hourly_arrivals(updates: DataFrame) -> DataFrame:
    """Aggregate row counts and lateness metrics by UTC arrival hour and state."""
    delay = F.col("delay")
    return (
        updates.withColumn("delay", _delay_days())
        .groupBy(utc_hour("received_at").alias("hour_start"), "state")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay > LATE_AFTER_DAYS).alias("late_rows"),
            F.count_if(delay.isNull()).alias("undated_rows"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def upsert_arrival_metrics(
    updates: DataFrame, figures: StreamTable
) -> DataStreamWriter:
    """Upsert the hourly arrival metrics, partitioned by day."""
    hourly_df = aggregate_hourly_arrivals(updates).withColumn(
        "day", utc_day("hour_start")
    )
    return figures.upserting(hourly_df, ["hour_start", "state"], ["day"])


def quarantine_late_rows(
    updates: DataFrame, late_rows: StreamTable
) -> DataStreamWriter:
    """Append late rows, unparsed, to a quarantine table from which they can be backfilled."""
    return late_rows.appending(updates.filter(_delay_days() > LATE_AFTER_DAYS))


def stream_silver_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every fetched file into silver exactly once and return the silver table."""
    silver = StreamTable.scratch(spark)
    backfill(spark, data_dir, "source_files", partial(ingest_files, table=silver))
    return silver.read(spark, SILVER_WITH_PATH_SCHEMA)


def stream_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries and return the final data quality outcomes for each."""
    updates = read_table(spark, data_dir, "survey_updates")
    outcomes = StreamTable.scratch(spark)
    backfill(
        spark, data_dir, "survey_updates", partial(check_deliveries, outcomes=outcomes)
    )
    return outcomes.read(spark, compute_delivery_outcomes(updates).schema)


def stream_dedup_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries, which may resend rows, and return the deduplicated observations."""
    updates = read_table(spark, data_dir, "survey_updates")
    table = StreamTable.scratch(spark)
    backfill(
        spark, data_dir, "survey_updates", partial(deduplicate_updates, table=table)
    )
    return table.read(spark, updates.select(*SURVEY_COLUMNS).schema)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all deliveries, quarantine late rows and return the hourly arrival metrics."""
    updates = read_table(spark, data_dir, "survey_updates")
    metrics = StreamTable.scratch(spark)
    backfill(
        spark,
        data_dir,
        "survey_updates",
        partial(upsert_arrival_metrics, figures=metrics),
        partial(quarantine_late_rows, late_rows=StreamTable.scratch(spark)),
    )
    return metrics.read(spark, aggregate_hourly_arrivals(updates).schema)
