"""Streaming crash recovery: the last micro-batch is written but not committed, so Spark replays it."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forecourt.operators.skew import Lookup
from forecourt.schema import SERIES_KEYS
from forecourt.streaming import intake, prices, stations
from forecourt.streaming.runner import StreamTable, backfill, run_available_now
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    make_csv_bytes,
    list_data_files,
    deliveries,
    fetched,
    collect_rows,
    make_typed_df,
    make_observation,
)

FIRST_BATCH = [
    make_observation("01/01/2021", "4"),
    make_observation("12/02/2021", "6", brand="RAIZEN"),
]
SECOND_BATCH = [
    make_observation("01/01/2021", "4"),
    make_observation("22/01/2021", "5"),
    make_observation("01/01/2021", "7", delivery_no=2, city=None),
]


@pytest.fixture
def table(tmp_path) -> StreamTable:
    return StreamTable(f"{tmp_path}/stream")


@pytest.fixture
def feed(spark, table, tmp_path):
    """Run a job on each batch, delete its commit to force a replay, and return the output table."""

    def run_with_replay(job, batches=None):
        received_at = F.lit("2021-02-12 01:00:00Z").cast("timestamp")
        default_batches = [
            deliveries(spark, *b).withColumn("received_at", received_at)
            for b in (FIRST_BATCH, SECOND_BATCH)
        ]
        for batch_id, batch_df in enumerate(batches or default_batches):
            batch_df.write.parquet(f"{tmp_path}/inbox", "append")
            stream_df = spark.readStream.schema(batch_df.schema).parquet(
                f"{tmp_path}/inbox"
            )
            run_available_now(stream_df, lambda df: job(df, table))
            for name in (str(batch_id), f".{batch_id}.crc"):
                Path(table.folder, "progress", "commits", name).unlink()
            run_available_now(stream_df, lambda df: job(df, table))
        return spark.read.parquet(table.path)

    return run_with_replay


def test_ingests_files_once_and_reports_skipped_files(spark, feed, table):
    first_df = fetched(
        spark, {"a.csv": make_csv_bytes(*FIRST_BATCH), "broken.zip": b"PK"}
    )
    silver_df = feed(
        intake.ingest_files,
        [first_df, fetched(spark, {"b.csv": make_csv_bytes(*SECOND_BATCH)})],
    )
    expected = [("a.csv", 1, 1), ("a.csv", 2, 1), ("b.csv", 1, 3)]
    assert_same_rows(silver_df.groupBy("path", "month").count(), expected)
    skipped_df = spark.read.parquet(f"{table.folder}/skipped_files")
    assert collect_rows(skipped_df.select("path")) == [("broken.zip",)]


def test_validates_deliveries_across_batches(feed):
    results_df = feed(intake.check_deliveries).filter("column_name = 'city'")
    expected = [(1, 4, True), (2, 1, False)]
    assert_same_rows(results_df.select("delivery_no", "row_count", "success"), expected)


def test_deduplicates_across_restarts(feed):
    deduplicated_df = feed(intake.deduplicate_updates).select("sale_price")
    assert_same_rows(deduplicated_df, [("4",), ("5",), ("6",), ("7",)])


def test_aggregates_hourly_arrival_metrics(feed):
    metrics_df = feed(intake.upsert_arrival_metrics).select(
        "row_count", "late_rows", "max_delay_days"
    )
    assert collect_rows(metrics_df) == [(5, 3, 42)]


def test_quarantines_late_rows_with_raw_values(feed):
    assert (
        collect_rows(feed(intake.quarantine_late_rows).select("collected_on"))
        == [("01/01/2021",)] * 3
    )


def test_aggregates_late_rows_by_event_time_week(feed):
    weekly_df = feed(prices.upsert_weekly_prices).select("priced_rows", "avg_price")
    assert_same_rows(weekly_df, [(3, 5.0), (1, 5.0), (1, 6.0)])


def test_late_visit_and_correction_update_subsequent_lag_values(feed):
    history_df = feed(prices.upsert_price_history)
    lags_df = history_df.select("sale_price", "prev_sale_price", "days_since_prev")
    assert_same_rows(lags_df, [(7.0, None, None), (5.0, 7.0, 21), (6.0, 5.0, 21)])


def test_price_alerts_are_not_duplicated(spark, feed):
    bands = Lookup(
        prices.compute_alert_bands(
            make_typed_df(spark, make_observation("01/12/2020"))
        ),
        SERIES_KEYS,
    )
    alerts_df = feed(
        lambda updates_df, table: prices.append_price_alerts(updates_df, table, bands)
    )
    assert_same_rows(alerts_df.select("sale_price"), [(6.0,), (7.0,)])


def test_late_rows_do_not_overwrite_newer_station_attributes(feed):
    stations_df = feed(stations.upsert_stations).select(
        "brand", "city", "last_collected_on"
    )
    assert collect_rows(stations_df) == [("RAIZEN", "CAMPINAS", date(2021, 2, 12))]


def test_late_visit_merges_two_sessions(feed):
    sessions_df = feed(stations.upsert_sessions).drop("shard")
    assert collect_rows(sessions_df) == [
        ("001", date(2021, 1, 1), date(2021, 2, 12), 5)
    ]


def test_noop_station_upsert_writes_no_files(spark, table):
    stations.upsert_station_batch(make_typed_df(spark, *FIRST_BATCH), table)
    files_before = list_data_files(table.path)
    stations.upsert_station_batch(
        make_typed_df(spark, *FIRST_BATCH, *SECOND_BATCH), table
    )
    assert list_data_files(table.path) == files_before


def test_backfill_streams_multi_file_table_in_place(spark, table, tmp_path):
    bronze_df = make_bronze_df(spark, *({"station_id": str(i)} for i in range(60)))
    bronze_df.repartition(6).write.parquet(f"{tmp_path}/survey_rows.parquet")
    batches = []

    def collect_batches(stream_df):
        with_path_df = stream_df.select("station_id", "_metadata.file_path")
        return table.per_batch(
            with_path_df, lambda batch_df, _: batches.append(batch_df.collect())
        )

    backfill(spark, str(tmp_path), "survey_rows", collect_batches)
    streamed_rows = [row for batch in batches for row in batch]
    assert len(batches) >= 3 and sorted(
        int(row.station_id) for row in streamed_rows
    ) == list(range(60))
    assert all("/survey_rows.parquet/" in row.file_path for row in streamed_rows)
