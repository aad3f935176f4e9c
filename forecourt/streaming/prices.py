"""Streaming jobs for weekly average prices, price history and price alerts."""

from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.dates import period_start
from forecourt.functions.numbers import exact_product
from forecourt.observations import (
    filter_complete,
    get_latest_prices,
    parse_columns,
    filter_priced,
    read_observations,
)
from forecourt.operators.columns import add_year_month
from forecourt.operators.skew import Lookup
from forecourt.operators.windows import first_per_key
from forecourt.plans.history_updates import revise_history
from forecourt.schema import (
    LAG_COLUMNS,
    MONTH_KEYS,
    SERIES_KEYS,
    VISIT_KEYS,
    build_schema,
)
from forecourt.sinks.parquet import write_snapshot
from forecourt.sources.tables import read_table
from forecourt.streaming.runner import StreamTable, backfill

VISIT_HISTORY_SCHEMA = build_schema(
    *VISIT_KEYS, "sale_price", *LAG_COLUMNS, "delivery_no", *MONTH_KEYS
)


def aggregate_weekly_prices(bronze: DataFrame) -> DataFrame:
    """Count and average prices by week and product. State is one row per group."""
    return (
        filter_complete(parse_columns(bronze), "product", "collected_on", "sale_price")
        .groupBy(period_start("week"), "product")
        .agg(F.count("*").alias("priced_rows"), F.avg("sale_price").alias("avg_price"))
    )


def upsert_weekly_prices(bronze: DataFrame, table: StreamTable) -> DataStreamWriter:
    """Upsert changed weekly aggregates, regardless of age, partitioned by year."""
    weekly_df = aggregate_weekly_prices(bronze).withColumn("year", F.year("week_start"))
    return table.upserting(weekly_df, ["week_start", "product"], ["year"])


def _deduplicate_visits(rows: DataFrame) -> DataFrame:
    return first_per_key(
        rows, VISIT_KEYS, [F.desc("delivery_no"), F.asc_nulls_last("sale_price")]
    )


def upsert_price_history(updates: DataFrame, table: StreamTable) -> DataStreamWriter:
    """Upsert each visit's lowest price from its highest-numbered delivery and update lag columns.

    The target table is the only state. Arrival order and replayed batches do not affect the result.
    """
    return table.per_batch(
        add_year_month(
            filter_complete(parse_columns(updates), *VISIT_KEYS), "collected_on"
        ),
        lambda batch_df, _: revise_history(
            batch_df, table.path, VISIT_HISTORY_SCHEMA, _deduplicate_visits
        ),
    )


def compute_alert_bands(
    observations: DataFrame, tolerance: Decimal = Decimal("0.15")
) -> DataFrame:
    """Return each series' baseline (latest loaded price and date) and its tolerance band."""
    column_mapping = {"collected_on": "base_date", "sale_price": "base_price"}
    base_price = F.col("base_price")
    bounds = {
        "low": exact_product(base_price, 1 - tolerance),
        "high": exact_product(base_price, 1 + tolerance),
    }
    return (
        get_latest_prices(observations)
        .withColumnsRenamed(column_mapping)
        .withColumns(bounds)
    )


def detect_price_alerts(updates: DataFrame, bands: Lookup) -> DataFrame:
    """Return batch or streaming updates newer than their baseline and priced outside its band."""
    return (
        bands.attach(filter_priced(parse_columns(updates), "station_id"))
        .filter("collected_on > base_date AND sale_price NOT BETWEEN low AND high")
        .select("received_at", *VISIT_KEYS, "sale_price", "base_date", "base_price")
        .withColumn("price_ratio", F.col("sale_price") / F.col("base_price"))
    )


def append_price_alerts(
    updates: DataFrame, table: StreamTable, bands: Lookup
) -> DataStreamWriter:
    """Append an alert for each incoming row outside its tolerance band. The job is stateless."""
    return table.appending(detect_price_alerts(updates, bands))


def stream_weekly_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bronze rows and return the weekly average price per product."""
    columns = ("product", "collected_on", "sale_price")
    table = StreamTable.scratch(spark)
    job = partial(upsert_weekly_prices, table=table)
    backfill(spark, data_dir, "survey_rows", job, columns=columns)
    return table.read(
        spark,
        aggregate_weekly_prices(read_table(spark, data_dir, "survey_rows")).schema,
    )


def stream_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered visits out of order and return the resulting price history."""
    columns = ("delivery_no", *VISIT_KEYS, "sale_price")
    table = StreamTable.scratch(spark)
    job = partial(upsert_price_history, table=table)
    backfill(spark, data_dir, "survey_updates", job, columns=columns)
    return table.read(spark, VISIT_HISTORY_SCHEMA).drop("delivery_no", *MONTH_KEYS)


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for streamed prices more than 15% from the station's latest loaded price."""
    updates = read_table(spark, data_dir, "survey_updates")
    alerts = StreamTable.scratch(spark)
    observations = read_observations(spark, data_dir)
    bands = Lookup(
        write_snapshot(compute_alert_bands(observations), f"{alerts.folder}/bands"),
        SERIES_KEYS,
    )
    backfill(
        spark,
        data_dir,
        "survey_updates",
        partial(append_price_alerts, table=alerts, bands=bands),
    )
    return alerts.read(spark, detect_price_alerts(updates, bands).schema)
