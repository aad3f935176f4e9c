"""Audits for duplicate rows and overlapping months, within a file or across files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.numbers import percent
from forecourt.observations import read_observations, parse_observations
from forecourt.operators.columns import filter_not_null
from forecourt.operators.quantiles import histogram
from forecourt.operators.skew import SparseLookup, null_safe_join
from forecourt.schema import MONTH_KEYS, SURVEY_COLUMNS, VISIT_KEYS
from forecourt.sources.tables import read_table


def find_duplicate_visits(bronze: DataFrame) -> DataFrame:
    """Return duplicate visits with their variant and file counts and a price conflict flag.

    Each date has only one valid string form, so duplicates can be detected on the three raw key
    columns. Only the few rows with duplicate keys are compared in full.
    """
    keyed_rows = filter_not_null(bronze, *VISIT_KEYS)
    is_duplicate = F.col("row_count") > 1
    duplicate_keys = SparseLookup(
        histogram(keyed_rows, *VISIT_KEYS).filter(is_duplicate).select(*VISIT_KEYS),
        VISIT_KEYS,
    )
    variant = F.struct(
        *(column for column in SURVEY_COLUMNS if column not in VISIT_KEYS)
    )
    candidates = parse_observations(
        duplicate_keys.candidates(keyed_rows).withColumn("variant", variant)
    )
    return (
        filter_not_null(candidates, "collected_on")
        .groupBy(*VISIT_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("variant").alias("variants"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("sale_price").alias("min_price"),
            F.max("sale_price").alias("max_price"),
        )
        .filter(is_duplicate)
        .withColumn(
            "price_conflict", ~F.col("min_price").eqNullSafe(F.col("max_price"))
        )
    )


def find_overlapping_months(observations: DataFrame) -> DataFrame:
    """List the files that overlap in each month, flagging the one a naive load would keep.

    A naive load processes files newest first, by descending name, and each file overwrites its
    month partitions.
    """
    file_month_counts = histogram(observations, *MONTH_KEYS, "file_name")
    month_stats = file_month_counts.groupBy(*MONTH_KEYS).agg(
        F.count("*").alias("file_count"),
        F.sum("row_count").alias("month_rows"),
        F.min("file_name").alias("last_loaded"),
    )
    return null_safe_join(
        file_month_counts, month_stats.filter(F.col("file_count") > 1), MONTH_KEYS
    ).select(
        *MONTH_KEYS,
        "file_name",
        "row_count",
        "file_count",
        percent(F.col("row_count"), F.col("month_rows")).alias("share_pct"),
        (F.col("file_name") == F.col("last_loaded")).alias("survives"),
    )


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station, product and date combinations reported more than once."""
    return find_duplicate_visits(read_table(spark, data_dir, "survey_rows"))


def shared_month_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows a file-by-file load would lose where files share a month partition."""
    return find_overlapping_months(read_observations(spark, data_dir))
