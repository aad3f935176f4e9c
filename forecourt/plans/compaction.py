"""Compaction of the small files left by appends to a table partitioned by year and month."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt import swaps
from forecourt.lake import Lake
from forecourt.observations import read_updates
from forecourt.operators.quantiles import histogram
from forecourt.operators.skew import Lookup, null_safe_join
from forecourt.plans.silver import control_totals, write_silver
from forecourt.schema import MONTH_KEYS, SILVER_SCHEMA, SILVER_WITH_LINEAGE_SCHEMA
from forecourt.sinks.parquet import (
    append_rows,
    in_partitions,
    overwrite_partitions,
    collect_partition_labels,
)
from forecourt.sources.tables import read_lake_table, read_table
from forecourt.workspace import checkpoint

ROWS_PER_FILE = 1_000_000


def get_partition_stats(
    spark: SparkSession, path: str, schema: StructType = SILVER_WITH_LINEAGE_SCHEMA
) -> DataFrame:
    """Return the `row_count` and number of data `files` per month without reading data columns."""
    swaps.finalize_commit(spark, path)
    file_row_counts = histogram(
        spark.read.schema(schema).parquet(path), *MONTH_KEYS, "_metadata.file_path"
    )
    by_month = file_row_counts.groupBy(*MONTH_KEYS)
    return by_month.agg(
        F.sum("row_count").alias("row_count"), F.count("*").alias("files")
    )


def compact(
    spark: SparkSession,
    path: str,
    schema: StructType = SILVER_WITH_LINEAGE_SCHEMA,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Rewrite partitions that have more files than needed and return the pre-compaction stats.

    Each output file gets its own task, so no task reads much more than `rows_per_file` rows.
    """
    stats = checkpoint(get_partition_stats(spark, path, schema))
    targets = stats.withColumn("_needed", F.ceil(F.col("row_count") / rows_per_file))
    # There is only one row per month, so this unpartitioned window stays small.
    file_offset = (
        F.sum("_needed").over(Window.orderBy(*MONTH_KEYS)) - F.col("_needed")
    ).alias("_first")
    fragmented = Lookup(
        targets.filter("files > _needed").select(*MONTH_KEYS, "_needed", file_offset),
        MONTH_KEYS,
    )
    months = collect_partition_labels(fragmented.table, MONTH_KEYS)
    if not months:
        return stats

    # Assign output files by source file and row index so that duplicate rows also spread evenly.
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        "_place"
    )
    rows = (
        spark.read.schema(schema)
        .parquet(path)
        .filter(in_partitions(months, MONTH_KEYS))
    )
    num_files = fragmented.table.agg(F.sum("_needed")).first()[0]
    file_idx = (F.col("_first") + F.pmod("_place", "_needed")).cast("int")
    compacted = (
        fragmented.attach(rows.select("*", position_hash))
        .repartitionById(num_files, file_idx)
        .select(*schema.names)
    )
    overwrite_partitions(compacted, path, MONTH_KEYS, rebalance=False)
    return stats


def compact_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each delivery to silver, compact it, and return totals and file counts per month."""
    path = Lake.scratch(spark).silver
    updates = read_updates(spark, data_dir)
    write_silver(read_table(spark, data_dir, "survey_rows"), path)
    for delivery in collect_partition_labels(updates, ["delivery_no"]):
        delivery_rows = updates.filter(F.col("delivery_no") == int(delivery))
        append_rows(delivery_rows.drop("received_at"), path, MONTH_KEYS)

    files_before = compact(spark, path).select(
        *MONTH_KEYS, F.col("files").alias("files_before")
    )
    files_after = get_partition_stats(spark, path).select(
        *MONTH_KEYS, F.col("files").alias("files_after")
    )
    totals = (
        read_lake_table(spark, path, SILVER_SCHEMA)
        .groupBy(*MONTH_KEYS)
        .agg(*control_totals())
    )
    return null_safe_join(
        null_safe_join(totals, files_before, MONTH_KEYS), files_after, MONTH_KEYS
    )
