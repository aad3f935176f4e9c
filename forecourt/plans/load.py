"""Jobs that load fetched files: the end-to-end pipeline and a quality-gated ingest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.lake import Lake
from forecourt.operators.skew import Lookup
from forecourt.plans.gold import rebuild_gold
from forecourt.plans.publish import published_history, send_gold
from forecourt.plans.silver import write_silver
from forecourt.quality.files import record_file_checks
from forecourt.quality.rules import RowCount
from forecourt.sinks.parquet import write_snapshot
from forecourt.sinks.warehouse import Warehouse
from forecourt.sources.manifests import parse_manifest_entries
from forecourt.sources.raw_files import (
    materialize_file_lines,
    join_files,
    select_loadable_records,
    read_source_files,
    skipped_files,
    filter_by_extension,
)
from forecourt.sources.tables import read_table


def run_load(files: DataFrame, lake: Lake, warehouse: Warehouse | None = None) -> None:
    """Validate files, load them into silver, rebuild gold, and publish it to `warehouse` if given.

    Rule failures are reported but do not block the load. A file is skipped if it is unreadable or
    missing a column. All files are written in one batch, so a month partition spanning several
    files keeps all its rows and gold is built only once.
    """
    spark = files.sparkSession
    lines = materialize_file_lines(files)
    check_results, _ = record_file_checks(lines, lake)
    write_snapshot(skipped_files(check_results), lake.skipped_files)
    write_silver(select_loadable_records(lines), lake.silver)
    rebuild_gold(spark, lake)
    if warehouse:
        send_gold(spark, lake, warehouse)


def run_manifest_load(
    manifests: DataFrame,
    files: DataFrame,
    lake: Lake,
    warehouse: Warehouse | None = None,
) -> None:
    """Run the pipeline on the CSV and ZIP files listed in the manifests, loading each once."""
    manifest_paths = parse_manifest_entries(manifests).select("path").distinct()
    run_load(join_files(filter_by_extension(files), manifest_paths), lake, warehouse)


def ingest_passing_files(files: DataFrame, lake: Lake) -> DataFrame:
    """Load only files that pass all rules, ignoring the row count rule; return per-file status."""
    lines = materialize_file_lines(files)
    check_results, _ = record_file_checks(lines, lake)
    is_blocking_failure = ~F.col("success") & (F.col("rule") != RowCount.name)
    failures = F.collect_list(
        F.when(is_blocking_failure, F.concat_ws(":", "rule", "column_name"))
    )
    file_statuses = (
        check_results.groupBy("path")
        .agg(
            F.count_if(is_blocking_failure).cast("int").alias("failed_rules"),
            F.array_join(F.sort_array(failures), ",").alias("reason"),
        )
        .withColumn("admitted", F.col("failed_rules") == 0)
    )
    rejected_files = file_statuses.filter("NOT admitted").select("path", "reason")
    rejected_lookup = Lookup(
        write_snapshot(rejected_files, lake.skipped_files).select("path"), ["path"]
    )
    silver = write_silver(
        rejected_lookup.attach(select_loadable_records(lines), "left_anti"), lake.silver
    )
    silver_row_count = F.coalesce("count", F.lit(0)).alias("silver_rows")
    report = file_statuses.join(silver.groupBy("path").count(), "path", "left")
    return report.select("path", "admitted", "failed_rules", silver_row_count)


def survey_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manifests' files end to end into an empty lake and return the published history."""
    manifests = read_table(spark, data_dir, "manifests")
    files = read_table(spark, data_dir, "source_files")
    warehouse = Warehouse.configured_or_scratch(spark)
    run_manifest_load(manifests, files, Lake.scratch(spark), warehouse)
    return published_history(spark, warehouse)


def gated_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest only the fetched files that pass their quality checks into an empty lake."""
    return ingest_passing_files(read_source_files(spark, data_dir), Lake.scratch(spark))
