"""End-to-end scheduled job: land, validate and load new files, then rebuild and publish gold."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import filesystem
from forecourt.functions.text import base_name
from forecourt.lake import Lake
from forecourt.plans.landing import land_files
from forecourt.plans.publish import send_gold
from forecourt.plans.resume import load_new_files, reconcile_files
from forecourt.sinks.warehouse import Warehouse
from forecourt.sources.folders import list_folder_files
from forecourt.sources.manifests import read_manifest
from forecourt.sources.raw_files import join_files
from forecourt.sources.tables import read_table
from forecourt.workspace import make_scratch_path


def sync_lake(
    manifest: DataFrame,
    fetched_files: DataFrame,
    landing_dir: str,
    lake: Lake,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Land and load new manifest entries, then publish to the warehouse if one is given.

    Returns one row per name. A landed file has `status` `loaded` or `skipped`, along with the run
    that processed it, its failed rule count and its silver row count. Any other name keeps the
    status from `land_files`.
    """
    spark = manifest.sparkSession

    def list_landed_files() -> DataFrame:
        return list_folder_files(spark, landing_dir).withColumn(
            "name", base_name("path")
        )

    filesystem.make_folder(spark, landing_dir)
    report = land_files(
        manifest, fetched_files, list_landed_files().select("name"), landing_dir
    )
    landed_files = list_landed_files()
    manifest_files = landed_files.select("path", "name").join(
        report, "name", "left_semi"
    )
    # Landed files are already extracted, regardless of their extension.
    load_new_files(
        join_files(
            landed_files, manifest_files.select("path", F.lit(False).alias("zipped"))
        ),
        lake,
    )
    if warehouse:
        send_gold(spark, lake, warehouse)

    load_results = (
        reconcile_files(spark, lake).join(manifest_files, "path").drop("path")
    )
    return (
        report.withColumnRenamed("status", "obstacle")
        .join(load_results, "name", "left")
        .select(
            "name",
            "path",
            F.coalesce("status", "obstacle").alias("status"),
            F.col("done_in_run").alias("landed_in_run"),
            "failed_rules",
            "silver_rows",
        )
    )


def land_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the files fetched before 2021, then all files, and report on every manifest name."""
    manifest = read_manifest(spark, data_dir)
    fetched_files = read_table(spark, data_dir, "source_files")
    landing_dir = make_scratch_path(spark, "landing")
    lake = Lake.scratch(spark)
    warehouse = Warehouse.configured_or_scratch(spark)
    tables = {
        "published_rows": warehouse.history_table,
        "published_stations": warehouse.stations_table,
    }
    counts = {name: [] for name in tables}
    for available_files in (
        fetched_files.filter(F.col("fetched_at") < datetime(2021, 1, 1, tzinfo=UTC)),
        fetched_files,
    ):
        report = sync_lake(manifest, available_files, landing_dir, lake, warehouse)
        for name, table in tables.items():
            counts[name].append(warehouse.target.count(spark, table))
    run_no = F.col("landed_in_run")
    return report.withColumns(
        {
            name: F.get(F.lit(run_counts), run_no - 1).cast("long")
            for name, run_counts in counts.items()
        }
    )
