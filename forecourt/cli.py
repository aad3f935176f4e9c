"""Command-line interface to load and maintain a lake, refresh the dashboard or run a query."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import filesystem
from forecourt.analytics import dashboard
from forecourt.functions.text import base_name
from forecourt.lake import Lake
from forecourt.plans.compaction import compact
from forecourt.plans.corrections import apply_corrections, withdraw
from forecourt.plans.landing import land_files
from forecourt.plans.load import run_load, run_manifest_load
from forecourt.plans.publish import send_changes, send_gold
from forecourt.plans.reconciliation import reconcile
from forecourt.plans.resume import read_committed_ledger, load_new_files
from forecourt.plans.silver import file_totals
from forecourt.plans.sync import sync_lake
from forecourt.quality.history import read_runs, summarise_runs
from forecourt.schema import HISTORY_SCHEMA, SILVER_WITH_PATH_SCHEMA
from forecourt.session import build_session
from forecourt.sinks.warehouse import SETTINGS_PREFIX, Warehouse
from forecourt.sources.folders import list_folder_files
from forecourt.sources.manifests import (
    get_landed_names,
    parse_manifest_entries,
    read_manifest_files,
)
from forecourt.sources.raw_files import filter_by_extension
from forecourt.sources.tables import read_lake_table


def _sync(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land, validate, load and publish files listed in the manifests but missing from the lake."""
    entries = parse_manifest_entries(read_manifest_files(spark, args.manifests))
    fetched_df = spark.read.parquet(args.fetched)
    lake = Lake.under(args.lake)
    return sync_lake(
        entries, fetched_df, args.landing, lake, Warehouse.from_settings(spark)
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the fetched files listed in the manifests and publish to the warehouse."""
    manifests = read_manifest_files(spark, args.manifests)
    files = spark.read.parquet(args.fetched)
    run_manifest_load(
        manifests, files, Lake.under(args.lake), Warehouse.from_settings(spark)
    )
    return _verdicts(spark, args)


def _land(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the fetched files listed in the manifests to the landing folder."""
    entries = parse_manifest_entries(read_manifest_files(spark, args.manifests))
    filesystem.make_folder(spark, args.landing)
    landed_names = get_landed_names(list_folder_files(spark, args.landing))
    return land_files(
        entries, spark.read.parquet(args.fetched), landed_names, args.landing
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate and load a folder's CSV and ZIP files, rebuild and publish gold, and show checks."""
    files = filter_by_extension(list_folder_files(spark, args.landing))
    run_load(files, Lake.under(args.lake), Warehouse.from_settings(spark))
    return _verdicts(spark, args)


def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate and load only new files, resuming an interrupted run, then rebuild and publish."""
    lake = Lake.under(args.lake)
    load_new_files(filter_by_extension(list_folder_files(spark, args.landing)), lake)
    if warehouse := Warehouse.from_settings(spark):
        send_gold(spark, lake, warehouse)
    return read_committed_ledger(spark, lake)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the load command, but show control totals per file and month."""
    _load(spark, args)
    silver_df = read_lake_table(
        spark, Lake.under(args.lake).silver, SILVER_WITH_PATH_SCHEMA
    )
    return file_totals(silver_df.withColumn("file_name", base_name("path")))


def _correct(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate and merge a table of deliveries, update gold, and republish the changed months."""
    deliveries = spark.read.parquet(args.deliveries)
    apply_corrections(deliveries, Lake.under(args.lake), Warehouse.from_settings(spark))
    return _verdicts(spark, args)


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Remove the given files from the lake, update gold, and republish the changed months."""
    lake = Lake.under(args.lake)
    withdrawn_df = withdraw(spark, lake, F.col("file_name").isin(args.files))
    if warehouse := Warehouse.from_settings(spark):
        send_changes(spark, lake, warehouse)
    return withdrawn_df


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact small files in silver, and show each month's prior row and file counts."""
    return compact(spark, Lake.under(args.lake).silver)


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Reconcile the warehouse against gold by month."""
    if not (warehouse := Warehouse.from_settings(spark)):
        raise SystemExit(f"Set {SETTINGS_PREFIX}url to the warehouse to compare.")
    return reconcile(spark, Lake.under(args.lake), warehouse)


def _findings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the codes, headers and counts recorded by failed checks."""
    return spark.read.parquet(Lake.under(args.lake).findings)


def _verdicts(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the passed and failed checks for every run and file."""
    return summarise_runs(read_runs(spark, Lake.under(args.lake).outcomes))


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the dashboard's serving tables from the gold history."""
    history = read_lake_table(spark, Lake.under(args.lake).history, HISTORY_SCHEMA)
    return dashboard.refresh_serving_tables(
        history, f"{args.lake}/serving", args.products, args.brands
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query, such as analytics.series:price_spells, on a folder of input tables."""
    return pkgutil.resolve_name(f"forecourt.{args.name}")(spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--out", help="a new folder for the whole result, instead of a preview"
        )
        subparser.add_argument(
            "--cores", type=int, help="run on this machine, on so many cores"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="KEY=VALUE"
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("sync", _sync, "manifests", "fetched", "landing", "lake")
    add_command("run", _run, "manifests", "fetched", "lake")
    add_command("land", _land, "manifests", "fetched", "landing")
    add_command("load", _load, "landing", "lake")
    add_command("update", _update, "landing", "lake")
    add_command("ingest", _ingest, "landing", "lake")
    add_command("correct", _correct, "deliveries", "lake")
    add_command("withdraw", _withdraw, "lake").add_argument("files", nargs="+")
    add_command("compact", _compact, "lake")
    add_command("reconcile", _reconcile, "lake")
    add_command("checks", _verdicts, "lake")
    add_command("findings", _findings, "lake")
    dashboard_parser = add_command("dashboard", _dashboard, "lake")
    dashboard_parser.add_argument(
        "--products", nargs="+", default=dashboard.DEFAULT_PRODUCTS
    )
    dashboard_parser.add_argument(
        "--brands", nargs="+", default=dashboard.DEFAULT_BRANDS
    )
    add_command("query", _query, "name", "data")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark = build_session(
        args.cores, dict(setting.split("=", 1) for setting in args.conf)
    )
    result = args.run(spark, args)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=40)
