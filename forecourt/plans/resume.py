"""Incremental load that processes only new files and can resume after an interruption.

Each load validates its files, appends their rows to silver's month partitions under its load
number, and then records the files in a ledger under the same number. A marker file in the ledger
folder commits the load. Until it exists, the next run reuses the load number and so replaces any
partial output of an interrupted run.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt import filesystem
from forecourt.lake import Lake
from forecourt.observations import parse_observations
from forecourt.plans.gold import rebuild_gold
from forecourt.quality.files import record_file_checks
from forecourt.schema import (
    MONTH_KEYS,
    SILVER_WITH_PATH_SCHEMA,
    SILVER_WITH_LINEAGE_SCHEMA,
)
from forecourt.sinks.parquet import append_load, append_idempotent
from forecourt.sources.raw_files import (
    materialize_file_lines,
    join_files,
    select_loadable_records,
    read_source_files,
)
from forecourt.sources.tables import read_or_empty, read_lake_table

_LEDGER_SCHEMA = "path STRING, status STRING, reason STRING, failed_rules INT, done_in_run INT, load_no INT"


@dataclass(frozen=True)
class StagedLoad:
    """Rule outcomes for files written to silver but not yet committed to the ledger."""

    outcomes: DataFrame
    load_no: int


def _commit_marker_path(lake: Lake, load_no: int) -> str:
    return f"{lake.ledger}/load_no={load_no}/_COMMITTED"


def _next_load_no(spark: SparkSession, lake: Lake) -> int:
    return next(
        n
        for n in count(1)
        if not filesystem.exists(spark, _commit_marker_path(lake, n))
    )


def read_committed_ledger(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return committed ledger entries: each file's status (`loaded` or `skipped`) and run."""
    ledger = read_or_empty(spark, lake.ledger, StructType.fromDDL(_LEDGER_SCHEMA))
    return ledger.filter(F.col("load_no") < _next_load_no(spark, lake))


def stage_new_files(files: DataFrame, lake: Lake) -> StagedLoad:
    """Validate the files not yet committed to the ledger and append their rows to silver."""
    spark = files.sparkSession
    pending_paths = files.select("path").join(
        read_committed_ledger(spark, lake), "path", "left_anti"
    )
    lines = materialize_file_lines(join_files(files, pending_paths.distinct()))
    staged = StagedLoad(record_file_checks(lines, lake)[0], _next_load_no(spark, lake))
    observations = parse_observations(select_loadable_records(lines))
    append_idempotent(
        observations,
        lake.silver,
        f"ledger-{staged.load_no}",
        MONTH_KEYS,
        SILVER_WITH_LINEAGE_SCHEMA,
    )
    return staged


def commit_load(staged: StagedLoad, lake: Lake, run_no: int) -> None:
    """Record the staged files in the ledger and write the commit marker."""
    status = F.when(F.isnull("reason"), "loaded").otherwise("skipped")
    entries = (
        staged.outcomes.groupBy("path", F.col("skip_reason").alias("reason"))
        .agg(F.count_if(~F.col("success")).cast("int").alias("failed_rules"))
        .withColumns({"status": status, "done_in_run": F.lit(run_no)})
    )
    append_load(entries, lake.ledger, staged.load_no)
    filesystem.touch(entries.sparkSession, _commit_marker_path(lake, staged.load_no))


def load_new_files(files: DataFrame, lake: Lake, run_no: int | None = None) -> None:
    """Stage and commit the files that no earlier run committed, then rebuild gold.

    `run_no` identifies this run in the ledger and defaults to the load number.
    """
    staged = stage_new_files(files, lake)
    commit_load(staged, lake, staged.load_no if run_no is None else run_no)
    rebuild_gold(files.sparkSession, lake)


def reconcile_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each committed file with its row count and date range in silver."""
    file_stats = (
        read_lake_table(spark, lake.silver, SILVER_WITH_PATH_SCHEMA)
        .groupBy("path")
        .agg(
            F.count("*").alias("silver_rows"),
            F.min("collected_on").alias("first_date"),
            F.max("collected_on").alias("last_date"),
        )
    )
    ledger = read_committed_ledger(spark, lake).select(
        "path", "status", "done_in_run", "failed_rules"
    )
    return ledger.join(file_stats, "path", "left").fillna({"silver_rows": 0})


def survey_etl_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the fetched files in three runs, stopping the second before it commits."""
    files = read_source_files(spark, data_dir)
    lake = Lake.scratch(spark)
    fetched_at = F.col("fetched_at")
    load_new_files(
        files.filter(fetched_at < datetime(2020, 7, 1, tzinfo=UTC)), lake, run_no=1
    )
    stage_new_files(files.filter(fetched_at < datetime(2021, 7, 1, tzinfo=UTC)), lake)
    load_new_files(files, lake, run_no=3)
    return reconcile_files(spark, lake).drop("failed_rules")
