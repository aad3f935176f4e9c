"""An LSM-style index of the line hashes seen in a corpus, stored as levels of sorted runs.

Each run is an immutable Parquet table, bucketed and sorted by hash, so a batch can be sort-merge
joined with it without shuffling the run. Each entry records how many documents in the run's batches
contain the line (`n_docs`) and the largest id among them (`owner`).
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import filesystem
from forecourt.session import get_shuffle_partitions
from forecourt.sources.tables import create_empty_df

# Use 128-bit hashes to avoid collisions even across trillions of lines.
HASH_COLUMNS = ["hash_high", "hash_low"]
_ENTRY_SCHEMA = "hash_high BIGINT, hash_low BIGINT, n_docs BIGINT, owner BIGINT"
_RUN_NAME = re.compile(r"batches-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)")


class Run(NamedTuple):
    """A sorted run covering batches `first` through `last`."""

    first: int
    last: int
    level: int
    buckets: int

    @property
    def name(self) -> str:
        """The run's directory name."""
        return "batches-{}-{}-level-{}-buckets-{}".format(*self)


class LineIndex:
    """A persistent index at `path` for finding lines shared by at least `min_docs` documents.

    When a level reaches `fanout` runs, they are compacted into one run on the next level. A run is
    visible only once complete and supersedes its source runs, so the index stays consistent after
    a crash at any point. Reopen it with the same `min_docs`. Only a single writer is supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_docs: int = 5, fanout: int = 3
    ):
        if min_docs < 1 or fanout < 2:
            raise ValueError("min_docs must be at least 1, and fanout at least 2.")
        self.spark = spark
        self.min_docs = min_docs
        self.fanout = fanout
        self.path = filesystem.qualify_path(spark, path)

    def runs(self) -> list[Run]:
        """Return the active runs, oldest first."""
        completed_runs = [
            Run(*map(int, match.groups()))
            for name in filesystem.list_names(self.spark, self.path)
            if (match := _RUN_NAME.fullmatch(name))
            and filesystem.exists(self.spark, f"{self.path}/{name}/_COMPLETE")
        ]
        active_runs: list[Run] = []
        for run in sorted(completed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch of (`doc_id`, hash) rows as a run. A document must not span batches.

        Batch ids must increase; any other id is treated as a replay and ignored. Lines that are
        already common in an existing run, with a larger owner id, are not stored again.
        """
        runs = self.runs()
        if not runs or batch_id > runs[-1].last:
            # Wrap the id in a struct so that count_distinct includes nulls.
            entries = lines.groupBy(*HASH_COLUMNS).agg(
                F.count_distinct(F.struct("doc_id")).alias("n_docs"),
                F.max("doc_id").alias("owner"),
            )
            num_buckets = (
                runs[-1].buckets if runs else get_shuffle_partitions(self.spark)
            )
            new_entries = reduce(self._without_settled, runs, entries)
            self._write(new_entries, Run(batch_id, batch_id, 0, num_buckets))
        self._compact()

    def common_lines(self) -> DataFrame:
        """Return the hash and `owner` of each line found in at least `min_docs` documents."""
        return (
            self._merged(self.runs())
            .filter(F.col("n_docs") >= self.min_docs)
            .drop("n_docs")
        )

    def _without_settled(self, entries: DataFrame, run: Run) -> DataFrame:
        common = self._read(run).filter(F.col("n_docs") >= self.min_docs).hint("merge")
        conditions = [entries[name] == common[name] for name in HASH_COLUMNS]
        return entries.join(
            common, [*conditions, common["owner"] >= entries["owner"]], "left_anti"
        )

    def _compact(self) -> None:
        while True:
            latest_runs = self.runs()[-self.fanout :]
            if (
                len(latest_runs) < self.fanout
                or latest_runs[0].level != latest_runs[-1].level
            ):
                return
            merged_run = latest_runs[0]._replace(
                last=latest_runs[-1].last, level=latest_runs[0].level + 1
            )
            self._write(self._merged(latest_runs), merged_run)

    def _merged(self, runs: list[Run]) -> DataFrame:
        # Identically bucketed runs merge without a shuffle. Keep the filter: Spark 4.1 plans a
        # union of bare Parquet scans as co-partitioned, but executes it without aligning buckets.
        run_dfs = [self._read(run).filter(F.col("n_docs") > 0) for run in runs]
        entries = reduce(
            DataFrame.union, run_dfs, create_empty_df(self.spark, _ENTRY_SCHEMA)
        )
        aggregations = F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner")
        return entries.groupBy(*HASH_COLUMNS).agg(*aggregations)

    def _write(self, entries: DataFrame, run: Run) -> None:
        run_path = f"{self.path}/{run.name}"
        staging_path = f"{self.path}/_attempt-{uuid.uuid4().hex}"
        writer = entries.repartition(run.buckets, *HASH_COLUMNS).write.bucketBy(
            run.buckets, *HASH_COLUMNS
        )
        with self._table_name() as table:
            writer.sortBy(*HASH_COLUMNS).saveAsTable(
                table, format="parquet", path=staging_path
            )
        filesystem.touch(self.spark, f"{staging_path}/_COMPLETE")
        filesystem.move(self.spark, staging_path, run_path)

    def _read(self, run: Run) -> DataFrame:
        keys = ", ".join(HASH_COLUMNS)
        location = re.sub(r"(['\\])", r"\\\1", f"{self.path}/{run.name}")
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} ({_ENTRY_SCHEMA}) USING parquet CLUSTERED BY ({keys}) "
                f"SORTED BY ({keys}) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
            return self.spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark bucketing requires a catalog table. Dropping an external table preserves its files.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
