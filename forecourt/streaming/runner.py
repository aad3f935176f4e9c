"""Shared utilities for streaming jobs: output tables, query execution and backfills.

A job is a function from a streaming DataFrame to an unstarted writer, so the caller chooses the
source and the trigger. All writes are idempotent, so a batch that Spark replays takes effect once.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from forecourt.session import SHUFFLE_SETTING, get_shuffle_partitions
from forecourt.sinks.parquet import upsert
from forecourt.sources.tables import read_or_empty, read_table, table_path
from forecourt.workspace import checkpoint, make_scratch_path

Job = Callable[[DataFrame], DataStreamWriter]


@dataclass(frozen=True)
class StreamTable:
    """A directory containing a table and the checkpoint of the stream that writes it."""

    folder: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Return a new, empty table in the shared scratch directory."""
        return cls(make_scratch_path(spark, "stream"))

    @property
    def path(self) -> str:
        """The path of the table's data files."""
        return f"{self.folder}/table"

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the rows written so far."""
        return read_or_empty(spark, self.path, schema)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )

    def appending(self, stream_df: DataFrame) -> DataStreamWriter:
        """Append a stream's rows through Spark's exactly-once file sink."""
        return self._writer(stream_df).format("parquet").option("path", self.path)

    def per_batch(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> DataStreamWriter:
        """Pass each micro-batch and its ID to `write_batch`, which must be idempotent."""
        return self._writer(stream_df).outputMode(output_mode).foreachBatch(write_batch)

    def upserting(
        self, aggregated_df: DataFrame, keys: Sequence[str], partition_by: Sequence[str]
    ) -> DataStreamWriter:
        """Upsert the rows of a streaming aggregation that each micro-batch updates."""
        return self.per_batch(
            aggregated_df,
            lambda batch_df, _: upsert(
                checkpoint(batch_df), self.path, keys, partition_by
            ),
            "update",
        )


def _start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    # This setting permanently fixes the number of state store partitions for a new stream.
    original_partitions = spark.conf.get(SHUFFLE_SETTING)
    spark.conf.set(SHUFFLE_SETTING, get_shuffle_partitions(spark))
    try:
        return writer.trigger(availableNow=True).start()
    finally:
        spark.conf.set(SHUFFLE_SETTING, original_partitions)


def run_available_now(stream_df: DataFrame, *jobs: Job) -> None:
    """Start jobs from their checkpoints, process all available data, and stop."""
    queries = []
    try:
        for job in jobs:
            queries.append(_start(job(stream_df), stream_df.sparkSession))
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def backfill(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    *jobs: Job,
    columns: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> None:
    """Stream `columns` of an input table through the jobs in micro-batches, in arbitrary order.

    The jobs stop after the first batch and resume from their checkpoints. A table with at least
    `num_batches` files is streamed in place. Otherwise it is first repartitioned into more files.
    """
    source_df = read_table(spark, data_dir, table_name).select(*columns)
    source_path = table_path(data_dir, table_name)
    if len(source_df.inputFiles()) < num_batches:
        source_path = make_scratch_path(spark, "backfill")
        source_df.repartition(num_batches).write.parquet(source_path)
    files = spark.read.schema(source_df.schema).parquet(source_path).inputFiles()
    first_file_glob = re.sub(
        r"[][{}*?,\\]", r"\\\g<0>", unquote(min(files).rpartition("/")[2])
    )
    files_per_batch = math.ceil(len(files) / num_batches)
    for glob_pattern in (first_file_glob, "*"):
        reader = spark.readStream.schema(source_df.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        run_available_now(
            reader.parquet(source_path, pathGlobFilter=glob_pattern), *jobs
        )
