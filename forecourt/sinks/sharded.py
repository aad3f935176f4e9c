"""A table hash-partitioned by key, so that an update rewrites only the affected shards."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from forecourt import filesystem, swaps
from forecourt.sinks.parquet import (
    in_partitions,
    collect_partition_labels,
    stage,
    upsert,
)
from forecourt.sources.tables import read_or_empty
from forecourt.workspace import checkpoint

_SHARD_KEYS = ("shard",)
_SHARD_COUNT_FILE = "_shards"
_ROWS_PER_SHARD = 10_000


@dataclass(frozen=True)
class ShardedTable:
    """A Parquet table at `path`, sharded by `key`. The shard count is stored as table metadata."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str = "station_id"

    def note(self, name: str) -> str | None:
        """Read a metadata file that was committed with the table's data."""
        swaps.finalize_commit(self.spark, self.path)
        return filesystem.read_text(self.spark, f"{self.path}/{name}")

    def read(self) -> DataFrame:
        """Read the whole table."""
        return read_or_empty(self.spark, self.path, self.schema)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the shards that the keys in `rows` hash to, pruning all others."""
        if not (shards := self.note(_SHARD_COUNT_FILE)):
            return self.read()
        shard_labels = collect_partition_labels(
            self._with_shard(rows, int(shards)), _SHARD_KEYS
        )
        existing_df = read_or_empty(self.spark, self.path, self._stored_schema)
        return existing_df.filter(in_partitions(shard_labels, _SHARD_KEYS)).drop(
            *_SHARD_KEYS
        )

    def write(
        self,
        rows: DataFrame,
        shards: int | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite the table, using one shard per 10,000 rows by default."""
        shards = shards or max(1, math.ceil(rows.count() / _ROWS_PER_SHARD))
        with swaps.table_transaction(self.spark, self.path) as txn:
            stage(
                self._with_shard(rows.select(*self.schema.names), shards),
                txn.folder,
                _SHARD_KEYS,
            )
            txn.superseded.add(swaps.WHOLE_TABLE)
            for name, text in {**(notes or {}), _SHARD_COUNT_FILE: str(shards)}.items():
                txn.note(name, text)

    def replace_keys(
        self, updates_df: DataFrame, notes: Mapping[str, str] | None = None
    ) -> None:
        """Upsert `updates_df`, replacing all rows for its keys. Empty input is a no-op.

        The table is resharded if it has no shards yet or has reached four times the target number
        of rows per shard.
        """
        updates_df = checkpoint(updates_df.select(*self.schema.names))
        if updates_df.isEmpty():
            return
        shards = int(self.note(_SHARD_COUNT_FILE) or 0)
        if self.read().count() < 4 * shards * _ROWS_PER_SHARD:
            sharded_df = self._with_shard(updates_df, shards)
            upsert(
                sharded_df,
                self.path,
                [self.key],
                _SHARD_KEYS,
                self._stored_schema,
                notes,
            )
        else:
            unchanged_df = self.read().join(updates_df, self.key, "left_anti")
            self.write(unchanged_df.unionByName(updates_df), notes=notes)

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField("shard", IntegerType())])

    def _with_shard(self, rows: DataFrame, shards: int) -> DataFrame:
        return rows.withColumn("shard", F.pmod(F.hash(self.key), F.lit(shards)))
