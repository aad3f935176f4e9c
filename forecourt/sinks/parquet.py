"""Parquet table writers: full overwrite, partition overwrite, append and upsert.

Every write is atomic (see `forecourt.swaps`), and its input may read from the target table.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt import filesystem, swaps
from forecourt.operators.skew import SparseLookup
from forecourt.session import concurrent_output_writers
from forecourt.sources.tables import read_or_empty, read_lake_table

_NULL_LABEL = "-"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def partition_label(partition_cols: Sequence[str]) -> Column:
    """Build a row's partition label, such as `2021/3`. Filters on it allow partition pruning."""
    return F.concat_ws(
        "/",
        *(
            F.coalesce(F.col(c).cast("string"), F.lit(_NULL_LABEL))
            for c in partition_cols
        ),
    )


def collect_partition_labels(df: DataFrame, partition_cols: Sequence[str]) -> list[str]:
    """Collect the distinct partition labels of `df`, one short string per partition."""
    return [
        row[0]
        for row in df.select(partition_label(partition_cols)).distinct().collect()
    ]


def in_partitions(labels: Collection[str], partition_cols: Sequence[str]) -> Column:
    """Build a predicate that matches rows whose partition label is in `labels`."""
    return partition_label(partition_cols).isin(list(labels))


def folder_to_label(folder: str) -> str:
    """Convert a Hive-style partition directory to its partition label."""
    values = (segment.partition("=")[2] for segment in folder.split("/"))
    return "/".join(_NULL_LABEL if value == _NULL_FOLDER else value for value in values)


def _label_to_folder(label: str, partition_cols: Sequence[str]) -> str:
    values = (
        _NULL_FOLDER if value == _NULL_LABEL else value for value in label.split("/")
    )
    return "/".join(
        f"{column}={value}" for column, value in zip(partition_cols, values)
    )


def stage(
    df: DataFrame, folder: str, partition_cols: Sequence[str], rebalance: bool = True
) -> None:
    """Write `df` as Parquet to a transaction's staging directory."""
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    output_df = (
        df.hint("rebalance", *partition_cols) if partition_cols and rebalance else df
    )
    with nullcontext() if rebalance else concurrent_output_writers(df.sparkSession):
        output_df.write.parquet(folder, partitionBy=list(partition_cols))


def stage_partitions(
    txn: swaps.StagedChange,
    df: DataFrame,
    partition_cols: Sequence[str],
    rebalance: bool = True,
    partitions_to_clear: Collection[str] = (),
    subdir: str = "",
) -> None:
    """Stage an overwrite of the partitions in `df` and those labelled in `partitions_to_clear`.

    `subdir` is a hidden subdirectory of the table, with a trailing slash, for an auxiliary table
    that is updated in the same transaction.
    """
    staging_dir = f"{txn.folder}/{subdir}"
    stage(df, staging_dir, partition_cols, rebalance)
    written_dirs = swaps.list_partition_dirs(
        df.sparkSession, staging_dir, len(partition_cols)
    )
    replaced_dirs = [
        *written_dirs,
        *(_label_to_folder(label, partition_cols) for label in partitions_to_clear),
    ]
    txn.superseded.update(subdir + partition for partition in replaced_dirs)


def _require_partitioned_by(df: DataFrame, path: str, column: str) -> None:
    """Raise if the top-level partition column differs, since Spark cannot read mixed layouts."""
    for dir_name in swaps.list_partition_dirs(df.sparkSession, path, depth=1):
        if (existing_col := dir_name.partition("=")[0]) != column:
            raise ValueError(
                f"{path} is stored in folders by {existing_col}, not by {column}."
            )


def write_snapshot(
    df: DataFrame, path: str, partition_cols: Sequence[str] = (), rebalance: bool = True
) -> DataFrame:
    """Overwrite a whole table, optionally partitioned by `partition_cols`, and read it back.

    With `rebalance=False` there is no shuffle, and each task writes one file per output partition.
    """
    with swaps.table_transaction(df.sparkSession, path) as txn:
        stage(df, txn.folder, partition_cols, rebalance)
        txn.superseded.add(swaps.WHOLE_TABLE)
    return read_lake_table(df.sparkSession, path, df.schema)


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    rebalance: bool = True,
    partitions_to_clear: Collection[str] = (),
    notes: Mapping[str, str] | None = None,
) -> None:
    """Overwrite the partitions present in `df`, leaving other partitions untouched.

    Pass `rebalance=False` to skip the shuffle if rows are already clustered by partition.
    Partitions labelled in `partitions_to_clear` are cleared even if `df` has no rows for them.
    `notes` are metadata files committed with the data.
    """
    _require_partitioned_by(df, path, partition_cols[0])
    with swaps.table_transaction(df.sparkSession, path) as txn:
        stage_partitions(txn, df, partition_cols, rebalance, partitions_to_clear)
        for name, text in (notes or {}).items():
            txn.note(name, text)


def append_rows(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Append rows to a table. Unlike the other writers, this duplicates rows if it is rerun."""
    _require_partitioned_by(df, path, partition_cols[0])
    with swaps.table_transaction(df.sparkSession, path) as txn:
        stage(df, txn.folder, partition_cols)


def append_idempotent(
    df: DataFrame,
    path: str,
    load_id: str,
    partition_cols: Sequence[str],
    schema: StructType,
) -> None:
    """Append rows to a partitioned table exactly once, tagged with their `load_id`.

    A retry with the same ID removes the files containing rows from the previous attempt. Any other
    rows compacted into those files are rewritten. `schema` is the target table's schema.
    """
    spark = df.sparkSession
    metadata_file = f"_loads/{load_id}.json"
    _require_partitioned_by(df, path, partition_cols[0])
    with swaps.table_transaction(spark, path) as txn:
        output_df = df.withColumn("load_id", F.lit(load_id))
        if previous_dirs := json.loads(
            filesystem.read_text(spark, f"{path}/{metadata_file}") or "[]"
        ):
            partition_filter = in_partitions(
                [folder_to_label(folder) for folder in previous_dirs], partition_cols
            )
            existing_df = (
                spark.read.schema(schema).parquet(path).filter(partition_filter)
            )
            relative_path = F.substring_index(
                "_metadata.file_path", "/", -len(partition_cols) - 1
            )
            is_stale = F.col("load_id").eqNullSafe(load_id)
            stale_files = (
                existing_df.filter(is_stale)
                .agg(F.collect_set(relative_path))
                .first()[0]
            )
            retained_df = existing_df.filter(
                relative_path.isin(stale_files) & ~is_stale
            )
            output_df = retained_df.unionByName(output_df, allowMissingColumns=True)
            txn.superseded.update(stale_files)
        stage(output_df, txn.folder, partition_cols)
        txn.note(
            metadata_file,
            json.dumps(
                swaps.list_partition_dirs(spark, txn.folder, len(partition_cols))
            ),
        )


def append_load(df: DataFrame, path: str, load_no: int) -> None:
    """Append rows to a log table exactly once, in their own `load_no` partition.

    A retry with the same `load_no` overwrites the output of the previous attempt.
    """
    _require_partitioned_by(df, path, "load_no")
    write_snapshot(df, f"{path}/load_no={load_no}")


def upsert(
    updates_df: DataFrame,
    path: str,
    key_cols: Sequence[str],
    partition_cols: Sequence[str],
    schema: StructType | None = None,
    notes: Mapping[str, str] | None = None,
) -> None:
    """Replace all existing rows for each key in `updates_df`, and insert rows with new keys.

    Each key must map to a single partition. Only affected partitions are read and rewritten.
    Pass the target table's `schema` if it has columns that `updates_df` lacks.
    """
    join_keys = list(dict.fromkeys([*key_cols, *partition_cols]))
    updated_keys = SparseLookup(updates_df.select(*join_keys).distinct(), join_keys)
    if affected_partitions := collect_partition_labels(
        updated_keys.table, partition_cols
    ):
        swaps.finalize_commit(updates_df.sparkSession, path)
        existing_df = read_or_empty(
            updates_df.sparkSession, path, schema or updates_df.schema
        )
        unchanged_df = updated_keys.attach(
            existing_df.filter(in_partitions(affected_partitions, partition_cols)),
            "left_anti",
        )
        merged_df = unchanged_df.unionByName(updates_df, allowMissingColumns=True)
        overwrite_partitions(merged_df, path, partition_cols, notes=notes)
