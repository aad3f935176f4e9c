"""Shared scratch space for checkpoints and the temporary tables of one-off runs."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from forecourt import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _register_exit_cleanup(spark: SparkSession, temp_dir: str) -> None:
    """Mark a directory created by this run for deletion when the application exits."""
    fs, hadoop_path = filesystem.resolve_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)


def _get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, or a temporary fallback in local mode only."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="forecourt-")
        _register_exit_cleanup(spark, f"file:{shared_dir}")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{_get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    _get_shared_dir(df.sparkSession)
    return df.checkpoint()


def spill(df: DataFrame) -> DataFrame:
    """Materialize `df` like `checkpoint`, but as Parquet for compact storage and column pruning.

    This also gives Spark the actual size, whereas its estimates grow unbounded in iterative joins.
    The output directory is deleted when the application exits.
    """
    spark = df.sparkSession
    path = make_scratch_path(spark, "spill")
    df.write.mode("errorifexists").parquet(path)
    _register_exit_cleanup(spark, path)
    return spark.read.schema(df.schema).parquet(path)
