"""Read files directly from a directory on any file system shared by the cluster."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt import filesystem
from forecourt.functions.text import base_name
from forecourt.schema import SURVEY_COLUMNS
from forecourt.sources.raw_files import read_file_records, filter_by_extension
from forecourt.workspace import checkpoint, make_scratch_path

_LISTING_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
# Matches the paths of files that Spark's readers ignore.
_HIDDEN_FILE_PATTERN = r"/[._][^/]*\z|\._COPYING_\z"


def _read_with_spark(spark: SparkSession, root: str) -> DataFrame:
    """Read a directory's files with their `content`. Hidden files are read from scratch copies."""
    path = F.col("path")
    is_empty = F.col("size_bytes") == 0
    file_status_df = spark.createDataFrame(
        filesystem.list_files(spark, root),
        "name STRING, size_bytes BIGINT, millis BIGINT",
    )
    listing_df = checkpoint(
        file_status_df.select(
            F.concat(F.lit(f"{root}/"), "name").alias("path"),
            "size_bytes",
            F.timestamp_millis("millis").alias("modified_at"),
        )
    )
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    is_direct_child = path == F.concat(F.lit(f"{root}/"), base_name("path"))
    files_df = (
        reader.load(root)
        .where(
            is_direct_child & ~path.rlike(_HIDDEN_FILE_PATTERN) & (F.col("length") > 0)
        )
        .select("path", "length", "modificationTime", "content")
        .toDF(*listing_df.columns, "content")
        .union(listing_df.where(is_empty).withColumn("content", F.lit(b"")))
    )
    hidden_df = listing_df.where(
        path.rlike(_HIDDEN_FILE_PATTERN) & ~is_empty
    ).withColumn("copy", F.sha2(path, 256))
    if hidden_df.isEmpty():
        return files_df
    scratch_dir = make_scratch_path(spark, "hidden-files")
    for file in hidden_df.toLocalIterator():
        filesystem.copy(spark, file.path, f"{scratch_dir}/{file['copy']}")
    copies_df = reader.load(scratch_dir).select(
        base_name("path").alias("copy"), "content"
    )
    return files_df.unionByName(
        copies_df.join(F.broadcast(hidden_df), "copy").drop("copy")
    )


def list_folder_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `path`, `size_bytes` and `modified_at` of every file currently in a directory.

    A task queries the file system directly, because Spark's own listing omits empty files and names
    starting with `_` or `.`. The result can be passed to the readers in `raw_files`. If tasks
    cannot open the file system directly, it also includes each file's full `content`, read by Spark.
    """
    root = filesystem.qualify_path(spark, folder)
    if not filesystem.tasks_can_open(root):
        return _read_with_spark(spark, root)

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, fs_path = filesystem.task_filesystem(root)
        files = [
            {
                "path": f"{root}/{info.base_name}",
                "size_bytes": info.size,
                "modified_at": info.mtime,
            }
            for info in fs.get_file_info(FileSelector(fs_path))
            if info.is_file
        ]
        yield from pa.Table.from_pylist(files, _LISTING_SCHEMA).to_batches(
            max_chunksize=10_000
        )

    single_partition_df = spark.range(1, numPartitions=1)
    return checkpoint(
        single_partition_df.mapInArrow(list_files, from_arrow_schema(_LISTING_SCHEMA))
    )


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    sep: str = ";",
    encoding: str = "utf-8",
    backslash_escapes: bool = False,
) -> DataFrame:
    r"""Read a directory's CSV files, of any size, as `file_name` and the 16 string survey columns.

    Large files are split across tasks, so multiline records are not supported. With
    `backslash_escapes`, `\n`, `\r` and `\\` in values are unescaped to line breaks and backslashes.
    """
    files_df = filter_by_extension(list_folder_files(spark, folder), ".csv")
    records_df = read_file_records(
        files_df, sep=sep, encoding=encoding, backslash_escapes=backslash_escapes
    )
    return records_df.select(base_name("path").alias("file_name"), *SURVEY_COLUMNS)
