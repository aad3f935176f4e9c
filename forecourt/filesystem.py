"""File and folder utilities for any file system that Spark supports."""

from collections.abc import Iterator
from urllib.parse import quote, unquote

from pyarrow import ArrowException, fs
from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way outside Hadoop."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def task_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path that a Python task uses for a qualified path."""
    return fs.FileSystem.from_uri(quote(path, safe=":/@").replace("s3a://", "s3://", 1))


def tasks_can_open(path: str) -> bool:
    """Return whether Python tasks can access a qualified path. Other stores go through Spark."""
    try:
        task_filesystem(path)
    except (ArrowException, OSError):
        return False
    return True


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a folder."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    return hadoop_fs.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given its URI as returned by `DataFrame.inputFiles`."""
    hadoop_fs, hadoop_path = resolve_path(spark, unquote(uri))
    return hadoop_fs.getFileStatus(hadoop_path).getLen()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    if not hadoop_fs.exists(hadoop_path):
        return None
    stream = hadoop_fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file, creating parent folders as needed."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    stream = hadoop_fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children; empty if the folder is missing."""
    hadoop_fs, hadoop_path = resolve_path(spark, folder)
    if not hadoop_fs.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in hadoop_fs.listStatus(hadoop_path)
    )


def list_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int, int]]:
    """Yield each file's name, size in bytes and modification time in ms, without recursing."""
    hadoop_fs, hadoop_path = resolve_path(spark, folder)
    for status in hadoop_fs.listStatus(hadoop_path):
        if status.isFile():
            yield status.getPath().getName(), status.getLen(), status.getModificationTime()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    hadoop_fs, hadoop_path = resolve_path(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    hadoop_fs, hadoop_path = resolve_path(spark, path)
    hadoop_fs.createNewFile(hadoop_path)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file, creating the target's parent folders."""
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        *resolve_path(spark, source),
        *resolve_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, creating the target's parent folders."""
    hadoop_fs, source_path = resolve_path(spark, source)
    _, target_path = resolve_path(spark, target)
    hadoop_fs.mkdirs(target_path.getParent())
    if not hadoop_fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}.")
