"""Write named files, byte for byte, to storage that is only accessible through Spark.

Spark's text sink appends a line separator to every row. Each file is therefore split into chunks at
occurrences of its last byte and written with that byte as the separator. The driver only renames
completed files.
"""

import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt import filesystem
from forecourt.sources.archives import chunks

CHUNK_SCHEMA = pa.schema(
    {
        "file_no": pa.int64(),
        "last_byte": pa.int32(),
        "piece_no": pa.int64(),
        "piece": pa.binary(),
    }
)
# Matches the errors that Hadoop file systems raise for an invalid file name.
_INVALID_NAME_ERROR_PATTERN = re.compile(
    "name too long|TooLong|URISyntaxException|not a valid DFS filename"
)


def iter_chunks(stream: BinaryIO) -> Iterator[dict]:
    """Yield the whole stream as chunks. An empty stream yields one chunk with no `last_byte`."""
    stream.seek(max(stream.seek(0, io.SEEK_END) - 1, 0))
    last_byte, buffer = stream.read(1), []
    if not last_byte:
        yield {"piece_no": 0}
    stream.seek(0)
    for chunk_no, chunk in enumerate(chunks(stream)):
        head, separator, tail = chunk.rpartition(last_byte)
        if separator:
            yield {
                "last_byte": last_byte[0],
                "piece_no": chunk_no,
                "piece": b"".join([*buffer, head]),
            }
            buffer = []
        buffer.append(tail)


class _StagingFolder:
    """A unique hidden staging `folder` under `parent`, with one subfolder per staged file."""

    def __init__(self, spark: SparkSession, parent: str):
        self.folder = f"{parent}/.{uuid.uuid4().hex}.staged"
        self._spark = spark
        # Resolve the file system once; doing so per file would cost more than the renames.
        self._system, _ = filesystem.resolve_path(spark, parent)
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")

    def move_out(self, staging_dir: str, target: str, is_empty: bool) -> bool:
        """Move the file in `staging_dir` to `target`. Return False if the name is rejected."""
        if is_empty:
            self._system.createNewFile(
                self._location(f"{staging_dir}/{uuid.uuid4().hex}")
            )
        staged_path = self._system.listStatus(self._location(staging_dir))[0].getPath()
        try:
            destination = self._location(target)
            if self._system.exists(destination):
                if filesystem.is_folder(self._spark, target):
                    raise IsADirectoryError(target)
                filesystem.move(self._spark, target, f"{staging_dir}/retired")
            if not self._system.rename(staged_path, destination):
                raise OSError(f"Could not move a file to {target}.")
        except (Py4JJavaError, IllegalArgumentException) as error:
            if not _INVALID_NAME_ERROR_PATTERN.search(str(error)):
                raise
            # The file system may move the file and reject only its longer checksum file name.
            return not self._system.exists(staged_path)
        return True


def find_rejected_names(names: DataFrame, folder: str) -> list[str]:
    """Return each `name` the folder's file system rejects, testing in a hidden staging folder."""
    staging = _StagingFolder(names.sparkSession, folder)
    rejected_names = []
    for index, [name] in enumerate(names.select("name").toLocalIterator()):
        staging_dir = f"{staging.folder}/{index}"
        if not staging.move_out(staging_dir, f"{staging_dir}/{name}", is_empty=True):
            rejected_names.append(name)
    return rejected_names


def write_files(file_chunks: DataFrame, folder: str) -> list[str]:
    """Write the materialized chunks of each `file_no` under its `name`; return rejected names.

    An existing file with the same name is moved to this call's hidden staging folder.
    """
    staging = _StagingFolder(file_chunks.sparkSession, folder)
    rejected_names = []
    for [last_byte] in file_chunks.select("last_byte").dropna().distinct().collect():
        (
            file_chunks.filter(F.col("last_byte") == last_byte)
            .repartition("file_no")
            .sortWithinPartitions("file_no", "piece_no")
            .select("file_no", F.col("piece").cast("string"))
            .write.mode("append")
            .partitionBy("file_no")
            .options(encoding="ISO-8859-1", maxRecordsPerFile=0)
            .text(staging.folder, compression="none", lineSep=chr(last_byte))
        )
    files = file_chunks.select("file_no", "name", F.isnull("last_byte")).distinct()
    for file_no, name, is_empty in files.toLocalIterator():
        staging_dir = f"{staging.folder}/file_no={file_no}"
        if not staging.move_out(staging_dir, f"{folder}/{name}", is_empty):
            rejected_names.append(name)
    return rejected_names
