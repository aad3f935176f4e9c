"""Jobs that copy the files listed in the manifests into the landing folder."""

import errno
import hashlib
import re
import uuid
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt import filesystem
from forecourt.functions.text import base_name
from forecourt.operators.columns import filter_not_null
from forecourt.operators.windows import first_per_key
from forecourt.sinks.files import (
    CHUNK_SCHEMA,
    iter_chunks,
    find_rejected_names,
    write_files,
)
from forecourt.sources.archives import UnreadableArchive, chunks, open_payload
from forecourt.sources.folders import list_folder_files
from forecourt.sources.manifests import get_landed_names, read_manifest
from forecourt.sources.raw_files import join_files
from forecourt.sources.tables import read_table
from forecourt.workspace import checkpoint, make_scratch_path, spill

_REPORT_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "path": pa.string(),
        "status": pa.string(),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
    }
)
_UNPACKED_SCHEMA = pa.unify_schemas([_REPORT_SCHEMA, CHUNK_SCHEMA])
# Matches file names that are invalid or would allow path traversal.
_UNSAFE_NAME_PATTERN = r"[/\x00]|\A\.{0,2}\z"
# The HDFS and S3 equivalents of a local file system's ENAMETOOLONG error.
_NAME_TOO_LONG_PATTERN = re.compile("PathComponentTooLong|KeyTooLong")


def _fingerprint(stream: BinaryIO) -> dict:
    digest, size_bytes = hashlib.sha256(), 0
    for chunk in chunks(stream):
        digest.update(chunk)
        size_bytes += len(chunk)
    return {"size_bytes": size_bytes, "sha256": digest.hexdigest()}


def _write_if_changed(
    payload: BinaryIO, arrow_fs: fs.FileSystem, folder: str, name: str
) -> dict:
    """Write the payload to `name` unless the content is unchanged; return its size and checksum.

    The data is written to a hidden temporary file and then renamed, so a failed task never leaves
    a partial file at the target path and is safe to retry.
    """
    target_path = f"{folder}/{name}"
    fingerprint = _fingerprint(payload)
    if arrow_fs.get_file_info(target_path).is_file:
        with arrow_fs.open_input_stream(target_path, compression=None) as existing_file:
            if _fingerprint(existing_file) == fingerprint:
                return fingerprint
    temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    payload.seek(0)
    with arrow_fs.open_output_stream(temp_path) as sink:
        for chunk in chunks(payload):
            sink.write(chunk)
    arrow_fs.move(temp_path, target_path)
    return fingerprint


def _land_file(arrow_fs: fs.FileSystem, folder: str, entry: dict) -> dict:
    try:
        # Stat the target first so the file system can reject the name before any other check.
        arrow_fs.get_file_info(f"{folder}/{entry['name']}")
        if entry["content"] is None:
            return {"status": "missing"}
        _, payload = open_payload(entry["content"], entry["zipped"])
        return {
            "status": "landed",
            **_write_if_changed(payload, arrow_fs, folder, entry["name"]),
        }
    except UnreadableArchive:
        return {"status": "unreadable"}
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG or _NAME_TOO_LONG_PATTERN.search(
            str(error)
        ):
            return {"status": "unsupported"}
        raise


def _land_batches(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    target = filesystem.task_filesystem(folder)
    for batch in batches:
        report_rows = [
            entry | _land_file(*target, entry) for entry in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(report_rows, _REPORT_SCHEMA)


def _iter_report_and_chunks(entry: dict) -> Iterator[dict]:
    if entry["content"] is None:
        yield {"status": "missing"}
        return
    try:
        _, payload = open_payload(entry["content"], entry["zipped"])
    except UnreadableArchive:
        yield {"status": "unreadable"}
        return
    yield {"status": "landed", **_fingerprint(payload)}
    yield from iter_chunks(payload)


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            for row in _iter_report_and_chunks(entry):
                yield pa.RecordBatch.from_pylist([entry | row], _UNPACKED_SCHEMA)


def _land_with_arrow(due: DataFrame, folder: str) -> DataFrame:
    # Checkpoint to write the files eagerly, so later actions on the report do not repeat the writes.
    return checkpoint(
        due.mapInArrow(
            partial(_land_batches, folder=folder), from_arrow_schema(_REPORT_SCHEMA)
        )
    )


def _land_with_spark(due: DataFrame, folder: str) -> DataFrame:
    """Unpack files in Python and write them with Spark, for storage Python tasks cannot access."""
    numbered = due.withColumn("file_no", F.monotonically_increasing_id())
    unpacked = spill(
        numbered.mapInArrow(_unpack_batches, from_arrow_schema(_UNPACKED_SCHEMA))
    )
    report = filter_not_null(unpacked, "status").select(*_REPORT_SCHEMA.names)
    existing_checksums = list_folder_files(due.sparkSession, folder).select(
        base_name("path").alias("name"), F.sha2("content", 256).alias("sha256")
    )
    unchanged = spill(
        report.join(existing_checksums, ["name", "sha256"], "left_semi").select("name")
    )
    chunks_to_write = filter_not_null(unpacked, "piece_no").join(
        unchanged, "name", "left_anti"
    )
    not_landed = report.where(F.col("status") != "landed")
    is_rejected = F.col("name").isin(
        write_files(chunks_to_write, folder) + find_rejected_names(not_landed, folder)
    )
    rejected = report.where(is_rejected).select(
        "name", "path", F.lit("unsupported").alias("status")
    )
    return report.where(~is_rejected).unionByName(rejected, allowMissingColumns=True)


def land_files(
    entries: DataFrame, files: DataFrame, existing_names: DataFrame, folder: str
) -> DataFrame:
    """Unpack and write each manifest entry's file to `folder`, and return a status per file name.

    The status is `present` (in `existing_names`), `unsupported`, `missing` (not in `files`),
    `unreadable` or `landed`. Entries are deduplicated by name, keeping the latest period from the
    first manifest.
    """
    order_by = ["manifest_id", F.desc("period")]
    unique_entries = first_per_key(
        filter_not_null(entries, "path", "name"), ["name"], order_by
    )
    is_unsupported = ~F.col("file_type").isin("csv", "zip") | F.col("name").rlike(
        _UNSAFE_NAME_PATTERN
    )
    skip_reason = F.when(F.col("is_present"), "present").when(
        is_unsupported, "unsupported"
    )
    is_zipped = F.col("file_type") == "zip"
    plan = spill(
        unique_entries.join(
            existing_names.withColumn("is_present", F.lit(True)), "name", "left"
        )
        .join(files.select("path", F.lit(True).alias("is_served")), "path", "left")
        .select(
            "name",
            "path",
            is_zipped.alias("zipped"),
            "is_served",
            skip_reason.alias("status"),
        )
    )
    filesystem.make_folder(entries.sparkSession, folder)
    pending = plan.where(F.col("status").isNull())
    files_to_land = (
        join_files(files, pending)
        .unionByName(
            pending.where(F.col("is_served").isNull()), allowMissingColumns=True
        )
        .select("name", "path", "zipped", "content")
    )
    folder_uri = filesystem.qualify_path(entries.sparkSession, folder)
    land_fn = (
        _land_with_arrow if filesystem.tasks_can_open(folder_uri) else _land_with_spark
    )
    skipped = filter_not_null(plan, "status").drop("zipped", "is_served")
    return land_fn(files_to_land, folder_uri).unionByName(
        skipped, allowMissingColumns=True
    )


def land_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy and unpack the manifests' files into a landing folder, skipping those already landed."""
    return land_files(
        read_manifest(spark, data_dir),
        read_table(spark, data_dir, "source_files"),
        get_landed_names(read_table(spark, data_dir, "landing_listing")),
        make_scratch_path(spark, "landing"),
    )
