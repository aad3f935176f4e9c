"""Write web pages to WARC archives and read them back, tolerating corruption."""

import base64
import gzip
import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt import filesystem
from forecourt.llm.batches import flat_map
from forecourt.llm.corpus import read_pages
from forecourt.llm.warc_records import (
    Gap,
    Record,
    find_sync_offsets,
    serialize_record,
    salvage_records,
    sha1_base32,
)
from forecourt.operators.skew import Lookup
from forecourt.operators.windows import first_per_key
from forecourt.session import get_shuffle_partitions
from forecourt.sources.folders import list_folder_files
from forecourt.sources.raw_files import filter_by_extension
from forecourt.workspace import make_scratch_path, spill

GAP = "gap"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_ENDINGS = (".warc", ".warc.gz")
_RECORDS_PER_ARCHIVE = 50_000
_READ_AHEAD_BYTES = 1 << 22
_MAX_RECORD_BYTES = 1 << 30
# Twice the conventional WARC file size, so typical archives are not split and are read only once.
_PART_BYTES = 1 << 31
_RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, refers_to_record string, "
    "page_id string, url string, headers map<string, string>, payload binary, payload_bytes long, "
    "payload_digest string, damage string"
)


def _record_rows(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build one row per page. Only responses keep `payload`; revisits link to them by `content`."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {
            "size": F.length("payload"),
            "sha1": F.sha1("payload"),
            # SHA-1 has known collisions, so deduplicate on SHA-256.
            "content": F.sha2("payload", 256),
        }
    )
    large_pages = hashed.filter(F.col("size") >= min_revisit_bytes)
    responses = first_per_key(
        large_pages, ["content"], [F.desc("page_id"), F.desc("url")]
    )

    metadata = spill(large_pages.drop("payload"))
    originals = first_per_key(metadata, ["content"], [F.desc("page_id"), F.desc("url")])
    records = responses.unionByName(
        metadata.exceptAll(originals), allowMissingColumns=True
    )
    if min_revisit_bytes <= 0:
        return records
    small_pages = hashed.filter(F.col("size") < min_revisit_bytes).drop("content")
    return records.unionByName(small_pages, allowMissingColumns=True)


def _build_gzip_member(page: dict, crawl_id: uuid.UUID, date: str) -> bytes:
    """Serialize a page's WARC record as a gzip member."""
    is_revisit = page["payload"] is None
    original_id = page["content"] and uuid.uuid5(crawl_id, page["content"])
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{(uuid.uuid4() if is_revisit or not original_id else original_id).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original_id.urn}>",
        }
    block = _HTTP_HEAD.format(page["size"]).encode() + (page["payload"] or b"")
    return gzip.compress(serialize_record(headers, block), compresslevel=3, mtime=0)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    crawled_at: datetime | None = None,
) -> None:
    """Write a record for every (`page_id`, `url`, `html`) row to `.warc.gz` files in a new folder.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes
    the response and the rest become revisit records. Duplicates are dropped map-side before the
    only shuffle of payloads. Null html becomes an empty payload, a null id sorts lowest, and a null
    URL becomes `about:blank`. Among duplicate rows, exactly one is the response. Other columns are
    ignored, and empty input produces an archive with no records.
    """
    spark, crawl_id = pages.sparkSession, uuid.uuid4()
    date = (
        (crawled_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def encode_page(page: pa.StructScalar) -> Iterator[dict]:
        # Spark's text sink commits files safely on any file system, but appends a separator to each
        # row. A gzip member ends with the high byte of its length, normally 0, so a NUL separator
        # supplies that byte. A member of 16 MB or more gets an empty member appended to end in 0.
        member = _build_gzip_member(page.as_py(), crawl_id, date)
        yield {
            "line": (member + gzip.compress(b"", mtime=0) if member[-1] else member)[
                :-1
            ]
        }

    lines = flat_map(_record_rows(pages, min_revisit_bytes), encode_page, "line binary")
    writer = lines.select(F.col("line").cast("string")).write
    writer.options(maxRecordsPerFile=_RECORDS_PER_ARCHIVE).text(
        folder, "none", lineSep="\0"
    )
    for name in filesystem.list_names(spark, folder):
        if re.fullmatch(r"part-.*\.txt", name):
            archive_name = name.removesuffix(".txt") + ".warc.gz"
            filesystem.move(spark, f"{folder}/{name}", f"{folder}/{archive_name}")


def _item_to_row(item: Record | Gap) -> dict:
    if isinstance(item, Gap):
        return {"record_type": GAP, "payload": item.content, "damage": item.reason}
    headers, payload = item.headers, item.block
    if headers.get("content-type", "").lower().startswith("application/http"):
        header_end = re.search(rb"\r?\n\r?\n", payload)
        payload = payload[header_end.end() :] if header_end else b""
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": headers.get("warc-page-id"),
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
    }


def _open_archive(archive: dict) -> BinaryIO:
    if "content" in archive:
        return io.BytesIO(archive["content"] or b"")
    fs, fs_path = filesystem.task_filesystem(archive["path"])
    return io.BufferedReader(fs.open_input_file(fs_path), _READ_AHEAD_BYTES)


def split_archives(
    files: DataFrame,
    part_bytes: int = _PART_BYTES,
    max_record_bytes: int = _MAX_RECORD_BYTES,
) -> DataFrame:
    """Split archives (`path`, `size_bytes`) into (`start`, `end`) ranges of about `part_bytes`.

    The splits yield exactly the same records and gaps as a sequential read. Tasks seek to evenly
    spaced offsets, resynchronise as they would after corruption, and scan their range. A split
    point is verified as long as each preceding scan ended exactly where the next one synchronised.
    This fails only inside a record containing a nested archive, in which case the rest of the file
    becomes one split. The scan means that a split archive is read twice.
    """

    def scan_range(row: pa.StructScalar) -> Iterator[dict]:
        archive = row.as_py()
        with _open_archive(archive) as stream:
            offset = archive["guess"]
            start, end = find_sync_offsets(
                stream, max_record_bytes, offset, offset + part_bytes
            )
        yield {**archive, "entered": start, "left": end}

    zero = F.lit(0).cast("long")
    starts = files.select("path", zero.alias("start"))
    large_files = files.filter(F.col("size_bytes") > part_bytes)
    if large_files.isEmpty():
        return starts.withColumn("end", F.lit(None).cast("long"))
    offset = F.explode(
        F.sequence(zero, F.col("size_bytes") - 1, F.lit(part_bytes))
    ).alias("guess")
    candidates = large_files.select("path", offset).repartition(
        get_shuffle_partitions(files.sparkSession)
    )
    offset_window = Window.partitionBy("path").orderBy("guess")
    split_points = (
        flat_map(
            candidates, scan_range, "path string, guess long, entered long, left long"
        )
        .withColumn("disagrees", F.lag("left").over(offset_window) != F.col("entered"))
        .withColumn("is_proven", F.count_if("disagrees").over(offset_window) == 0)
        .filter("is_proven")
        .select("path", "left")
    )
    next_start = F.lead("start").over(Window.partitionBy("path").orderBy("start"))
    return spill(starts.union(split_points).distinct().withColumn("end", next_start))


def salvage_archives(
    files: DataFrame,
    with_content: bool = True,
    max_record_bytes: int = _MAX_RECORD_BYTES,
) -> DataFrame:
    """Parse plain or gzipped archives into one row per intact record or gap (corrupt byte range).

    `files` holds archive `path`s or the output of `split_archives`, each streamed by one task. If
    it also has a `content` column, as from Spark's `binaryFile` source, no file is opened.

    Gap rows have `record_type` `gap`, a `file` and `offset`, the failed check in `damage`, and the
    raw bytes in `payload`, so no data is silently dropped. A record or gzip member larger than
    `max_record_bytes` is also a gap. If `with_content` is false, `payload` and `headers` are null.
    """

    def parse_archive(file: pa.StructScalar) -> Iterator[dict]:
        archive = {"start": 0, "end": None} | file.as_py()
        with _open_archive(archive) as stream:
            for item in salvage_records(
                stream, max_record_bytes, archive["start"], archive["end"]
            ):
                row = {
                    "file": archive["path"],
                    "offset": item.offset,
                    **_item_to_row(item),
                }
                payload = row["payload"]
                row |= {
                    "payload_bytes": len(payload),
                    "payload_digest": sha1_base32(payload),
                }
                yield row if with_content else row | {"payload": None, "headers": None}

    if "content" in files.columns:
        files = files.select("path", "content")
    else:
        splits = (
            files if files.columns == ["path", "start", "end"] else files.select("path")
        )
        files = splits.repartition(get_shuffle_partitions(files.sparkSession))
    return flat_map(files, parse_archive, _RECORD_SCHEMA).withColumn(
        "page_id", F.col("page_id").try_cast("long")
    )


def _read_whole_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder's archives with their `content`. Raise if Spark would skip any as hidden."""
    for name in filesystem.list_names(spark, folder):
        if name.startswith(("_", ".")) and name.endswith(_ENDINGS):
            raise ValueError(
                f"Spark takes {folder}/{name} for a hidden file. Rename it."
            )
    return spark.read.load(
        folder, "binaryFile", pathGlobFilter="*{%s}" % ",".join(_ENDINGS)
    )


def read_archives(
    spark: SparkSession,
    folder: str,
    with_content: bool = True,
    part_bytes: int = _PART_BYTES,
) -> DataFrame:
    """Read the intact records and gaps from all `.warc` and `.warc.gz` files in a folder.

    Files are streamed through PyArrow, and those above `part_bytes` are split across tasks. If only
    Spark has a connector for the store, files are read whole instead, which fails above 2 GB.
    """
    root = filesystem.qualify_path(spark, folder)
    try:
        filesystem.task_filesystem(root)
    except (pa.ArrowInvalid, OSError):
        files = _read_whole_archives(spark, root)
    else:
        files = split_archives(
            filter_by_extension(list_folder_files(spark, root), *_ENDINGS), part_bytes
        )
    return salvage_archives(files, with_content)


def quarantine_gaps(records: DataFrame, quarantine_path: str) -> None:
    """Append the gap rows in `records` to the Parquet table at `quarantine_path`."""
    gaps = records.filter(F.col("damage").isNotNull())
    columns = (
        "file",
        "offset",
        F.col("payload_bytes").alias("length"),
        "damage",
        "payload",
    )
    gaps.select(*columns).hint("rebalance").write.mode("append").parquet(
        quarantine_path
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each response and revisit with the size and digest of its full payload.

    `refers_to` is the `page_id` of a revisit's response. If that is missing, all three are null.
    """
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = records.filter(F.col("record_type") == "response")
    revisits = records.filter(F.col("record_type") == "revisit").select(
        "page_id", "record_type", F.col("refers_to_record").alias("record_id")
    )
    originals = (
        responses.select(
            "record_id", *payload_cols, F.col("page_id").alias("refers_to")
        )
        .join(revisits.select("record_id").distinct(), "record_id", "left_semi")
        .dropDuplicates(["record_id"])
    )
    resolved = Lookup(originals, ["record_id"]).attach(revisits, "left")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    folder = make_scratch_path(spark, "crawl")
    write_archives(read_pages(spark, data_dir), f"{folder}/archives")
    records = spill(read_archives(spark, f"{folder}/archives", with_content=False))
    quarantine_gaps(records, f"{folder}/gaps")
    return resolve_revisits(records)
