"""Parse a DataFrame of raw files into untyped records.

The input has a `path` and either the fetched `content` or, for a directory listing, the
`size_bytes` of files that tasks open directly. An optional `zipped` column overrides the file
extension. Python only unpacks files into blocks of lines; Spark splits lines and fields in the same
task. Every block includes its file's header, because columns are resolved by name and headers vary.
"""

import re
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt import filesystem
from forecourt.functions.parsing import split_fields
from forecourt.functions.text import empty_to_null, unescape_line_breaks
from forecourt.operators.columns import filter_not_null
from forecourt.operators.skew import Lookup
from forecourt.schema import HEADER_NAMES, SURVEY_COLUMNS
from forecourt.session import get_max_partition_bytes, get_shuffle_partitions
from forecourt.sinks.parquet import write_snapshot
from forecourt.sources.blocks import BLOCK, cut_blocks
from forecourt.sources.tables import read_table
from forecourt.workspace import make_scratch_path, spill

BLOCK_BYTES = 256 * 1024


def filter_by_extension(files: DataFrame, *extensions: str) -> DataFrame:
    """Filter files by case-sensitive extension, defaulting to `.csv` and `.zip`."""
    pattern = "|".join(map(re.escape, extensions or (".csv", ".zip")))
    return files.where(F.col("path").rlike(rf"(?:{pattern})\z"))


def read_source_files(
    spark: SparkSession, data_dir: str, *extensions: str
) -> DataFrame:
    """Read the `source_files` table of fetched files, filtered by extension."""
    return filter_by_extension(read_table(spark, data_dir, "source_files"), *extensions)


def join_files(files: DataFrame, requested_df: DataFrame) -> DataFrame:
    """Join `files` to `requested_df` on `path` without shuffling file contents.

    Matches are computed from the paths alone, then measured and broadcast to the scan. If they are
    too large for one broadcast, the table's underlying data files are scanned in several buckets.
    """
    if "content" not in files.columns:
        return files.join(requested_df, "path")
    try:
        file_hash = F.xxhash64(files.metadataColumn("_metadata")["file_path"])
    except AnalysisException:
        file_hash = F.xxhash64("path")
    file_hashes_df = files.select("path", file_hash.alias("_home")).distinct()
    lookup = Lookup(file_hashes_df.join(requested_df, "path"), ["path", "_home"])
    num_buckets = lookup.broadcasts_needed
    if num_buckets > 1:
        num_buckets = min(num_buckets, lookup.table.select("_home").distinct().count())

    def join_bucket(bucket_id: int) -> DataFrame:
        in_bucket = F.pmod("_home", F.lit(num_buckets)) == bucket_id
        bucket_df = files.withColumn("_home", file_hash).where(in_bucket)
        return bucket_df.join(
            F.broadcast(lookup.table.where(in_bucket)), ["path", "_home"]
        )

    return reduce(DataFrame.union, map(join_bucket, range(num_buckets))).drop("_home")


def _plan_file_splits(files: DataFrame, split: bool) -> DataFrame:
    """Plan the byte ranges, from `part` to `end`, that tasks will read.

    Only uncompressed files from a directory listing are split. The task count scales with the
    input size, because larger tasks would spill if they had to sort.
    """
    is_zipped = (
        F.col("zipped") if "zipped" in files.columns else F.col("path").endswith(".zip")
    )
    unsplit_df = files.withColumns(
        {
            "zipped": is_zipped,
            "part": F.lit(0).cast("long"),
            "end": F.lit(None).cast("long"),
        }
    )
    if "content" in files.columns:
        return unsplit_df.select("path", "zipped", "part", "end", "content")
    spark = files.sparkSession
    split_bytes = get_max_partition_bytes(files.sparkSession)
    should_split = F.lit(split) & ~F.col("zipped") & (F.col("size_bytes") > split_bytes)
    start_offsets = F.sequence(
        "part",
        F.when(should_split, F.col("size_bytes") - 1).otherwise(0),
        F.lit(split_bytes),
    )
    num_tasks = (files.agg(F.sum("size_bytes")).first()[0] or 0) // max(
        split_bytes, BLOCK_BYTES
    ) + 1
    return (
        unsplit_df.withColumn("part", F.explode(start_offsets))
        .select(
            "path",
            "zipped",
            "part",
            F.when(should_split, F.col("part") + split_bytes).alias("end"),
        )
        .repartition(max(num_tasks, get_shuffle_partitions(spark)))
    )


def _has_low_parallelism(files: DataFrame) -> bool:
    """Return whether scanning the fetched files would use at most half of the cores."""
    spark = files.sparkSession
    task_threshold = spark.sparkContext.defaultParallelism // 2
    input_files = files.inputFiles()
    if "content" not in files.columns or not 0 < len(input_files) <= task_threshold:
        return False
    return (
        sum(
            filesystem.size(spark, uri) // get_max_partition_bytes(spark) + 1
            for uri in input_files
        )
        <= task_threshold
    )


def header_names(sep: str = ";") -> Column:
    """Split `header_line` into column names, or return an empty array if there is no header."""
    return F.coalesce(
        split_fields(F.col("header_line"), sep), F.array().cast("array<string>")
    )


def _blocks(
    splits_df: DataFrame, sep: str, block_bytes: int, encoding: str
) -> DataFrame:
    read_blocks = partial(cut_blocks, block_bytes=block_bytes, encoding=encoding)
    missing_cols = F.array_except(F.lit(list(HEADER_NAMES.values())), "header")
    header_error = F.concat(F.lit("header lacks: "), F.array_join(missing_cols, ", "))
    return (
        splits_df.mapInArrow(read_blocks, from_arrow_schema(BLOCK))
        .withColumn("header", header_names(sep))
        .withColumn(
            "skip_reason",
            F.coalesce("error", F.when(F.array_size(missing_cols) > 0, header_error)),
        )
    )


def read_file_headers(
    files: DataFrame, sep: str = ";", encoding: str = "utf-8"
) -> DataFrame:
    """Return one row per file, with the `header` from its first line or an `error` if unreadable.

    `skip_reason` explains why a file cannot be loaded, and is null for loadable files.
    """
    blocks_df = _blocks(_plan_file_splits(files, split=False), sep, 0, encoding)
    return blocks_df.drop("part", "first_line_no", "text")


def read_file_lines(
    files: DataFrame,
    sep: str = ";",
    block_bytes: int = BLOCK_BYTES,
    encoding: str = "utf-8",
    split: bool = True,
    backslash_escapes: bool = False,
) -> DataFrame:
    """Parse each line after the header into `fields`, mapped by name to the 16 survey columns.

    Empty lines are kept with `is_record` false, and even an unreadable file yields one, so an
    aggregation by `path` covers every file. `line_no` is the 1-based physical line number within
    the `part`. Only large files from a directory listing have multiple parts, if `split` is set.
    """
    blocks_df = _blocks(_plan_file_splits(files, split), sep, block_bytes, encoding)
    column_indices = F.array(
        *(F.array_position("header", name) - 1 for name in HEADER_NAMES.values())
    )
    blocks_df = blocks_df.withColumn("places", column_indices.cast("array<int>"))
    if _has_low_parallelism(files):
        blocks_df = blocks_df.repartition("path", "first_line_no")
    exploded_lines = F.posexplode_outer(F.split("text", "\n")).alias("offset", "line")
    fields = split_fields(F.col("line"), sep)
    if backslash_escapes:
        unescaped = F.transform(fields, unescape_line_breaks)
        fields = F.when(F.col("line").contains("\\"), unescaped).otherwise(fields)
    lines_df = blocks_df.select("*", exploded_lines).withColumn("fields", fields)
    return lines_df.select(
        "path",
        "member_name",
        "skip_reason",
        "header_line",
        "header",
        "part",
        (F.col("first_line_no") + F.col("offset")).alias("line_no"),
        "line",
        (F.col("line") != "").alias("is_record"),
        "fields",
        *(
            empty_to_null(F.expr(f"get(fields, places[{index}])")).alias(column)
            for index, column in enumerate(SURVEY_COLUMNS)
        ),
    )


def materialize_file_lines(files: DataFrame) -> DataFrame:
    """Materialize `read_file_lines` as a compact scratch table for both validation and loading."""
    return spill(read_file_lines(files).drop("member_name", "header", "line", "fields"))


def read_file_records(files: DataFrame, **options) -> DataFrame:
    """Return one row per record: `path`, `member_name` and the 16 survey columns as strings.

    Missing values are null. `options` are passed to `read_file_lines`.
    """
    records_df = read_file_lines(files, **options).where("is_record")
    return records_df.select("path", "member_name", *SURVEY_COLUMNS)


def select_loadable_records(lines_df: DataFrame) -> DataFrame:
    """Select `path` and the 16 survey columns for records in readable files with a full header."""
    return lines_df.where("is_record AND skip_reason IS NULL").select(
        "path", *SURVEY_COLUMNS
    )


def skipped_files(df: DataFrame) -> DataFrame:
    """Return the `path` and `reason` of each file that `select_loadable_records` excludes."""
    reasons_df = df.select("path", F.col("skip_reason").alias("reason"))
    return filter_not_null(reasons_df, "reason").distinct()


def unpack_archives(archives_df: DataFrame, report_path: str) -> DataFrame:
    """Read records from each archive's first member and write a report of unreadable archives."""
    unreadable_df = filter_not_null(read_file_headers(archives_df), "error")
    write_snapshot(
        unreadable_df.select("path", F.col("error").alias("reason")), report_path
    )
    return read_file_records(archives_df)


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all fetched CSV files into one DataFrame of string columns."""
    return read_file_records(read_source_files(spark, data_dir, ".csv")).drop(
        "member_name"
    )


def read_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all fetched ZIP archives into one DataFrame of string columns."""
    archives_df = read_source_files(spark, data_dir, ".zip")
    return unpack_archives(archives_df, make_scratch_path(spark, "unreadable-archives"))
