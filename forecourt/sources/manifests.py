"""Read and parse JSON manifests, which map each period to a source path and target file name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.text import base_name, batch_name, file_type
from forecourt.operators.columns import add_pushdown_barrier
from forecourt.sources.tables import read_table

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "~"
_END_MARKER = "end"


def read_manifest_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest file, or a directory of them, as `manifest_id` and `body`."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("manifest_id"),
        F.col("value").alias("body"),
    )


def _parse_json_objects(manifests_df: DataFrame) -> DataFrame:
    """Parse each body into a `members` string map, dropping any that is not a valid JSON object.

    Spark's parser coerces every JSON value to a string and stops after the first top-level value.
    Each string is therefore prefixed with a marker to distinguish it from a number or object, and
    a sentinel is appended to the body to detect trailing content.
    """
    marked_body = F.regexp_replace(
        "body", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"'
    )
    document = F.concat(F.lit("["), marked_body, F.lit(f', {{"{_END_MARKER}": ""}}]'))
    parsed = F.from_json(document, "ARRAY<MAP<STRING, STRING>>", _STRICT_JSON_OPTIONS)
    return (
        add_pushdown_barrier(manifests_df.withColumn("parsed", parsed), "parsed")
        .filter(F.map_contains_key(F.get("parsed", 1), _END_MARKER))
        .select("manifest_id", F.get("parsed", 0).alias("members"))
    )


def _text(value: Column) -> Column:
    """Strip the marker prefix from a JSON string; return null for any other JSON type."""
    return F.when(value.startswith(_STRING_MARKER), F.substr(value, F.lit(2)))


def parse_manifest_entries(manifests_df: DataFrame) -> DataFrame:
    """Return one row per manifest and period, with its `path`, `name`, `file_type` and `batch`.

    Bodies that are not valid JSON objects are skipped, as are periods whose value is not an
    object. Duplicate periods resolve to the last occurrence. No shuffle is required.
    """
    reversed_df = _parse_json_objects(manifests_df).select(
        "manifest_id",
        F.reverse(F.map_keys("members")).alias("periods"),
        F.reverse(F.map_values("members")).alias("values"),
    )
    period = F.get("periods", "place")
    value = F.col("value")
    is_last_occurrence = F.array_position("periods", period) == F.col("place") + 1
    fields = {
        name: _text(F.col("entry")[_STRING_MARKER + name]) for name in ("path", "name")
    }
    entry = F.from_json(
        value, ", ".join(f"`{_STRING_MARKER}{name}` STRING" for name in fields)
    )
    return (
        reversed_df.select("*", F.posexplode("values").alias("place", "value"))
        .filter(is_last_occurrence & value.startswith("{"))
        .select("manifest_id", _text(period).alias("period"), entry.alias("entry"))
        .withColumns(fields)
        .withColumns({"file_type": file_type("path"), "batch": batch_name("name")})
        .drop("entry")
    )


def get_landed_names(listing_df: DataFrame) -> DataFrame:
    """Return the distinct CSV file names in a directory listing, as `name`."""
    csv_files_df = listing_df.filter(F.col("path").endswith(".csv"))
    return csv_files_df.select(base_name("path").alias("name")).distinct()


def find_pending_entries(entries_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Return manifest entries with a non-null `name` that matches no landed CSV file."""
    named_df = entries_df.filter(F.col("name").isNotNull())
    pending_df = named_df.join(get_landed_names(listing_df), "name", "left_anti")
    return pending_df.select("manifest_id", "period", "path", "name")


def read_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `manifests` table and parse it into entries describing the files to fetch."""
    return parse_manifest_entries(read_table(spark, data_dir, "manifests"))


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest entries whose file has not landed yet."""
    listing_df = read_table(spark, data_dir, "landing_listing")
    return find_pending_entries(read_manifest(spark, data_dir), listing_df)
