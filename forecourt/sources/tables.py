"""Readers for the input tables and the data lake's Parquet tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt import filesystem, swaps
from forecourt.operators.columns import conform_columns
from forecourt.schema import STATION_COLUMNS, SURVEY_COLUMNS


def _string_columns_ddl(column_names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} STRING" for name in column_names)


INPUT_SCHEMAS = {
    "survey_rows": f"file_name STRING, {_string_columns_ddl(SURVEY_COLUMNS)}",
    "survey_updates": f"delivery_no INT, received_at TIMESTAMP, {_string_columns_ddl(SURVEY_COLUMNS)}",
    "manifests": "manifest_id BIGINT, body STRING",
    "source_files": "path STRING, fetched_at TIMESTAMP, content BINARY",
    "landing_listing": "path STRING, size_bytes BIGINT, modified_at TIMESTAMP",
    "warehouse_stations": _string_columns_ddl(STATION_COLUMNS),
    "validation_runs": (
        "run_id BIGINT, run_at TIMESTAMP, batch STRING, results ARRAY<STRUCT<rule: STRING, "
        "column_name: STRING, success: BOOLEAN, row_count: BIGINT, unexpected_count: BIGINT>>"
    ),
    "quality_rules": (
        "rule_id BIGINT, suite STRING, rule STRING, column_name STRING, allowed ARRAY<STRING>, "
        "min_value DOUBLE, max_value DOUBLE"
    ),
    "dashboard_views": "view_id BIGINT, products ARRAY<STRING>, brands ARRAY<STRING>",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table and conform it to its declared schema. Raise if a column is missing."""
    df = spark.read.parquet(table_path(data_dir, table_name))
    expected_schema = StructType.fromDDL(INPUT_SCHEMAS[table_name])
    return df if df.schema == expected_schema else conform_columns(df, expected_schema)


def read_lake_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lake table as of its last commit, deriving partition columns from directory names."""
    dfs = (
        spark.read.schema(schema)
        .option("basePath", base_path)
        .parquet(*data_paths)
        .select(*schema.names)
        for base_path, data_paths in swaps.get_committed_paths(spark, path).items()
    )
    return reduce(DataFrame.union, dfs)


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a lake table, or return an empty DataFrame if it does not exist yet."""
    if any(
        filesystem.exists(spark, base_path)
        for base_path in swaps.get_committed_paths(spark, path)
    ):
        return read_lake_table(spark, path, schema)
    return create_empty_df(spark, schema)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimiser treat it as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def filter_date_range(table: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Filter a table partitioned by year and month to an inclusive `collected_on` date range.

    A date filter alone would scan every partition, so the partition columns are filtered as well.
    """
    year_month = F.col("year") * 100 + F.col("month")
    partition_filter = year_month.between(
        start_date.year * 100 + start_date.month, end_date.year * 100 + end_date.month
    )
    return table.filter(
        partition_filter & F.col("collected_on").between(start_date, end_date)
    )
