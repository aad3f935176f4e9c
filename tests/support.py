"""Helpers that build small inputs and compare results."""

import io
import math
import zipfile
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from forecourt.observations import parse_observations
from forecourt.schema import HEADER_NAMES, SURVEY_COLUMNS
from forecourt.sources.tables import INPUT_SCHEMAS

HEADER = ";".join(HEADER_NAMES.values())

# A valid row for a fictional station.
CLEAN_ROW = {
    "region": "SE",
    "state": "SP",
    "city": "CAMPINAS",
    "station_name": "POSTO ALFA",
    "station_id": "001",
    "street": "RUA UM",
    "street_number": "10",
    "address_extra": None,
    "district": "CENTRO",
    "postal_code": "13000-001",
    "product": "GASOLINA",
    "collected_on": "04/01/2021",
    "sale_price": "4,50",
    "purchase_price": None,
    "unit": "R$ / litro",
    "brand": "BRANCA",
}


def make_observation(day: str | None, price: str | None = "4,50", **changes) -> dict:
    """Return an observation as column overrides for `CLEAN_ROW`."""
    return {"collected_on": day, "sale_price": price, **changes}


def _make_df(
    spark: SparkSession, rows: Iterable[dict], first_field: pa.Field, default
) -> DataFrame:
    schema = pa.schema([first_field, *((name, pa.string()) for name in SURVEY_COLUMNS)])
    records = [{first_field.name: default, **CLEAN_ROW, **row} for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def make_bronze_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of raw rows with a `file_name` column."""
    return _make_df(spark, rows, pa.field("file_name", pa.string()), "a.csv")


def deliveries(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of raw rows with a `delivery_no` column."""
    return _make_df(spark, rows, pa.field("delivery_no", pa.int32()), 1)


def make_typed_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a DataFrame of typed observations."""
    return parse_observations(make_bronze_df(spark, *rows))


def make_csv_bytes(*rows: dict) -> bytes:
    """Build a well-formed CSV file with the full header."""
    lines = (
        ";".join({**CLEAN_ROW, **row}[name] or "" for name in SURVEY_COLUMNS)
        for row in rows
    )
    return "\n".join([HEADER, *lines, ""]).encode()


def make_zip_bytes(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive with the members in the given order."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def fetched(spark: SparkSession, contents: dict[str, bytes]) -> DataFrame:
    """Build a DataFrame of fetched files with `path` and `content` columns."""
    table = pa.table({"path": list(contents), "content": list(contents.values())})
    return spark.createDataFrame(table)


def list_data_files(table: Path | str) -> dict[str, set[str]]:
    """Return a table's data file names, grouped by partition directory."""
    files_by_partition = {}
    for path in Path(table).rglob("*.parquet"):
        partition = path.parent.relative_to(table).as_posix()
        if not partition.startswith("_"):
            files_by_partition.setdefault(partition, set()).add(path.name)
    return files_by_partition


def get_rewritten_partitions(
    files_before: dict[str, set[str]], table: Path | str
) -> set[str]:
    """Return the partition directories whose file names differ from `files_before`."""
    return {
        partition
        for partition, names in list_data_files(table).items()
        if files_before.get(partition) != names
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def collect_rows(
    result: DataFrame | duckdb.DuckDBPyRelation | pa.Table | Iterable,
) -> list[tuple]:
    """Collect a Spark, DuckDB, Arrow or iterable result into a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    elif isinstance(result, duckdb.DuckDBPyRelation):
        result = result.to_arrow_table()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def _sort_key(row: tuple) -> tuple:
    exact_values = [str(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 7) for value in row if isinstance(value, float)]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match as multisets, tolerating float error from summation order."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(collect_rows(expected))
    unexpected = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, lacking {missing[:3]}"
    for left, right in zip(unexpected, missing):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} != {right}"


def reference_connected_components(edges: Iterable[tuple]) -> list[set]:
    """Compute connected components by merging node sets one edge at a time."""
    components = []
    for edge in edges:
        overlapping = [nodes for nodes in components if not nodes.isdisjoint(edge)]
        components = [nodes for nodes in components if nodes.isdisjoint(edge)] + [
            set(edge).union(*overlapping)
        ]
    return components
