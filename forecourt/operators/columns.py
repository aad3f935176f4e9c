"""Projections and filters. Only `get_distinct_values` triggers a shuffle."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from forecourt.functions.text import batch_name


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Check that `columns` exist, raising a single ValueError that lists any missing ones."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise ValueError(f"Missing columns: {', '.join(missing)}")


def cast_columns(df: DataFrame, types: Mapping[str, DataType | str]) -> DataFrame:
    """Cast the named columns to the given types. Values that cannot be cast become null."""
    require_columns(df, types)
    return df.withColumns(
        {name: F.col(name).try_cast(data_type) for name, data_type in types.items()}
    )


def conform_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match `schema` exactly."""
    require_columns(df, schema.names)
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def add_year_month(df: DataFrame, date_column: str) -> DataFrame:
    """Add the integer partition keys `year` and `month`."""
    return df.withColumns({"year": F.year(date_column), "month": F.month(date_column)})


def add_batch_name(df: DataFrame, file_column: str = "file_name") -> DataFrame:
    """Add `batch`, each row's source file name up to the first dot."""
    return df.withColumn("batch", batch_name(file_column))


def filter_in(df: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose `column` is exactly one of `values`. Null never matches."""
    return df.filter(F.col(column).isin(list(values)))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all of `columns` are non-null. Unlike `dropna`, this allows predicate pushdown."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def add_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on `columns` without changing the data.

    Spark pushes a filter through a projection by inlining the column's expression, which would parse
    every value twice. A single-row generator prevents this, while other filters are still pushed down.
    """
    if not columns:
        return df
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns)))).select(
        *df.columns
    )


def get_distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct (`column_name`, `value`) pairs, including nulls, in a single scan."""
    return df.unpivot([], list(columns), "column_name", "value").distinct()
