"""Exact order statistics, computed from value counts instead of a group's raw rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.skew import Lookup
from forecourt.workspace import spill

# Buckets per unit of log(1 + value). Near 1, adjacent buckets differ by about 0.006%.
_BUCKETS_PER_LOG_UNIT = 2**15


def histogram(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the `row_count` for each distinct combination of `columns`."""
    return df.groupBy(*columns).agg(F.count("*").alias("row_count"))


def weighted_mode(value: Column, count: Column) -> Column:
    """Aggregate value counts to the most frequent non-null value, taking the smallest on ties."""
    ranked = F.struct((-count).alias("rank"), value.alias("value"))
    return F.min(F.when(value.isNotNull(), ranked))["value"]


def log_bucket(value_col: str) -> Column:
    """Map a value to a fine-grained log-scale bucket, monotonically non-decreasing in the value."""
    return F.floor(
        F.signum(value_col) * F.log1p(F.abs(value_col)) * _BUCKETS_PER_LOG_UNIT
    )


def _is_quantile_bound(fraction: float) -> Column:
    """Check whether a histogram bin contains the quantile's lower or upper bound.

    `_below` is the number of rows before the bin and `_total` is the key's total row count.
    """
    offset = fraction * (F.col("_total") - 1) - F.col("_below")
    return (offset > -1) & (offset < F.col("row_count"))


def _interpolate_quantile(
    low: Column, high: Column, fraction: float, total_col: str
) -> Column:
    """Linearly interpolate a quantile between its bounds, given the row count in `total_col`."""
    weight = fraction * (F.col(total_col) - 1) % 1
    return F.when(low == high, low).otherwise((1 - weight) * low + weight * high)


def compute_quantile_bounds(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return each key's total `row_count` and the `low` and `high` bounds of each named quantile.

    `counts` must contain non-null values and their `row_count`. The first pass only counts rows per
    bucket. The second shuffles and sorts just the distinct values in buckets containing a quantile.
    """

    def filter_to_bounds(
        bins: DataFrame, partition_cols: Sequence[str], order_col: str
    ) -> DataFrame:
        running_count = F.sum("row_count").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        )
        with_offsets = bins.withColumn(
            "_below", F.col("_below") + running_count - F.col("row_count")
        )
        return with_offsets.filter(
            F.array_max(F.array(*map(_is_quantile_bound, fractions.values())))
        )

    def aggregate_bounds(name: str) -> Column:
        bound_value = F.when(_is_quantile_bound(fractions[name]), F.col(value_col))
        return F.struct(
            F.min(bound_value).alias("low"), F.max(bound_value).alias("high")
        ).alias(name)

    bucket_keys = [*keys, "_section"]
    row_count = F.sum("row_count").alias("row_count")
    bucketed = spill(
        counts.select(
            *keys, value_col, "row_count", log_bucket(value_col).alias("_section")
        )
    )
    rank_cols = {
        "_below": F.lit(0),
        "_total": F.sum("row_count").over(Window.partitionBy(*keys)),
    }
    quantile_buckets = filter_to_bounds(
        bucketed.groupBy(*bucket_keys).agg(row_count).withColumns(rank_cols),
        keys,
        "_section",
    )
    candidates = Lookup(quantile_buckets.drop("row_count"), bucket_keys).attach(
        bucketed
    )
    return (
        filter_to_bounds(
            candidates.groupBy(*bucket_keys, *rank_cols, value_col).agg(row_count),
            bucket_keys,
            value_col,
        )
        .groupBy(*keys)
        .agg(F.max("_total").alias("row_count"), *map(aggregate_bounds, fractions))
    )


def distributed_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
) -> DataFrame:
    """Return each key's total `row_count` and its exact, linearly interpolated named quantiles."""
    bounds = compute_quantile_bounds(counts, keys, value_col, fractions)

    def interpolate(name: str) -> Column:
        return _interpolate_quantile(
            F.col(name)["low"], F.col(name)["high"], fractions[name], "row_count"
        )

    return bounds.withColumns({name: interpolate(name) for name in fractions})


def distributed_median(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the total `row_count` and exact `median` per key."""
    return distributed_quantiles(counts, keys, value_col, {"median": 0.5})


def add_median(counts: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the key's exact `median` and `key_rows` to each row, using one sort and no join.

    All counts for a key go to a single task, so use `distributed_median` for skewed keys.
    """
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy(value_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows_below = F.coalesce(F.sum("row_count").over(preceding_window), F.lit(0))
    bound_value = F.when(_is_quantile_bound(0.5), F.col(value_col))
    median = _interpolate_quantile(
        F.min(bound_value).over(key_window),
        F.max(bound_value).over(key_window),
        0.5,
        "_total",
    )
    return (
        counts.withColumns(
            {"_below": rows_below, "_total": F.sum("row_count").over(key_window)}
        )
        .withColumn("median", median)
        .withColumnRenamed("_total", "key_rows")
        .drop("_below")
    )
