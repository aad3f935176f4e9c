"""Per-key window operations that tolerate heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.skew import find_skewed_keys, null_safe_join
from forecourt.workspace import spill


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows for each key, numbered from 1 in `rank_col`.

    Spark applies the limit in each task before the shuffle, so this is safe for skewed keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return `columns` and `order_col` from the row with the greatest `order_col` for each key.

    Ties are broken by `columns` ascending, in the order given. Nulls always sort last. A hash
    aggregation first deduplicates each key to its few distinct versions, keeping the sort small.
    """
    versions = df.groupBy(*keys, *columns).agg(F.max(order_col).alias(order_col))
    order_by = [F.desc_nulls_last(order_col), *map(F.asc_nulls_last, columns)]
    return first_per_key(versions, keys, order_by)


def add_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str],
    tiebreak_cols: Sequence[str] = (),
    together: Sequence[str] = (),
) -> DataFrame:
    """Add the previous row's `order_col` and `columns` to each row as `prev_<name>`.

    Each key's rows are sorted by `order_col`, `columns` and `tiebreak_cols`, ascending with nulls
    first. Non-skewed keys use one window. Skewed keys are split across tasks with the same result.

    `together` is an optional subset of `keys` to repartition by. Co-locating rows that share most
    of their string values compresses much better, both in the shuffle and in storage.
    """
    lag_cols = [order_col, *columns]
    partition_keys = together or keys

    def add_window_lags(rows: DataFrame, *bucket_cols: str) -> DataFrame:
        window = Window.partitionBy(*keys, *bucket_cols).orderBy(
            *lag_cols, *tiebreak_cols
        )
        partitioned = rows.repartition(*together, *bucket_cols) if together else rows
        return partitioned.withColumns(
            {f"prev_{name}": F.lag(name).over(window) for name in lag_cols}
        )

    skewed_keys = find_skewed_keys(df, partition_keys)
    if skewed_keys is None:
        return add_window_lags(df)

    def add_bucketed_lags(rows: DataFrame) -> DataFrame:
        lagged = add_window_lags(
            _bucket_skewed_keys(rows, skewed_keys, keys, lag_cols), "_section"
        )
        return lagged.filter(F.isnull("_is_opening")).drop("_section", "_is_opening")

    skewed_days = find_skewed_keys(
        null_safe_join(df, skewed_keys, partition_keys, "left_semi"),
        [*partition_keys, order_col],
    )
    if skewed_days is None:
        return add_bucketed_lags(df)
    heavily_skewed, remaining = (
        null_safe_join(df, skewed_days, partition_keys, how)
        for how in ("left_semi", "left_anti")
    )
    return add_bucketed_lags(remaining).unionByName(
        _add_lags_by_distinct_point(heavily_skewed, keys, lag_cols, tiebreak_cols)
    )


def _bucket_skewed_keys(
    df: DataFrame, skewed_keys: DataFrame, keys: Sequence[str], lag_cols: Sequence[str]
) -> DataFrame:
    """Bucket skewed keys by day (`_section`), seeding each with the previous day's last values."""
    flagged = null_safe_join(
        df, skewed_keys.withColumn("_is_cut", F.lit(True)), skewed_keys.columns, "left"
    )
    bucketed = flagged.withColumn(
        "_section", F.when(F.col("_is_cut"), F.col(lag_cols[0]))
    )
    seed_rows = (
        bucketed.filter("_is_cut")
        .groupBy(*keys, "_section")
        .agg(F.max(F.struct(*lag_cols)).alias("_end"))
        .withColumn(
            "_end", F.lag("_end").over(Window.partitionBy(*keys).orderBy("_section"))
        )
        .filter(F.isnotnull("_end"))
        .select(*keys, "_section", "_end.*", F.lit(True).alias("_is_opening"))
    )
    return bucketed.drop("_is_cut").unionByName(seed_rows, allowMissingColumns=True)


def _add_lags_by_distinct_point(
    df: DataFrame,
    keys: Sequence[str],
    lag_cols: Sequence[str],
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Add lags for skewed keys using only their distinct `lag_cols` values (e.g. date and price).

    Among rows with the same values, only the first has a different predecessor. The rest lag to
    their own values, so they need no sorting. The lags are joined back on a materialized row ID,
    which is unique even for duplicate rows.
    """
    rows = spill(df.withColumn("_row", F.monotonically_increasing_id()))
    first_rows = first_per_key(
        rows, [*keys, *lag_cols], [*tiebreak_cols, "_row"]
    ).select(*keys, *lag_cols, "_row")

    day_keys = [*keys, lag_cols[0]]
    daily_last = rows.groupBy(*day_keys).agg(F.max(F.struct(*lag_cols)).alias("_end"))
    prev_day_last = F.lag("_end").over(Window.partitionBy(*keys).orderBy(lag_cols[0]))
    same_day_lag = F.lag(F.struct(*lag_cols)).over(
        Window.partitionBy(*day_keys).orderBy(*lag_cols)
    )
    with_prev_day = null_safe_join(
        first_rows,
        daily_last.select(*day_keys, prev_day_last.alias("_carried")),
        day_keys,
    )
    lags = with_prev_day.select(
        "_row", F.coalesce(same_day_lag, "_carried").alias("_before")
    )

    prev_values = F.when(F.col("_is_first"), F.col("_before")).otherwise(
        F.struct(*lag_cols)
    )
    return (
        rows.join(lags.withColumn("_is_first", F.lit(True)), "_row", "left")
        .withColumns({f"prev_{name}": prev_values[name] for name in lag_cols})
        .drop("_row", "_before", "_is_first")
    )


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount: Column,
    bucket: Column,
) -> DataFrame:
    """Add `total_before`, the sum of `amount` over a key's preceding rows, and `key_total`.

    `bucket` subdivides each key and must be non-decreasing along `order_by`, e.g. the hour of a
    timestamp or a hash prefix. Each bucket is summed in its own window partition, starting from a
    seed row that holds the total of all preceding buckets.
    """
    bucketed = df.withColumns({"_section": bucket, "_amount": amount.cast("long")})
    key_window = Window.partitionBy(*keys)
    bucket_offset = F.sum("_amount").over(key_window.orderBy("_section")) - F.col(
        "_amount"
    )
    seed_rows = (
        bucketed.groupBy(*keys, "_section")
        .agg(F.sum("_amount").alias("_amount"))
        .withColumns(
            {"_amount": bucket_offset, "_total": F.sum("_amount").over(key_window)}
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_section")
        .orderBy(F.asc_nulls_last("_total"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        "total_before": F.sum("_amount").over(running_window) - F.col("_amount"),
        "key_total": F.max("_total").over(running_window),
    }
    return (
        bucketed.unionByName(seed_rows, allowMissingColumns=True)
        .withColumns(totals)
        .filter(F.col("_total").isNull())
        .drop("_section", "_amount", "_total")
    )


def compute_value_runs(
    daily: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Collapse each key's days into maximal runs of the same non-null value (gaps and islands).

    Returns `run_no` (1-based), `first_date`, `last_date` and `observed_days`. The input has one row
    per key and day, so each window is bounded by the number of days.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    is_run_start = ~F.col(value_col).eqNullSafe(F.lag(value_col).over(window))
    return (
        daily.withColumn("_starts_run", is_run_start)
        .withColumn("run_no", F.count_if("_starts_run").over(window).cast("int"))
        .groupBy(*keys, "run_no", value_col)
        .agg(
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            F.count("*").alias("observed_days"),
        )
    )
