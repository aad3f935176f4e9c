"""Exact similarity joins within groups that avoid materializing all of a group's pairs."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.quantiles import histogram
from forecourt.operators.skew import Lookup
from forecourt.workspace import checkpoint

# Variance this small relative to the values' magnitude is rounding error: the series is constant.
_ZERO_VARIANCE_TOLERANCE = 1e-12


def _explode_range(first: Column | int, last: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _count_blocks(
    df: DataFrame, keys: Sequence[str], block_size: int, above: int
) -> Lookup:
    """Count the `_blocks` of about `block_size` rows needed by each key with over `above` rows."""
    key_counts = histogram(df, *keys).filter(F.col("row_count") > above)
    num_blocks = F.ceil(F.col("row_count") / block_size).alias("_blocks")
    return Lookup(key_counts.select(*keys, num_blocks), keys)


def find_edit_distance_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    text_col: str,
    max_edits: int,
    block_size: int = 100,
) -> DataFrame:
    """Find key pairs (`a` < `b`) in the same group whose texts are at most `max_edits` apart.

    `distance` is the pair's minimum edit distance. Each text is split into `max_edits` + 1
    segments, at least one of which must appear unchanged, at a nearby offset, in any matching text
    of equal or greater length (Li et al., "Pass-Join", VLDB 2012). Only texts that share such a
    segment are compared. Segments shared by more than `block_size` texts are salted to spread the
    work across tasks.
    """
    num_segments = max_edits + 1
    segments = (
        df.select(*group_cols, key_col, text_col)
        .distinct()
        .withColumn("_part", _explode_range(0, max_edits))
    )
    segment_idx = F.col("_part")
    length = F.col("_length")
    shift = F.col("_shift")
    start = F.floor(length * segment_idx / num_segments).cast("int")
    width = F.floor(length * (segment_idx + 1) / num_segments).cast("int") - start

    def build_signatures(side_segments: DataFrame, side: str) -> DataFrame:
        return side_segments.select(
            *group_cols,
            F.xxhash64(
                length, segment_idx, F.substr(text_col, start + shift + 1, width)
            ).alias("_signature"),
            F.col(key_col).alias(f"{side}_key"),
            F.col(text_col).alias(f"{side}_text"),
        )

    index_segments = segments.withColumns(
        {"_length": F.length(text_col), "_shift": F.lit(0)}
    )
    # Some unchanged segment has at most `segment_idx` edits to its left and the rest to its right.
    length_diff = F.length(text_col) - length
    probe_segments = (
        segments.withColumn(
            "_length",
            _explode_range(F.length(text_col) - max_edits, F.length(text_col)),
        )
        .withColumn("_shift", _explode_range(-segment_idx, segment_idx))
        .filter(
            (length >= 0)
            & (start + shift >= 0)
            & (F.abs(length_diff - shift) <= max_edits - segment_idx)
        )
    )
    shorter = build_signatures(index_segments, "short")
    longer = build_signatures(probe_segments, "long")

    join_keys = [*group_cols, "_signature"]
    num_blocks = F.coalesce("_blocks", F.lit(1))
    skewed_signatures = _count_blocks(shorter, join_keys, block_size, above=block_size)
    salt = F.pmod(F.xxhash64("long_key", "long_text"), num_blocks)
    salted = skewed_signatures.attach(longer, "left").withColumn("_block", salt)
    replicated = skewed_signatures.attach(shorter, "left").withColumn(
        "_block", _explode_range(0, num_blocks - 1)
    )
    return (
        salted.join(replicated.hint("merge"), [*join_keys, "_block"])
        .filter("long_key <> short_key")
        .withColumn("distance", F.levenshtein("long_text", "short_text", max_edits))
        .filter(F.col("distance") >= 0)
        .groupBy(
            F.least("long_key", "short_key").alias("a"),
            F.greatest("long_key", "short_key").alias("b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def _correlate_tile(
    tile: pa.Table,
    group_cols: Sequence[str],
    key_col: str,
    min_overlap: int,
    min_correlation: float,
) -> pa.Table:
    """Find correlated series across two blocks, or within one, using matrix multiplication."""
    steps = tile["_steps"].combine_chunks()
    indices = (
        steps.value_parent_indices(),
        np.unique(steps.flatten(), return_inverse=True)[1],
    )
    mask, values = np.zeros((2, tile.num_rows, indices[1].max() + 1))
    mask[indices], values[indices] = 1.0, tile["_values"].combine_chunks().flatten()

    block_ids = tile["_block"].to_numpy()
    low = tile["_low"][0].as_py()
    high = tile["_high"][0].as_py()
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    x = values[left]
    y = values[right].T
    mask_x = mask[left]
    mask_y = mask[right].T
    overlap = mask_x @ mask_y
    sum_x = x @ mask_y
    sum_y = mask_x @ y
    scaled_sum_sq_x = overlap * (x**2 @ mask_y)
    scaled_sum_sq_y = overlap * (mask_x @ y**2)
    scaled_var_x = scaled_sum_sq_x - sum_x**2
    scaled_var_y = scaled_sum_sq_y - sum_y**2
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (overlap * (x @ y) - sum_x * sum_y) / np.sqrt(
            scaled_var_x * scaled_var_y
        )

    has_variance = (scaled_var_x > _ZERO_VARIANCE_TOLERANCE * scaled_sum_sq_x) & (
        scaled_var_y > _ZERO_VARIANCE_TOLERANCE * scaled_sum_sq_y
    )
    is_match = (
        has_variance
        & (overlap >= min_overlap)
        & (correlation.round(6) >= min_correlation)
    )
    i, j = np.nonzero(np.triu(is_match, 1) if low == high else is_match)
    return pa.table(
        {
            **{name: tile[name].take(left[i]) for name in group_cols},
            "a": tile[key_col].take(left[i]),
            "b": tile[key_col].take(right[j]),
            "shared": overlap[i, j].astype("int64"),
            "correlation": correlation[i, j].clip(-1, 1),
        }
    )


def find_correlated_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    step_col: str,
    value_col: str,
    min_overlap: int,
    min_correlation: float,
    block_size: int = 500,
) -> DataFrame:
    """Find series pairs (`a` < `b`) in the same group that correlate over their `shared` steps.

    `df` has one row per series and integer time step, such as a week. The Pearson `correlation`,
    rounded to six decimals, must be at least `min_correlation`. The overlapping steps differ for
    each pair, so no index can prune pairs exactly. Instead, each group is split into blocks, each
    task compares two blocks as bounded-size matrices, and only matching pairs are emitted as rows.
    """
    series = checkpoint(
        df.groupBy(*group_cols, key_col)
        .agg(
            F.sort_array(F.collect_list(F.struct(step_col, value_col))).alias("_points")
        )
        .withColumns(
            {
                "_steps": F.col("_points")[step_col],
                "_values": F.col("_points")[value_col],
            }
        )
        .filter(F.array_size("_steps") >= min_overlap)
        .filter(F.array_min("_values") < F.array_max("_values"))
        .drop("_points")
    )
    key_type = df.schema[key_col].dataType
    output_schema = StructType([df.schema[name] for name in group_cols])
    output_schema.add("a", key_type).add("b", key_type).add("shared", "long").add(
        "correlation", "double"
    )

    def correlate(tile: pa.Table) -> pa.Table:
        return _correlate_tile(tile, group_cols, key_col, min_overlap, min_correlation)

    return (
        _count_blocks(series, group_cols, block_size, above=1)
        .attach(series)
        .withColumn("_block", F.pmod(F.xxhash64(key_col), "_blocks"))
        .withColumn("_other", _explode_range(0, F.col("_blocks") - 1))
        .withColumns(
            {
                "_low": F.least("_block", "_other"),
                "_high": F.greatest("_block", "_other"),
            }
        )
        .groupBy(*group_cols, "_low", "_high")
        .applyInArrow(correlate, output_schema)
        .withColumns({"a": F.least("a", "b"), "b": F.greatest("a", "b")})
    )
