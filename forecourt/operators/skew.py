"""Utilities for skewed data, where a single key may account for a large share of the rows."""

import copy
import math
from collections.abc import Sequence
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.session import get_shuffle_partitions
from forecourt.workspace import checkpoint

# Spark conf keys that override the limits below. They affect query plans, never results.
SKEW_THRESHOLD_SETTING = "spark.forecourt.crowdedKeyRows"
BROADCAST_BYTES_SETTING = "spark.forecourt.maxBroadcastBytes"

_MIN_SKEWED_KEY_ROWS = 50_000
_MAX_SKEWED_KEYS = 100_000
_MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# The Bloom filter sets four bits per key in one 64-bit word and allocates one word per two keys.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 2
_MAX_FILTER_WORDS = 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, left semi or left anti join in which null keys match each other."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def find_skewed_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the skewed keys with a broadcast hint, or None if there are none.

    By default a skewed key must have over half the rows of an average shuffle partition, so there
    are at most two per partition. A fixed cap also bounds the broadcast under any configuration;
    keys beyond the cap are small and are treated as non-skewed.
    """
    spark, row_count = df.sparkSession, F.col("_rows")
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("_rows"))
    if configured_threshold := spark.conf.get(SKEW_THRESHOLD_SETTING, None):
        threshold = F.lit(int(configured_threshold))
    else:
        rows_per_partition = key_counts.agg(
            F.sum(row_count)
        ).scalar() / get_shuffle_partitions(spark)
        threshold = F.greatest(rows_per_partition / 2, F.lit(_MIN_SKEWED_KEY_ROWS))
    top_keys = (
        key_counts.filter(row_count > threshold)
        .orderBy(row_count.desc())
        .limit(_MAX_SKEWED_KEYS)
    )
    skewed_keys = checkpoint(top_keys.select(*keys))
    return None if skewed_keys.isEmpty() else F.broadcast(skewed_keys)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_MAX_BROADCAST_BYTES))
    )


def is_small_scan(df: DataFrame) -> bool:
    """Check whether `df` is file-backed with an estimated size within the broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _get_broadcast_threshold(df) and bool(df.inputFiles())


class Lookup:
    """A lookup table with one row per key, for joining to a larger table with skewed keys.

    The table is checkpointed and its size estimated. A small table is broadcast, which avoids
    shuffling the larger table. Otherwise only its rows for the skewed keys are broadcast, and the
    remaining, evenly distributed keys use a shuffle join.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        broadcast_threshold = _get_broadcast_threshold(table)
        self.table = checkpoint(table)
        self.keys = keys
        size_bytes = _estimate_size_bytes(self.table)
        self.is_small = size_bytes <= broadcast_threshold
        self.broadcasts_needed = max(
            1, math.ceil(size_bytes / max(1, broadcast_threshold))
        )

    def with_values(self, table: DataFrame) -> Self:
        """Return a copy with new values for the same keys, reusing the size estimate.

        Useful in iterative algorithms.
        """
        updated = copy.copy(self)
        updated.table = table
        return updated

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` with the table; `how` is `inner`, `left`, `left_semi` or `left_anti`."""
        keys = self.keys
        if self.is_small:
            return null_safe_join(rows, F.broadcast(self.table), keys, how)
        # A stream cannot be counted up front, so rely on adaptive execution to split skewed keys.
        skewed_keys = None if rows.isStreaming else find_skewed_keys(rows, keys)
        sort_merge_lookup = self.table.hint("merge")
        if skewed_keys is None:
            return null_safe_join(rows, sort_merge_lookup, keys, how)
        broadcast_lookup = F.broadcast(
            null_safe_join(self.table, skewed_keys, keys, "left_semi")
        )
        skewed_joined = null_safe_join(
            null_safe_join(rows, skewed_keys, keys, "left_semi"),
            broadcast_lookup,
            keys,
            how,
        )
        non_skewed_joined = null_safe_join(
            null_safe_join(rows, skewed_keys, keys, "left_anti"),
            sort_merge_lookup,
            keys,
            how,
        )
        return skewed_joined.unionByName(non_skewed_joined)


class SparseLookup(Lookup):
    """A lookup that matches few rows of the larger table, such as a list of corrections.

    If the table is too large to broadcast, a Bloom filter of its keys is broadcast instead, and
    only the rows that pass it are shuffled. The filter's size is capped, so more keys mean more
    false positives reaching the exact join, but never false negatives.
    """

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Prefilter `rows` to the table's keys without a shuffle. May include false positives."""
        return (
            super().attach(rows, "left_semi")
            if self.is_small
            else self._sift(rows, "left_semi")
        )

    def attach(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join like `Lookup.attach`, without shuffling rows that the Bloom filter rules out."""
        if self.is_small:
            return super().attach(rows, how)
        joined = super().attach(self.candidates(rows), how)
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(
            self._sift(rows, "left_anti"), allowMissingColumns=True
        )

    def _sift(self, rows: DataFrame, how: str) -> DataFrame:
        word_idx, bitmask = self._place
        might_contain = (word_idx == F.col("_word")) & (
            bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
        )
        return rows.join(F.broadcast(self._filter), might_contain, how)

    @cached_property
    def _place(self) -> tuple[Column, Column]:
        """The word index and bitmask of a key in the Bloom filter."""
        num_words = min(self.table.count() // _KEYS_PER_WORD + 1, _MAX_FILTER_WORDS)
        key_hash = F.xxhash64(
            *(F.col(k).try_cast(self.table.schema[k].dataType) for k in self.keys)
        )
        one = F.lit(1).cast("long")
        shifts = (
            F.shiftright(key_hash, 58 - 6 * n).bitwiseAND(63)
            for n in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", one, shift.cast("int")) for shift in shifts
        )
        return F.pmod(key_hash, F.lit(num_words)), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )

    @cached_property
    def _filter(self) -> DataFrame:
        word_idx, bitmask = self._place
        by_word = self.table.groupBy(word_idx.alias("_word"))
        return checkpoint(by_word.agg(F.bit_or(bitmask).alias("_bits")))


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate in-memory size as 8 bytes per row, field and numeric array element, plus text."""

    def estimate_variable_bytes(name: str, dtype: str) -> Column:
        if dtype in ("array<double>", "array<bigint>"):
            return 8 * F.array_size(name).cast("long")
        if dtype in ("string", "binary") or "<" in dtype:
            return F.octet_length(F.col(name).cast("string"))
        return F.lit(0)

    field_sizes = (
        8 + F.coalesce(estimate_variable_bytes(*column), F.lit(0))
        for column in df.dtypes
    )
    return df.agg(F.sum(sum(field_sizes, F.lit(8).cast("long")))).first()[0] or 0
