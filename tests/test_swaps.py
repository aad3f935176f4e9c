"""Writes stay atomic when interrupted at any rename, and subsequent writes succeed."""

from contextlib import contextmanager, suppress
from itertools import count

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forecourt import filesystem
from forecourt.plans.compaction import compact
from forecourt.schema import MONTH_KEYS, build_schema
from forecourt.sinks.parquet import (
    append_idempotent,
    append_rows,
    overwrite_partitions,
    write_snapshot,
)
from forecourt.sources.tables import read_or_empty

TABLE_SCHEMA = build_schema("brand", "load_id", *MONTH_KEYS)


def rows(spark, *labels: str):
    """Create one row per label, using its last digit as the month (e.g. `a3` is in March)."""
    brands_df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(labels))).alias("brand")
    )
    return brands_df.selectExpr(
        "brand", "2021 AS year", "int(right(brand, 1)) AS month"
    )


def read_brands(spark, path: str) -> str:
    return " ".join(
        sorted(row.brand for row in read_or_empty(spark, path, TABLE_SCHEMA).collect())
    )


@contextmanager
def interrupt_after_renames(renames: int):
    """Allow `renames` renames and interrupt the next. Yield a list that is non-empty if interrupted."""
    original_move = filesystem.move
    move_counter = count()
    interrupted = []

    def move_or_interrupt(*args):
        if next(move_counter) == renames:
            interrupted.append(True)
            raise KeyboardInterrupt
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, suppress(KeyboardInterrupt):
        patch.setattr(filesystem, "move", move_or_interrupt)
        yield interrupted


WRITE_CASES = {
    "snapshot": (lambda df, path: write_snapshot(df, path, MONTH_KEYS), "c1 c4"),
    "partitions": (
        lambda df, path: overwrite_partitions(df, path, MONTH_KEYS),
        "a2 a3 b2 c1 c4",
    ),
    "append": (
        lambda df, path: append_rows(df, path, MONTH_KEYS),
        "a1 a2 a3 b1 b2 c1 c4",
    ),
    "retry": (
        lambda df, path: append_idempotent(df, path, "b1", MONTH_KEYS, TABLE_SCHEMA),
        "a1 a2 a3 c1 c4",
    ),
    "compaction": (
        lambda df, path: compact(df.sparkSession, path, TABLE_SCHEMA),
        "a1 a2 a3 b1 b2",
    ),
}


@pytest.mark.parametrize("kind", WRITE_CASES)
def test_write_is_atomic_when_interrupted_at_any_rename(spark, tmp_path, kind):
    write, expected = WRITE_CASES[kind]
    for renames in count():
        path = f"{tmp_path}/{renames}"
        for labels in (["a1", "a2", "a3"], ["b1", "b2"]):
            append_idempotent(
                rows(spark, *labels), path, labels[0], MONTH_KEYS, TABLE_SCHEMA
            )
        with interrupt_after_renames(renames) as interrupted:
            write(rows(spark, "c1", "c4"), path)
        actual = read_brands(spark, path)
        assert actual == (expected if renames else "a1 a2 a3 b1 b2")
        if not interrupted:
            return

        # Leftover files from the interrupted write must not replace a partition overwritten later.
        overwrite_partitions(rows(spark, "z1"), path, MONTH_KEYS)
        if kind == "compaction":
            compact(spark, path, TABLE_SCHEMA)
        assert read_brands(spark, path).split() == [
            *(brand for brand in actual.split() if "1" not in brand),
            "z1",
        ]


def test_failed_snapshot_preserves_existing_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    write_snapshot(rows(spark, "a1", "a2"), path)
    with pytest.raises(PySparkException):
        write_snapshot(rows(spark, "b1").filter(F.raise_error("failed").isNull()), path)
    assert spark.read.parquet(path).count() == 2


def test_retried_append_replaces_previous_attempt_after_compaction(spark, tmp_path):
    path = f"{tmp_path}/table"
    append_idempotent(rows(spark, "a1"), path, "first", MONTH_KEYS, TABLE_SCHEMA)
    append_idempotent(rows(spark, "b1", "b2"), path, "second", MONTH_KEYS, TABLE_SCHEMA)
    compact(spark, path, TABLE_SCHEMA)
    append_idempotent(rows(spark, "c1", "c3"), path, "second", MONTH_KEYS, TABLE_SCHEMA)
    assert read_brands(spark, path) == "a1 c1 c3"
