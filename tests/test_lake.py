"""Tests for lake table maintenance: file rewrites, idempotency and interrupted runs."""

from itertools import count

import pytest
from pyspark.sql import functions as F
from forecourt.plans.compaction import compact_silver
from forecourt.plans.station_merge import merge_stations
from forecourt.schema import STATIONS_SCHEMA
from forecourt.sinks.sharded import ShardedTable
from forecourt.statements import load_statement
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    list_data_files,
    deliveries,
    get_rewritten_partitions,
    collect_rows,
    make_observation,
)

EXISTING_ROWS = [
    make_observation(day)
    for day in ("04/01/2021", "05/01/2021", "01/03/2021", "07/06/2021", None)
]
CORRECTIONS = [
    make_observation("04/01/2021", "5", delivery_no=1),
    make_observation("06/01/2021", "6", delivery_no=1),
    make_observation("04/01/2021", "7", delivery_no=2),
    make_observation("04/01/2021", "7", delivery_no=2),
    make_observation("04/01/2021", "8", delivery_no=2, station_id=None),
]
JANUARY = "year=2021/month=1"
MARCH = "year=2021/month=3"


def corrupt_partitions_except(table: str, *excluded_partitions: str) -> None:
    for partition, names in list_data_files(table).items():
        if partition not in excluded_partitions:
            for name in names:
                with open(f"{table}/{partition}/{name}", "wb") as file:
                    file.write(b"deliberately unreadable")


def make_replayed_batches(spark) -> list:
    return [
        deliveries(spark, *CORRECTIONS).filter(F.col("delivery_no") == n)
        for n in (1, 2, 2, 1)
    ]


def test_merge_stations_rewrites_only_changed_shards(spark, tmp_path):
    path = f"{tmp_path}/stations"
    stations = [{"station_id": str(number)} for number in range(50)]
    ShardedTable(spark, path, STATIONS_SCHEMA).write(
        make_bronze_df(spark, *stations), shards=7
    )
    files_before = list_data_files(path)
    merge_stations(make_bronze_df(spark, *stations), path)
    assert len(files_before) == 7 and list_data_files(path) == files_before
    merged_df = merge_stations(
        make_bronze_df(spark, *stations[2:], {"station_id": "0", "city": None}), path
    )
    assert len(get_rewritten_partitions(files_before, path)) == 1
    expected = [("retained", 1), ("updated", 1), ("unchanged", 48)]
    assert_same_rows(merged_df.groupBy("change_type").count(), expected)


def test_merge_stations_is_idempotent(spark, tmp_path):
    stations_df = make_bronze_df(spark, {"street": None}, {"station_id": None})
    first_result = collect_rows(merge_stations(stations_df, str(tmp_path)))
    assert [row[-1] for row in first_result] == ["inserted"]
    assert collect_rows(merge_stations(stations_df, str(tmp_path))) == [
        (*first_result[0][:-1], "unchanged")
    ]


def test_compact_silver(spark, rough_dir, rough_db):
    result = collect_rows(compact_silver(spark, rough_dir))
    assert_same_rows(
        [row[:5] for row in result], rough_db.sql(load_statement("compacted_totals"))
    )
    assert max(row[5] for row in result) > 5
    assert {row[6] for row in result} == {1}
