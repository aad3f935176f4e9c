"""Tests for how compaction distributes writes across tasks."""

from forecourt.operators.columns import conform_columns
from forecourt.plans.compaction import compact
from forecourt.schema import MONTH_KEYS, SILVER_SCHEMA
from forecourt.sources.tables import read_lake_table
from tests.support import (
    assert_same_rows,
    list_data_files,
    make_typed_df,
    make_observation,
)


def test_no_task_writes_more_than_one_file(spark, tmp_path):
    observations = [
        make_observation(f"01/{month:02}/2021") for month in range(1, 13)
    ] * 60
    silver_df = conform_columns(make_typed_df(spark, *observations), SILVER_SCHEMA)
    path = f"{tmp_path}/silver"
    silver_df.repartition(4).write.parquet(path, partitionBy=list(MONTH_KEYS))
    compact(spark, path, rows_per_file=40)
    task_ids = [
        name.split("-")[1] for names in list_data_files(path).values() for name in names
    ]
    assert len(task_ids) == len(set(task_ids)) == 24
    assert_same_rows(read_lake_table(spark, path, SILVER_SCHEMA), silver_df)
