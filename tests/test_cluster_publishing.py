"""Tests for publishing with no configured warehouse when executors cannot reach an embedded DB."""

import json
import re
from datetime import UTC, datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from forecourt import filesystem
from forecourt.plans.load import survey_etl_run
from forecourt.plans.sync import land_and_load
from forecourt.schema import STATION_COLUMNS
from forecourt.sinks.warehouse import CatalogTarget, Warehouse
from forecourt.sources.tables import INPUT_SCHEMAS, table_path
from forecourt.workspace import CHECKPOINT_DIR_KEY
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    make_csv_bytes,
    list_data_files,
    deliveries,
    get_rewritten_partitions,
    make_typed_df,
    make_observation,
)

OBSERVATIONS = [
    make_observation("01/12/2020", "3"),
    make_observation("04/01/2021", "4"),
    make_observation("01/03/2021", "6"),
]
PRICE_COLUMNS = ["prev_sale_price", "sale_price"]


@pytest.fixture
def cluster(spark, monkeypatch):
    """Patch the test session to simulate executors running in separate processes."""
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,2,1024]")
    return spark


@pytest.fixture
def several_machines(spark, settings, monkeypatch, tmp_path):
    """Simulate a multi-node cluster whose only configured shared directory is `tmp_path`."""
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    allow_core_confs = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(allow_core_confs), settings({CHECKPOINT_DIR_KEY: str(tmp_path)}):
        yield spark


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """Write inputs: three observations, a correction to the second, and a warehouse-only station."""
    files = [
        ("a.csv", datetime(2020, 12, 2, tzinfo=UTC), make_csv_bytes(OBSERVATIONS[0])),
        ("b.csv", datetime(2021, 3, 2, tzinfo=UTC), make_csv_bytes(*OBSERVATIONS[1:])),
    ]
    manifest = json.dumps({path: {"path": path, "name": path} for path, *_ in files})
    correction_df = deliveries(spark, make_observation("04/01/2021", "5"))
    input_tables = {
        "survey_rows": make_bronze_df(spark, *OBSERVATIONS),
        "survey_updates": correction_df.withColumn("received_at", F.lit(files[1][1])),
        "warehouse_stations": make_bronze_df(spark, {"station_id": "gone"}).select(
            *STATION_COLUMNS
        ),
        "source_files": spark.createDataFrame(files, INPUT_SCHEMAS["source_files"]),
        "manifests": spark.createDataFrame([(1, manifest)], INPUT_SCHEMAS["manifests"]),
    }
    data_dir = str(tmp_path_factory.mktemp("tables"))
    for name, df in input_tables.items():
        df.write.parquet(table_path(data_dir, name))
    return data_dir


def test_scratch_warehouses_are_isolated(cluster):
    first, second = (Warehouse.configured_or_scratch(cluster) for _ in range(2))
    first.replace(cluster.range(1), first.stations_table)
    second.replace(cluster.range(2), second.stations_table)
    assert [
        cluster.table(warehouse.stations_table).count() for warehouse in (first, second)
    ] == [1, 2]


def test_multi_node_cluster_uses_sql_warehouse_dir_only_if_configured(spark):
    mock_spark = Mock(_jvm=spark._jvm, _jsc=spark._jsc)
    mock_spark.sparkContext.master, mock_spark.conf.get.return_value = (
        "yarn",
        "/mnt/shared",
    )
    mock_spark.conf.getAll = spark.conf.getAll
    location = Warehouse.configured_or_scratch(mock_spark).target.address
    assert re.fullmatch(
        r"file:/mnt/shared/warehouse-\w{32}/forecourt_trial_\w{32}\.db", location
    )
    mock_spark.conf.getAll = {"spark.sql.warehouse.dir": "hdfs:///tables"}
    assert Warehouse.configured_or_scratch(mock_spark).target.address.startswith(
        "hdfs:///tables/"
    )


def test_replace_months_rewrites_only_affected_partitions(spark, tmp_path):
    target = CatalogTarget(str(tmp_path))
    correction = make_observation("04/01/2021", "5")
    target.replace(make_typed_df(spark, *OBSERVATIONS), "monthly")
    files_before = list_data_files(tmp_path / "monthly")
    assert spark.table("monthly").count() == 3
    target.replace_months(
        make_typed_df(spark, correction), "monthly", "collected_on", [(2021, 1)]
    )
    assert get_rewritten_partitions(files_before, tmp_path / "monthly") == {
        "folder_year=2021/folder_month=1"
    }
    assert_same_rows(
        spark.table("monthly"),
        make_typed_df(spark, OBSERVATIONS[0], correction, OBSERVATIONS[2]),
    )


def test_replace_months_supports_unpartitioned_table(spark, tmp_path):
    make_typed_df(spark, *OBSERVATIONS).write.parquet(f"{tmp_path}/flat")
    CatalogTarget(str(tmp_path)).replace_months(
        make_typed_df(spark), "flat", "collected_on", [(2020, 12)]
    )
    assert_same_rows(spark.table("flat"), make_typed_df(spark, *OBSERVATIONS[1:]))


def test_land_and_load(cluster, tables):
    report_df = land_and_load(cluster, tables).drop("path", "failed_rules")
    assert_same_rows(
        report_df, [("a.csv", "loaded", 1, 1, 1, 1), ("b.csv", "loaded", 2, 2, 3, 1)]
    )


def test_survey_etl_run(cluster, tables):
    assert_same_rows(
        survey_etl_run(cluster, tables).select(PRICE_COLUMNS),
        [(None, 3), (3, 4), (4, 6)],
    )


def test_scratch_database_is_colocated_with_its_tables(
    several_machines, settings, tmp_path
):
    with settings({CHECKPOINT_DIR_KEY: f"{tmp_path}/team's folder"}):
        warehouse = Warehouse.configured_or_scratch(several_machines)
    warehouse.replace(several_machines.range(2), warehouse.stations_table)
    assert warehouse.target.address.startswith(f"file:{tmp_path}/team's folder/")
    assert several_machines.table(warehouse.stations_table).count() == 2
    several_machines.sql(
        f"DROP DATABASE {warehouse.stations_table.partition('.')[0]} CASCADE"
    )
    assert not filesystem.exists(several_machines, warehouse.target.address)


def test_survey_etl_run_requires_only_checkpoint_dir(several_machines, tables):
    published_df = survey_etl_run(several_machines, tables)
    assert_same_rows(published_df.select(PRICE_COLUMNS), [(None, 3), (3, 4), (4, 6)])


def test_land_and_load_requires_only_checkpoint_dir(several_machines, tables):
    report_df = land_and_load(several_machines, tables).drop("path", "failed_rules")
    assert_same_rows(
        report_df, [("a.csv", "loaded", 1, 1, 1, 1), ("b.csv", "loaded", 2, 2, 3, 1)]
    )


def test_land_and_load_works_on_filesystem_unsupported_by_pyarrow(
    several_machines, tables, settings, spark_only_folder
):
    with settings({CHECKPOINT_DIR_KEY: spark_only_folder}):
        report_df = land_and_load(several_machines, tables).drop("path", "failed_rules")
    assert_same_rows(
        report_df, [("a.csv", "loaded", 1, 1, 1, 1), ("b.csv", "loaded", 2, 2, 3, 1)]
    )
