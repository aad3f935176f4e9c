"""Warehouse publishing tests, using a Derby database embedded in the test JVM."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from forecourt.operators.columns import conform_columns
from forecourt.schema import SILVER_SCHEMA
from forecourt.sinks.warehouse import (
    SETTINGS_PREFIX,
    CatalogTarget,
    Warehouse,
    create_embedded_database,
)
from tests.support import HEADER, assert_same_rows, make_typed_df, make_observation


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    return create_embedded_database(spark, str(tmp_path_factory.mktemp("warehouse")))


@pytest.fixture
def rows(spark):
    edge_case = make_observation(
        None, None, station_id=None, address_extra=" Ã " * 20_000, brand=""
    )
    return conform_columns(
        make_typed_df(
            spark, make_observation("04/11/2018"), edge_case, {"station_id": "x"}
        ),
        SILVER_SCHEMA,
    )


def inject_duplicate_writes(monkeypatch, num_writes: int) -> None:
    """Duplicate the first `num_writes` JDBC writes to simulate task retries after commit."""
    original_jdbc = DataFrameWriter.jdbc
    remaining = iter(range(num_writes))

    def write_twice(self, url, table, mode, properties):
        original_jdbc(self, url, table, mode, properties)
        if next(remaining, None) is not None:
            original_jdbc(self, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)


@pytest.mark.parametrize("split_by", ["collected_on", "station_id"])
def test_values_round_trip_in_jdbc_and_catalog_targets(
    spark, database, rows, tmp_path, split_by
):
    for target in (database, CatalogTarget(str(tmp_path))):
        target.replace(rows.select("brand"), "prices")
        target.replace(rows, "prices")
        assert_same_rows(target.read(spark, "prices", SILVER_SCHEMA[split_by]), rows)


@pytest.mark.parametrize("split_by", ["collected_on", "station_id"])
def test_publishes_source_header_names_when_enabled(spark, database, rows, split_by):
    warehouse = Warehouse(database, header_names=True)
    observations_df = rows.drop("year", "month")
    warehouse.replace(observations_df, "prices")
    published_df = warehouse.read(spark, "prices", SILVER_SCHEMA[split_by])
    assert ";".join(published_df.columns) == HEADER
    assert_same_rows(published_df, observations_df)


def test_task_retries_do_not_duplicate_rows(spark, database, rows, monkeypatch):
    inject_duplicate_writes(monkeypatch, 1)
    database.replace(rows, "prices")
    assert_same_rows(database.read(spark, "prices", SILVER_SCHEMA["station_id"]), rows)


def test_failed_load_preserves_published_table(spark, database, rows, monkeypatch):
    database.replace(rows.limit(1), "prices")
    inject_duplicate_writes(monkeypatch, 99)
    with pytest.raises(RuntimeError, match="unchanged"):
        database.replace(rows, "prices")
    assert database.read(spark, "prices", SILVER_SCHEMA["station_id"]).count() == 1


def test_rejects_sql_injection_in_table_name(database, rows):
    with pytest.raises(ValueError, match="plain table name"):
        database.replace(rows, "prices; DROP TABLE stations")


def test_reads_target_names_and_credentials_from_settings(spark, settings):
    assert Warehouse.from_settings(spark) is None
    # Dummy URL and credentials for this test.
    config = {
        "url": "jdbc:postgresql://db.example/x",
        "password": "made-up",
        "historyTable": "h",
    }
    with settings({SETTINGS_PREFIX + key: value for key, value in config.items()}):
        warehouse = Warehouse.configured_or_scratch(spark)
    assert (warehouse.target.url, warehouse.history_table) == (config["url"], "h")
    assert warehouse.target.options == {"password": "made-up"}
    assert "made-up" not in repr(warehouse)


def test_replaces_and_clears_months_in_jdbc_and_catalog_targets(
    spark, database, tmp_path
):
    dates = ("31/12/2020", "01/01/2021", "31/01/2021", "01/02/2021", "01/03/2021", None)
    existing_df = conform_columns(
        make_typed_df(spark, *map(make_observation, dates)), SILVER_SCHEMA
    )
    updates_df = conform_columns(
        make_typed_df(spark, make_observation("15/01/2021")), SILVER_SCHEMA
    )
    for target in (database, CatalogTarget(str(tmp_path))):
        target.replace(existing_df, "prices")
        target.replace_months(
            updates_df, "prices", "collected_on", [(2021, 1), (2021, 3), None]
        )
        published_df = target.read(spark, "prices", SILVER_SCHEMA["collected_on"])
        assert_same_rows(
            published_df, existing_df.filter("month IN (12, 2)").union(updates_df)
        )


@pytest.mark.parametrize("split_by", ["collected_on", "station_id"])
def test_jdbc_read_partitions_stay_balanced_with_outlier_date(
    spark, database, split_by
):
    typical_rows = [
        make_observation(f"{1 + n % 20:02}/01/2021", station_id=str(n)[::-1])
        for n in range(98)
    ]
    source_df = conform_columns(
        make_typed_df(
            spark, *typical_rows, make_observation("15/06/1900"), make_observation(None)
        ),
        SILVER_SCHEMA,
    )
    database.replace(source_df, "prices")
    partitioned_df = replace(database, rows_per_read=20).read(
        spark, "prices", SILVER_SCHEMA[split_by]
    )
    assert_same_rows(partitioned_df, source_df)
    partition_sizes = (
        partitioned_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert len(partition_sizes) == 5 and max(size for _, size in partition_sizes) <= 25
