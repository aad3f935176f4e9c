import os
import uuid
from contextlib import chdir, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from forecourt.operators.skew import BROADCAST_BYTES_SETTING, SKEW_THRESHOLD_SETTING
from forecourt.session import build_session
from tests.rough_data import write_edge_case_tables
from tests.support import connect_duckdb, get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        # A time zone behind UTC with past DST transitions at midnight: no result may depend on it.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    # Start outside the repository so that Python workers cannot import it, as on a cluster.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the input tables at the medium scale factor (sf0.01)."""
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(data_root, "sf0.01"))


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory) -> str:
    """Return a directory of the input tables with ties, nulls, duplicates and edge cases added."""
    output_dir = tmp_path_factory.mktemp("rough")
    write_edge_case_tables(Path(data_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def rough_db(rough_dir):
    return connect_duckdb(rough_dir)


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the session configuration."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = spark.conf.getAll
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in overrides:
                if key in original_conf:
                    spark.conf.set(key, original_conf[key])
                else:
                    spark.conf.unset(key)

    return override_conf


@pytest.fixture
def spark_only_folder(spark, tmp_path) -> str:
    """Mount `tmp_path` at a ViewFS URI that Spark can open but PyArrow cannot."""
    mount_table = f"store{uuid.uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./shared"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/shared"


@pytest.fixture
def large_scale_plans(settings):
    """Force small data to use the query plans for skewed keys and large lookup tables."""
    overrides = {
        SKEW_THRESHOLD_SETTING: "5",
        BROADCAST_BYTES_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(overrides):
        yield


@pytest.fixture
def large_tables(settings):
    """Disable broadcast joins so small data uses the query plans for large tables without skew."""
    with settings(
        {BROADCAST_BYTES_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each Parquet write of full observation rows, in order."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(self, *args, **kwargs):
        if "street" in self._df.columns:
            plans.append(get_physical_plan(self._df))
        original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
