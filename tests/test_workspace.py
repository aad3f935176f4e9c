"""Scratch path resolution in local and cluster mode."""

import re
import tempfile
from unittest.mock import Mock

import pytest

from forecourt.sinks.warehouse import SETTINGS_PREFIX, CatalogTarget, Warehouse
from forecourt.workspace import CHECKPOINT_DIR_KEY, make_scratch_path


def make_mock_session(master: str, shared_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value, session.conf.getAll = shared_dir, {}
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_are_unique_and_under_shared_dir():
    cluster_session = make_mock_session("yarn", "hdfs:///shared/")
    first_path = make_scratch_path(cluster_session, "x")
    second_path = make_scratch_path(cluster_session, "x")
    assert first_path != second_path
    assert first_path.startswith("hdfs:///shared/x-")


def test_cluster_mode_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        make_scratch_path(make_mock_session("yarn", None), "x")


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    local_session = make_mock_session("local[2]", None)
    assert make_scratch_path(local_session, "x").startswith(str(tmp_path))
    local_session.sparkContext.setCheckpointDir.assert_called_once()


def test_cluster_mode_publishes_only_to_configured_locations(spark):
    cluster_session = make_mock_session("yarn", "/mnt/shared")
    cluster_session._jvm, cluster_session._jsc = spark._jvm, spark._jsc
    address = Warehouse.configured_or_scratch(cluster_session).target.address
    assert re.fullmatch(
        r"file:/mnt/shared/warehouse-\w{32}/forecourt_trial_\w{32}\.db", address
    )
    cluster_session.conf.getAll = {f"{SETTINGS_PREFIX}catalogFolder": "/mnt/published"}
    assert Warehouse.configured_or_scratch(cluster_session).target == CatalogTarget(
        "/mnt/published"
    )
