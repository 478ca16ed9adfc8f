"""Tests for the scratch and checkpoint directories that store intermediate results."""

from pathlib import Path
from unittest import mock

import pytest

from couponworks import workspace


def make_session_without_checkpoint_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    sc = session.sparkContext
    sc.master = master
    sc.getCheckpointDir.return_value = None
    sc.setCheckpointDir.side_effect = lambda path: sc.getCheckpointDir.configure_mock(
        return_value=path
    )
    return session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    first_path, second_path = (
        Path(workspace.make_scratch_path(spark, "report")) for _ in range(2)
    )
    assert (
        first_path != second_path
        and first_path.parent == second_path.parent == checkpoint_dir
    )

    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    assert workspace.materialize(spark.range(5)).count() == 5
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_session_without_checkpoint_dir("yarn"))


def test_local_session_creates_and_reuses_temp_dir():
    session = make_session_without_checkpoint_dir("local[2]")
    temp_dir = workspace.get_shared_folder(session)
    assert Path(temp_dir.removeprefix("file://")).is_dir()
    assert workspace.get_shared_folder(session) == temp_dir
