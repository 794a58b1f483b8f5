"""Tests for storing intermediate results in the cluster's shared checkpoint directory."""

from unittest.mock import Mock

import pytest

from skyledger.sources import files
from skyledger.workspace import ScratchTables, new_temp_path, get_checkpoint_dir


def session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_temp_paths_are_unique_and_under_checkpoint_dir():
    spark = session("yarn", "hdfs:///shared/")
    first_path = new_temp_path(spark, "reports")
    second_path = new_temp_path(spark, "reports")
    assert first_path.startswith("hdfs:///shared/skyledger/reports-")
    assert first_path != second_path


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session("yarn", None))


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    spark = session("local[2]", None)
    checkpoint_dir = get_checkpoint_dir(spark)
    assert checkpoint_dir.startswith(str(tmp_path))
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_supersede_drops_only_its_own_previous_scratch_tables(spark):
    scratch = ScratchTables("loop")
    unrelated_df = ScratchTables("loop").write(spark.range(1))
    first_df = scratch.write(spark.range(3))
    second_df = scratch.supersede(first_df.filter("id > 0"))
    assert not files.exists(spark, first_df.inputFiles()[0])
    assert (second_df.count(), unrelated_df.count()) == (2, 1)
