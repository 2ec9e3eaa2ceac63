"""Intermediate results are written only to the shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from pedalpost import filesystem
from pedalpost.session import settings
from pedalpost.workspace import (
    CHECKPOINT_DIR_KEY,
    checkpoint_iteration,
    cleanup_scratch_folders,
    materialize,
    get_checkpoint_dir,
)


def make_session_without_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(make_session_without_shared_dir("yarn"))


def test_local_session_defaults_to_temp_dir():
    assert "pedalpost-" in get_checkpoint_dir(
        make_session_without_shared_dir("local[2]")
    )


def test_scratch_data_uses_checkpoint_dir_and_cleanup_preserves_other_runs(
    spark, tmp_path
):
    (tmp_path / "pedalpost-of-another-run").mkdir()
    conf_overrides = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        CHECKPOINT_DIR_KEY: str(tmp_path),
    }
    with settings(spark, conf_overrides):
        files = materialize(spark.range(3)).inputFiles()
        assert files and all(str(tmp_path) in path for path in files)
        cleanup_scratch_folders(spark)
    assert [entry.name for entry in tmp_path.iterdir()] == ["pedalpost-of-another-run"]


def test_checkpoint_iteration_deletes_previous_checkpoints_but_preserves_input(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    states = [spark.read.parquet(str(tmp_path / "input"))]
    for _ in range(3):
        states.append(
            checkpoint_iteration(states[-1], states[-1].selectExpr("id + 1 AS id"))
        )
    files_exist = [filesystem.exists(spark, state.inputFiles()[0]) for state in states]
    assert files_exist == [True, False, False, True]
    assert sorted(states[-1].collect()) == [(3,), (4,), (5,)]
