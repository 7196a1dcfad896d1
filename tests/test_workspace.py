"""Tests for checkpoint and scratch locations, query plans and task serialization."""

import subprocess
import sys
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import cloudpickle

from reelkin.operators.search.space import ROUNDED_COSINE, Cells
from reelkin.queries import catalog, evaluation
from reelkin.workspace import checkpoint_with_count, new_scratch_path, get_shared_folder


def make_unconfigured_session(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "test").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert [checkpoint_with_count(spark.range(size))[1] for size in (0, 5)] == [0, 5]


def test_checkpoint_dir_is_required_outside_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_shared_folder(make_unconfigured_session("local[2]")).startswith(
        str(tmp_path)
    )
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        get_shared_folder(make_unconfigured_session("yarn"))


def test_pickled_task_runs_without_package_installed(tmp_path):
    cells = Cells(ROUNDED_COSINE, None, np.eye(2, dtype=np.float32))
    pickled_task = cloudpickle.dumps(lambda: cells.nearest(cells.centers).tolist())
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)())"
    command = [sys.executable, "-I", "-c", script]
    stdout = subprocess.check_output(command, input=pickled_task, cwd=tmp_path)
    assert stdout.strip() == b"[0, 1]"


def test_hot_video_rows_are_limited_before_shuffle(spark, small_dir, capsys):
    plan = capture_plan(catalog.most_watched_per_tag(spark, small_dir), capsys)
    assert (
        plan.count("row_number(), 1, Partial")
        == plan.count("row_number(), 3, Partial")
        == 1
    )
    assert "IsNotNull(item_id)" in plan and "description" not in plan


def test_small_model_predicts_without_shuffling_ratings(spark, small_dir, capsys):
    plan = capture_plan(evaluation.predict_ratings(spark, small_dir), capsys)
    assert "hashpartitioning" not in plan and "received_at" not in plan
