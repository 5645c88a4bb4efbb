"""Tests for scratch tables and parallel job execution."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from clickmill.parallel import run_in_parallel
from clickmill.workspace import materialize, scratch_scope, get_shared_folder


def get_table_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    assert get_table_dir(df).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert df.count() == 5


def mock_session_without_shared_dir(master: str) -> SimpleNamespace:
    checkpoint_dirs = [None]
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_shared_dir("yarn"))


def test_local_session_creates_and_reuses_temp_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = mock_session_without_shared_dir("local[2]")
    assert Path(get_shared_folder(local_session)).is_dir()
    assert [Path(get_shared_folder(local_session))] == list(tmp_path.iterdir())


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(5))
    with scratch_scope(spark):
        (inner_dir,) = run_in_parallel(
            spark, lambda: get_table_dir(materialize(spark.range(5)))
        )
        assert inner_dir.exists()
    assert not inner_dir.exists()
    assert outer_df.count() == 5


def test_failed_job_does_not_cancel_other_jobs(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda: 1 / 0, *[lambda: finished.append(True)] * 20)
    assert len(finished) == 20
