"""Where jobs may keep intermediate files."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from flagwise.session import checkpoint_root, is_local, new_work_dir


def test_cluster_without_shared_folder_is_refused():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://head:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_local_masters():
    assert is_local("local") and is_local("local[8]")
    assert not is_local("local-cluster[2,1,1024]") and not is_local("yarn")


def test_each_run_gets_its_own_folder(spark):
    assert new_work_dir(spark, "a") != new_work_dir(spark, "a")
