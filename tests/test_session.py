"""Checkpoint folder selection, with stand-ins for the session."""

from __future__ import annotations

import os

import pytest

from rillet.session import checkpoint_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master, existing=None):
        self.master = master
        self.dir = existing

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = f"file:{path}/app-0001"


class _Session:
    def __init__(self, value, master, existing=None):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master, existing)


def test_configured_folder_wins():
    s = _Session("hdfs://shared/ckpt/", "yarn")
    assert checkpoint_root(s) == "hdfs://shared/ckpt"
    assert s.sparkContext.dir.startswith("file:hdfs://shared/ckpt")


def test_local_fallback_registers_a_new_folder():
    s = _Session(None, "local[4]")
    root = checkpoint_root(s)
    assert os.path.isdir(root) and s.sparkContext.dir.startswith(f"file:{root}")
    assert checkpoint_root(s) == f"file:{root}"


def test_cluster_without_setting_fails():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(None, "spark://master:7077"))
