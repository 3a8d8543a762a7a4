"""Shared-folder rules: use the cluster's setting; make one only in local mode."""

from __future__ import annotations

import pytest

from farewise import session


class _Conf:
    def __init__(self, values):
        self.values = dict(values)

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        self.values[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_the_cluster_setting_is_used_as_given():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/ckpt/"})
    assert session.checkpoint_root(s) == "hdfs://shared/ckpt"
    assert s.sparkContext.getCheckpointDir() == "hdfs://shared/ckpt/"


def test_local_mode_without_a_setting_gets_its_own_folder():
    s = _Session("local[4]")
    root = session.checkpoint_root(s)
    assert root and s.sparkContext.getCheckpointDir() == root


def test_a_cluster_without_a_setting_is_refused():
    with pytest.raises(RuntimeError):
        session.checkpoint_root(_Session("spark://cluster:7077"))


def test_work_folders_are_fresh_per_call():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/ckpt"})
    a, b = session.new_work_dir(s, "x"), session.new_work_dir(s, "x")
    assert a != b and a.startswith("hdfs://shared/ckpt/farewise/x-")


def test_utc_is_pinned():
    s = _Session("local[1]", {"spark.sql.session.timeZone": "Europe/Paris"})
    session.use_utc(s)
    assert s.conf.get("spark.sql.session.timeZone") == "UTC"
