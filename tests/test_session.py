"""The work folder: taken from the session, invented only for local sessions."""

import pytest

from logloom.session import scratch_path, work_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getConf(self):
        return _Conf({})

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, folder):
        self.checkpoint = folder


class _Session:
    """A stand-in with only what ``work_dir`` reads."""

    def __init__(self, master, conf=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master)


def test_configured_folder_wins():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://nn/ckpt/", "spark.app.id": "app-7"})
    assert work_dir(session) == "hdfs://nn/ckpt"
    assert scratch_path(session, "x").startswith("hdfs://nn/ckpt/logloom/app-7/x-")


def test_cluster_without_folder_is_an_error():
    with pytest.raises(RuntimeError):
        work_dir(_Session("yarn"))


def test_local_session_gets_a_fresh_folder():
    session = _Session("local[4]")
    folder = work_dir(session)
    assert folder and session.sparkContext.checkpoint == folder
    assert work_dir(session) == folder
