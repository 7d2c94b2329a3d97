"""Where jobs keep their working tables."""

import pytest

from eventloom.session import work_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = "file:" + path


class _Session:
    def __init__(self, master, checkpoint=None, conf=None):
        self.sparkContext = _Context(master, checkpoint)
        self.conf = _Conf(conf or {})


def test_the_session_setting_is_used():
    assert work_root(_Session("yarn", conf={"spark.checkpoint.dir": "hdfs:///shared/ck/"})) == "hdfs:///shared/ck"
    assert work_root(_Session("yarn", checkpoint="hdfs:///shared/ck2")) == "hdfs:///shared/ck2"


def test_a_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        work_root(_Session("spark://master:7077"))


def test_a_local_session_gets_a_fresh_local_folder():
    root = work_root(_Session("local[2]"))
    assert root.startswith("file:/tmp/run-")
