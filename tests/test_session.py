"""Where jobs write: the shared checkpoint folder, never a machine-local one on a cluster."""

import pytest

from textrate.session import new_output_dir, shared_dir, table_path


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


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(ValueError):
        shared_dir(_Session("yarn"))


def test_configured_folder_is_used():
    assert shared_dir(_Session("yarn", checkpoint="hdfs://nn/ckpt/abc/")) == "hdfs://nn/ckpt/abc"
    assert shared_dir(_Session("yarn", conf={"spark.checkpoint.dir": "s3a://b/ckpt"})).startswith("file:s3a://b/ckpt")


def test_local_session_gets_a_private_folder():
    path = shared_dir(_Session("local[2]"))
    assert path.startswith("file:") and "textrate-" in path


def test_output_dirs_are_fresh(spark):
    a, b = new_output_dir(spark, "x"), new_output_dir(spark, "x")
    assert a != b and a.startswith(shared_dir(spark))
    assert table_path("/d/", "t") == "/d/t.parquet"
