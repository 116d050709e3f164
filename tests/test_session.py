"""Checkpoint folder resolution."""

import pytest

from ridewatch.session import checkpoint_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default

    def set(self, key, value):
        raise AssertionError("the checkpoint setting is static and must not be set")


class _Context:
    def __init__(self, current=None, master="local[4]"):
        self.current = current
        self.master = master

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = f"file:{path}/run"


class _Session:
    def __init__(self, conf=None, current=None, master="local[4]"):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(current, master)


def test_uses_the_configured_folder():
    assert checkpoint_dir(_Session(conf="s3a://shared/checkpoints/")) == "s3a://shared/checkpoints"


def test_uses_the_context_folder():
    assert checkpoint_dir(_Session(current="hdfs:///ck/abc/")) == "hdfs:///ck/abc"


def test_creates_a_private_folder_only_when_unset():
    session = _Session()
    first = checkpoint_dir(session)
    assert first.startswith("file:") and checkpoint_dir(session) == first


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(_Session(master=master))
