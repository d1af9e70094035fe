"""Shared-folder rules: on a cluster, lineage cuts and stored tables must go
to folders every executor reaches; only a local session gets private ones."""

from __future__ import annotations

import pytest

from bondlab.session import checkpoint_dir, store_root


class _Context:
    def __init__(self, master):
        self.master = master
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    """Stands in for a SparkSession: only the attributes the rules read."""

    def __init__(self, master, conf=None):
        self.sparkContext = _Context(master)
        self.conf = _Conf(conf or {})


def test_cluster_without_checkpoint_folder_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_dir(_Session("spark://cluster:7077"))


def test_cluster_uses_the_configured_checkpoint_folder():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert checkpoint_dir(session) == "hdfs:///shared/ckpt"


def test_local_session_gets_a_private_checkpoint_folder():
    assert checkpoint_dir(_Session("local[2]"))


def test_cluster_store_needs_a_shared_folder():
    with pytest.raises(RuntimeError):
        store_root(_Session("yarn"), "/data/bonds")
    mounted = store_root(_Session("yarn", {"spark.sql.warehouse.dir": "file:/home/me/wh"}),
                         "/data/bonds")
    assert mounted.startswith("file:/home/me/wh/bondlab/bonds-")
    shared = store_root(_Session("yarn", {"spark.sql.warehouse.dir": "hdfs:///warehouse"}),
                        "/data/bonds")
    assert shared.startswith("hdfs:///warehouse/bondlab/bonds-")


def test_store_is_keyed_by_source_folder():
    session = _Session("local[2]", {"spark.bondlab.store.dir": "/shared/store"})
    a, b = store_root(session, "/data/sf1"), store_root(session, "/other/sf1")
    assert a != b and a.startswith("/shared/store/sf1-") and b.startswith("/shared/store/sf1-")
