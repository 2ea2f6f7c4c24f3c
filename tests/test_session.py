from types import SimpleNamespace

import pytest

from ticketsift.session import shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


def _fake(master, conf):
    calls = []
    sc = SimpleNamespace(master=master, applicationId="app-1", getConf=lambda: _Conf(conf),
                         getCheckpointDir=lambda: None, setCheckpointDir=calls.append)
    return SimpleNamespace(conf=_Conf(conf), sparkContext=sc), calls


def test_configured_folder_is_used_as_is():
    spark, calls = _fake("yarn", {"spark.checkpoint.dir": "hdfs://nn/shared/"})
    assert shared_dir(spark) == "hdfs://nn/shared"
    assert calls == ["hdfs://nn/shared/"]


def test_local_session_without_setting_gets_one_folder_per_application():
    spark, calls = _fake("local[2]", {})
    first = shared_dir(spark)
    assert shared_dir(spark) == first
    assert calls == [first]


def test_cluster_session_without_setting_fails():
    spark, _ = _fake("yarn", {})
    with pytest.raises(RuntimeError):
        shared_dir(spark)
