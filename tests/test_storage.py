"""Test incremental tables and the shared checkpoint directory."""

import random
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from loanflow.sources import workspace
from loanflow.sources.workspace import get_checkpoint_dir

SCHEMA = {"key": "int", "value": "string"}


def make_stub_session(master, conf):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_checkpoint_dir_is_read_from_session_config():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_checkpoint_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_stub_session(master, {}))


def test_local_session_falls_back_to_default_checkpoint_dir():
    session = make_stub_session("local[2]", {})
    checkpoint_dir = get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
