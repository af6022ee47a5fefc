"""Tests for session configuration and checkpoint directory resolution."""

from unittest.mock import Mock

import pytest

from termsieve.session import build_session, get_shared_folder


def test_defaults_apply_without_overriding_existing_config(spark, configure):
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    configure("spark.sql.files.maxPartitionBytes", "1m")
    assert build_session().conf.get("spark.sql.files.maxPartitionBytes") == "1m"


def make_cluster_session(checkpoint_dir):
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_cluster_session("hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session(None))
