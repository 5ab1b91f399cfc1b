"""Where jobs store what they pass on."""

from types import SimpleNamespace

import pytest

from storylake.session import shared_root


def test_cluster_with_a_local_warehouse_needs_a_checkpoint_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    settings = {"spark.sql.warehouse.dir": "file:/home/user/spark-warehouse"}
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf=settings))
