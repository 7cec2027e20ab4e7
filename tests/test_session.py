from types import SimpleNamespace

import pytest

from lexmast.session import (
    CHECKPOINT_DIR,
    materialize,
    materialize_as_parquet,
    shared_root,
)


def test_materialize_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR)
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert all(
        checkpoint_dir in path
        for path in materialize_as_parquet(spark.range(3)).inputFiles()
    )


def test_non_local_master_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
