"""Tests for scratch directory selection and temporary table cleanup."""

from types import SimpleNamespace

import pytest

from claimrisk.runtime import files
from claimrisk.runtime.scratch import TemporaryTables, materialize, new_scratch_folder


class FakeContext:
    """Stub SparkContext, used because tests cannot start a real cluster."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, directory):
        self.folder = f"{directory}/application"


def session(master, conf):
    return SimpleNamespace(sparkContext=FakeContext(master), conf=conf)


def test_uses_configured_checkpoint_dir():
    spark = session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
    first = new_scratch_folder(spark, "table")
    second = new_scratch_folder(spark, "table")
    assert first.startswith("hdfs:///scratch/application/table-") and first != second


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(session(master, {}), "table")


def test_local_session_does_not_require_checkpoint_dir():
    assert "claimrisk-" in new_scratch_folder(session("local[2]", {}), "table")


def test_context_exit_deletes_temporary_tables_but_keeps_materialized_ones(spark):
    with TemporaryTables(spark) as temp_tables:
        temp_df = temp_tables.store(spark.range(3))
        materialized_df = materialize(temp_df)
        paths = temp_df.inputFiles()
        assert paths and all(files.exists(spark, path) for path in paths)
    assert materialized_df.count() == 3
    assert not any(files.exists(spark, path) for path in paths)
