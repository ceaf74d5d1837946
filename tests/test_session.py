from types import SimpleNamespace

import pytest

from orderloom.errors import ConfigurationError
from orderloom.session import (
    ScratchSpace,
    run_in_parallel,
    materialize,
    get_shared_folder,
)
from tests.builders import local_path


def make_fake_cluster_session(settings):
    """Return a stub SparkSession with a YARN master and the given configuration."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(10)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_space_deletes_only_its_own_tables_on_exit(spark):
    outer_df = materialize(spark.range(3))
    with ScratchSpace(spark) as scratch:
        files = scratch.materialize(spark.range(10)).inputFiles()
    assert files and not any(local_path(file).exists() for file in files)
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        get_shared_folder(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_parallel_actions_inherit_caller_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "nightly")
    try:
        assert run_in_parallel(
            spark, lambda: context.getLocalProperty("owner"), spark.range(3).count
        ) == ["nightly", 3]
    finally:
        context.setLocalProperty("owner", None)
