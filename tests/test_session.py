"""Tests for reading Spark session configuration."""

from types import SimpleNamespace

import pytest

from crisper.session import broadcast_limit, get_checkpoint_dir, work_folder


@pytest.mark.parametrize(
    "setting, limit", [("10MB", 10 * 2**20), ("2g", 2**31), ("-1", -1)]
)
def test_broadcast_threshold_is_read_from_session_config(
    spark, settings, setting, limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": setting})
    assert broadcast_limit(spark) == limit


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first = work_folder(spark, "job")
    second = work_folder(spark, "job")
    assert first != second and first.startswith(get_checkpoint_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
