from threading import Barrier

import pytest

from cabstand import session
from tests.comparison import assert_same_rows


def test_workspace_paths_are_unique_and_under_configured_shared_dir(spark, tmp_path):
    with session.temporary_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session.temporary_settings(
            spark, {session.SHARED_FOLDER_SETTING: str(tmp_path)}
        ):
            first = session.new_workspace_path(spark)
            second = session.new_workspace_path(spark)
    assert first != second and first.startswith(f"{tmp_path}/")


def test_cluster_without_shared_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(
        session, "SHARED_FOLDER_SETTING", "spark.folder.that.is.not.set"
    )
    with pytest.raises(RuntimeError, match="all executors share"):
        session.get_shared_dir(spark)


def test_repartitions_only_inputs_with_fewer_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    small_df = spark.range(100, numPartitions=1)
    large_df = spark.range(100, numPartitions=cores)
    assert session.repartition_if_small(large_df, "id") is large_df
    assert session.repartition_if_small(small_df, "id").rdd.getNumPartitions() == min(
        cores, session.MAX_SPREAD
    )
    assert_same_rows(session.repartition_if_small(small_df, "id"), small_df)


def test_background_actions_run_concurrently_and_propagate_errors(spark):
    barrier = Barrier(2, timeout=10)

    def fail() -> None:
        barrier.wait()
        raise OSError("the disk is full")

    with pytest.raises(OSError, match="disk is full"), session.alongside(spark, fail):
        barrier.wait()


def test_overlapping_temporary_settings_do_not_leak(spark):
    conf_key = "spark.sql.files.minPartitionNum"
    first, second = (
        session.temporary_settings(spark, {conf_key: "3"}) for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
    assert spark.conf.get(conf_key, None) is None
