from types import SimpleNamespace

import pytest

from flintwork.session import (
    SHUFFLE_PARTITIONS_KEY,
    default_settings,
    get_shuffle_partitions,
)
from flintwork.sizing import is_small, repartition_if_small, materialize_if_large
from flintwork.storage import (
    CHECKPOINT_DIR_KEY,
    Folder,
    checkpoint,
    materialize,
    persisted,
    scratch_scope,
    get_shared_root,
)
from tests.support import assert_rows_equal


def test_intermediate_results_are_written_to_shared_root(spark):
    shared_root = spark.conf.get(CHECKPOINT_DIR_KEY)
    materialized_df = materialize(spark.range(3))
    assert all(shared_root in path for path in materialized_df.inputFiles())
    assert_rows_equal(checkpoint(materialized_df), [(0,), (1,), (2,)])
    assert shared_root in spark.sparkContext.getCheckpointDir()


def test_scratch_scope_removes_only_folders_created_in_scope(spark):
    before = Folder.scratch(spark, "before")
    with scratch_scope():
        inside = Folder.scratch(spark, "inside")
    after = Folder.scratch(spark, "after")
    assert [folder.exists() for folder in (before, inside, after)] == [
        True,
        False,
        True,
    ]


def test_remove_rejects_non_scratch_folder(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, tmp_path).remove()
    assert tmp_path.exists()


def test_shuffle_partitions_default_to_core_count_in_local_mode(spark):
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    assert get_shuffle_partitions(session) == spark.sparkContext.defaultParallelism


def test_only_large_results_are_materialized(spark):
    small_df = spark.range(1000)
    large_df = spark.range(3_000_000).limit(2)
    assert materialize_if_large(small_df) is small_df
    assert materialize_if_large(large_df).inputFiles() and is_small(
        materialize_if_large(large_df)
    )


def test_repartition_if_small_skips_tiny_and_large_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    tiny_df, small_df, large_df = (
        spark.range(0, n * cores, 1, 1) for n in (10, 10_000, 10_000_000)
    )
    assert [repartition_if_small(df) is df for df in (tiny_df, small_df, large_df)] == [
        True,
        False,
        True,
    ]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_root(cluster_session)


def test_persisted_unpersists_on_exception(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), persisted(df):
        raise KeyError
    assert not df.storageLevel.useMemory


def test_default_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.minBatchesToRetain"
    with default_settings(spark, {configured_key: "99", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None
