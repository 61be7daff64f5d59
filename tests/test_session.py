from unittest import mock

import pytest

from motortally.filesystem import HadoopPath, TempDirectory
from motortally.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    run_concurrently,
    scratch_scope,
    get_shared_folder,
    run_materialized_stages,
)


def make_session_stub(master: str, checkpoint_dir: str | None) -> mock.Mock:
    stub = mock.Mock()
    stub.conf = {CHECKPOINT_DIR_KEY: checkpoint_dir}
    stub.sparkContext.master = master
    stub.sparkContext.getCheckpointDir.return_value = None
    return stub


def test_uses_configured_checkpoint_dir_unchanged():
    stub = make_session_stub("yarn", "hdfs:///checkpoints")
    assert get_shared_folder(stub) == "hdfs:///checkpoints"
    stub.sparkContext.setCheckpointDir.assert_not_called()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_mode_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(make_session_stub(master, None))


def test_local_mode_sets_default_checkpoint_dir():
    stub = make_session_stub("local[4]", None)
    get_shared_folder(stub)
    stub.sparkContext.setCheckpointDir.assert_called_once()


def test_materialized_dataframe_is_read_from_shared_folder(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(5))
    with scratch_scope():
        inner_path = HadoopPath(spark, materialize(outer_df).inputFiles()[0])
        assert inner_path.exists()
    assert not inner_path.exists() and outer_df.count() == 5


def test_stages_delete_intermediate_files_and_keep_final_result(spark):
    def duplicate_rows(input_df):
        scratch_df = materialize(input_df.union(input_df))
        paths.extend(
            HadoopPath(spark, df.inputFiles()[0]) for df in (input_df, scratch_df)
        )
        return scratch_df

    paths = []
    result_df = run_materialized_stages(
        materialize(spark.range(5)), [duplicate_rows] * 3
    )
    assert (
        result_df.count() == 40
        and [path.exists() for path in paths] == [True] + [False] * 5
    )


def test_temp_directory_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        TempDirectory(spark, str(tmp_path))


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
