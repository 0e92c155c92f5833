from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from layerwarden.session import (
    IterationCheckpointer,
    materialize,
    run_concurrently,
    get_shared_folder,
    materialization_scope,
)


def get_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    assert all(
        file.is_relative_to(shared_dir)
        for file in get_input_files(materialize(spark.range(3)))
    )


def test_materialization_scope_deletes_only_its_own_files_on_exit(spark):
    outer_df = materialize(spark.range(3))
    with materialization_scope(spark):
        (scoped_files,) = run_concurrently(
            spark, lambda df: get_input_files(materialize(df)), [outer_df]
        )
        assert scoped_files and all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpointer_keeps_only_latest_iteration(spark):
    checkpointer = IterationCheckpointer(spark)
    first_df = checkpointer.store(spark.range(3))
    first_files = get_input_files(first_df)
    second_df = checkpointer.store(first_df.filter("id > 0"))
    assert second_df.count() == 2 and not any(file.exists() for file in first_files)
