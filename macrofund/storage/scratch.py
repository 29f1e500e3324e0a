"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from macrofund.storage.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_block_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_block")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    temp_folder = TemporaryFolder(spark, f"file:{tempfile.gettempdir()}", "macrofund")
    sc.setCheckpointDir(temp_folder.uri())
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory, deleted when the application or `scratch_block` exits."""
    folder = TemporaryFolder(spark, _shared_folder(spark), label)
    _block_folders.get([]).append(folder)
    return folder.uri()


@contextmanager
def scratch_block() -> Iterator[None]:
    """Clean up scratch directories created by this thread in the block or decorated function."""
    created_folders: list[TemporaryFolder] = []
    token = _block_folders.set(created_folders)
    try:
        yield
    finally:
        _block_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once by writing it to a scratch table and reading it back.

    This truncates the lineage. Unlike a checkpoint, it also allows downstream column pruning and
    gives the optimizer an accurate size when deciding whether to broadcast.
    """
    return _write_and_reload(df, scratch_folder(df.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, label: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build`, then delete the intermediate scratch tables it created."""
    path = scratch_folder(spark, label)
    with scratch_block():
        return _write_and_reload(build(), path)


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
