"""Scratch directories on shared storage, so intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import FileSystemClient, literal_path

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below `spark.checkpoint.dir`.

    What is written there stays until the enclosing `temporary_results` block ends or, outside of
    one, until the application does.
    """
    scratch_dir, delete = FileSystemClient(spark).make_temporary_folder(
        _get_checkpoint_dir(spark)
    )
    if (exit_stack := _cleanup.get()) is not None:
        exit_stack.callback(delete)
    return f"{scratch_dir}/{label}"


def create_app_scratch_dir(spark: SparkSession) -> str:
    """A new folder below `spark.checkpoint.dir` that stays until the application ends."""
    return FileSystemClient(spark).make_temporary_folder(_get_checkpoint_dir(spark))[0]


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch directory and read it back, so it is computed only once.

    This truncates lineage like `checkpoint()`, but allows column pruning and data skipping.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(literal_path(path))


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete the block's scratch directories on exit. Final output must be written elsewhere."""
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup.reset, _cleanup.set(exit_stack))
        yield


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
