"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quayfacts.files import Location, TemporaryFolder

_scope: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="quayfacts-"))
    return context.getCheckpointDir()


def resolve_output_location(spark: SparkSession, output_dir: str | None) -> Location:
    """Return ``output_dir`` if given, otherwise a temporary location that lasts until the application ends."""
    return (
        Location(spark, output_dir)
        if output_dir
        else _create_temp_folder(spark) / "output"
    )


def materialize(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it can be reused without recomputation.

    Unlike caching, this survives executor loss and gives downstream joins accurate size statistics.
    If ``lasting`` is true, the result outlives the enclosing ``scratch_scope``.
    """
    folder = _create_temp_folder(df.sparkSession)
    if not lasting and (temp_folders := _scope.get()) is not None:
        temp_folders.append(folder)
    path = f"{folder.path}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the files ``materialize`` wrote inside the block on exit. Its result must not depend on them.

    Without a scope, the files remain until the application ends and would accumulate in a streaming job.
    """
    temp_folders: list[TemporaryFolder] = []
    token = _scope.set(temp_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in temp_folders:
            folder.remove()


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return TemporaryFolder(
        spark, f"{get_checkpoint_dir(spark)}/quayfacts-{uuid.uuid4().hex}"
    )
