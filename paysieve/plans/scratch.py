"""Intermediate results in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from paysieve.plans.sizing import is_small
from paysieve.session import is_local
from paysieve.sources.filesystem import FileSystem

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in this block on exit. Consume any results that read them before exiting."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, cleaned up by the current `scratch_scope`, if any."""
    folder = session_scratch_folder(spark, label)
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(FileSystem(spark, folder).remove, folder)
    return folder


def session_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a path like `scratch_folder`, for small session data that must outlive the current `scratch_scope`."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paysieve-"))
        root = spark.sparkContext.getCheckpointDir()
    return f"{root.rstrip('/')}/paysieve-{label}-{uuid.uuid4().hex}"


class Scratch:
    """Materializes intermediate results as Parquet tables.

    A materialized table survives executor loss, truncates lineage in iterative jobs, and gives the planner accurate
    size statistics. When used as a context manager, a Scratch deletes its tables on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Write `df` to a scratch table and read it back."""
        folder = scratch_folder(self._spark, "table")
        df.write.parquet(folder)
        self._folders.append(folder)
        return self._spark.read.schema(df.schema).parquet(folder)

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize `df` with `keep`, then delete the tables previously written by this instance."""
        materialized = self.keep(df)
        self._remove(len(self._folders) - 1)
        return materialized

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._remove(len(self._folders))

    def _remove(self, num_folders: int) -> None:
        for folder in self._folders[:num_folders]:
            FileSystem(self._spark, folder).remove(folder)
        del self._folders[:num_folders]


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch table and read it back. The files remain until the enclosing `scratch_scope`, if any, exits."""
    return Scratch(df.sparkSession).keep(df)


def materialize_summary(df: DataFrame) -> DataFrame:
    """Materialize a summary if its input is large, so it is computed once and joins are planned with its actual size."""
    return df if is_small(df) else materialize(df)
