"""Intermediate tables materialized in the cluster's shared directory to survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from profitloom.session import session_settings
from profitloom.storage.files import hadoop_path, join_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet options for tables where size matters more than write time.
ZSTD_OPTIONS = {"compression": "zstd"}

# Once a table is written, its upstream shuffle files are never read again.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_tables: ContextVar[list[str] | None] = ContextVar("scoped_tables", default=None)


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="profitloom-")


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_folder()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return join_path(shared_folder(spark), "profitloom", f"{label}-{uuid4().hex}")


def _store(
    frame: DataFrame, label: str, scope: list[str] | None, **options: str
) -> DataFrame:
    spark = frame.sparkSession
    folder = new_folder(spark, label)
    if scope is not None:
        scope.append(folder)
    with session_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
        frame.write.parquet(folder, **options)
    return spark.read.schema(frame.schema).parquet(folder)


def _delete_folder(spark: SparkSession, own_folder: str) -> None:
    file_system, jvm_path = hadoop_path(spark, own_folder)
    file_system.delete(jvm_path, True)


def materialize(frame: DataFrame, label: str, **options: str) -> DataFrame:
    """Compute a DataFrame once by writing it to the shared directory as Parquet, then read it back.

    This truncates the lineage and lets downstream joins be planned with the table's actual size.
    """
    return _store(frame, label, _scoped_tables.get(), **options)


def iterate(
    frame: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
    label: str,
) -> DataFrame:
    """Apply ``step`` until a condition holds, and store the result as `materialize` would.

    Each iteration is materialized and the previous one then deleted, so at most two exist at once.
    """
    iteration_paths: list[str] = []
    try:
        current_df = _store(frame, label, iteration_paths)
        while not until(current_df):
            current_df = _store(step(current_df), label, iteration_paths)
            _delete_folder(frame.sparkSession, iteration_paths.pop(0))
        return current_df
    finally:
        if (scope := _scoped_tables.get()) is not None:
            scope.extend(iteration_paths)


@contextmanager
def temporary_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete the tables that `materialize` created inside the block.

    Yields a variant of `materialize` for results that must outlive the block.
    """
    temp_paths: list[str] = []
    materialize_in_outer_scope = partial(_store, scope=_scoped_tables.get())
    token = _scoped_tables.set(temp_paths)
    try:
        yield materialize_in_outer_scope
    finally:
        _scoped_tables.reset(token)
        for folder in temp_paths:
            _delete_folder(spark, folder)
