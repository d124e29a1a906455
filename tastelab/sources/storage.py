"""Hadoop file system utilities and scratch table management in the cluster's shared folder.

This module only deletes scratch tables that it created itself, at unique paths, during the same run.
"""

import logging
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_tables: ContextVar[list[str]] = ContextVar("scoped_tables")

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = threading.Lock()
_settings_to_restore: dict[SparkSession, list[str]] = {}


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_same_location(spark: SparkSession, *paths: str) -> bool:
    """Return whether all paths resolve to the same fully qualified path."""
    resolved = (_resolve_hadoop_path(spark, path) for path in paths)
    return (
        len(
            {
                file_system.makeQualified(hadoop_path).toString()
                for file_system, hadoop_path in resolved
            }
        )
        == 1
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. All information is in the file name, so a partial write is impossible."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file from the driver. The file must not already exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file on the driver."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    spark_context = spark.sparkContext
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    )
    if not folder:
        if spark_context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="tastelab-")
    if not spark_context.getCheckpointDir():
        spark_context.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, folder: str | None, job_name: str
) -> str:
    """Return ``folder`` if given, otherwise a unique output path for the job under the shared folder."""
    folder = folder or _new_scratch_path(spark, job_name)
    logging.getLogger(__name__).info("Output goes to %s", folder)
    return folder


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a scratch Parquet table, giving the planner accurate size statistics.

    By contrast, ``checkpoint`` inherits the size estimate of the original plan. In iterative joins, that estimate is
    raised to a power on every iteration, until computing it takes longer than the job itself.
    """
    return _write_and_reload(rows, _new_scratch_path(rows.sparkSession, "scratch"))


def materialize_with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame with ``scratch_table`` and clean up its shuffle files."""
    with releasing_shuffles(rows.sparkSession):
        return scratch_table(rows)


@contextmanager
def passing_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary table, written as in ``materialize_with_shuffle_cleanup``, and delete it on exit.

    Other tables written inside the block are not deleted.
    """
    spark = rows.sparkSession
    path = _new_scratch_path(spark, "scratch")
    try:
        with releasing_shuffles(spark):
            materialized_df = _write_and_reload(rows, path)
        yield materialized_df
    finally:
        _delete_scratch_path(spark, path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each write finishes, instead of waiting for garbage collection.

    Blocks may overlap across threads. The last one to exit restores the session's original setting.
    """
    with _shuffle_cleanup_lock:
        _settings_to_restore.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, _settings_to_restore[spark].pop())
            if not _settings_to_restore[spark]:
                del _settings_to_restore[spark]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables written inside the block on exit, including on failure.

    Write or checkpoint any results before leaving the block. Scopes can be nested and are independent across threads.
    """
    scratch_paths = []
    token = _scoped_tables.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_tables.reset(token)
        for path in scratch_paths:
            _delete_scratch_path(spark, path)


class LoopState:
    """A scratch table that is replaced on every iteration of a loop to keep disk usage bounded."""

    def __init__(self):
        self._written: str | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize the new state before deleting the previous one, since ``rows`` may be derived from it."""
        path = _new_scratch_path(rows.sparkSession, "state")
        materialized_df = _write_and_reload(rows, path)
        previous_path, self._written = self._written, path
        if previous_path:
            _delete_scratch_path(rows.sparkSession, previous_path)
        return materialized_df


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    _scoped_tables.get([]).append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _delete_scratch_path(spark: SparkSession, scratch_path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, scratch_path)
    file_system.delete(hadoop_path, True)


def _new_scratch_path(spark: SparkSession, prefix: str) -> str:
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
