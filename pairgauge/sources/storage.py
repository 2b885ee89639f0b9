"""Intermediate tables on the cluster's shared storage.

Jobs truncate lineage by writing Parquet under ``spark.checkpoint.dir``. These tables survive
executor loss and let Spark choose join strategies from actual sizes rather than estimates.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pairgauge.config import ConfigError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Paths allocated by new_scratch_path within the innermost active scratch_scope.
_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def join_path(base_path: str, *parts: str) -> str:
    return "/".join((str(base_path).rstrip("/"), *parts))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors.

    If none is configured, a local session falls back to Spark's working directory, which is
    deleted when Spark stops.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise ConfigError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{SparkFiles.getRootDirectory()}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    path = join_path(
        get_shared_folder(spark), "pairgauge", f"{label}-{uuid.uuid4().hex}"
    )
    if (scoped_paths := _scoped_folders.get()) is not None:
        scoped_paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch directories created inside the block.

    DataFrames may read lazily from these directories, so write or collect them inside the block.
    """
    scoped_paths: list[str] = []
    token = _scoped_folders.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in scoped_paths:
            _delete_scratch_path(spark, path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, label))


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute aggregate metrics in the same pass."""
    return IterationCheckpointer(label).store(rows, **metrics)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, label)
    with scratch_scope(spark):
        return _write_and_read_back(build_df(), path)


class IterationCheckpointer:
    """Checkpoints each iteration to a scratch table, then deletes the previous checkpoint."""

    def __init__(self, label: str) -> None:
        self._label = label
        self._path: str | None = None

    def store(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write the next checkpoint and return it as a DataFrame, along with its observed metrics."""
        spark = rows.sparkSession
        observation = Observation()
        metric_cols = (expr.alias(name) for name, expr in metrics.items())
        path = new_scratch_path(spark, self._label)
        checkpoint_df = _write_and_read_back(
            rows.observe(observation, *metric_cols), path
        )
        if self._path:
            _delete_scratch_path(spark, self._path)
        self._path = path
        return checkpoint_df, observation.get


def to_absolute_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI, so that non-Spark readers resolve the same location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    return [status.getPath().toString() for status in _glob_status(spark, pattern)]


def count_paths(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    return len(_glob_status(spark, pattern))


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system. The target must not already exist."""
    file_system, path = _resolve_hadoop_path(spark, source)
    if not file_system.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _delete_scratch_path(spark: SparkSession, scratch_path: str) -> None:
    file_system, path = _resolve_hadoop_path(spark, scratch_path)
    file_system.delete(path, True)


def _glob_status(spark: SparkSession, pattern: str) -> Sequence[Any]:
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return file_system.globStatus(path) or []


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for a local, HDFS or object store location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
