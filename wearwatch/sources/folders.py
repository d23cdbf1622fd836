"""Directory utilities for the cluster's shared file system."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

_scoped_folders: ContextVar[list[str]] = ContextVar("short_lived")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach: ``spark.checkpoint.dir``.

    Only a local session, which has no other machines, falls back on a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wearwatch-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, out_dir: str | None, job_name: str) -> str:
    """Return a job's output directory: ``out_dir`` if given, otherwise a unique shared path."""
    folder = (
        str(out_dir).rstrip("/") if out_dir else _unique_folder_path(spark, job_name)
    )
    logger.info("%s writes to %s", job_name, folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared directory for intermediate results that is deleted on application exit."""
    folder = _unique_folder_path(spark, "scratch")
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside a ``with`` block when it exits."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            remove_owned_folder(spark, folder)


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory that the caller created during this run."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.cancelDeleteOnExit(path)
    fs.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as the fully qualified URI that Spark would resolve it to."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def list_committed_writes(
    spark: SparkSession, folder: str, marker: str = "_SUCCESS"
) -> list[str]:
    """List the names of subdirectories that contain ``marker``, which Spark writes on commit."""
    fs, pattern = _get_fs_and_path(spark, f"{folder}/*/{marker}")
    paths = (status.getPath().toString() for status in fs.globStatus(pattern) or [])
    return sorted(path.removesuffix(f"/{marker}").rpartition("/")[2] for path in paths)


def list_skipped_files(
    spark: SparkSession, location: str
) -> Iterator[tuple[str, str, int]]:
    """Yield the path, URI and size of each file at or below ``location`` that Spark readers skip.

    Spark skips empty and hidden files. A file is hidden if its name, or that of a parent directory
    below ``location``, starts with ``_`` or ``.``.
    """
    fs, root = _get_fs_and_path(spark, location)
    stack = [(status.getPath(), False) for status in fs.globStatus(root) or []]
    while stack:
        folder, in_hidden_folder = stack.pop()
        for status in fs.listStatus(folder):
            path = status.getPath()
            is_hidden = in_hidden_folder or _is_hidden(path.getName())
            if status.isDirectory():
                stack.append((path, is_hidden))
            elif not (size := status.getLen()) or is_hidden:
                yield path.toString(), path.toUri().toASCIIString(), size


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _unique_folder_path(spark: SparkSession, prefix: str) -> str:
    return f"{shared_folder(spark)}/wearwatch/{prefix}-{uuid.uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
