"""Path utilities and scratch directories for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class HadoopPath:
    """A file or directory accessed through the session's Hadoop file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def full_path(self) -> str:
        """The fully qualified path, independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically create a small file in this directory. Return False if it already exists."""
        temp_file = self / f"_{unique_name('draft')}"
        target = self / name
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not target.exists() and self._files.rename(temp_file._path, target._path):
            return True
        self._files.delete(temp_file._path, False)
        return False


def zstd_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Zstandard writer, which unlike Spark's default also compresses digits and hashes."""
    return df.write.option("compression", "zstd")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def unique_name(prefix: str) -> str:
    """Generate a unique file or directory name with the given prefix."""
    return f"{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new scratch path, accessible to all executors until the application exits."""
    return (
        _get_application_folder(spark, _get_shared_folder(spark)) / unique_name(prefix)
    ).path


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch path and delete it when the context exits."""
    temp_dir = HadoopPath(spark, new_scratch_path(spark, "temporary"))
    try:
        yield temp_dir.path
    finally:
        temp_dir._files.delete(temp_dir._path, True)


@cache
def _get_application_folder(spark: SparkSession, shared: str) -> HadoopPath:
    """Return a directory that is private to this application and so safe to delete on exit."""
    app_dir = HadoopPath(spark, shared) / unique_name("martwright")
    app_dir._files.mkdirs(app_dir._path)
    app_dir._files.deleteOnExit(app_dir._path)
    return app_dir


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        shared_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return shared_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()
