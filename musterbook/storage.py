"""Helpers for Hadoop-compatible file systems, and scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cache, cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OPEN_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

# CSV options for a lossless round trip. Spark's defaults would trim whitespace, treat backslashes as escapes and
# truncate timestamps to milliseconds.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "quoteAll": True,
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        file_system, path = self._hadoop
        return file_system.exists(path)

    def children(self) -> list[str]:
        """Return the sorted names of this folder's direct children, or an empty list if it does not exist."""
        file_system, path = self._hadoop
        return (
            sorted(entry.getPath().getName() for entry in file_system.listStatus(path))
            if self.exists()
            else []
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        file_system, path = self._hadoop
        return file_system.getContentSummary(path).getLength()

    def make_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        file_system, path = self._hadoop
        file_system.mkdirs(path)

    def remove(self) -> None:
        """Recursively delete this folder. Intended only for folders created by this process."""
        file_system, path = self._hadoop
        file_system.delete(path, True)

    def read_text(self) -> str:
        """Read a small metadata file as text."""
        file_system, path = self._hadoop
        stream = file_system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small metadata file. An existing file is never overwritten."""
        file_system, path = self._hadoop
        temp_path = path.suffix(f".{uuid.uuid4().hex}")
        stream = file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(self.uri)

    @cached_property
    def _hadoop(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class FileLayout:
    """The Spark data source format, options and partition columns used to store a DataFrame."""

    format: str = "parquet"
    options: Mapping[str, str | bool] = field(default_factory=dict)
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, target: Location) -> None:
        """Write ``df`` to ``target``, which must not already exist."""
        df.write.format(self.format).options(**self.options).partitionBy(
            *self.partition_by
        ).save(target.uri)

    def write_counted(self, df: DataFrame, target: Location) -> int:
        """Write ``df`` and return its row count without a second pass over the data."""
        observation = Observation()
        self.write(df.observe(observation, F.count("*").alias("rows")), target)
        return observation.get["rows"]

    def read(self, source: Location, schema: StructType) -> DataFrame:
        """Read data saved by ``write``."""
        return self.read_all([source], schema)

    def read_all(self, sources: Sequence[Location], schema: StructType) -> DataFrame:
        """Read several folders in a single scan. Columns missing from a file are read as null."""
        reader = (
            sources[0]
            .spark.read.format(self.format)
            .options(**self.options)
            .schema(schema)
        )
        return reader.load([source.uri for source in sources])


def new_staging_location(spark: SparkSession, purpose: str) -> Location:
    """Return a unique location under the shared folder configured by ``spark.checkpoint.dir``."""
    return (
        Location(spark, _get_shared_folder(spark))
        / f"musterbook-{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch(spark: SparkSession, inside: Location | None = None) -> Iterator[Location]:
    """Yield a temporary folder for intermediate tables, by default under the shared folder, and delete it on exit."""
    folder = (
        inside / f"_scratch-{uuid.uuid4().hex}"
        if inside
        else new_staging_location(spark, "scratch")
    )
    folder.make_folder()
    try:
        yield folder
    finally:
        folder.remove()


def stage(
    df: DataFrame, target: Location | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size statistics,
    so downstream joins broadcast the DataFrame when it is small and shuffle it otherwise.
    """
    target = target or new_staging_location(df.sparkSession, "stage")
    layout = FileLayout(partition_by=partition_by)
    layout.write(df, target)
    return layout.read(target, df.schema)


def stage_with_count(
    df: DataFrame, target: Location | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame like ``stage`` and return it with its row count."""
    target = target or new_staging_location(df.sparkSession, "stage")
    row_count = FileLayout().write_counted(df, target)
    return FileLayout().read(target, df.schema), row_count


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query, for jobs that materialize every intermediate result.

    Otherwise shuffle files accumulate until the next garbage collection, which may be 30 minutes away.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def unsorted_partition_writes(
    spark: SparkSession, open_files: int = 8
) -> Iterator[None]:
    """Enable concurrent output writers for tasks that write to fewer than ``open_files`` partitions.

    Otherwise Spark first sorts each task's rows by the partition columns, in memory.
    """
    previous_value = spark.conf.get(_OPEN_WRITERS_SETTING)
    spark.conf.set(_OPEN_WRITERS_SETTING, max(open_files, int(previous_value)))
    try:
        yield
    finally:
        if int(previous_value) < open_files:
            spark.conf.set(_OPEN_WRITERS_SETTING, previous_value)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback shared folder for local mode. It is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="musterbook-", ignore_cleanup_errors=True)
