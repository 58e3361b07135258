"""File utilities built on the Hadoop FileSystem API, for any storage that Spark can access."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the size of a file in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def make_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, skipping hidden ones, or ``[]`` if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    names = (statuses[i].getPath().getName() for i in range(len(statuses)))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_input_files(source: DataFrame) -> DataFrame:
    """Return ``source.inputFiles()`` as a ``path`` column, without copying the paths to Python."""
    spark = source.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        source._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    paths_rdd = spark._jsc.sc().parallelize(
        input_files, spark.sparkContext.defaultParallelism, encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, encoder), spark
    ).toDF("path")


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of a UTF-8 file, or ``''`` if the file is empty."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    java_io = spark._jvm.java.io
    stream_reader = java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
    with closing(java_io.BufferedReader(stream_reader)) as reader:
        return reader.readLine() or ""


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, destination_path = _get_fs_and_path(spark, destination)
    if fs.exists(destination_path):
        raise FileExistsError(destination)
    if not fs.rename(source_path, destination_path):
        raise OSError(f"could not rename {source} to {destination}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if ``path`` already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_line_atomically(
    spark: SparkSession, folder: str, name: str, line: str
) -> None:
    """Atomically create a single-line file, failing if it already exists."""
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, f"{line}\n".encode())
    move(spark, temp_path, f"{folder}/{name}")


class ManagedDirectory:
    """A directory with a unique random name. The library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def discard(self) -> None:
        """Delete the directory and everything this run wrote to it."""
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
