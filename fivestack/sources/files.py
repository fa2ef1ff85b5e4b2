"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast with ``FileExistsError`` if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_input_size_bytes(scan_df: DataFrame) -> int:
    """Return the input size of an untransformed file scan, using Spark's existing file listing."""
    return int(str(scan_df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


class OwnedPath:
    """A file or directory that this run created and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.name = path.rpartition("/")[2]
        self._system, self._location = _resolve_hadoop_path(spark, path)

    def remove_at_exit(self) -> None:
        """Schedule the path for deletion at application exit, if it still exists."""
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the path recursively."""
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)


def create_marker(spark: SparkSession, path: str) -> OwnedPath:
    """Create a new marker file. It is empty, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()
    return OwnedPath(spark, path)


def create_folder(spark: SparkSession, parent: str) -> OwnedPath:
    """Create a uniquely named directory under ``parent``."""
    path = f"{parent.rstrip('/')}/fivestack-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return OwnedPath(spark, path)


def change_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Recursively change file suffixes from ``old`` to ``new`` in a new Spark output directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_iterator = fs.listFiles(hadoop_path, True)
    file_paths = []
    while file_iterator.hasNext():
        file_paths.append(file_iterator.next().getPath())
    for path in file_paths:
        if path.getName().endswith(old):
            _, target_path = _resolve_hadoop_path(
                spark, path.toString().removesuffix(old) + new
            )
            if not fs.rename(path, target_path):
                raise OSError(f"could not rename {path.toString()}")
