"""File utilities built on the Hadoop FileSystem API, so any path can be on HDFS or an object store."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    file_system, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(spark, f"{path}.{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(f"Another job has written {path}.")


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, in the format of Spark's ``_metadata.file_path``."""
    file_system, hadoop_path = _resolve(spark, path)
    _, qualified_path = _resolve(
        spark, file_system.makeQualified(hadoop_path).toString()
    )
    return qualified_path.toUri().toString()


class ManagedDirectory:
    """A uniquely named directory, created on initialization and deleted on application exit if ``temporary``."""

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, *, temporary: bool = False
    ):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._location = _resolve(spark, self.path)
        self._file_system.mkdirs(self._location)
        if temporary:
            self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
