"""File utilities for any Hadoop-compatible file system (HDFS, an object store or local disk)."""

from __future__ import annotations

import json
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Exceptions raised when reading a file that is partially written or is being overwritten.
_PARTIAL_FILE_ERRORS = ("ChecksumException", "EOFException", "FileNotFoundException")


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``(FileSystem, Path)`` pair for a path."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, folder)
    if not file_system.exists(jvm_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(jvm_path)
    )


def read_head(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read the first bytes of a file listed by ``inputFiles``, decompressing based on its extension."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    jvm_path = hadoop.fs.Path(spark._jvm.java.net.URI(uri))
    codec = hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(jvm_path)
    raw_stream = jvm_path.getFileSystem(hadoop_conf).open(jvm_path)
    with closing(
        raw_stream if codec is None else codec.createInputStream(raw_stream)
    ) as stream:
        return bytes(stream.readNBytes(num_bytes))


def write_state_file(spark: SparkSession, path: str, state: dict[str, Any]) -> None:
    """Write state, such as job progress, to a small JSON file."""
    file_system, jvm_path = hadoop_path(spark, path)
    with closing(file_system.create(jvm_path, True)) as stream:
        stream.write(json.dumps(state).encode())


def read_state_file(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read the state saved by ``write_state_file``, or return ``{}`` if the file is missing or truncated."""
    file_system, jvm_path = hadoop_path(spark, path)
    if not file_system.exists(jvm_path):
        return {}
    try:
        with closing(file_system.open(jvm_path)) as stream:
            return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return {}
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() not in _PARTIAL_FILE_ERRORS:
            raise
        return {}


class AtomicPointer:
    """A small value that can be updated atomically on any file system.

    Numbered revisions alternate between two state files. If one is being written or was truncated
    by a crash, the other still holds the previous revision.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def revisions(self) -> dict[int, Any]:
        """Return the values of up to two most recent complete revisions, keyed by revision number."""
        states = (
            read_state_file(self.spark, f"{self.folder}/{slot}.json")
            for slot in range(2)
        )
        return {
            state["revision"]: state["value"] for state in states if "revision" in state
        }

    def latest(self) -> tuple[int, Any] | None:
        """Return the number and value of the latest complete revision, or None if there is none."""
        return max(self.revisions().items(), default=None)

    def write(self, revision: int, value: Any) -> None:
        """Write the next revision or overwrite the latest one. ``value`` must be JSON-serializable."""
        write_state_file(
            self.spark,
            f"{self.folder}/{revision % 2}.json",
            {"revision": revision, "value": value},
        )
