"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop FileSystem API, so they work on any storage Spark can read and write.
"""

from __future__ import annotations

import os
import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def literal(path: str) -> str:
    """Escape glob characters so Spark and Hadoop treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and authority so it resolves identically on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern under ``folder``, which need not exist."""
    fs, glob_path = _locate(spark, f"{literal(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(glob_path) or ()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write a new small text file to a temporary path and rename it once complete."""
    write_bytes(spark, folder, name, text.encode())


def write_bytes(spark: SparkSession, folder: str, name: str, content: bytes) -> None:
    """Write a new small binary file to a temporary path and rename it once complete."""
    fs, temp_path = _locate(spark, f"{folder}/.{name}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if not fs.rename(temp_path, _locate(spark, f"{folder}/{name}")[1]):
        raise OSError(f"could not publish {name} in {folder}")


def claim(spark: SparkSession, folder: str, name: str, text: str) -> bool:
    """Atomically create a small text file if absent, and return whether this call created it.

    Exactly one concurrent writer succeeds on mounted file systems and wherever rename does not
    overwrite, such as HDFS. This is not guaranteed on S3, where rename is a check followed by a copy.
    """
    fs, temp_path = _locate(spark, f"{folder}/.{uuid.uuid4().hex}")
    _, final_path = _locate(spark, f"{folder}/{name}")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    try:
        if fs.getUri().getScheme() != "file":
            return not fs.exists(final_path) and fs.rename(temp_path, final_path)
        # A local rename would overwrite a concurrent writer's file, whereas a hard link fails.
        os.link(
            *(
                fs.makeQualified(path).toUri().getPath()
                for path in (temp_path, final_path)
            )
        )
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(temp_path, False)


class ManagedFolder:
    """A folder with a unique random name. These are the only folders the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._location = _locate(spark, self.path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


class TemporaryFolder(ManagedFolder):
    """A temporary folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent, "rosterloom")
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)
